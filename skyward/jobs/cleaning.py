"""From raw point rows to a clean table: one current row per point id, everything else kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.count import dominance_count
from skyward.session import materialize, scratch_path
from skyward.sources.tables import axes, points, read_table


def checked_points(rows: DataFrame, sets: DataFrame, dims: int) -> DataFrame:
    """``rows`` with ``reason``: null for a valid row, else ``unknown_set``, ``missing_value`` or ``out_of_range``."""
    cols = axes(dims)
    known = sets.where(F.col("dims") == dims).select("set_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    missing = sum((F.col(c).isNull().cast("int") for c in ["index", *cols]), F.lit(0)) > 0
    inside = (F.least(*cols) >= F.col("_lo")) & (F.greatest(*cols) < F.col("_hi"))
    reason = F.when(F.col("_lo").isNull(), "unknown_set").when(missing, "missing_value").when(~inside, "out_of_range")
    return rows.join(known, "set_id", "left").withColumn("reason", reason).select(*rows.columns, "reason")


def clean_points(rows: DataFrame, sets: DataFrame, dims: int, target: str) -> DataFrame:
    """The current row of every point id: of its valid rows the one loaded last, then made last, then with the
    largest coordinates. ``rows`` needs the columns of the point tables.

    Writes invalid rows with their reason to ``target/quarantine`` and valid rows that another one replaced to
    ``target/superseded``; both paths must be new. Exact repeats count as one row. Clean rows stay as they are
    when they are cleaned again."""
    version = F.struct("loaded_at", "made_at", *axes(dims))
    checked = materialize(checked_points(rows, sets, dims), "checked-points")
    checked.where("reason is not null").write.mode("errorifexists").parquet(f"{target}/quarantine")
    valid = checked.where("reason is null").drop("reason")
    current = materialize(valid.groupBy("set_id", "index").agg(F.max(version).alias("current")), "current-points")
    replaced = valid.join(current, ["set_id", "index"]).where(version != F.col("current")).select(*valid.columns)
    replaced.write.mode("errorifexists").parquet(f"{target}/superseded")
    return current.select("set_id", "index", "current.*")


def clean_and_count_points(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The clean 2D and 3D points, each with the number of clean points of its set that dominate it.

    ``target``, a new folder, gets ``clean`` beside what ``clean_points`` keeps aside per number of dimensions."""
    target = target or scratch_path(spark, "clean-points")
    sets = read_table(spark, base, "point_sets")
    parts = []
    for dims in (2, 3):
        clean = clean_points(points(spark, base, dims), sets, dims, f"{target}/{dims}d")
        counted = dominance_count(clean, axes(dims), group_by=["set_id"])
        z = F.col("z") if dims == 3 else F.lit(None).cast("long")
        parts.append(counted.select(F.lit(dims).alias("dims"), "set_id", "index", "x", "y", z.alias("z"), "greater_count"))
    parts[0].unionByName(parts[1]).write.mode("errorifexists").parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/clean")
