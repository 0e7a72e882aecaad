"""Jobs that ask which row beats another one, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.best_dominator import best_dominator
from skyward.sources.tables import axes, distinct_probes, points, set_dims


def probe_nearest_dominator(spark: SparkSession, base: str) -> DataFrame:
    """The smallest upgrade for every query point: the data point of its set that beats it at the least distance,
    summed over the coordinates. Ties go to the smallest x, then y. Without such a point all answers are null."""
    parts = []
    for dims in (2, 3):
        cols = axes(dims)
        total = sum((F.col(c).cast("decimal(20,0)") for c in cols), F.lit(0).cast("decimal(20,0)")).cast("decimal(38,0)")
        known = set_dims(spark, base).where(F.col("dims") == dims)
        probes = distinct_probes(spark, base).join(known, "set_id").select("probe_id", "set_id", "dims", *cols)
        nearest = best_dominator(probes, cols, F.struct(total.alias("total"), *cols), points(spark, base, dims), group_by=["set_id"], least=True, out="near")
        near_z = F.col("near.z") if dims == 3 else F.lit(None).cast("long")
        parts.append(nearest.select(
            "probe_id", "set_id", "dims", F.col("near.x").alias("near_x"), F.col("near.y").alias("near_y"), near_z.alias("near_z"),
            (F.col("near.total") - total).cast("decimal(38,0)").alias("distance"),
        ))
    return parts[0].unionByName(parts[1])


def skyline_history_2d(spark: SparkSession, base: str) -> DataFrame:
    """When every point entered its set's skyline and when a later one pushed it out (null: it is still there).

    A point that was beaten when it was loaded never enters."""
    rows = points(spark, base, 2).select("set_id", "index", "x", "y", "loaded_at")
    beaten = best_dominator(rows, ["x", "y"], F.col("loaded_at"), group_by=["set_id"], least=True, out="valid_to")
    entered = beaten.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_at")))
    return entered.select("set_id", "index", "x", "y", F.col("loaded_at").alias("valid_from"), "valid_to")
