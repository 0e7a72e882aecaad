"""Data-quality jobs over the point tables: completeness, repeats, ranges, orphans and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.functions.points import drop_incomplete
from skyward.functions.predicates import complete_rows
from skyward.sources.tables import axes, distinct_probes, points, read_table

LATE_AFTER_SECONDS = 3600


def _both(spark: SparkSession, base: str) -> DataFrame:
    """points_2d (z null) and points_3d stacked, with their dims."""
    p2 = points(spark, base, 2).withColumn("z", F.lit(None).cast("long")).withColumn("dims", F.lit(2))
    p3 = points(spark, base, 3).withColumn("dims", F.lit(3))
    return p2.unionByName(p3)


def drop_incomplete_points(spark: SparkSession, base: str) -> DataFrame:
    """points_2d rows with no null in any column, as the counting jobs require."""
    return drop_incomplete(points(spark, base, 2))


def count_points_per_set(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for d in (2, 3):
        rows = points(spark, base, d)
        cols = axes(d)
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        per_set = rows.groupBy("set_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(complete.cast("long")).alias("complete_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        distinct = (
            complete_rows(rows, cols).select("set_id", *cols).distinct()
            .groupBy("set_id").agg(F.count(F.lit(1)).alias("distinct_points"))
        )
        parts.append(
            per_set.join(distinct, on="set_id", how="left").select(
                F.lit(d).alias("dims"), "set_id", "rows", "complete_rows",
                F.coalesce("distinct_points", F.lit(0)).cast("long").alias("distinct_points"),
                "first_loaded_at", "last_loaded_at",
            )
        )
    return parts[0].unionByName(parts[1])


def distinct_points_weighted(spark: SparkSession, base: str) -> DataFrame:
    rows = complete_rows(points(spark, base, 2), ["x", "y"])
    return rows.groupBy("set_id", "x", "y").agg(F.count(F.lit(1)).alias("weight"))


def repeated_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered more than once, equal in every column (nulls equal), with their copies."""
    cols = ["dims", "set_id", "index", "x", "y", "z", "source", "made_at", "loaded_at"]
    return _both(spark, base).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def repeated_index_report(spark: SparkSession, base: str) -> DataFrame:
    """Point ids held by two or more rows of a set; how many distinct rows and points they are."""
    key = ["dims", "set_id", "index"]
    rows = _both(spark, base).filter(F.col("index").isNotNull())
    full = ["x", "y", "z", "source", "made_at", "loaded_at"]
    distinct_rows = rows.groupBy(*key, *full).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).filter(F.col("rows") >= 2)
    distinct_points = (
        rows.groupBy(*key, "x", "y", "z").agg(F.lit(1).alias("_one"))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_points"))
    )
    return per_key.join(distinct_points, on=key, how="inner").select(
        *key, F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        F.col("distinct_points").cast("long"),
    )


def out_of_range_points(spark: SparkSession, base: str) -> DataFrame:
    """Values outside the set's declared ``[lo, hi)``, and rows whose set is not catalogued."""
    rows = _both(spark, base)
    catalogue = read_table(spark, base, "point_sets").select("set_id", "lo", "hi")
    unknown = rows.join(catalogue, on="set_id", how="left_anti").select(
        "dims", "set_id", "index", F.lit("unknown_set").alias("axis"), F.lit(None).cast("long").alias("value")
    )
    known = rows.join(catalogue, on="set_id", how="inner")
    per_axis = known.select(
        "dims", "set_id", "index", "lo", "hi",
        F.explode(
            F.array(
                F.struct(F.lit("x").alias("axis"), F.col("x").alias("value")),
                F.struct(F.lit("y").alias("axis"), F.col("y").alias("value")),
                F.struct(F.lit("z").alias("axis"), F.col("z").alias("value")),
            )
        ).alias("_a"),
    ).select("dims", "set_id", "index", "lo", "hi", "_a.axis", "_a.value")
    outside = per_axis.filter(
        F.col("value").isNotNull() & ((F.col("value") < F.col("lo")) | (F.col("value") >= F.col("hi")))
    ).select("dims", "set_id", "index", "axis", "value")
    return outside.unionByName(unknown)


def orphan_probes(spark: SparkSession, base: str) -> DataFrame:
    """Query points that cannot be answered, with the first reason that applies."""
    probes = distinct_probes(spark, base)
    catalogue = read_table(spark, base, "point_sets").select("set_id", "dims")
    joined = probes.join(catalogue, on="set_id", how="left")
    reason = (
        F.when(F.col("dims").isNull(), F.lit("unknown_set"))
        .when(
            F.col("x").isNull() | F.col("y").isNull() | ((F.col("dims") == 3) & F.col("z").isNull()),
            F.lit("missing_coordinate"),
        )
        .when((F.col("dims") == 2) & F.col("z").isNotNull(), F.lit("extra_z"))
    )
    return joined.select("probe_id", "set_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def late_points_report(spark: SparkSession, base: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows loaded more than ``late_after_seconds`` after they were made, with the delay."""
    rows = _both(spark, base)
    micros = F.expr("timestampdiff(MICROSECOND, made_at, loaded_at)")
    return rows.filter(micros > late_after_seconds * 1_000_000).select(
        "dims", "set_id", "index", "made_at", "loaded_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )
