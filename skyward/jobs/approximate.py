"""Approximate counting jobs with a deterministic error bound, and approximate axis quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.approx import approx_dominance_count, approx_quantiles
from skyward.sources.tables import axes, distinct_probes, points, set_dims

DECILES = [i / 10 for i in range(1, 10)]


def _set_estimates(spark: SparkSession, base: str, dims: int) -> DataFrame:
    cols = axes(dims)
    rows = points(spark, base, dims).select("set_id", "index", *cols)
    return approx_dominance_count(rows, cols, group_by=["set_id"])


def approx_dominance_count_2d(spark: SparkSession, base: str) -> DataFrame:
    return _set_estimates(spark, base, 2)


def approx_dominance_count_3d(spark: SparkSession, base: str) -> DataFrame:
    return _set_estimates(spark, base, 3)


def approx_probe_dominance(spark: SparkSession, base: str) -> DataFrame:
    """Estimates for every answerable query point of a 2D or 3D set."""
    probes = distinct_probes(spark, base).join(set_dims(spark, base), on="set_id", how="inner")
    parts = []
    for d in (2, 3):
        cols = axes(d)
        asked = probes.filter(F.col("dims") == d).select("probe_id", "set_id", "dims", *cols)
        data = points(spark, base, d).select("set_id", *cols)
        est = approx_dominance_count(asked, cols, data, group_by=["set_id"])
        parts.append(est.select("probe_id", "set_id", "dims", "est_count"))
    return parts[0].unionByName(parts[1])


def approx_axis_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of every axis of every set, as cut points for buckets."""
    parts = []
    for d in (2, 3):
        rows = points(spark, base, d)
        stacked = rows.select(
            "set_id",
            F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in axes(d)])).alias("_a"),
        ).select("set_id", "_a.axis", "_a.v")
        q = approx_quantiles(stacked, ["set_id", "axis"], "v", DECILES)
        parts.append(q.select(F.lit(d).alias("dims"), "set_id", "axis", "p", F.col("value").cast("long").alias("value")))
    return parts[0].unionByName(parts[1])
