"""Skyline, skyband, top-count and summary jobs over the point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.jobs.counting import set_counts
from skyward.operators.skyline import count_histogram, count_summary, k_skyband, representatives, skyline, top_counts
from skyward.sources.tables import axes, points

SKYBAND_K = 5
TOP_K = 10
PICKS = 5


def skyline_2d(spark: SparkSession, base: str) -> DataFrame:
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    return skyline(rows, axes(2), ["set_id"])


def skyline_3d(spark: SparkSession, base: str) -> DataFrame:
    rows = points(spark, base, 3).select("set_id", "index", "x", "y", "z")
    return skyline(rows, axes(3), ["set_id"])


def k_skyband_2d(spark: SparkSession, base: str, k: int = SKYBAND_K) -> DataFrame:
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    return k_skyband(rows, axes(2), k, ["set_id"])


def top_dominated_points(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Per 2D set, the rows with the ``k`` largest counts, ties at the cut kept."""
    return top_counts(set_counts(spark, base, 2), "greater_count", k, ["set_id"])


def dominance_summary_per_set(spark: SparkSession, base: str) -> DataFrame:
    parts = [
        count_summary(set_counts(spark, base, d), "greater_count", ["set_id"]).withColumn("dims", F.lit(d))
        for d in (2, 3)
    ]
    return parts[0].unionByName(parts[1]).select("dims", "set_id", "rows", "sum_count", "max_count", "zero_count")


def dominance_histogram_per_set(spark: SparkSession, base: str) -> DataFrame:
    return count_histogram(set_counts(spark, base, 2), "greater_count", ["set_id"])


def k_skyband_3d(spark: SparkSession, base: str, k: int = SKYBAND_K) -> DataFrame:
    """Per 3D set, the rows dominated by fewer than ``k`` rows of the set, with their count."""
    rows = points(spark, base, 3).select("set_id", "index", "x", "y", "z")
    return k_skyband(rows, axes(3), k, ["set_id"])


def representative_points(spark: SparkSession, base: str, k: int = PICKS) -> DataFrame:
    """Every set summed up by at most ``k`` of its points, each matching or beating the most rows that are left."""
    parts = []
    for dims in (2, 3):
        chosen = representatives(points(spark, base, dims), axes(dims), k, ["set_id"])
        z = F.col("z") if dims == 3 else F.lit(None).cast("long")
        parts.append(chosen.select(F.lit(dims).alias("dims"), "set_id", "pick", "x", "y", z.alias("z"), "new_rows", "covered_share"))
    return parts[0].unionByName(parts[1])
