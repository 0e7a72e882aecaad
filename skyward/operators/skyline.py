"""Operators derived from dominance counts: skylines, k-skybands, top counts and per-group summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyward.operators.cells import bit_width
from skyward.operators.count import dominance_count, point_counts
from skyward.plans.windows import running_sum
from skyward.session import materialize


def k_skyband(df: DataFrame, coords: Sequence[str], k: int, group_by: Sequence[str] = (), out: str = "greater_count") -> DataFrame:
    """Complete rows dominated by fewer than ``k`` rows of their group, with their count."""
    counts = dominance_count(df, coords, group_by=group_by, out=out)
    return counts.filter(F.col(out) < k)


def skyline(df: DataFrame, coords: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Complete rows that no row of their group dominates; every copy of a maximal point is kept."""
    return k_skyband(df, coords, 1, group_by, out="_greater").drop("_greater")


def top_counts(counts: DataFrame, count_col: str, k: int, group_by: Sequence[str]) -> DataFrame:
    """Rows for which fewer than ``k`` rows of the group have a strictly larger count (ties kept).

    The number of rows with a larger count is a running sum in descending count order, split into
    key ranges, so a group as large as the table still spreads over many tasks.
    """
    counts = materialize(counts, "counts")  # the running sum reads its input up to three times
    ranked = running_sum(
        counts.withColumn("_neg", -F.col(count_col)), ["_neg"], None, group_by, out="_above"
    )
    return ranked.filter(F.col("_above") < k).drop("_neg", "_above")


def count_summary(counts: DataFrame, count_col: str, group_by: Sequence[str]) -> DataFrame:
    """Per group: rows, sum, maximum and number of zero counts."""
    c = F.col(count_col)
    return counts.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(c).cast("long").alias("sum_count"),
        F.max(c).cast("long").alias("max_count"),
        F.sum(F.when(c == 0, 1).otherwise(0)).cast("long").alias("zero_count"),
    )


def count_histogram(counts: DataFrame, count_col: str, group_by: Sequence[str]) -> DataFrame:
    """Per group, rows per power-of-two bucket: 0 for a zero count, else ``floor(log2(c)) + 1``."""
    c = F.col(count_col)
    bucket = F.when(c == 0, F.lit(0)).otherwise(bit_width(c)).cast("int")
    return counts.groupBy(*group_by, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def representatives(df: DataFrame, coords: Sequence[str], k: int, group_by: Sequence[str]) -> DataFrame:
    """At most ``k`` points per group that together match or beat the most rows, picked one after the other.

    Each pick is at least as large on every coordinate as the most rows that no earlier pick covers; ties go to the
    largest coordinates. Columns: ``group_by``, ``pick`` from 1, ``coords``, ``new_rows`` and ``covered_share``, the
    share of the group's complete rows covered so far. Rows with a null group value are left out. Only skyline points
    can be picked, so each pass counts the rows still uncovered for those alone."""
    group_by, coords = list(group_by), list(coords)
    found = materialize(point_counts(df.dropna(subset=group_by), coords, group_by=group_by), "representatives")
    candidates, left, picks = found.where("count = 0"), found.select(*group_by, *coords, "weight"), []
    for pick in range(1, k + 1):
        covered = point_counts(candidates, coords, left, group_by=group_by, mode="weak", directions=["min"] * len(coords), data_weight="weight")
        best = covered.where("count > 0").groupBy(*group_by).agg(F.max(F.struct(F.col("count").alias("new_rows"), *coords)).alias("_best"))
        best = materialize(best, "representatives-pick")
        picks.append(best.select(*group_by, F.lit(pick).alias("pick"), "_best.*"))
        if pick < k:
            beyond = reduce(lambda a, b: a | b, [F.col(c) > F.col(f"_best.{c}") for c in coords])
            left = materialize(left.join(best, group_by).where(beyond).drop("_best"), "representatives-left")
            if left.isEmpty():
                break
    sizes = found.groupBy(*group_by).agg(F.sum("weight").alias("_rows"))
    so_far = F.sum("new_rows").over(Window.partitionBy(*group_by).orderBy("pick"))  # at most k rows a group
    chosen = reduce(DataFrame.unionByName, picks).join(sizes, group_by)
    return chosen.select(*group_by, "pick", *coords, "new_rows", (so_far / F.col("_rows")).alias("covered_share"))
