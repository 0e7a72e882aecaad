"""Auditing stored dominance counts by another way than the one that made them.

A fixed hash sample of the stored rows is counted again from the definition. Every axis of a group is cut into
equal ranges, so that the grid has about as many cells as the group has points. Points in a higher range on
every axis dominate for certain and come from sums over the grid. Any other dominator shares a range with the
row on some first axis: there the two meet by an equi-join and are compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyward.functions.predicates import complete_rows, dominates
from skyward.session import materialize

SAMPLE_BUCKETS = 100


def hash_sample(df: DataFrame, cols: Sequence[str], buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """The rows whose hash of ``cols`` falls in bucket 0 of ``buckets``: about ``1/buckets`` of them."""
    return df.filter(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)) == 0)


def _in_ranges(df: DataFrame, coords: Sequence[str], group_by: Sequence[str], sizes: DataFrame) -> DataFrame:
    """Adds ``_r<i>``, the number of the range that holds the i-th coordinate; it never falls as the value rises."""
    placed = df.join(sizes, list(group_by))
    for i, c in enumerate(coords):
        share = (F.col(c).cast("double") - F.col(f"_lo{i}")) / F.nullif(F.col(f"_hi{i}") - F.col(f"_lo{i}"), F.lit(0.0))
        number = F.floor(F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * F.col("_ranges"))
        placed = placed.withColumn(f"_r{i}", F.least(number, F.col("_ranges") - 1))
    return placed.select(*df.columns, *[f"_r{i}" for i in range(len(coords))])


def _above_on_all_axes(points: DataFrame, sizes: DataFrame, group_by: list[str], ranges: list[str]) -> DataFrame:
    """Per cell of the grid, the points in higher ranges on every axis."""
    grid = sizes.select(*group_by, "_ranges")
    for r in ranges:
        grid = grid.withColumn(r, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_ranges") - 1)))
    cells = points.groupBy(*group_by, *ranges).agg(F.sum("_w").alias("_above"))
    grid = grid.drop("_ranges").join(cells, [*group_by, *ranges], "left")
    for r in ranges:
        line = Window.partitionBy(*group_by, *[o for o in ranges if o != r]).orderBy(F.col(r).desc()).rowsBetween(Window.unboundedPreceding, -1)
        grid = grid.withColumn("_above", F.sum("_above").over(line))
    return grid


def recount(rows: DataFrame, data: DataFrame, coords: Sequence[str], group_by: Sequence[str], out: str = "recount") -> DataFrame:
    """``rows`` with ``out``, the number of ``data`` rows of their group that dominate them (>= on every axis,
    different on one), for numeric coordinates.

    Meant for few rows against much data: a group of ``n`` distinct 2D points makes each row meet about ``2 * sqrt(n)``
    of them. Rows and data with a null group or coordinate are left out."""
    group_by, ranges = list(group_by), [f"_r{i}" for i in range(len(coords))]
    points = complete_rows(data, coords).groupBy(*group_by, *coords).agg(F.count("*").alias("_w"))
    bounds = [f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(coords) for f, name in ((F.min, "_lo"), (F.max, "_hi"))]
    sizes = points.groupBy(*group_by).agg(F.ceil(F.pow(F.count("*"), F.lit(1 / len(coords)))).alias("_ranges"), *bounds)
    sizes = materialize(sizes.dropna(subset=group_by), "audit-ranges")
    points = materialize(_in_ranges(points, coords, group_by, sizes), "audit-points")
    asked = complete_rows(rows, coords).withColumn("_row", F.monotonically_increasing_id())
    asked = materialize(asked, "audit-rows")
    placed = materialize(_in_ranges(asked.select("_row", *group_by, *coords), coords, group_by, sizes), "audit-places")

    found = [placed.join(_above_on_all_axes(points, sizes, group_by, ranges), [*group_by, *ranges]).select("_row", F.col("_above").alias("_n"))]
    q, d = placed.alias("q"), points.alias("d")
    for i, r in enumerate(ranges):
        same = [F.col(f"q.{c}") == F.col(f"d.{c}") for c in [*group_by, r]]
        higher = [F.col(f"d.{o}") > F.col(f"q.{o}") for o in ranges[:i]]
        beats = dominates([F.col(f"d.{c}") for c in coords], [F.col(f"q.{c}") for c in coords])
        pairs = q.join(d, reduce(lambda a, b: a & b, [*same, *higher, beats]))
        found.append(pairs.groupBy("q._row").agg(F.sum("d._w").alias("_n")))
    total = reduce(DataFrame.unionByName, found).groupBy("_row").agg(F.sum("_n").alias("_n"))
    return asked.join(total, "_row", "left").select(*rows.columns, F.coalesce("_n", F.lit(0)).cast("long").alias(out))


def verify_counts(
    stored: DataFrame,
    data: DataFrame,
    coords: Sequence[str],
    group_by: Sequence[str],
    id_cols: Sequence[str],
    count_col: str = "greater_count",
    buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """Sampled stored rows with ``stored_count``, ``recount`` and ``ok``."""
    sample = hash_sample(stored, [*group_by, *id_cols, *coords], buckets).withColumnRenamed(count_col, "stored_count")
    return recount(sample, data, coords, group_by).withColumn("ok", F.col("stored_count") == F.col("recount"))


def mismatch_summary(audit: DataFrame) -> DataFrame:
    """One row: the number of audited rows and of mismatches."""
    return audit.agg(F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("ok")).alias("mismatches"))
