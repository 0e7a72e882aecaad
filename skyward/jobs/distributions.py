"""How the points of a set are spread: how far its axes agree, and how far it is from the standard set."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.count import point_counts
from skyward.plans.windows import running_sum
from skyward.session import materialize
from skyward.sources.tables import axes, points


def _pairs(n: Column) -> Column:
    """Unordered pairs among ``n`` rows, exact beyond 64 bits."""
    n = n.cast("decimal(19,0)")
    return (n * (n - 1) / 2).cast("decimal(38,0)")


def axis_agreement(rows: DataFrame, a: str, b: str, group_by: list[str]) -> DataFrame:
    """Per group the concordant and discordant pairs of rows on two axes, and Kendall's tau-b.

    Concordant pairs are strict dominance counts, added up over distinct points by their weights; the discordant
    ones are what remains of all pairs without those that tie on an axis. Rows need both axes and a group."""
    counts = materialize(point_counts(rows, [a, b], group_by=group_by, mode="strict"), "axis-agreement")
    tied = lambda axis: counts.groupBy(*group_by, axis).agg(F.sum("weight").alias("n")).groupBy(*group_by).agg(F.sum(_pairs(F.col("n"))).alias(f"tied_{axis}"))
    every = counts.groupBy(*group_by).agg(
        _pairs(F.sum("weight")).alias("pairs"), F.sum(F.col("weight").cast("decimal(19,0)") * F.col("count")).alias("concordant"),
        F.sum(_pairs(F.col("weight"))).alias(f"tied_{a}_{b}"),
    )
    every = reduce(lambda x, y: x.join(y, group_by), [every, tied(a), tied(b)])
    on_a, on_b = F.col("pairs") - F.col(f"tied_{a}"), F.col("pairs") - F.col(f"tied_{b}")
    every = every.withColumn("discordant", on_a + on_b - F.col("pairs") + F.col(f"tied_{a}_{b}") - F.col("concordant"))
    scale = F.sqrt(on_a.cast("double") * on_b.cast("double"))
    tau = F.when(scale > 0, (F.col("concordant") - F.col("discordant")).cast("double") / scale)
    return every.select(*group_by, F.col("concordant").cast("long").alias("concordant"), F.col("discordant").cast("long").alias("discordant"), tau.alias("tau"))


def axis_correlation_per_set(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of every pair of axes in every 2D and 3D set. Sets whose axes disagree have large skylines."""
    parts = [
        points(spark, base, dims).select(F.lit(dims).alias("dims"), "set_id", F.lit(f"{a},{b}").alias("axes"), F.col(a).alias("a"), F.col(b).alias("b"))
        for dims in (2, 3) for a, b in combinations(axes(dims), 2)
    ]
    return axis_agreement(reduce(DataFrame.unionByName, parts), "a", "b", ["dims", "set_id", "axes"])


def _at_least(queries: DataFrame, data: DataFrame, axis: str, group_by: list[str], out: str) -> DataFrame:
    """``(group_by, axis, out)``: for every value of the queries, the data rows of the group with at least that."""
    keys = [*group_by, axis]
    values = queries.select(*keys, F.lit(0).cast("long").alias("w")).unionByName(data.select(*keys, F.lit(1).cast("long").alias("w")))
    values = values.groupBy(*keys).agg(F.sum("w").alias("w"))
    return running_sum(values.withColumn("down", -F.col(axis).cast("decimal(20,0)")), ["down"], "w", group_by, out=out, inclusive=True).select(*keys, out)


def quadrant_gap(rows: DataFrame, standard: DataFrame, group_by: list[str]) -> DataFrame:
    """Per group ``rows`` and ``distance``: the largest difference between the group's and the standard's share of rows in any
    of the four quadrants around any point ``(x, y)`` of the group. Rows need both coordinates and a group."""
    weak = dict(mode="weak")
    own = point_counts(rows, ["x", "y"], group_by=group_by, **weak).withColumnRenamed("count", "own_xy")
    other = point_counts(rows, ["x", "y"], standard, **weak).select("x", "y", F.col("count").alias("std_xy"))
    around = own.join(other, ["x", "y"])
    for axis in ("x", "y"):
        around = around.join(_at_least(rows, rows, axis, group_by, f"own_{axis}"), [*group_by, axis])
        around = around.join(_at_least(rows, standard, axis, [], f"std_{axis}"), axis)
    around = around.join(rows.groupBy(*group_by).agg(F.count("*").alias("own_n")), group_by).crossJoin(F.broadcast(standard.agg(F.count("*").alias("std_n"))))

    def shares(side: str) -> list[Column]:
        both, x, y, n = (F.col(f"{side}_{k}") for k in ("xy", "x", "y", "n"))
        return [part / n for part in (both, x - both, y - both, n - x - y + both)]

    gap = F.greatest(*[F.abs(a - b) for a, b in zip(shares("own"), shares("std"))])
    return around.where("std_n > 0").groupBy(*group_by).agg(F.max("own_n").alias("rows"), F.max(gap).alias("distance"))


def drift_from_standard_2d(spark: SparkSession, base: str, standard_set: int = 1) -> DataFrame:
    """How differently from the standard set every other 2D set is spread over the plane."""
    rows = points(spark, base, 2).select("set_id", "x", "y").dropna()
    return quadrant_gap(rows.where(F.col("set_id") != standard_set), rows.where(F.col("set_id") == standard_set), ["set_id"])
