"""Where a row's value ranks among the rows of its group in the time before it, without forming pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.functions.predicates import complete_rows
from skyward.operators.count import dominance_count, join_to_rows


def trailing_rank(df: DataFrame, value: str, at: str, span: Column, group_by: Sequence[str], out: str = "trailing") -> DataFrame:
    """Rows with a usable ``value`` and time ``at``, with ``out``: a struct of how many rows of the same group
    lie from ``span`` before the row up to, but not at, its own time (``rows``), and how many of those have a smaller
    (``lower``) or an equal value (``equal``).

    What lies in the window is what came before its end less what came before its start, so each number is the
    difference of two dominance counts, however many rows a window holds. Null group values form one group."""
    group_by = list(group_by)
    keys = [*group_by, at, value]
    rows = complete_rows(df, [at, value])
    points = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    ends = F.array(F.struct(F.lit(1).alias("sign"), F.col(at).alias("until")), F.struct(F.lit(-1).alias("sign"), (F.col(at) - span).alias("until")))
    edges = points.select(*keys, F.explode(ends).alias("_end")).select(*keys, F.col("_end.sign").alias("_sign"), F.col("_end.until").alias("_until"))

    def before(name: str, coords: list[str], data_coords: list[str], groups: list[str]) -> DataFrame:
        counts = dominance_count(
            edges, coords, points, data_coords=data_coords, group_by=groups, mode="strict", directions=["min"] * len(coords), data_weight="_n", out="_count"
        )
        signed = F.col("_sign") * F.col("_count")
        return counts.select(*keys, *[(signed if n == name else F.lit(0).cast("long")).alias(f"_{n}") for n in ("rows", "lower", "equal")])

    parts = [
        before("rows", ["_until"], [at], group_by),
        before("lower", ["_until", value], [at, value], group_by),
        before("equal", ["_until"], [at], [*group_by, value]),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(f"_{n}").alias(n) for n in ("rows", "lower", "equal")])
    found = sums.select(*keys, F.struct("rows", "lower", "equal").alias("_found"))
    return join_to_rows(rows, group_by, [at, value], found, "_found", out)
