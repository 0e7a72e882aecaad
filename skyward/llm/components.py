"""Connected components of a graph held as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyward.session import materialize


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hangs the neighbours of every node (or only the larger ones) on its least neighbour.

    The least neighbour is an aggregate with one row per node, so a node with very many links is
    summed before the shuffle and its links can be split over tasks when they are joined to it."""
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("m").alias("a"), "b").unionByName(
            least.select(F.col("m").alias("a"), F.col("a").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the least node that it is connected to.

    Each round hangs nodes on smaller neighbours until every component is a star; the rounds grow with
    the logarithm of the longest chain. Every round is a table in the shared folder, so a lost executor
    costs a part of one round. No links give no rows."""
    now = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if seen == before or seen[0] == 0:
            return now.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        before = seen
        now = materialize(_to_least(_to_least(now, True), False), "links")
