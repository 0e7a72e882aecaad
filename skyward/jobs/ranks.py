"""Ranks, positions and running counts over whole tables or large sets.

All of them go through ``running_sum``, which splits the key space into ranges, so a set holding a
tenth of the table, or the table as one group, never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.functions.predicates import complete_rows
from skyward.plans.windows import running_sum
from skyward.session import scratch_path
from skyward.sources.tables import ROW_ID, points, with_row_id


def global_rank(df: DataFrame, order_by: list[str], tiebreak: list[str]) -> DataFrame:
    """Adds ``row_pos`` (gapless position), ``rank_min`` (rows strictly before) and ``dense_rank``
    (distinct keys strictly before) over the whole table in ``order_by`` order.

    Ranks come from the distinct keys weighted by their copies, so a key held by a third of the
    rows costs one row; positions order rows by ``(order_by, tiebreak)``, which is unique.
    """
    keys = df.groupBy(*order_by).agg(F.count(F.lit(1)).alias("_copies"))
    keys = running_sum(keys, order_by, "_copies", out="rank_min")
    keys = running_sum(keys, order_by, None, out="dense_rank").drop("_copies")
    positioned = running_sum(df, [*order_by, *tiebreak], None, out="row_pos")
    return positioned.join(keys, on=order_by, how="inner")


def global_rank_2d(spark: SparkSession, base: str) -> DataFrame:
    rows = complete_rows(with_row_id(points(spark, base, 2)), ["x", "y"]).select("set_id", "index", "x", "y", *ROW_ID)
    ranked = global_rank(rows, ["x", "y"], ROW_ID)
    return ranked.select("set_id", "index", "x", "y", "row_pos", "rank_min", "dense_rank")


def axis_ranks_3d(spark: SparkSession, base: str) -> DataFrame:
    """Dense ranks in (x, y, z) order and, independently, in (y, z) order, over the whole table."""
    rows = complete_rows(points(spark, base, 3), ["x", "y", "z"]).select("set_id", "index", "x", "y", "z")
    xyz = running_sum(rows.select("x", "y", "z").distinct(), ["x", "y", "z"], None, out="rank_xyz")
    yz = running_sum(rows.select("y", "z").distinct(), ["y", "z"], None, out="rank_yz")
    return rows.join(xyz, on=["x", "y", "z"], how="inner").join(yz, on=["y", "z"], how="inner").select(
        "set_id", "index", "x", "y", "z", "rank_xyz", "rank_yz"
    )


def rows_above_x(spark: SparkSession, base: str) -> DataFrame:
    """Per set: rows with a larger x (``above``) and with at least the row's x (``at_or_above``)."""
    rows = complete_rows(points(spark, base, 2), ["x", "y"]).select("set_id", "index", "x", "y")
    values = rows.groupBy("set_id", "x").agg(F.count(F.lit(1)).alias("_copies"))
    below = running_sum(values, ["x"], "_copies", ["set_id"], out="_below")
    sizes = values.groupBy("set_id").agg(F.sum("_copies").alias("_n"))
    counted = below.join(sizes, on="set_id", how="inner").select(
        "set_id", "x",
        (F.col("_n") - F.col("_below") - F.col("_copies")).alias("above"),
        (F.col("_n") - F.col("_below")).alias("at_or_above"),
    )
    return rows.join(counted, on=["set_id", "x"], how="inner").select(
        "set_id", "index", "x", "y", "above", "at_or_above"
    )


def sorted_positions(df: DataFrame) -> DataFrame:
    """Per set, a gapless position by y descending, then x descending (equal points in any order)."""
    ascending = running_sum(df, ["y", "x", *ROW_ID], None, ["set_id"], out="_asc")
    sizes = df.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n"))
    return ascending.join(sizes, on="set_id", how="inner").withColumn(
        "pos", F.col("_n") - 1 - F.col("_asc")
    ).select("set_id", "pos", "index", "x", "y")


def write_sorted_export(df: DataFrame, path: str) -> None:
    """Writes the rows as CSV in ``(set_id, pos)`` order: a range-partitioned global sort, so part
    files follow each other in key order."""
    df.orderBy("set_id", "pos").write.mode("errorifexists").option("header", True).csv(path)


def sorted_points_export(spark: SparkSession, base: str) -> DataFrame:
    rows = complete_rows(with_row_id(points(spark, base, 2)), ["x", "y"]).select("set_id", "index", "x", "y", *ROW_ID)
    result = sorted_positions(rows)
    path = scratch_path(spark, "sorted-points")
    write_sorted_export(result, path)
    return spark.read.option("header", True).schema(result.schema).csv(path)
