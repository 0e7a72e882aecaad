"""Dominance-count jobs over the point tables and the order, part, event and line-item tables.

Each function takes the session and the folder holding the tables and returns a DataFrame; none of
them collects data. All of them run ``dominance_count``; they differ in inputs, groups and modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.count import dominance_count
from skyward.sources.tables import axes, distinct_probes, points, read_table, set_dims


def set_counts(spark: SparkSession, base: str, dims: int, mode: str = "pareto") -> DataFrame:
    """For every complete point row, the rows of its set that dominate it in ``mode``."""
    cols = axes(dims)
    rows = points(spark, base, dims).select("set_id", "index", *cols)
    return dominance_count(rows, cols, group_by=["set_id"], mode=mode)


def dominance_count_2d(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 2)


def dominance_count_2d_strict(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 2, "strict")


def dominance_count_2d_weak(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 2, "weak")


def dominance_count_3d(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 3)


def dominance_count_3d_strict(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 3, "strict")


def dominance_count_3d_weak(spark: SparkSession, base: str) -> DataFrame:
    return set_counts(spark, base, 3, "weak")


def global_dominance_count_2d(spark: SparkSession, base: str) -> DataFrame:
    """Counts against the whole table as one pool, ignoring sets."""
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    return dominance_count(rows, ["x", "y"])


def dominance_vs_standard_2d(spark: SparkSession, base: str, standard_set: int = 1) -> DataFrame:
    """Every point of the other sets counted against the standard set's points."""
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    queries = rows.filter(F.col("set_id") != standard_set)
    data = rows.filter(F.col("set_id") == standard_set)
    return dominance_count(queries, ["x", "y"], data)


def probe_counts(spark: SparkSession, base: str, dims: int, mode: str = "pareto") -> DataFrame:
    """Two-table form: query points of a set of ``dims`` against that set's data rows."""
    cols = axes(dims)
    known = set_dims(spark, base).filter(F.col("dims") == dims).select("set_id")
    probes = distinct_probes(spark, base).join(known, on="set_id", how="left_semi")
    probes = probes.select("probe_id", "set_id", *cols)
    data = points(spark, base, dims).select("set_id", *cols)
    return dominance_count(probes, cols, data, group_by=["set_id"], mode=mode)


def probe_dominance_2d(spark: SparkSession, base: str) -> DataFrame:
    return probe_counts(spark, base, 2)


def probe_dominance_3d(spark: SparkSession, base: str) -> DataFrame:
    return probe_counts(spark, base, 3)


def probe_undominated(spark: SparkSession, base: str) -> DataFrame:
    """Query points that no data row of their set dominates, 2D and 3D sets together."""
    parts = [
        probe_counts(spark, base, d).filter(F.col("greater_count") == 0).select(
            "probe_id", "set_id", F.lit(d).alias("dims")
        )
        for d in (2, 3)
    ]
    return parts[0].unionByName(parts[1])


def dominated_count_2d(spark: SparkSession, base: str) -> DataFrame:
    """The reverse count: rows of the set that the point dominates."""
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    return dominance_count(rows, ["x", "y"], group_by=["set_id"], directions=["min", "min"], out="lesser_count")


def dominance_count_min_x(spark: SparkSession, base: str) -> DataFrame:
    """Mixed directions: a smaller x and a larger y are better."""
    rows = points(spark, base, 2).select("set_id", "index", "x", "y")
    return dominance_count(rows, ["x", "y"], group_by=["set_id"], directions=["min", "max"])


def dominance_count_time_x(spark: SparkSession, base: str) -> DataFrame:
    """A time axis and a value axis: made at least as late, with at least the same x."""
    rows = points(spark, base, 2).select("set_id", "index", "made_at", "x")
    return dominance_count(rows, ["made_at", "x"], group_by=["set_id"])


def windowed_dominance_daily(spark: SparkSession, base: str) -> DataFrame:
    """Counts within (set, UTC day of made_at) windows."""
    rows = points(spark, base, 2).withColumn("day", F.to_date("made_at")).select("set_id", "day", "index", "x", "y")
    return dominance_count(rows, ["x", "y"], group_by=["set_id", "day"])


def dominance_share_2d(spark: SparkSession, base: str) -> DataFrame:
    """The share of the other rows of the set that dominate the point."""
    counts = dominance_count_2d(spark, base)
    sizes = points(spark, base, 2).dropna(subset=["x", "y"]).groupBy("set_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(sizes, on="set_id", how="inner").select(
        "set_id", "index", "x", "y",
        F.when(F.col("_n") > 1, F.col("greater_count") / (F.col("_n") - 1)).cast("double").alias("share"),
    )


# Tables of the shared star schema used as point sets.


def order_dominance_count(spark: SparkSession, base: str) -> DataFrame:
    """For each order, the orders at least as recent and at least as large, better on one."""
    orders = read_table(spark, base, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    return dominance_count(orders, ["o_orderdate", "o_totalprice"]).select("o_orderkey", "greater_count")


def order_skyline(spark: SparkSession, base: str) -> DataFrame:
    """Orders that no other order dominates on order date and total price."""
    orders = read_table(spark, base, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    counts = dominance_count(orders, ["o_orderdate", "o_totalprice"])
    return counts.filter(F.col("greater_count") == 0).drop("greater_count")


def part_dominance_count(spark: SparkSession, base: str) -> DataFrame:
    part = read_table(spark, base, "part").select("p_partkey", "p_size", "p_retailprice")
    return dominance_count(part, ["p_size", "p_retailprice"]).select("p_partkey", "greater_count")


def event_dominance_count_3d(spark: SparkSession, base: str) -> DataFrame:
    events = read_table(spark, base, "events").select("event_id", "user_id", "value", "ts")
    return dominance_count(events, ["user_id", "value", "ts"])


def lineitem_dominance_count_2d(spark: SparkSession, base: str) -> DataFrame:
    items = read_table(spark, base, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice")
    return dominance_count(items, ["l_quantity", "l_extendedprice"])


def lineitem_dominance_count_3d(spark: SparkSession, base: str) -> DataFrame:
    items = read_table(spark, base, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_discount", "l_tax"
    )
    return dominance_count(items, ["l_quantity", "l_discount", "l_tax"])


def supplier_vs_customer_dominance(spark: SparkSession, base: str) -> DataFrame:
    """Suppliers as queries, customers as data, on (nation key, account balance)."""
    suppliers = read_table(spark, base, "supplier").select("s_suppkey", "s_nationkey", "s_acctbal")
    customers = read_table(spark, base, "customer").select("c_nationkey", "c_acctbal")
    counts = dominance_count(
        suppliers, ["s_nationkey", "s_acctbal"], customers, data_coords=["c_nationkey", "c_acctbal"]
    )
    return counts.select("s_suppkey", "greater_count")


def probe_dominance_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each 2D query point answered as of its ask time: only data rows loaded by then count.

    ``d >= q`` on x and y with ``d.loaded_at <= asked_at`` is a 3D weak count with a "min" time
    axis; the data rows equal to the probe on (x, y) and loaded by then are taken off with a 1D
    count per point, for which only data rows at the place of a probe are needed.
    """
    known = set_dims(spark, base).filter(F.col("dims") == 2).select("set_id")
    probes = distinct_probes(spark, base).join(known, on="set_id", how="left_semi")
    probes = probes.select("probe_id", "set_id", "x", "y", "asked_at")
    data = points(spark, base, 2).select("set_id", "x", "y", "loaded_at")
    weak = dominance_count(
        probes, ["x", "y", "asked_at"], data, data_coords=["x", "y", "loaded_at"], group_by=["set_id"],
        mode="weak", directions=["max", "max", "min"], out="_weak",
    )
    place = ["set_id", "x", "y"]
    equal = dominance_count(
        probes, ["asked_at"], data.join(probes.select(*place), place, "left_semi"), data_coords=["loaded_at"], group_by=place,
        mode="weak", directions=["min"], out="_equal",
    )
    return weak.join(equal.select("probe_id", "_equal"), on="probe_id", how="inner").select(
        "probe_id", "set_id", "asked_at", (F.col("_weak") - F.col("_equal")).alias("greater_count")
    )
