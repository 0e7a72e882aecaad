"""Dominance counting without forming pairs.

``dominance_count(queries, coords)`` adds to every complete query row the number of data rows of the
same group that dominate it. An inequality join would run as a nested loop, so the plan instead is:

1. Collapse queries and data to distinct points per group, data weighted by their row count.
2. Replace every coordinate by its dense rank within the group (exact for any orderable type; a
   "min" axis ranks in reverse).
3. Choose the axis with the most distinct values as the sweep axis. Expand every other axis into its
   dyadic cells (see ``cells``), so "data rank >= query rank" on those axes becomes equality of keys.
4. Inside each cell, a running sum of data weights along the sweep axis, descending, gives every
   query row the weight of data at or above it. Summing over a query's cells gives its ``weak``
   count (``d >= q`` on every axis); ``strict`` uses data ranks without the tie offset and a running
   sum without peers.
5. ``pareto = weak - weight of data equal to q``; the counts are joined back to the query rows.

Expansion grows with the number of distinct values, about ``bits/2`` rows per point in 2D and
``bits^2/4`` in 3D, never with pairs. That suits small tables only: above ``SMALL_POINTS`` distinct points
steps 2 to 4 are left to ``blocks``, which sorts the points along each axis and shuffles each a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyward.functions.predicates import MODES, complete_rows
from skyward.operators.blocks import BLOCK_ROWS, combine_later
from skyward.operators.cells import bit_width, dyadic_cells
from skyward.plans.windows import ROWS_PER_TASK, dense_rank_within, running_sum
from skyward.session import materialize


def _any_value(kind: T.DataType) -> Column:
    """Some non-null value of a type, to stand for null beside a mark that tells so."""
    text = "1970-01-01" if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)) else "0"
    return F.lit(text).cast(kind)


def _weighted_points(df: DataFrame, group_by: Sequence[str], coords: Sequence[str], weight: str | None = None) -> DataFrame:
    """Distinct points ``(_g*, _nulls, _c*, _w)``. Join keys must not be null: a null group value is replaced, and
    bit i of ``_nulls`` tells that the i-th one was null."""
    groups = [F.coalesce(F.col(g), _any_value(df.schema[g].dataType)).alias(f"_g{i}") for i, g in enumerate(group_by)]
    nulls = reduce(lambda a, b: a + b, [F.col(g).isNull().cast("int") * (1 << i) for i, g in enumerate(group_by)], F.lit(0))
    rows = df.select(
        *(groups or [F.lit(0).alias("_g0")]), nulls.alias("_nulls"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(coords)],
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_rw"),
    )
    keys = [c for c in rows.columns if c != "_rw"]
    return rows.groupBy(*keys).agg(F.sum("_rw").alias("_w"))


#: Up to so many distinct points, expanding them into cells costs less than sorting them along every axis.
SMALL_POINTS = 1 << 15


def axis_orders(groups: Sequence[str], coords: Sequence[str], directions: Sequence[str], strict: bool = False) -> list[list[Column]]:
    """One order of distinct points per axis, such that a point comes later in all of them exactly if it dominates.

    Groups rise in one order and fall in the next, so no point comes later than one of another group in both. Points
    equal on an axis are ordered by the other axes; ``strict`` reverses those, so that such points never dominate."""
    coords, directions = list(coords), list(directions)
    if len(coords) == 1:
        coords, directions = coords * 2, directions * 2
    ways = {c: way == "max" for c, way in zip(coords, directions)}
    side = lambda c, rising: F.col(c).asc() if rising else F.col(c).desc()
    orders = []
    for i, axis in enumerate(coords):
        ties = [side(c, way != strict) for c, way in ways.items() if c != axis]
        orders.append([*[side(g, i % 2 == 0) for g in groups], side(axis, ways[axis]), *ties])
    return orders


# Margin over approximate distinct counts (relative error about 2%) when they serve as size bounds.
_MARGIN = 1.25


def size_statistics(values: DataFrame, G: list[str], axes: list[str]) -> dict[str, int]:
    """One pass: approximate numbers of distinct values per axis, of ``(group, value)`` pairs per
    axis, and of distinct points. They choose the sweep axis and bound the sizes of later steps."""
    cols = [F.approx_count_distinct(a, 0.02).alias(f"v{a}") for a in axes]
    cols += [F.approx_count_distinct(F.xxhash64(*G, a), 0.02).alias(f"g{a}") for a in axes]
    cols += [F.count(F.lit(1)).alias("points"), F.max("_nulls").alias("nulls")]
    row = values.agg(*cols).collect()[0]
    return {k: int(row[k] or 0) for k in row.asDict()}


def size_bound(estimate: int) -> int:
    return int(estimate * _MARGIN) + 64


def rank_table(
    values: DataFrame, G: list[str], axis: str, way: str, rows_per_task: int, bound: int, grouped: bool
) -> DataFrame:
    """Distinct ``(group, axis)`` values with ``_r<axis>``, the dense rank within the group, and
    ``_b<axis>``, the bit width of the group's number of distinct values.

    Without groups the number of distinct values is read back as one scalar, which saves joining a
    one-row table to every value. ``bound`` (an estimate with a margin) only chooses how the ranking
    window is split."""
    ranks = dense_rank_within(
        values.select(*G, axis), [axis], G, out=f"_r{axis}", rows_per_task=rows_per_task, rows_bound=bound
    )
    if grouped:
        sizes = ranks.groupBy(*G).agg((F.max(f"_r{axis}") + 1).alias(f"_k{axis}"))
        ranks = ranks.join(sizes, on=G, how="inner")
    else:
        k = ranks.agg(F.max(f"_r{axis}")).collect()[0][0]
        ranks = ranks.withColumn(f"_k{axis}", F.lit(0 if k is None else k + 1).cast("long"))
    if way == "min":
        ranks = ranks.withColumn(f"_r{axis}", F.col(f"_k{axis}") - 1 - F.col(f"_r{axis}"))
    return ranks.withColumn(f"_b{axis}", bit_width(F.col(f"_k{axis}"))).drop(f"_k{axis}")


def point_counts(
    queries: DataFrame,
    coords: Sequence[str],
    data: DataFrame | None = None,
    *,
    data_coords: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    data_group_by: Sequence[str] | None = None,
    mode: str = "pareto",
    directions: Sequence[str] | None = None,
    sweep: str | None = None,
    data_weight: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The count of ``dominance_count`` once per distinct point of a group instead of once per row.

    Columns: ``group_by``, ``coords``, ``weight`` (query rows at the point; without ``data``, the sum of ``data_weight``)
    and ``count``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    coords = list(coords)
    if len(coords) not in (1, 2, 3):
        raise ValueError("one, two or three coordinates are supported")
    directions = list(directions or ["max"] * len(coords))
    group_by = list(group_by)
    one_table = data is None
    data_coords = list(data_coords or coords)
    data_group_by = list(data_group_by if data_group_by is not None else group_by)

    G = [f"_g{i}" for i in range(max(1, len(group_by)))]
    C = [f"_c{i}" for i in range(len(coords))]
    # Distinct weighted points are read by every later branch: write them once.
    q_points = _weighted_points(complete_rows(queries, coords), group_by, coords, data_weight if one_table else None)
    q_points = materialize(q_points.withColumn("_id", F.monotonically_increasing_id()), "query-points")
    if one_table:
        d_points = q_points
        values = q_points
    else:
        d_points = materialize(_weighted_points(complete_rows(data, data_coords), data_group_by, data_coords, data_weight), "data-points")
        values = q_points.drop("_w", "_id").unionByName(d_points.drop("_w"))

    n_points = values.count()
    if n_points > min(rows_per_task, SMALL_POINTS):
        keys, none = [*G, "_nulls", *C], F.lit(0).cast("long")
        if one_table:
            every = q_points.withColumn("_q", F.col("_w"))
        else:
            asked = q_points.select(*keys, none.alias("_w"), F.col("_w").alias("_q"))
            every = asked.unionByName(d_points.withColumn("_q", none)).groupBy(*keys).agg(F.sum("_w").alias("_w"), F.sum("_q").alias("_q"))
            every = materialize(every, "all-points")
        orders = axis_orders([*G, "_nulls"], C, directions, mode == "strict")
        found = combine_later(every.select(*keys, "_w", "_q"), orders, "_w", "_above", n_points, block_rows=min(BLOCK_ROWS, max(rows_per_task, 8)))
        count = F.col("_above") + F.col("_w") if mode == "weak" else F.col("_above")
        known = [F.when(F.col("_nulls").bitwiseAND(1 << i) == 0, F.col(f"_g{i}")) for i in range(len(group_by))]
        return found.where("_q > 0").select(
            *[value.alias(g) for g, value in zip(group_by, known)], *[F.col(c).alias(name) for c, name in zip(C, coords)],
            F.col("_q").alias("weight"), count.alias("count"),
        )

    stats = size_statistics(values, G, C)
    if stats["nulls"]:  # only then does the mark cost anything
        G.append("_nulls")
    # Rank every axis within its group; queries and data share one ranking.
    ranked_q = q_points
    ranked_d = d_points
    for axis, way in zip(C, directions):
        table = rank_table(values, G, axis, way, rows_per_task, size_bound(stats[f"g{axis}"]), bool(group_by))
        ranked_q = ranked_q.join(table, on=[*G, axis], how="inner")
        if not one_table:
            ranked_d = ranked_d.join(table, on=[*G, axis], how="inner")
    if one_table:
        ranked_d = ranked_q

    s = coords.index(sweep) if sweep else max(range(len(C)), key=lambda i: (stats[f"v{C[i]}"], -i))
    sweep_axis = C[s]
    cell_axes = [a for a in C if a != sweep_axis]
    off = 0 if mode == "strict" else 1

    q_exp, d_exp = ranked_q, ranked_d
    cell_keys: list[str] = []
    for a in cell_axes:
        q_exp = dyadic_cells(q_exp, f"_r{a}", f"_b{a}", "query", f"_l{a}", f"_p{a}")
        d_exp = dyadic_cells(d_exp, f"_r{a}", f"_b{a}", "data", f"_l{a}", f"_p{a}", offset=off)
        cell_keys += [f"_l{a}", f"_p{a}"]

    sweep_key = "_sweep"
    neg = (-F.col(f"_r{sweep_axis}")).alias(sweep_key)
    data_side = d_exp.groupBy(*G, *cell_keys, neg).agg(F.sum("_w").alias("_W"), F.lit(None).cast("long").alias("_id"))
    # A query row carries only its point's number, by which its answers are summed afterwards.
    query_side = q_exp.select(*G, *cell_keys, neg, F.lit(0).cast("long").alias("_W"), "_id")
    sweep_rows = data_side.unionByName(query_side)
    # Each point emits at most bits cells per cell axis; queries and data both emit.
    per_point = 1
    for a in cell_axes:
        per_point *= max(1, size_bound(stats[f"v{a}"]).bit_length())
    sweep_bound = 2 * size_bound(stats["points"]) * per_point
    swept = running_sum(
        sweep_rows, [sweep_key], "_W", [*G, *cell_keys], out="_S", inclusive=(mode != "strict"),
        rows_per_task=rows_per_task, rows_bound=sweep_bound,
    )
    counts = swept.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.sum("_S").cast("long").alias("_count"))
    counts = q_points.join(counts, "_id")
    if mode == "pareto":
        equal = F.col("_w")
        if not one_table:
            counts = counts.join(d_points.select(*G, *C, F.col("_w").alias("_dw")), on=[*G, *C], how="left")
            equal = F.coalesce("_dw", F.lit(0))
        counts = counts.withColumn("_count", F.col("_count") - equal)
    known = [F.when(F.col("_nulls").bitwiseAND(1 << i) == 0, F.col(f"_g{i}")) if stats["nulls"] else F.col(f"_g{i}") for i in range(len(group_by))]
    return counts.select(
        *[value.alias(g) for g, value in zip(group_by, known)], *[F.col(c).alias(name) for c, name in zip(C, coords)],
        F.col("_w").alias("weight"), F.col("_count").alias("count"),
    )


def join_to_rows(rows: DataFrame, group_by: Sequence[str], coords: Sequence[str], points: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the ``value`` of their point in ``points``; null group values equal each other.

    Only the rows' side can hold a point many times, so adaptive skew handling can split a hot one."""
    keys = [*group_by, *coords]
    known = points.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col(value).alias("_value"))
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) if i < len(group_by) else F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)]
    return rows.join(known, on=cond, how="inner").select(*rows.columns, F.col("_value").alias(out))


def dominance_count(
    queries: DataFrame, coords: Sequence[str], data: DataFrame | None = None, *, group_by: Sequence[str] = (), out: str = "greater_count", **how
) -> DataFrame:
    """For every query row with usable ``coords``, the number of ``data`` rows (default: the query
    table itself) of the same ``group_by`` group that dominate it.

    ``how`` may hold ``mode``: ``pareto`` (>= on every axis, different on one), ``strict`` (> on every axis) or
    ``weak`` (>= on every axis, so a point counts itself); ``directions`` with ``"max"`` or ``"min"`` per axis;
    ``data_coords`` and ``data_group_by`` where the data table has other column names; ``data_weight``, a column
    that tells how often a data row counts; ``sweep``, the coordinate to sweep; and ``rows_per_task``.

    Rows with a null or NaN coordinate are left out on both sides; null group values form one group. The
    result has the query's columns plus ``out`` (long)."""
    counts = point_counts(queries, coords, data, group_by=group_by, **how)
    return join_to_rows(complete_rows(queries, coords), group_by, coords, counts, "count", out)
