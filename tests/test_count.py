"""Dominance counts against fixed edge cases and against brute force on random inputs with ties."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from brute import counts as brute_counts
from skyward.operators.count import dominance_count, point_counts

EDGE_CASES = {
    "ties": ([(0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (2, -1)], [4, 2, 2, 0, 0, 0], [2, 0, 0, 0, 0, 0], [5, 3, 3, 2, 2, 1]),
    "chain4": ([(1, 1), (2, 2), (3, 3), (4, 4)], [3, 2, 1, 0], [3, 2, 1, 0], [4, 3, 2, 1]),
    "antichain": ([(1, -1), (2, -2), (3, -3)], [0, 0, 0], [0, 0, 0], [1, 1, 1]),
    "all_equal": ([(7, 7), (7, 7), (7, 7)], [0, 0, 0], [0, 0, 0], [3, 3, 3]),
    "same_yz": ([(0, 5, 5), (1, 5, 5), (2, 5, 5)], [2, 1, 0], [0, 0, 0], [3, 2, 1]),
    "single_3d": ([(1, 1, 1)], [0], [0], [1]),
    "wide": ([(9007199254740992, 0), (9007199254740993, 0)], [1, 0], [0, 0], [2, 1]),
}


def _frame(spark, points):
    dims = len(points[0])
    names = ["x", "y", "z"][:dims]
    schema = T.StructType([T.StructField("id", T.LongType())] + [T.StructField(n, T.LongType()) for n in names])
    return spark.createDataFrame([(i + 1, *p) for i, p in enumerate(points)], schema), names


def _by_id(df, col="greater_count"):
    return [r[col] for r in sorted(df.collect(), key=lambda r: r["id"])]


@pytest.mark.parametrize("name", sorted(EDGE_CASES))
@pytest.mark.parametrize("mode_index,mode", [(1, "pareto"), (2, "strict"), (3, "weak")])
def test_edge_cases(spark, name, mode_index, mode):
    case = EDGE_CASES[name]
    df, names = _frame(spark, case[0])
    assert _by_id(dominance_count(df, names, mode=mode)) == case[mode_index]


def test_edge_cases_with_split_running_sums(spark):
    df, names = _frame(spark, EDGE_CASES["ties"][0])
    assert _by_id(dominance_count(df, names, rows_per_task=0)) == EDGE_CASES["ties"][1]


def test_empty_input_keeps_schema(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.LongType()), T.StructField("y", T.LongType())])
    out = dominance_count(spark.createDataFrame([], schema), ["x", "y"])
    assert out.count() == 0
    assert out.columns == ["id", "x", "y", "greater_count"]


def test_nulls_and_nan_are_left_out(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(EDGE_CASES["ties"][0])]
    rows += [(7, None, 9.0), (8, 9.0, math.nan)]
    out = dominance_count(spark.createDataFrame(rows, schema), ["x", "y"])
    assert _by_id(out) == EDGE_CASES["ties"][1]


def test_negative_zero_equals_zero(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    out = dominance_count(spark.createDataFrame([(1, -0.0, 1.0), (2, 0.0, 1.0), (3, 0.0, 2.0)], schema), ["x", "y"])
    assert _by_id(out) == [1, 1, 0]


def test_repeated_ids_keep_every_row(spark):
    df, names = _frame(spark, EDGE_CASES["chain4"][0])
    out = dominance_count(df.withColumn("id", df["id"] * 0 + 1), names)
    assert sorted(r["greater_count"] for r in out.collect()) == [0, 1, 2, 3]


def test_two_tables(spark):
    q, names = _frame(spark, [(0, 0), (1, 1), (5, 5)])
    d, _ = _frame(spark, EDGE_CASES["ties"][0])
    for mode, want in [("pareto", [4, 0, 0]), ("strict", [2, 0, 0]), ("weak", [5, 2, 0])]:
        assert _by_id(dominance_count(q, names, d, mode=mode)) == want


def test_null_groups_form_one_group(spark):
    rows = [(i, g, h, x, y) for i, (g, h, x, y) in enumerate(
        (g, h, x, y) for g in (None, "", "0", "a") for h in (None, 0) for x in range(3) for y in range(2)
    )]
    df = spark.createDataFrame(rows, "id long, g string, h int, x long, y long")
    want = [sum((g, h) == (g2, h2) and x2 >= x and y2 >= y and (x, y) != (x2, y2) for _, g2, h2, x2, y2 in rows) for _, g, h, x, y in rows]
    assert _by_id(dominance_count(df, ["x", "y"], group_by=["g", "h"])) == want
    assert _by_id(dominance_count(df, ["x", "y"], df.where("g is null"), group_by=["g", "h"])) == [w if r[1] is None else 0 for r, w in zip(rows, want)]


def test_min_direction_reverses_the_axis(spark):
    df, names = _frame(spark, [(0, 0), (1, 1), (2, 0)])
    out = dominance_count(df, names, directions=["min", "max"])
    assert _by_id(out) == [0, 0, 2]


coords = st.integers(min_value=-2, max_value=2)
cases = st.lists(
    st.tuples(st.sampled_from([2, 3]), st.lists(st.tuples(coords, coords, coords), min_size=1, max_size=12)),
    min_size=1,
    max_size=6,
)


@settings(max_examples=6, deadline=None)
@given(cases=cases, mode=st.sampled_from(["pareto", "strict", "weak"]), split=st.booleans())
def test_matches_brute_force(spark, cases, mode, split):
    """Many small cases in one Spark job: each case is a group, so groups must not leak."""
    for dims in (2, 3):
        rows, want = [], {}
        for case_id, (case_dims, pts) in enumerate(cases):
            if case_dims != dims:
                continue
            pts = [p[:dims] for p in pts]
            for i, (p, c) in enumerate(zip(pts, brute_counts(pts, mode))):
                rows.append((case_id, i, *p))
                want[(case_id, i)] = c
        if not rows:
            continue
        names = ["x", "y", "z"][:dims]
        schema = T.StructType(
            [T.StructField("case_id", T.LongType()), T.StructField("id", T.LongType())]
            + [T.StructField(n, T.LongType()) for n in names]
        )
        df = spark.createDataFrame(rows, schema)
        out = dominance_count(df, names, group_by=["case_id"], mode=mode, rows_per_task=0 if split else 1 << 20)
        got = {(r["case_id"], r["id"]): r["greater_count"] for r in out.collect()}
        assert got == want


def test_probe_counts_match_brute_force(spark, data_dir):
    """Every answerable probe of the smallest tables, compared with a brute-force count."""
    base = f"{data_dir}/sf0.001"
    from skyward.jobs.counting import probe_dominance_2d

    out = {r["probe_id"]: r["greater_count"] for r in probe_dominance_2d(spark, base).collect()}
    data = spark.read.parquet(f"{base}/points_2d.parquet").dropna(subset=["x", "y"]).collect()
    by_set = {}
    for r in data:
        by_set.setdefault(r["set_id"], []).append((r["x"], r["y"]))
    probes = {r["probe_id"]: r for r in spark.read.parquet(f"{base}/probe_points.parquet").collect()}
    assert out
    for pid, got in out.items():
        p = probes[pid]
        want = brute_counts([(p["x"], p["y"])], "pareto", by_set.get(p["set_id"], []))[0]
        assert got == want


def test_large_counts_move_each_row_a_fixed_number_of_times(spark):
    """Above ``SMALL_POINTS`` points nothing is expanded: no step of the plan makes more rows than there are points."""
    n = 40_000
    df = spark.range(n).selectExpr("id", "id * 7919 % 40009 x", "id * 104729 % 40009 y", "id * 1299709 % 40009 z")
    out = dominance_count(df, ["x", "y", "z"])
    assert "Generate" not in out._jdf.queryExecution().toString()
    rows = out.collect()
    assert len(rows) == n
    points = np.array([r[1:4] for r in rows])
    for r in rows[::4000]:
        assert r["greater_count"] == (points >= points[rows.index(r)]).all(axis=1).sum() - 1


@pytest.mark.parametrize("rows_per_task", [4, 1 << 21])
def test_weights_count_in_one_table(spark, rows_per_task):
    rows = [(x, y, 1 + (x + 2 * y) % 3) for x in range(5) for y in range(5) if (x * y) % 4 != 3]
    found = point_counts(spark.createDataFrame(rows, "x long, y long, n long"), ["x", "y"], data_weight="n", rows_per_task=rows_per_task)
    want = [(x, y, n, sum(m for a, b, m in rows if a >= x and b >= y) - n) for x, y, n in rows]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
