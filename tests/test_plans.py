"""Plan checks: the counts run without nested-loop joins, cartesian products or Python code."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import types as T

from skyward.operators.count import dominance_count
from skyward.plans.windows import running_sum

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _points(spark, dims):
    names = ["x", "y", "z"][:dims]
    schema = T.StructType([T.StructField("g", T.LongType()), T.StructField("id", T.LongType())]
                          + [T.StructField(n, T.LongType()) for n in names])
    rows = [(i % 3, i, *[(i * (7 + a)) % 11 for a in range(dims)]) for i in range(200)]
    return spark.createDataFrame(rows, schema), names


@pytest.mark.parametrize("dims", [2, 3])
@pytest.mark.parametrize("grouped", [True, False])
def test_count_plan_has_no_pairwise_join_or_python(spark, dims, grouped):
    df, names = _points(spark, dims)
    out = dominance_count(df, names, group_by=["g"] if grouped else [], rows_per_task=0)
    plan = _plan(out)
    for op in FORBIDDEN:
        assert op not in plan, op


def test_two_table_plan_has_no_pairwise_join(spark):
    df, names = _points(spark, 2)
    out = dominance_count(df.filter("g = 0"), names, df.filter("g <> 0"), rows_per_task=0)
    plan = _plan(out)
    for op in FORBIDDEN:
        assert op not in plan, op


def test_split_running_sum_windows_are_partitioned(spark):
    df, _ = _points(spark, 2)
    out = running_sum(df, ["x"], None, ["g"], out="r", rows_per_task=0)
    plan = _plan(out)
    assert "Window" in plan and "_piece" in plan
