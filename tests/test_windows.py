"""Running sums and ranks, with and without splitting the key space into pieces."""

import random

import pytest
from pyspark.sql import types as T

from skyward.plans.windows import dense_rank_within, running_sum


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    # one hot group holding most rows, plus small ones; many repeated keys
    return [(0 if rnd.random() < 0.7 else rnd.randint(1, 5), rnd.randint(-20, 20), rnd.randint(1, 3)) for _ in range(n)]


SCHEMA = T.StructType([T.StructField("g", T.LongType()), T.StructField("k", T.LongType()), T.StructField("w", T.LongType())])


@pytest.mark.parametrize("rows_per_task", [0, 1 << 20])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sum_matches_definition(spark, rows_per_task, inclusive):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_sum(df, ["k"], "w", ["g"], out="s", inclusive=inclusive, rows_per_task=rows_per_task)
    got = sorted((r["g"], r["k"], r["w"], r["s"]) for r in out.collect())
    want = sorted(
        (g, k, w, sum(w2 for g2, k2, w2 in rows if g2 == g and (k2 <= k if inclusive else k2 < k)))
        for g, k, w in rows
    )
    assert got == want


@pytest.mark.parametrize("rows_per_task", [0, 1 << 20])
def test_dense_rank_is_gapless(spark, rows_per_task):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    out = dense_rank_within(df, ["k"], ["g"], out="r", rows_per_task=rows_per_task)
    got = {(r["g"], r["k"]): r["r"] for r in out.collect()}
    for g in {g for g, _, _ in rows}:
        keys = sorted({k for g2, k, _ in rows if g2 == g})
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_composite_keys_with_timestamps(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 4)
    rows = [(i % 3, base + dt.timedelta(minutes=i % 7), float(i % 5)) for i in range(60)]
    schema = T.StructType([T.StructField("g", T.LongType()), T.StructField("t", T.TimestampNTZType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    out = running_sum(df, ["t", "v"], None, ["g"], out="r", rows_per_task=0)
    got = sorted((r["g"], r["t"], r["v"], r["r"]) for r in out.collect())
    want = sorted((g, t, v, sum(1 for g2, t2, v2 in rows if g2 == g and (t2, v2) < (t, v))) for g, t, v in rows)
    assert got == want


@pytest.mark.parametrize("rows_per_task", [0, 1 << 20])
def test_running_best_matches_definition(spark, rows_per_task):
    from skyward.plans.windows import running_best

    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_best(df, "k", "w", ["g"], out="m", rows_per_task=rows_per_task)
    got = sorted(((r["g"], r["k"], r["w"], r["m"]) for r in out.collect()), key=repr)
    want = []
    for g, k, w in rows:
        vals = [w2 for g2, k2, w2 in rows if g2 == g and k2 < k]
        want.append((g, k, w, max(vals) if vals else None))
    assert got == sorted(want, key=repr)
