"""Approximate counts stay within their bound; the audit agrees with a correct stored result and
flags a wrong one; generated sets are counted like any other."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute import counts as brute_counts
from skyward.jobs.audit import audit_stored_counts
from skyward.jobs.counting import set_counts
from skyward.operators import count
from skyward.operators.approx import approx_dominance_count
from skyward.operators.audit import mismatch_summary, recount, verify_counts
from skyward.operators.count import dominance_count
from skyward.session import materialize

SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in ("set_id", "index", "x", "y")])


def _points(seed=2):
    rnd = random.Random(seed)
    rows = []
    for set_id, n, span in ((1, 900, 40), (2, 60, 5), (3, 300, 1000)):
        rows += [(set_id, i, rnd.randrange(span), rnd.randrange(span)) for i in range(n)]
    return rows


def test_approximate_counts_within_one_percent(spark):
    rows = _points()
    est = approx_dominance_count(spark.createDataFrame(rows, SCHEMA), ["x", "y"], group_by=["set_id"], eps=0.01)
    got = {(r["set_id"], r["index"]): r["est_count"] for r in est.collect()}
    for set_id in (1, 2, 3):
        pts = [(x, y) for s, _, x, y in rows if s == set_id]
        ids = [i for s, i, _, _ in rows if s == set_id]
        for i, c in zip(ids, brute_counts(pts)):
            assert abs(got[(set_id, i)] - c) <= 0.01 * len(pts)
            if len(pts) < 100:
                assert got[(set_id, i)] == c


def test_audit_finds_no_mismatch_in_a_correct_result_and_finds_a_wrong_one(spark):
    data = spark.createDataFrame(_points(seed=4), SCHEMA)
    stored = dominance_count(data, ["x", "y"], group_by=["set_id"])
    audit = verify_counts(stored, data, ["x", "y"], ["set_id"], ["index"], buckets=5)
    summary = mismatch_summary(audit).collect()[0]
    assert summary["checked"] > 0 and summary["mismatches"] == 0
    broken = stored.withColumn("greater_count", F.col("greater_count") + 1)
    assert mismatch_summary(verify_counts(broken, data, ["x", "y"], ["set_id"], ["index"], buckets=5)).collect()[0][
        "mismatches"
    ] == summary["checked"]


@pytest.mark.parametrize("dims", [1, 2, 3])
def test_recount_matches_brute_force(spark, dims):
    rnd = random.Random(dims)
    draw = lambda n: [(g, *[rnd.choice([0, 2**53 + rnd.randint(0, 3), rnd.randint(-40, 40)]) for _ in range(dims)]) for g in (1, 2) for _ in range(n)]
    rows, data = draw(30), draw(150) + [(2, *[7] * dims)] * 20
    names = ["x", "y", "z"][:dims]
    frame = lambda values: spark.createDataFrame(values, ", ".join(f"{c} long" for c in ["g", *names]))
    found = recount(frame([*rows, (3, *[0] * dims)]), frame(data), names, ["g"]).collect()
    want = [(g, *p, brute_counts([p], "pareto", [d[1:] for d in data if d[0] == g])[0]) for g, *p in [(g, *map(int, p)) for g, *p in rows]]
    assert sorted(map(tuple, found)) == sorted([*want, (3, *[0] * dims, 0)])


def test_audit_job_reports_a_count_that_went_wrong(spark, data_dir, scratch, monkeypatch, caplog):
    right = count.dyadic_cells
    off_by_one = lambda *args, offset=0: right(*args, offset=0)  # ties on an expanded axis are lost
    monkeypatch.setattr(count, "dyadic_cells", off_by_one)
    base = f"{data_dir}/sf0.001"
    stored = materialize(set_counts(spark, base, 2), "wrong-counts")
    rows = audit_stored_counts(spark, base, stored, f"{scratch}/summary")
    wrong = rows.where("not ok").count()
    assert wrong > 0 and f"{wrong} of {rows.count()} audited counts are wrong" in caplog.text
    assert spark.read.parquet(f"{scratch}/summary").first().mismatches == wrong
