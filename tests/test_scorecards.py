"""Representative points, trailing ranks and exact quotients against their plain definitions."""

import random
from datetime import datetime, timedelta

import pytest
from brute import dominates
from pyspark.sql import functions as F
from skyward.operators.skyline import representatives
from skyward.operators.trailing import trailing_rank

LARGE = 1 << 53  # some longs from here on are equal as doubles


@pytest.mark.parametrize("dims", [2, 3])
def test_representatives_are_picked_greedily(spark, dims):
    rnd = random.Random(dims)
    names = ["x", "y", "z"][:dims]
    rows = [(g, *[rnd.choice([LARGE + rnd.randint(0, 12), None] if rnd.random() < 0.1 else [LARGE + rnd.randint(0, 12)]) for _ in names]) for g in (1, 2) for _ in range(60)]
    rows += [(3, *[1] * dims)] * 4 + [(4, None, *[1] * (dims - 1)), (None, *[1] * dims)]
    found = representatives(spark.createDataFrame(rows, "g long, " + ", ".join(f"{n} long" for n in names)), names, 3, ["g"])
    want = []
    for g in (1, 2, 3):
        points = [r[1:] for r in rows if r[0] == g and None not in r]
        left = points
        for pick in (1, 2, 3):
            if left:
                n, best = max((sum(dominates(q, d, "weak") for d in left), q) for q in points)
                left = [d for d in left if not dominates(best, d, "weak")]
                want.append((g, pick, *best, n, 1 - len(left) / len(points)))
    got = [tuple(r) for r in found.collect()]
    assert sorted(r[:-1] for r in got) == sorted(r[:-1] for r in want)
    assert [r[-1] for r in sorted(got)] == pytest.approx([r[-1] for r in sorted(want)])


def test_trailing_rank_matches_plain_windows(spark):
    rnd = random.Random(7)
    start = datetime(2026, 1, 1)
    values = [0.0, -0.0, 1.5, float("inf"), float("-inf"), float("nan"), None]
    rows = [(rnd.choice(["a", "A ", None]), start + timedelta(hours=12 * rnd.randint(0, 12)), rnd.choice(values)) for _ in range(90)] + [("a", None, 1.0)]
    span = timedelta(days=2)
    found = trailing_rank(spark.createDataFrame(rows, "kind string, at timestamp_ntz, value double"), "value", "at", F.make_dt_interval(F.lit(2)), ["kind"], out="t")
    usable = [r for r in rows if None not in r[1:] and r[2] == r[2]]
    want = []
    for kind, at, value in usable:
        seen = [d[2] for d in usable if d[0] == kind and at - span <= d[1] < at]
        want.append((kind, at, value + 0.0, len(seen), sum(v < value for v in seen), sum(v == value for v in seen)))
    got = [(r.kind, r.at, r.value + 0.0, *r.t) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
