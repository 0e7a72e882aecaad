"""Costly inputs are stored once instead of being worked out again by every step that reads them."""

import pytest

from skyward.operators.approx import approx_dominance_count
from skyward.operators.skyline import top_counts

ROWS = 200


@pytest.fixture()
def watched(spark):
    """Rows ``(g, v, x, y)``, and an accumulator of how many of them were worked out."""
    worked_out = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = spark.range(ROWS).selectExpr("id % 3 g", "id v", "id % 17 x", "id % 13 y")
    return rows.mapInArrow(watch, rows.schema), worked_out


def test_top_counts(watched):
    rows, worked_out = watched
    assert top_counts(rows, "v", 2, ["g"]).count() == 6
    assert worked_out.value == ROWS


def test_approximate_counts(watched):
    rows, worked_out = watched
    found = approx_dominance_count(rows, ["x", "y"], group_by=["g"])
    assert len(found.collect()) == ROWS
    assert worked_out.value == 2 * ROWS  # for its points, and to answer every row
