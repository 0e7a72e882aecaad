"""Whole-table positions and per-set export positions: gapless, ordered, ranks exact."""

import os

import duckdb

from skyward.jobs.ranks import global_rank_2d, sorted_points_export


def test_global_positions_and_ranks(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = global_rank_2d(spark, base).collect()
    n = len(rows)
    assert sorted(r["row_pos"] for r in rows) == list(range(n))
    for a, b in zip(sorted(rows, key=lambda r: r["row_pos"]), sorted(rows, key=lambda r: r["row_pos"])[1:]):
        assert (a["x"], a["y"]) <= (b["x"], b["y"])
    want = duckdb.sql(
        f"SELECT x, y, rank() OVER (ORDER BY x, y) - 1, dense_rank() OVER (ORDER BY x, y) - 1 "
        f"FROM '{base}/points_2d.parquet' WHERE x IS NOT NULL AND y IS NOT NULL"
    ).fetchall()
    assert {(r["x"], r["y"], r["rank_min"], r["dense_rank"]) for r in rows} == set(want)
    for r in rows:
        assert r["rank_min"] <= r["row_pos"]


def test_export_positions_per_set(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = sorted_points_export(spark, base).collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r["set_id"], []).append(r)
    for set_rows in by_set.values():
        ordered = sorted(set_rows, key=lambda r: r["pos"])
        assert [r["pos"] for r in ordered] == list(range(len(ordered)))
        keys = [(r["y"], r["x"]) for r in ordered]
        assert keys == sorted(keys, reverse=True)
