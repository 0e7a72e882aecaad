"""CSV round trip and by-name column resolution."""

import pytest
from pyspark.sql import types as T

from skyward.functions.predicates import dominates
from skyward.sources.csv_points import read_points, write_points


def test_round_trip_keeps_every_row(spark, scratch):
    rows = [(1, 9007199254740993, -5), (2, 0, 0), (2, 0, 0), (3, -9223372036854775808, 7)]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("index", "x", "y")])
    df = spark.createDataFrame(rows, schema)
    write_points(df, scratch)
    back = read_points(spark, scratch)
    assert sorted(tuple(r) for r in back.select("index", "x", "y").collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_points(df, scratch)


def test_reordered_header_is_resolved_by_name(spark, scratch):
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("y", "index", "x")])
    df = spark.createDataFrame([(5, 1, 7)], schema)
    df.write.option("header", True).csv(scratch)
    back = read_points(spark, scratch).collect()[0]
    assert (back["index"], back["x"], back["y"]) == (1, 7, 5)


def test_dominates_predicate_modes(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0), (1, 1, 1, 1)], ["dx", "dy", "qx", "qy"])
    d, q = [df["dx"], df["dy"]], [df["qx"], df["qy"]]
    out = df.select(
        dominates(d, q, "pareto").alias("p"), dominates(d, q, "strict").alias("s"), dominates(d, q, "weak").alias("w")
    ).collect()
    assert [tuple(r) for r in out] == [(True, True, True), (True, False, True), (False, False, True), (False, False, True)]
