"""Parsing uploaded point files: headers, dirty lines, quarantine reasons and validation."""

import datetime as dt

from pyspark.sql import types as T

from skyward.sources.point_files import parse_point_files, points_of, quarantined, validation

UPLOADS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("dims", T.IntegerType()), T.StructField("uploaded_at", T.TimestampNTZType()),
])
LINES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
T0 = dt.datetime(2026, 2, 1)

# Made-up upload files for the test, with deliberately dirty lines.
FILES = {
    1: ["\ufeffY, Index ,x\r", "5,1,7\r", "6,2,-3\r", " 7 , 3 , +4\r", "\r"],
    2: ["index,x,y,w", "1,2,3,4"],
    3: ["1,2,3", "2,3,4"],
    4: ["index,x,y,z", "1,0,0,0", "2,0,0", "3,1.0,0,0", "4,\u22121,0,0", "5,9223372036854775808,0,0", "6,,0,0", "7,1,2,3,4"],
}
DIMS = {1: 2, 2: 2, 3: 2, 4: 3}


def _inputs(spark):
    uploads = spark.createDataFrame(
        [(f, f"/points/{'same' if f in (1, 3) else f}.csv", DIMS[f], T0 + dt.timedelta(hours=f)) for f in FILES], UPLOADS
    )
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    rows.append((1, 2, "5,1,7\r"))
    return uploads, spark.createDataFrame(rows, LINES)


def test_points_are_placed_by_header_name(spark):
    uploads, lines = _inputs(spark)
    got = sorted(tuple(r) for r in points_of(parse_point_files(uploads, lines)).collect())
    assert got == [(1, 2, 1, 7, 5, None), (1, 3, 2, -3, 6, None), (1, 4, 3, 4, 7, None), (4, 2, 1, 0, 0, 0)]


def test_quarantine_reasons(spark):
    uploads, lines = _inputs(spark)
    got = {(r["file_id"], r["line_no"]): r["reason"] for r in quarantined(parse_point_files(uploads, lines)).collect()}
    assert got[(1, 5)] == "blank"
    assert got[(2, 1)] == got[(2, 2)] == "bad_header"
    assert got[(3, 1)] == got[(3, 2)] == "bad_header"
    assert got[(4, 3)] == "field_count"
    assert got[(4, 8)] == "field_count"
    for line_no in (4, 5, 6, 7):
        assert got[(4, line_no)] == "bad_value"
    assert (1, 1) not in got and (4, 1) not in got


def test_validation_counts_and_repeated_paths(spark):
    uploads, lines = _inputs(spark)
    got = {r["file_id"]: r for r in validation(uploads, parse_point_files(uploads, lines)).collect()}
    assert (got[1]["header_ok"], got[1]["good_lines"], got[1]["bad_lines"], got[1]["repeated_path"]) == (True, 3, 1, False)
    assert (got[2]["header_ok"], got[2]["good_lines"], got[2]["bad_lines"]) == (False, 0, 1)
    assert got[3]["repeated_path"] is True
    assert (got[4]["good_lines"], got[4]["bad_lines"]) == (1, 6)
