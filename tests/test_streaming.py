"""Streams fed in several files, stopped and restarted, end equal to the batch result."""

import os

from pyspark.sql import functions as F

from skyward.operators.count import dominance_count
from skyward.streaming.dominance import current_counts, ingested_points, ingest_uploads, keep_counts_current


def test_counts_survive_restarts(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    points = spark.read.parquet(f"{base}/points_2d.parquet")
    source = f"{scratch}/source"
    os.makedirs(source, exist_ok=True)
    first, second = f"{source}/a", f"{source}/b"
    points.filter(F.col("loaded_at") < "2026-02-15").write.parquet(first)
    state = f"{scratch}/state"
    keep_counts_current(spark, source, state, points.schema).awaitTermination()
    points.filter(F.col("loaded_at") >= "2026-02-15").write.parquet(second)
    keep_counts_current(spark, source, state, points.schema).awaitTermination()
    keep_counts_current(spark, source, state, points.schema).awaitTermination()
    got = sorted((tuple(r) for r in current_counts(spark, state).collect()), key=repr)
    want = dominance_count(points.select("set_id", "index", "x", "y"), ["x", "y"], group_by=["set_id"])
    assert got == sorted((tuple(r) for r in want.collect()), key=repr)


def test_ingest_appends_each_file_once(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    uploads = spark.read.parquet(f"{base}/uploads.parquet")
    lines = f"{base}/point_files.parquet"
    source = f"{scratch}/uploads"
    uploads.write.parquet(f"{source}/one")
    state = f"{scratch}/ingest"
    ingest_uploads(spark, source, lines, state, uploads.schema).awaitTermination()
    ingest_uploads(spark, source, lines, state, uploads.schema).awaitTermination()
    got = ingested_points(spark, state)
    assert got.count() == got.select("file_id", "line_no").distinct().count() > 0


def test_uploads_wait_for_lines_that_come_late(spark, scratch):
    def upload(part, file_id, path):
        row = spark.createDataFrame([(file_id, path, 2)], "file_id long, path string, dims int")
        row.withColumn("uploaded_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{scratch}/uploads/{part}")

    def deliver(file_id):
        rows = [(file_id, 1, "index,x,y"), (file_id, 2, f"{file_id},5,6"), (file_id, 3, "bad")]
        spark.createDataFrame(rows, "file_id long, line_no long, line string").write.mode("append").parquet(f"{scratch}/lines")

    def ingest():
        schema = spark.read.parquet(f"{scratch}/uploads/*").schema
        ingest_uploads(spark, f"{scratch}/uploads", f"{scratch}/lines", f"{scratch}/state", schema).awaitTermination()
        return sorted(r.file_id for r in ingested_points(spark, f"{scratch}/state").collect())

    deliver(1)
    upload("a", 1, "one")
    upload("b", 2, "two")
    assert ingest() == [1]
    upload("c", 3, "two")  # refused: the waiting upload was first
    assert ingest() == [1]
    deliver(2)
    deliver(3)
    deliver(4)
    upload("d", 4, "four")
    assert ingest() == [1, 2, 4]
    assert sorted(r.file_id for r in spark.read.parquet(f"{scratch}/state/refused").collect()) == [3]


def test_daily_windows_drop_rows_behind_the_watermark(spark, scratch):
    """A second batch with rows made long before the first batch's latest made_at: those rows are
    kept aside as late and do not count; rows within the lateness still count in their day."""
    import datetime as dt

    from pyspark.sql import types as T

    from skyward.streaming.dominance import current_daily_counts, keep_daily_counts

    schema = T.StructType([
        T.StructField("set_id", T.LongType()), T.StructField("index", T.LongType()),
        T.StructField("x", T.LongType()), T.StructField("y", T.LongType()),
        T.StructField("made_at", T.TimestampNTZType()), T.StructField("loaded_at", T.TimestampNTZType()),
    ])
    day = dt.datetime(2026, 3, 2, 12)
    source = f"{scratch}/source"
    first = [(1, 1, 0, 0, day, day), (1, 2, 1, 1, day + dt.timedelta(hours=10), day)]
    spark.createDataFrame(first, schema).write.parquet(f"{source}/a")
    state = f"{scratch}/state"
    keep_daily_counts(spark, source, state, schema, lateness_seconds=3600).awaitTermination()
    second = [
        (1, 3, 5, 5, day - dt.timedelta(hours=1), day + dt.timedelta(days=2)),
        (1, 4, 2, 2, day + dt.timedelta(hours=9, minutes=30), day + dt.timedelta(days=2)),
    ]
    spark.createDataFrame(second, schema).write.parquet(f"{source}/b")
    keep_daily_counts(spark, source, state, schema, lateness_seconds=3600).awaitTermination()
    got = {r["index"]: r["greater_count"] for r in current_daily_counts(spark, state).collect()}
    assert got == {1: 2, 2: 1, 4: 0}
    late = spark.read.parquet(f"{state}/late").select("index").collect()
    assert [r["index"] for r in late] == [3]


def test_daily_counts_take_few_folders(spark, scratch):
    """Two hundred sets on two days each: the stored counts don't get one folder per set and day."""
    from skyward.streaming.dominance import BUCKETS, current_daily_counts, keep_daily_counts

    rows = spark.range(800).selectExpr(
        "id % 200 set_id", "id index", "id x", "id y",
        "timestamp_ntz'2026-03-01 12:00:00' + make_dt_interval(cast(id div 400 as int)) made_at",
    )
    rows.write.parquet(f"{scratch}/source/a")
    keep_daily_counts(spark, f"{scratch}/source", f"{scratch}/state", rows.schema).awaitTermination()
    counts = current_daily_counts(spark, f"{scratch}/state")
    assert sorted(r.greater_count for r in counts.collect()) == [0] * 400 + [1] * 400
    assert len([d for d in os.listdir(f"{scratch}/state/counts") if "=" in d]) <= BUCKETS
