"""Structured Streaming jobs: counts kept current as points arrive, daily windows with a lateness
watermark, and exactly-once ingestion of uploaded point files.

Every job is a ``readStream`` with a checkpoint location and a ``foreachBatch`` sink whose writes are
keyed by the batch id: a batch replayed after a stop rewrites its own folder instead of adding rows
twice, and the checkpoint makes a restarted query resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyward.functions.predicates import complete_rows
from skyward.operators.count import dominance_count
from skyward.operators.best_dominator import best_dominator
from skyward.session import materialize
from skyward.sources.point_files import parse_point_files
from skyward.sources.tables import read_if_present

DAILY_LATENESS_SECONDS = 6 * 3600
#: Counts are stored in so many folders by a hash of their group: one folder per group would be far too many.
BUCKETS = 32


def _read_stream(spark: SparkSession, source: str, schema, file_glob: str | None):
    """A file stream over the folder ``source`` and its subfolders, limited to files matching
    ``file_glob``; each new file is read once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one batch's rows to ``folder/batch=<id>``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _stored(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The rows of all committed batches in ``folder`` (those before ``before`` when given), or
    None before the first batch is written."""
    df = read_if_present(spark, folder)
    if df is not None and before is not None:
        df = df.filter(F.col("batch") < before)
    return df


def _touched_rows(spark: SparkSession, state: str, batch_id: int, group_by: list[str]) -> DataFrame:
    """All rows stored so far in the buckets that hold a group of batch ``batch_id``."""
    rows = _stored(spark, f"{state}/points").filter(F.col("batch") <= batch_id).withColumn("_bucket", _bucket(group_by))
    touched = rows.filter(F.col("batch") == batch_id).select("_bucket").distinct()
    return rows.join(touched, on="_bucket", how="left_semi").drop("batch", "_bucket")


def _bucket(group_by: list[str]) -> Column:
    return F.pmod(F.xxhash64(*group_by), F.lit(BUCKETS)).cast("int")


def _overwrite_buckets(df: DataFrame, folder: str, group_by: list[str]) -> None:
    """Replaces the stored buckets of the groups present in ``df``, which has all rows of those buckets."""
    rows = df.withColumn("bucket", _bucket(group_by))
    # Four tasks a bucket, so that the files stay few and a large group is written by more than one task.
    rows = rows.repartition(4 * BUCKETS, "bucket", F.pmod(F.xxhash64("index", "x", "y"), F.lit(4)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder)


def _recount(spark: SparkSession, state: str, batch_id: int, group_by: list[str]) -> None:
    """Recounts every group touched by batch ``batch_id`` over all rows stored so far."""
    counts = dominance_count(_touched_rows(spark, state, batch_id, group_by), ["x", "y"], group_by=group_by)
    _overwrite_buckets(counts, f"{state}/counts", group_by)


def keep_counts_current(
    spark: SparkSession, source: str, state: str, schema, available_now: bool = True, file_glob: str | None = None
) -> StreamingQuery:
    """Streams point rows from ``source`` and keeps ``state/counts`` equal to the 2D counts of all
    rows read so far, set by set. Late rows count like any other."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = complete_rows(batch, ["x", "y"]).select("set_id", "index", "x", "y")
        _write_batch(new, f"{state}/points", batch_id)
        _recount(spark, state, batch_id, ["set_id"])

    stream = _read_stream(spark, source, schema, file_glob)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    counts = spark.read.parquet(f"{state}/counts")
    return counts.select(F.col("set_id").cast("long"), "index", "x", "y", "greater_count")


def current_daily_counts(spark: SparkSession, state: str) -> DataFrame:
    counts = spark.read.parquet(f"{state}/counts")
    return counts.select(F.col("set_id").cast("long"), F.col("day").cast("date"), "index", "x", "y", "greater_count")


def keep_daily_counts(
    spark: SparkSession, source: str, state: str, schema, lateness_seconds: int = DAILY_LATENESS_SECONDS,
    available_now: bool = True, file_glob: str | None = None,
) -> StreamingQuery:
    """Daily windowed counts from a stream of points; rows made more than ``lateness_seconds``
    before the latest ``made_at`` of earlier batches (the watermark) are dropped and kept aside."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = _stored(spark, f"{state}/watermark", before=batch_id)
        rows = complete_rows(batch, ["x", "y"]).withColumn("day", F.to_date("made_at"))
        mark = seen.agg(F.max("max_made_at")).collect()[0][0] if seen is not None else None
        if mark is not None:
            limit = F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_interval(secs=F.lit(lateness_seconds))
            late = F.col("made_at") < limit
            _write_batch(rows.filter(late), f"{state}/late", batch_id)
            rows = rows.filter(~late)
        kept = rows.select("set_id", "day", "index", "x", "y", "made_at")
        _write_batch(kept.drop("made_at"), f"{state}/points", batch_id)
        _write_batch(kept.agg(F.max("made_at").alias("max_made_at")), f"{state}/watermark", batch_id)
        _recount(spark, state, batch_id, ["set_id", "day"])

    stream = _read_stream(spark, source, schema, file_glob)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_uploads(
    spark: SparkSession, uploads_source: str, lines_source: str, state: str, schema, available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Streams the uploads catalogue and appends the points of each newly seen path exactly once.

    The first upload of a path (``uploaded_at``, then ``file_id``) is parsed; later uploads of the
    same path, in this batch or any earlier one, are refused. Points go to ``state/points``, lines
    that give none to ``state/quarantine``, refusals to ``state/refused``.

    The lines are looked up in the table ``lines_source`` as it is at the time of each batch. An upload without
    lines keeps its path and waits in ``state/waiting``; the first batch after its lines have come ingests it.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = _stored(spark, f"{state}/paths", before=batch_id)
        ranked = batch.groupBy("path").agg(
            F.min(F.struct("uploaded_at", "file_id")).getField("file_id").alias("_first")
        )
        uploads = batch.join(ranked, on="path", how="inner")
        accepted = uploads.filter(F.col("file_id") == F.col("_first"))
        if earlier is not None:
            accepted = accepted.join(earlier.select("path"), on="path", how="left_anti")
        accepted = accepted.select("file_id", "path", "dims")
        refused = uploads.join(accepted.select("file_id"), on="file_id", how="left_anti").select("file_id", "path")
        waiting = _stored(spark, f"{state}/waiting", before=batch_id)
        due = accepted
        if waiting is not None:  # each batch stores all that still wait after it
            due = due.unionByName(waiting.filter(F.col("batch") == batch_id - 1).select("file_id", "path", "dims"))
        lines = spark.read.parquet(lines_source).join(due.select("file_id"), on="file_id", how="left_semi")
        arrived = due.join(lines.select("file_id").distinct(), on="file_id", how="left_semi")
        _write_batch(due.join(lines.select("file_id").distinct(), on="file_id", how="left_anti"), f"{state}/waiting", batch_id)
        parsed = parse_point_files(arrived, lines)
        points = parsed.filter(F.col("is_point")).select("file_id", "line_no", "dims", "index", "x", "y", "z")
        _write_batch(points, f"{state}/points", batch_id)
        _write_batch(parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason"),
                     f"{state}/quarantine", batch_id)
        _write_batch(refused, f"{state}/refused", batch_id)
        _write_batch(accepted.select("path"), f"{state}/paths", batch_id)

    stream = _read_stream(spark, uploads_source, schema, file_glob)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_points(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/points").select("file_id", "line_no", "dims", "index", "x", "y", "z")


def merge_counts_by_day(
    spark: SparkSession, source: str, state: str, schema, available_now: bool = True, file_glob: str | None = None
) -> StreamingQuery:
    """Upserts the stored table ``state/counts`` as point rows arrive, batch by batch.

    Every batch inserts its rows and, for each set it touches, rewrites the counts and
    ``updated_on`` of the set's stored rows: the latest UTC load date among the row itself and the
    rows it counts, which is the date of the last batch that inserted it or changed its count. The
    table after a batch depends only on the rows loaded so far, so a restart resumes after the last
    committed batch and pending days are applied together."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = complete_rows(batch, ["x", "y"]).select(
            "set_id", "index", "x", "y", F.to_date("loaded_at").alias("loaded_on")
        )
        _write_batch(new, f"{state}/points", batch_id)
        counts = dominance_count(_touched_rows(spark, state, batch_id, ["set_id"]), ["x", "y"], group_by=["set_id"])
        counts = materialize(counts, "recounted")
        latest = best_dominator(counts, ["x", "y"], F.col("loaded_on"), group_by=["set_id"], out="_latest")
        table = latest.select(
            "set_id", "index", "x", "y", "greater_count",
            F.greatest(F.col("loaded_on"), F.coalesce("_latest", "loaded_on")).alias("updated_on"),
        )
        _overwrite_buckets(table, f"{state}/counts", ["set_id"])

    stream = _read_stream(spark, source, schema, file_glob)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merged_counts(spark: SparkSession, state: str) -> DataFrame:
    counts = spark.read.parquet(f"{state}/counts")
    return counts.select(F.col("set_id").cast("long"), "index", "x", "y", "greater_count", F.col("updated_on").cast("date"))
