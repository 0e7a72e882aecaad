"""Streaming jobs run to completion over the stored tables: each starts a stream with an
``availableNow`` trigger, waits for it, and returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyward.session import scratch_path
from skyward.sources.tables import read_table
from skyward.streaming.dominance import (
    current_counts,
    current_daily_counts,
    ingest_uploads,
    ingested_points,
    keep_counts_current,
    keep_daily_counts,
    merge_counts_by_day,
    merged_counts,
)


def _table(base: str, name: str) -> str:
    """A pattern for the table's path: it matches one file as well as a folder of part files, which a
    stream can only take from a pattern alike."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def streaming_dominance_2d(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    state = state or scratch_path(spark, "stream-counts")
    schema = read_table(spark, base, "points_2d").schema
    keep_counts_current(spark, _table(base, "points_2d"), state, schema).awaitTermination()
    return current_counts(spark, state)


def streaming_windowed_watermark(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    state = state or scratch_path(spark, "stream-daily")
    schema = read_table(spark, base, "points_2d").schema
    keep_daily_counts(spark, _table(base, "points_2d"), state, schema).awaitTermination()
    return current_daily_counts(spark, state)


def ingest_uploads_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    state = state or scratch_path(spark, "stream-ingest")
    schema = read_table(spark, base, "uploads").schema
    ingest_uploads(spark, _table(base, "uploads"), _table(base, "point_files"), state, schema).awaitTermination()
    return ingested_points(spark, state)


def incremental_counts_merge(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    state = state or scratch_path(spark, "merged-counts")
    schema = read_table(spark, base, "points_2d").schema
    merge_counts_by_day(spark, _table(base, "points_2d"), state, schema).awaitTermination()
    return merged_counts(spark, state)
