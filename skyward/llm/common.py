"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a side that is sent to every executor; at 16 bytes a row about 64 MB.
BROADCAST_ROWS = 4_000_000


def id_text_hash(doc_id: Column) -> Column:
    """CRC-32 of an id as text, for splits that stay the same between runs; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0).cast("long"))


def with_labels(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` that have a 0/1 ``label``, with it as ``_label``; a repeated id counts once.

    Up to ``BROADCAST_ROWS`` labels go to every executor, so the texts stay where they are; more are
    joined by a shuffle."""
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_labelled_id"))
        .agg(F.max(label).cast("int").alias("_label"))
    )
    if labels.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    return docs.join(known, docs[id_col] == known["_labelled_id"]).drop("_labelled_id")
