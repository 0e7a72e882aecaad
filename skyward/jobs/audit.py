"""Audit job: store the 2D counts, then count a hash sample of them again from the definition."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyward.jobs.counting import set_counts
from skyward.operators.audit import mismatch_summary, verify_counts
from skyward.session import materialize, scratch_path
from skyward.sources.tables import points

log = logging.getLogger(__name__)


def audit_stored_counts(spark: SparkSession, base: str, stored: DataFrame, summary: str | None = None) -> DataFrame:
    """Audited rows of a stored result that has the columns of the 2D count.

    The numbers of audited rows and of mismatches are logged, as a warning if there are any, and written as a
    one-row table to ``summary``, a new path (by default one in the shared folder, which the log names)."""
    audit = materialize(verify_counts(stored, points(spark, base, 2), ["x", "y"], ["set_id"], ["index"]), "audit")
    summary = summary or scratch_path(spark, "audit-summary")
    mismatch_summary(audit).write.mode("errorifexists").parquet(summary)
    checked, wrong = spark.read.parquet(summary).select("checked", "mismatches").first()
    log.log(logging.WARNING if wrong else logging.INFO, "%d of %d audited counts are wrong; see %s", wrong, checked, summary)
    return audit.select("set_id", "index", "x", "y", "stored_count", "recount", "ok")


def audit_dominance_counts(spark: SparkSession, base: str) -> DataFrame:
    stored = materialize(set_counts(spark, base, 2), "stored-counts")
    return audit_stored_counts(spark, base, stored)
