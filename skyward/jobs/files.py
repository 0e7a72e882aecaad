"""Jobs over uploaded point files: staging, parsing, quarantine, validation, export and the
per-file counting jobs with their text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.functions.predicates import complete_rows
from skyward.operators.count import dominance_count
from skyward.session import materialize, scratch_path
from skyward.sources.point_files import (
    first_uploads,
    parse_point_files,
    points_of,
    quarantined,
    stage_files,
    validation,
)
from skyward.sources.report import format_report, point_file_lines, write_report
from skyward.sources.csv_points import read_points, write_points
from skyward.sources.tables import axes, points, read_table


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "uploads"), read_table(spark, base, "point_files")


def read_point_files(spark: SparkSession, base: str) -> DataFrame:
    """Every upload parsed into typed rows, columns placed by header name."""
    uploads, lines = _inputs(spark, base)
    return points_of(parse_point_files(uploads, lines))


def quarantine_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that give no point, with a reason, written to their own table and read back."""
    uploads, lines = _inputs(spark, base)
    bad = quarantined(parse_point_files(uploads, lines))
    path = scratch_path(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_uploads(spark: SparkSession, base: str) -> DataFrame:
    uploads, lines = _inputs(spark, base)
    return validation(uploads, parse_point_files(uploads, lines))


def stage_uploads(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Stores accepted uploads under ``target`` (a new folder by default) and reports acceptance."""
    uploads, lines = _inputs(spark, base)
    return stage_files(uploads, lines, target or scratch_path(spark, "staged"))


def write_point_files(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every point set as CSV, one folder per set whose part files each have the header; never over existing
    files. A set without complete rows has a file with the header alone. Returns the lines of each set's file."""
    target = target or scratch_path(spark, "point-files")
    parts = []
    for d in (2, 3):
        rows = points(spark, base, d)
        lines = point_file_lines(rows, ["set_id"], axes(d))
        parts.append(lines.withColumn("dims", F.lit(d)))
        complete = rows.na.drop(subset=["index", *axes(d)])
        write_points(complete, f"{target}/dims={d}", ["index", *axes(d)], partition_by=["set_id"])
        without_rows = lines.filter("is_header").join(complete.select("set_id").distinct(), "set_id", "left_anti")
        without_rows.select("set_id", "line").write.mode("append").partitionBy("set_id").text(f"{target}/dims={d}")
    return parts[0].unionByName(parts[1]).select("dims", "set_id", "is_header", "line")


def first_files(uploads: DataFrame, dims: int) -> DataFrame:
    """The uploads of ``dims`` that were the first of their path, whatever its later uploads hold."""
    return first_uploads(uploads).filter(F.col("accepted") & (F.col("dims") == dims))


def file_counts(spark: SparkSession, base: str, dims: int) -> DataFrame:
    """Points of every first upload of ``dims``, each counted against the points of the same file."""
    uploads, lines = _inputs(spark, base)
    files = first_files(uploads, dims)
    parsed = points_of(parse_point_files(files.select("file_id", "dims"), lines))
    cols = axes(dims)
    rows = parsed.join(files.select("file_id", "path"), on="file_id", how="inner").select("path", "file_id", "index", *cols)
    return dominance_count(rows, cols, group_by=["file_id"])


def _job(spark: SparkSession, base: str, dims: int, target: str | None) -> DataFrame:
    counts = materialize(file_counts(spark, base, dims), f"file-counts-{dims}d")
    files = first_files(_inputs(spark, base)[0], dims)
    report = format_report(counts, ["file_id"], "index", axes(dims), groups=files)
    write_report(report, target or scratch_path(spark, f"report-{dims}d"), ["file_id"])
    return counts


def dominance_job_2d(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Per uploaded 2D file: counts for every point, and the text report written per file."""
    return _job(spark, base, 2, target)


def dominance_job_3d(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Per uploaded 3D file: counts for every point, and the text report written per file."""
    return _job(spark, base, 3, target)


def set_report(spark: SparkSession, base: str, dims: int, target: str | None = None) -> DataFrame:
    """Report lines per point set, written as text (one folder per set, a new folder per run)."""
    cols = axes(dims)
    rows = complete_rows(points(spark, base, dims), ["index", *cols]).select("set_id", "index", *cols)
    counts = dominance_count(rows, cols, group_by=["set_id"])
    report = materialize(format_report(counts, ["set_id"], "index", cols, rows=rows), f"set-report-lines-{dims}d")
    write_report(report, target or scratch_path(spark, f"set-report-{dims}d"), ["set_id"])
    return report.select("set_id", "line")


def dominance_report_2d(spark: SparkSession, base: str) -> DataFrame:
    return set_report(spark, base, 2)


def dominance_report_3d(spark: SparkSession, base: str) -> DataFrame:
    return set_report(spark, base, 3)


def report_csv(spark: SparkSession, path: str, dims: int, target: str | None = None) -> DataFrame:
    """Counts the points of a CSV file or folder against each other and writes the text report to ``target``,
    a new folder (by default one in the shared folder). Returns its lines as ``(dims, line)``.

    Rows with an empty or unreadable field are left out; a file without points has the total 0."""
    cols = ["index", *axes(dims)]
    rows = read_points(spark, path, coords=axes(dims)).select(*cols).na.drop()
    counts = materialize(dominance_count(rows, axes(dims)).withColumn("dims", F.lit(dims)), f"csv-counts-{dims}d")
    report = format_report(counts, ["dims"], "index", axes(dims), groups=spark.range(1).select(F.lit(dims).alias("dims")))
    report = materialize(report, f"csv-report-{dims}d").select("dims", "line")
    report.select("line").write.mode("errorifexists").text(target or scratch_path(spark, f"csv-report-text-{dims}d"))
    return report
