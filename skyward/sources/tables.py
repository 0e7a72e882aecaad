"""Parquet inputs of the jobs: point sets, point rows, query points, uploaded files, requests.

Every job takes the folder holding the tables and reads them with ``read_table``; Catalyst prunes
the columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AXES_2D = ["x", "y"]
AXES_3D = ["x", "y", "z"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


ROW_ID = ["_file", "_row"]


def with_row_id(df: DataFrame) -> DataFrame:
    """Adds ``_file`` and ``_row``, the stored row's file and position in it: a deterministic id.

    Exact repeated rows stay distinguishable, and a recomputed task gives every row the same id.
    """
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def points(spark: SparkSession, base: str, dims: int) -> DataFrame:
    """``points_2d`` or ``points_3d``."""
    return read_table(spark, base, "points_2d" if dims == 2 else "points_3d")


def axes(dims: int) -> list[str]:
    return AXES_2D if dims == 2 else AXES_3D


def distinct_probes(spark: SparkSession, base: str) -> DataFrame:
    """Query points, exact repeated rows once (rows equal in ``probe_id`` are copies)."""
    return read_table(spark, base, "probe_points").dropDuplicates(["probe_id"])


def set_dims(spark: SparkSession, base: str) -> DataFrame:
    """``(set_id, dims)`` of the catalogue of point sets."""
    return read_table(spark, base, "point_sets").select("set_id", "dims")
