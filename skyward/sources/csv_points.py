"""CSV point files on any Hadoop path: reading with a header and writing without overwriting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyward.functions.points import select_points


def read_points(
    spark: SparkSession, path: str, schema: T.StructType | None = None, coords: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Reads comma-separated point files with a header line from ``path`` (a file, folder or glob).

    With ``schema`` the columns are typed as given; otherwise every column is read as a long, which
    keeps 64-bit ids and coordinates exact (inferring types may pick ints or doubles). Values that don't
    fit their type are null. Columns are resolved by header name, so a reordered header still gives the
    right values, and the coordinate columns are checked up front. All files of a folder need the same
    header; reading one with another header fails instead of mixing up its columns.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    names = reader.csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = reader.schema(text).option("enforceSchema", False).option("columnPruning", False).csv(path)
    found = {c.strip().lstrip("\ufeff").lower(): F.trim(F.col(f"`{c}`")) for c in names}
    if schema is None:
        df = raw.select(*[value.try_cast("long").alias(name) for name, value in found.items()])
    else:
        if missing := [f.name for f in schema if f.name.lower() not in found]:
            raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
        df = raw.select(*[found[f.name.lower()].try_cast(f.dataType).alias(f.name) for f in schema])
    select_points(df, None, coords)
    return df


def write_points(df: DataFrame, path: str, columns: Sequence[str] = ("index", "x", "y"), mode: str = "errorifexists",
                 partition_by: Sequence[str] = ()) -> None:
    """Writes point rows as CSV with a header. By default an existing path is an error, never
    replaced; ``partition_by`` writes one folder per value (for example one per point set)."""
    writer = df.select(*partition_by, *columns).write.mode(mode).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
