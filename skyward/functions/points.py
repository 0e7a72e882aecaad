"""Point-table helpers: completeness, projection, counting, tagging and sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyward.functions.predicates import complete_rows

_ORDERABLE = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (and, for floating-point columns, no NaN) in ``subset`` (default: all)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def select_points(df: DataFrame, id_col: str | None, coords: Sequence[str]) -> DataFrame:
    """The id and coordinate columns, resolved by name, after checking they can be compared."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in coords:
        if c not in types:
            raise ValueError(f"missing coordinate column {c!r}")
        if not isinstance(types[c], _ORDERABLE):
            raise TypeError(f"coordinate {c!r} has type {types[c].simpleString()}, not a number, date or time")
    cols = ([id_col] if id_col else []) + list(coords)
    return df.select(*cols)


def count_points(df: DataFrame, coords: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of rows (with usable ``coords`` when given)."""
    rows = complete_rows(df, coords) if coords else df
    return rows.agg(F.count(F.lit(1)).alias("n"))


def tag_and_union(queries: DataFrame, data: DataFrame, flag: str = "is_data") -> DataFrame:
    """Query and data rows in one table, tagged, duplicates kept."""
    return queries.withColumn(flag, F.lit(False)).unionByName(data.withColumn(flag, F.lit(True)))


def sort_points(df: DataFrame, keys: Sequence[str], ascending: bool = True) -> DataFrame:
    """A total sort on ``keys``; Spark range-partitions, so it spreads over many tasks."""
    return df.orderBy(*[F.col(k).asc() if ascending else F.col(k).desc() for k in keys])


def sum_partial_counts(df: DataFrame, keys: Sequence[str], count_col: str, out: str | None = None) -> DataFrame:
    """Adds up partial counts per key (partial and final hash aggregation, so each task combines its
    own rows before the shuffle)."""
    return df.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(out or count_col))
