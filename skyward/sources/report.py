"""Text outputs: the dominance report and CSV point files.

The report has, per point set or file, the line ``Number of elements: n`` and one line per point,
``index(x, y): c greater elements.`` (3D: ``index(x, y, z): ...``). Point files are CSV text with the
header ``index,x,y`` or ``index,x,y,z``. Lines are built with Spark string functions, so reports are
written by many tasks; line order within a report is not fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELEMENTS_LINE = "Number of elements: "
GREATER_SUFFIX = " greater elements."


def point_line(id_col: str, coords: Sequence[str], count_col: str) -> Column:
    """``id(c1, c2[, c3]): count greater elements.`` with plain decimal numbers."""
    inner = F.concat_ws(", ", *[F.col(c).cast("string") for c in coords])
    return F.concat(
        F.col(id_col).cast("string"), F.lit("("), inner, F.lit("): "), F.col(count_col).cast("string"),
        F.lit(GREATER_SUFFIX),
    )


def format_report(counts: DataFrame, group_by: Sequence[str], id_col: str, coords: Sequence[str],
                  count_col: str = "greater_count", groups: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Report lines ``(group..., is_total, line)``: one total line per group and one line per row.

    Rows of ``groups`` without counted rows get the total 0. ``rows`` are the counted rows, if the totals
    shall come from them: otherwise ``counts`` is read twice and should be a stored table."""
    group_by = list(group_by)
    sizes = (counts if rows is None else rows).groupBy(*group_by).agg(F.count(F.lit(1)).alias("_n"))
    if groups is not None:
        sizes = groups.select(*group_by).distinct().join(sizes, group_by, "left").fillna(0, ["_n"])
    totals = sizes.select(
        *group_by, F.lit(True).alias("is_total"), F.concat(F.lit(ELEMENTS_LINE), F.col("_n").cast("string")).alias("line")
    )
    lines = counts.select(*group_by, F.lit(False).alias("is_total"), point_line(id_col, coords, count_col).alias("line"))
    return totals.unionByName(lines)


def write_report(report: DataFrame, path: str, group_by: Sequence[str]) -> None:
    """Writes report lines as text, one folder per group value: the total lines first, then the
    point lines appended by as many tasks as the data needs (no sort, so a large group is not
    written by one task)."""
    write_first_then_rest(report, "is_total", path, group_by)


def write_first_then_rest(lines: DataFrame, first_flag: str, path: str, group_by: Sequence[str]) -> None:
    """Text lines, one folder per group: rows flagged ``first_flag`` are written first (refusing an
    existing ``path``), the others are appended after them.

    Every task writes a stretch of neighbouring groups, so there are about as many files as groups and tasks
    together, not one for every group in every task."""
    cols = [*group_by, "line"]
    lines.filter(F.col(first_flag)).select(*cols).write.mode("errorifexists").partitionBy(*group_by).text(path)
    rest = lines.filter(~F.col(first_flag)).select(*cols)
    rest.repartitionByRange(*group_by, F.xxhash64("line")).write.mode("append").partitionBy(*group_by).text(path)


def point_file_lines(rows: DataFrame, group_by: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """CSV lines ``(group..., is_header, line)``: a header for every group of ``rows``, and a line for each row whose
    index and coordinates are all set."""
    group_by = list(group_by)
    cols = ["index", *coords]
    complete = rows.na.drop(subset=cols)
    header = ",".join(cols)
    heads = rows.select(*group_by).distinct().select(
        *group_by, F.lit(True).alias("is_header"), F.lit(header).alias("line")
    )
    body = complete.select(
        *group_by, F.lit(False).alias("is_header"), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("line")
    )
    return heads.unionByName(body)
