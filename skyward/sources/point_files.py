"""Uploaded CSV point files: staging, header checks, line parsing and quarantine.

Files arrive as rows of text lines ``(file_id, line_no, line)`` next to a catalogue of uploads
``(file_id, path, dims, uploaded_at)``. Parsing is a pure DataFrame plan: one header row per file is
validated and joined back to that file's lines, so a file of any size is parsed by many tasks.

Rules:

* exact repeated line rows count once;
* one trailing carriage return and a leading byte-order mark are removed from every line;
* line 1 is the header: comma-separated names, trimmed of spaces, case ignored, which must be a
  permutation of the file's columns; columns are then placed by name;
* a later line is a point when it has exactly one field per column and every field, trimmed of
  spaces, is an optional ASCII sign and ASCII digits within signed 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.sources.tables import read_if_present

# Column names of a point file, by number of dimensions.
FILE_COLUMNS = {2: ["index", "x", "y"], 3: ["index", "x", "y", "z"]}

INTEGER_FIELD = r"\A[+-]?[0-9]+\z"


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Adds ``first_file_id`` (the earliest upload of the same exact path, by ``uploaded_at`` then
    ``file_id``) and ``accepted`` (whether this upload is that one)."""
    first = uploads.groupBy("path").agg(
        F.min(F.struct("uploaded_at", "file_id")).getField("file_id").alias("first_file_id")
    )
    return uploads.join(first, on="path", how="inner").withColumn(
        "accepted", F.col("file_id") == F.col("first_file_id")
    )


def clean_lines(point_files: DataFrame) -> DataFrame:
    """Distinct ``(file_id, line_no)`` rows with ``text``: the line without one trailing CR and
    without a leading U+FEFF. ``line`` keeps the stored text."""
    lines = point_files.dropDuplicates(["file_id", "line_no"])
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), "\\A\uFEFF", "")
    return lines.withColumn("text", text)


def _expected(dims: Column) -> Column:
    return F.when(dims == 2, F.array(*[F.lit(c) for c in sorted(FILE_COLUMNS[2])])).when(
        dims == 3, F.array(*[F.lit(c) for c in sorted(FILE_COLUMNS[3])])
    )


def headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file of ``files`` (``file_id``, ``dims``): ``header_ok`` and the 0-based field
    position of each column (``pos_index``, ``pos_x``, ...), null when the header is refused."""
    first = lines.filter(F.col("line_no") == 1).select(
        "file_id", F.transform(F.split(F.col("text"), ","), lambda n: F.lower(F.trim(n))).alias("_names")
    )
    joined = files.select("file_id", "dims").join(first, on="file_id", how="left")
    ok = F.coalesce(F.array_sort(F.col("_names")) == _expected(F.col("dims")), F.lit(False))
    cols = [ok.alias("header_ok")]
    for c in FILE_COLUMNS[3]:
        at = F.array_position(F.col("_names"), c)
        cols.append(F.when(ok & (at > 0), at - 1).alias(f"pos_{c}"))
    return joined.select("file_id", "dims", *cols)


def _field(pos: str) -> Column:
    return F.trim(F.try_element_at(F.col("_fields"), F.col(pos).cast("int") + 1))


def classify_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Every line of a known file with its outcome.

    ``reason`` is null for a point (with ``index``, ``x``, ``y``, ``z`` filled by header name; ``z``
    null in 2D files) and for an accepted header line; otherwise ``bad_header`` (every line of a
    file whose header is refused), ``blank``, ``field_count`` or ``bad_value``, in that precedence.
    """
    j = lines.join(heads, on="file_id", how="inner").withColumn("_fields", F.split(F.col("text"), ",", -1))
    ncols = F.col("dims") + 1
    values = {}
    bad_value = F.lit(False)
    for c in FILE_COLUMNS[3]:
        raw = _field(f"pos_{c}")
        values[c] = raw
        check = raw.rlike(INTEGER_FIELD) & raw.try_cast("long").isNotNull()
        if c == "z":
            check = F.when(F.col("dims") == 3, check).otherwise(F.lit(True))
        bad_value = bad_value | ~F.coalesce(check, F.lit(False))
    reason = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(F.size(F.col("_fields")) != ncols, F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
    )
    out = j.withColumn("reason", reason)
    is_point = F.col("reason").isNull() & (F.col("line_no") != 1)
    cols = [F.when(is_point, values[c].try_cast("long")).alias(c) for c in ("index", "x", "y")]
    cols.append(F.when(is_point & (F.col("dims") == 3), values["z"].try_cast("long")).alias("z"))
    return out.select("file_id", "line_no", "dims", "line", "reason", is_point.alias("is_point"), *cols)


def parse_point_files(uploads: DataFrame, point_files: DataFrame) -> DataFrame:
    """All lines of every upload, classified; see ``classify_lines``."""
    lines = clean_lines(point_files)
    heads = headers(lines, uploads.select("file_id", "dims"))
    return classify_lines(lines, heads)


def points_of(classified: DataFrame) -> DataFrame:
    """The lines that give points: ``(file_id, line_no, index, x, y, z)``."""
    return classified.filter(F.col("is_point")).select("file_id", "line_no", "index", "x", "y", "z")


def quarantined(classified: DataFrame) -> DataFrame:
    """The lines that give no point, except accepted headers, with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def validation(uploads: DataFrame, classified: DataFrame) -> DataFrame:
    """Per upload: header accepted, good and bad later lines, and whether its path was used before."""
    per_file = classified.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("reason").isNull())).alias("_h"),
        F.sum(F.col("is_point").cast("long")).alias("good_lines"),
        F.sum(((F.col("line_no") != 1) & ~F.col("is_point")).cast("long")).alias("bad_lines"),
    )
    staged = first_uploads(uploads)
    return staged.join(per_file, on="file_id", how="left").select(
        "file_id", "path", "dims",
        F.coalesce(F.col("_h"), F.lit(False)).alias("header_ok"),
        F.coalesce("good_lines", F.lit(0)).cast("long").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        (~F.col("accepted")).alias("repeated_path"),
    )


def stage_files(uploads: DataFrame, point_files: DataFrame, target: str) -> DataFrame:
    """Stores the lines ``(line_no, line)`` of every accepted upload under ``target``, one folder
    per path, and returns the acceptance table ``(file_id, path, accepted, first_file_id)``.

    Paths already present under ``target`` are never written again, so a later run cannot replace
    a staged file; within one run only the first upload of a path is accepted.
    """
    staged = first_uploads(uploads).select("file_id", "path", "accepted", "first_file_id")
    spark = uploads.sparkSession
    accepted = staged.filter(F.col("accepted")).select("file_id", "path")
    existing = _staged_paths(spark, target)
    if existing is not None:
        accepted = accepted.join(existing, on="path", how="left_anti")
    lines = point_files.dropDuplicates(["file_id", "line_no"]).join(accepted, on="file_id", how="inner")
    lines.select("path", "line_no", "line").write.mode("append").partitionBy("path").parquet(target)
    return staged


def _staged_paths(spark, target: str) -> DataFrame | None:
    """Paths already staged under ``target``, or None when nothing is staged there yet."""
    staged = read_if_present(spark, target)
    return None if staged is None else staged.select("path").distinct()
