"""Running sums and ranks that stay parallel when one group is as large as the table.

A plain ``Window.partitionBy(g).orderBy(k)`` sends every row of a group to one task, and an
unpartitioned window sends the whole table to one task. ``running_sum`` instead range-partitions the
rows on ``(g, k)``, runs the window inside each ``(range, g)`` piece, and adds the total of all earlier
pieces of the same group. The piece of every row is written with it to the shared folder, so every
branch of the plan, and every recomputed task, sees the same assignment.

Tables at or below ``rows_per_task`` rows skip the split: the plain window is then bounded anyway.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyward.session import default_parallelism, materialize

ROWS_PER_TASK = 1 << 21

_BUCKET = "_piece"


def running_sum(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str | Column | None = None,
    partition_by: Sequence[str] = (),
    out: str = "running",
    inclusive: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    rows_bound: int | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over rows of the same ``partition_by`` group whose
    ``order_by`` key is smaller (``inclusive``: smaller or equal), ascending.

    Rows with equal keys get equal values. ``weight`` defaults to 1 per row, which makes the
    exclusive form the 0-based ``rank`` and, over distinct keys, the ``dense_rank``. The result is
    a long. Descending order is expressed by ordering on a negated column.

    ``rows_bound``, an upper bound on the number of rows known to the caller, saves counting them;
    ``unique_keys`` tells that no two rows share a key, which saves the peers frame.
    """
    partition_by = list(partition_by)
    order_by = list(order_by)
    keys = partition_by + order_by
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    w = w.cast("long")
    spark = df.sparkSession
    if rows_bound is None or rows_bound <= rows_per_task:
        n = df.count() if rows_bound is None else rows_bound
        if n <= rows_per_task:
            frame = Window.partitionBy(*partition_by).orderBy(*order_by)
            return _windowed(df, frame, w, out, inclusive, unique_keys)
    else:
        n = rows_bound
    pieces = 2 * default_parallelism(spark)
    if rows_per_task > 0:
        pieces = max(pieces, math.ceil(n / rows_per_task))
    pieces = max(2, pieces)
    # Range-partition on the full key and store each row's piece with it: the piece numbers rise
    # with the key, equal keys share a piece, and every later branch reads the same assignment.
    cut = materialize(
        df.repartitionByRange(pieces, *keys).withColumn(_BUCKET, F.spark_partition_id()), "running-sum-input"
    )
    frame = Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by)
    local = _windowed(cut, frame, w, out, inclusive, unique_keys)
    totals = (
        cut.groupBy(*partition_by, _BUCKET)
        .agg(F.sum(w).alias("_piece_total"))
        .withColumn(
            "_piece_offset",
            F.coalesce(
                F.sum("_piece_total").over(
                    Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0).cast("long"),
            ),
        )
        .drop("_piece_total")
    )
    joined = local.join(totals, on=[*partition_by, _BUCKET], how="inner")
    return joined.withColumn(out, F.col(out) + F.col("_piece_offset")).drop("_piece_offset", _BUCKET)


def _windowed(df, frame, w, out, inclusive, unique_keys=False):
    """Running sum over ``frame``; peers (equal keys) are included or all excluded. Both sums use
    the same partitioning and order, so they run in one window operator."""
    zero = F.lit(0).cast("long")
    total = F.coalesce(F.sum(w).over(frame.rangeBetween(Window.unboundedPreceding, Window.currentRow)), zero)
    if inclusive:
        return df.withColumn(out, total)
    if unique_keys:
        return df.withColumn(out, total - F.coalesce(w, zero))
    peers = F.coalesce(F.sum(w).over(frame.rangeBetween(Window.currentRow, Window.currentRow)), zero)
    return df.withColumn(out, total - peers)


def dense_rank_within(
    values: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    out: str = "dense_rank",
    rows_per_task: int = ROWS_PER_TASK,
    rows_bound: int | None = None,
) -> DataFrame:
    """Distinct ``(partition_by, order_by)`` keys of ``values`` with their 0-based dense rank."""
    keys = values.select(*partition_by, *order_by).distinct()
    return running_sum(
        keys, order_by, None, partition_by, out=out, rows_per_task=rows_per_task, rows_bound=rows_bound, unique_keys=True
    )


def running_best(
    df: DataFrame,
    order_by: str,
    value: str,
    partition_by: Sequence[str] = (),
    out: str = "best",
    least: bool = False,
    inclusive: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    rows_bound: int | None = None,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` (``least``: the smallest) over rows of the same group whose numeric
    ``order_by`` is smaller (``inclusive``: smaller or equal), null when there is none. Split like ``running_sum``."""
    pick, of_both = (F.min, F.least) if least else (F.max, F.greatest)
    partition_by = list(partition_by)
    keys = [*partition_by, order_by]
    upper = Window.currentRow if inclusive else -1
    spark = df.sparkSession
    n = rows_bound if rows_bound is not None else df.count()
    if n <= rows_per_task:
        frame = Window.partitionBy(*partition_by).orderBy(order_by).rangeBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, pick(value).over(frame))
    pieces = max(2, 2 * default_parallelism(spark), math.ceil(n / max(rows_per_task, 1)))
    cut = materialize(
        df.repartitionByRange(pieces, *keys).withColumn(_BUCKET, F.spark_partition_id()), "running-best-input"
    )
    frame = Window.partitionBy(_BUCKET, *partition_by).orderBy(order_by).rangeBetween(Window.unboundedPreceding, upper)
    local = cut.withColumn(out, pick(value).over(frame))
    totals = (
        cut.groupBy(*partition_by, _BUCKET)
        .agg(pick(value).alias("_piece_best"))
        .withColumn(
            "_piece_offset",
            pick("_piece_best").over(
                Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_piece_best")
    )
    joined = local.join(totals, on=[*partition_by, _BUCKET], how="inner")
    return joined.withColumn(out, of_both(F.col(out), F.col("_piece_offset"))).drop("_piece_offset", _BUCKET)
