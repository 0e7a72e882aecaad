"""What the rows that beat a row add up to, at a cost in proportion to the table.

``combine_later`` takes up to three total orders of the rows. One row beats another if it comes later in all of
them. Every order is cut into blocks of equal size by Spark's range partitioner, and a pair of rows is met once:

- rows of the same block of the first order meet in that block's task;
- of the others, those of the same block of the second order meet there, and likewise for the third;
- what remains lies in later blocks of every order, so sums over whole blocks answer it.

So each row is shuffled once or twice per order, whatever the number of rows that beat it. Blocks grow only when
a table needs more than ``MOST_BLOCKS`` of them, which keeps the table of block sums small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyward.session import materialize

BLOCK_ROWS = 1 << 17
#: By number of orders. Block sums are at most this many to the power of the number of orders.
MOST_BLOCKS = {1: 4096, 2: 512, 3: 96}
_BLOCK_BITS = 33  # monotonically_increasing_id: the partition above, the row's position in it below


def _sweep(a: np.ndarray, value: np.ndarray, start: np.ndarray, greatest: bool) -> np.ndarray:
    """For every element the sum (``greatest``: the maximum) of ``value`` over the elements from ``start`` up to it that
    have a larger ``a``. Two numbers differ first at one bit, so one pass per bit meets each pair once."""
    found, place = np.zeros_like(value), np.arange(len(a))
    for bit in reversed(range(int(a.max(initial=0)).bit_length())):
        high = (a >> bit & 1).astype(bool)
        found = _add(found, _before(np.where(high, value, 0), start, greatest), ~high, greatest)
        order, start = _split(high, start)
        a, value, found, place = a[order], value[order], found[order], place[order]
    out = np.empty_like(found)
    out[place] = found
    return out


def _before(value: np.ndarray, start: np.ndarray, greatest: bool) -> np.ndarray:
    """The sum or maximum of ``value`` from ``start`` up to, but not at, every element."""
    if not greatest:
        upto = np.concatenate([[0], np.cumsum(value)])
        return upto[:-1] - upto[start]
    lift = start * (int(value.max(initial=0)) + 1)  # later stretches start above all that came before
    upto = np.concatenate([[0], np.maximum.accumulate(value + lift)[:-1]])
    return np.maximum(upto - lift, 0)


def _add(found: np.ndarray, more: np.ndarray, where: np.ndarray, greatest: bool) -> np.ndarray:
    more = np.where(where, more, 0)
    return np.maximum(found, more) if greatest else found + more


def _split(high: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts elements with a low bit first, and where every element's stretch then starts."""
    low = np.concatenate([[0], np.cumsum(~high)])
    order = np.concatenate([np.flatnonzero(~high), np.flatnonzero(high)])
    moved = np.where(high, low[-1] + start - low[start], low[start])
    return order, moved[order]


def _ranks(b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Dense ranks of ``b`` within every stretch: short stretches need few bits."""
    key = start * (int(b.max(initial=0)) + 1) + b
    order = np.argsort(key)
    rank = np.cumsum(np.diff(key[order], prepend=-1) > 0)
    out = np.empty_like(rank)
    out[order] = rank
    return out - rank[start]


def later_in_all(axes: Sequence[np.ndarray], value: np.ndarray, greatest: bool = False) -> np.ndarray:
    """For every element the sum (``greatest``: the maximum, 0 for none) of ``value`` over the elements that are larger on
    every one of one to three ``axes``. No two elements are equal on the first axis."""
    down = np.argsort(-axes[0])
    value, start = value[down], np.zeros(len(down), np.int64)
    others = sorted((np.unique(axis[down], return_inverse=True)[1] for axis in axes[1:]), key=lambda a: a.max(initial=0))
    if not others:
        found = _before(value, start, greatest)
    elif len(others) == 1:
        found = _sweep(others[0], value, start, greatest)
    else:
        a, b = others
        found, place = np.zeros_like(value), np.arange(len(a))
        for bit in reversed(range(int(a.max(initial=0)).bit_length())):
            high = (a >> bit & 1).astype(bool)
            found = _add(found, _sweep(_ranks(b, start), np.where(high, value, 0), start, greatest), ~high, greatest)
            order, start = _split(high, start)
            a, b, value, found, place = a[order], b[order], value[order], found[order], place[order]
        found, sorted_found = np.empty_like(found), found
        found[place] = sorted_found
    out = np.empty_like(found)
    out[down] = found
    return out


def _meet_in_blocks(rows: DataFrame, axis: int, orders: int, value: str, out: str, greatest: bool) -> DataFrame:
    """``rows``, one block of order ``axis`` per partition, with ``out`` completed by the rows of the same block that lie in
    later blocks of the orders before it and come later in those after it."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        numbers = lambda name: table.column(name).to_numpy().astype(np.int64)
        at = [numbers(f"_at{i}") >> (_BLOCK_BITS if i < axis else 0) for i in range(orders)]
        values, known = numbers(value), numbers(out)
        if greatest:
            names, ranks = np.unique(np.concatenate([[0], values]), return_inverse=True)
            found = np.maximum(known, names[later_in_all([at.pop(axis), *at], ranks[1:], True)])
        else:
            found = known + later_in_all([at.pop(axis), *at], values)
        yield from table.set_column(table.column_names.index(out), out, pa.array(found)).to_batches()

    return rows.mapInArrow(meet, rows.schema)


def combine_later(rows: DataFrame, orders: Sequence[Sequence[Column]], value: str, out: str, count: int, greatest: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``out``: the sum (``greatest``: the maximum, 0 for none) of the long ``value``, at least 0, over the
    rows that come later in every one of ``orders``.

    Each order is a list of sort columns that no two rows share. ``count`` is the number of rows. ``rows`` is read more
    than once, so it should be a stored table."""
    n, columns = len(orders), rows.columns
    blocks = max(1, min(MOST_BLOCKS[n], math.ceil(count / max(block_rows, 1))))
    placed = rows.withColumn(out, F.lit(0).cast("long"))
    for i, order in enumerate(orders):
        placed = placed.repartitionByRange(blocks, *order).sortWithinPartitions(*order).withColumn(f"_at{i}", F.monotonically_increasing_id())
    placed = _meet_in_blocks(placed, n - 1, n, value, out, greatest)
    if blocks > 1:
        placed = materialize(placed, "placed-rows")
    block = [F.shiftright(f"_at{i}", _BLOCK_BITS).cast("int") for i in range(n)]
    met = placed
    for i in reversed(range(n - 1)):
        met = _meet_in_blocks(met.repartitionById(blocks, block[i]), i, n, value, out, greatest)
    if blocks == 1:
        return met.select(*columns, out)
    cell = sum((b.cast("long") * blocks**i for i, b in enumerate(block)), F.lit(0).cast("long"))
    rest = _beyond(placed.groupBy(cell.alias("_cell")).agg((F.max if greatest else F.sum)(value).alias("_rest")), n, blocks, greatest)
    met = met.withColumn("_cell", cell).join(F.broadcast(rest), "_cell", "left")
    more = F.coalesce("_rest", F.lit(0).cast("long"))
    return met.select(*columns, (F.greatest(out, more) if greatest else F.col(out) + more).alias(out))


def _beyond(cells: DataFrame, orders: int, blocks: int, greatest: bool) -> DataFrame:
    """``(_cell, _rest)``: for every combination of blocks, the sum or maximum over those later in every order."""
    every = cells.sparkSession.range(blocks**orders).withColumnRenamed("id", "_cell").join(cells, "_cell", "left")
    digit = [F.expr(f"_cell div {blocks**i} % {blocks}") for i in range(orders)]
    for i in range(orders):
        line = Window.partitionBy(*[d for j, d in enumerate(digit) if j != i]).orderBy(digit[i].desc())  # at most ``blocks`` rows
        every = every.withColumn("_rest", (F.max if greatest else F.sum)("_rest").over(line.rowsBetween(Window.unboundedPreceding, -1)))
    return every.where("_rest > 0").select("_cell", F.col("_rest").cast("long").alias("_rest"))
