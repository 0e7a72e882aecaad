"""Dyadic cells: turning "rank of d is at least rank of q" into key equality.

Two different ranks first differ, reading from the top bit, at exactly one bit where the smaller
has 0 and the larger has 1, and they agree on every bit above it. So if a query emits the key
``(level, rank >> (level + 1))`` for each of its 0 bits, and a data row does the same for each 1 bit
of its rank, the two share exactly one key when the data rank is larger and none otherwise.

Data rows emit on ``rank + 1`` when ties must match (``d >= q``) and on ``rank`` when they must not
(``d > q``). With ``bits = bit_length(k)`` for ``k`` distinct ranks, every query rank has a 0 bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_width(k: Column) -> Column:
    """Number of bits of a positive long (``int.bit_length``), at least 1."""
    return F.greatest(F.length(F.bin(k)), F.lit(1))


def dyadic_cells(
    df: DataFrame,
    rank: str,
    bits: str,
    role: str,
    level_out: str,
    prefix_out: str,
    offset: int = 0,
) -> DataFrame:
    """One row per cell of ``rank`` (plus ``offset``): 0 bits for ``role="query"``, 1 bits for
    ``role="data"``. Adds the cell key ``(level_out, prefix_out)``."""
    want = 0 if role == "query" else 1
    value = F.col(rank) + F.lit(offset)
    levels = F.filter(
        F.sequence(F.lit(0), F.col(bits) - 1),
        lambda lv: F.call_function("shiftright", value, lv).bitwiseAND(F.lit(1)) == F.lit(want),
    )
    return (
        df.withColumn(level_out, F.explode(levels))
        .withColumn(prefix_out, F.call_function("shiftright", value, F.col(level_out) + 1))
    )
