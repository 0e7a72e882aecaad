"""Row-level predicates: completeness and the dominance relation as Spark columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODES = ("pareto", "strict", "weak")


def _and(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols, F.lit(True))


def _or(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def is_complete(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when every column in ``cols`` is non-null, and not NaN for floating-point columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        parts.append(cond)
    return _and(parts)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a usable value (non-null, non-NaN) in each of ``cols``."""
    return df.filter(is_complete(df, cols))


def dominates(
    d: Sequence[Column], q: Sequence[Column], mode: str = "pareto", directions: Sequence[str] | None = None
) -> Column:
    """True when point ``d`` dominates point ``q``.

    ``pareto``: at least as good on every axis and different on one; ``strict``: better on every
    axis; ``weak``: at least as good on every axis (a point dominates itself). ``directions`` gives
    ``"max"`` (larger is better, the default) or ``"min"`` per axis.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    directions = list(directions or ["max"] * len(d))
    ge, gt = [], []
    for dc, qc, way in zip(d, q, directions):
        ge.append(dc >= qc if way == "max" else dc <= qc)
        gt.append(dc > qc if way == "max" else dc < qc)
    if mode == "strict":
        return _and(gt)
    if mode == "weak":
        return _and(ge)
    return _and(ge) & _or([dc != qc for dc, qc in zip(d, q)])
