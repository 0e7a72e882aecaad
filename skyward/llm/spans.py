"""Matches of regular expressions with their places in the text, by SQL functions alone.

``regexp_extract_all`` gives the matches and ``split`` the text between them; adding up their lengths
gives every match's start in code points. Patterns are written for Java's regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of span. ``accept`` judges a match that ``pattern`` found; a refused match isn't tried again.
    ``hint`` is a cheaper expression that is true for every text with a match."""

    name: str
    pattern: str
    accept: Callable[[Column], Column]
    hint: Callable[[Column], Column] | None = None


SPAN = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def matches(text: Column, kind: Kind, rank: int) -> Column:
    """``SPAN``s of one kind, leftmost and not overlapping, in text order; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    lengths = F.transform(F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match")), lambda p: F.struct(F.length(p["gap"]).alias("gap"), p["match"].alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + part["gap"]
        end = first + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNotNull(), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.filter(F.aggregate(lengths, start, add)["spans"], lambda s: kind.accept(s["value"]))
    present = text.rlike(kind.pattern) if kind.hint is None else kind.hint(text) & text.rlike(kind.pattern)
    return F.when(present, spans).otherwise(F.array().cast(SPAN))


def all_matches(text: Column, kinds: list[Kind]) -> Column:
    """The ``SPAN``s of all kinds by start, then in the kinds' order."""
    return F.array_sort(F.concat(*[matches(text, kind, i) for i, kind in enumerate(kinds)]))


def number_of(spans: str, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
