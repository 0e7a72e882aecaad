"""Statistics of whole texts that quality rules and classifiers read, counted in array passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.words import EXACT_BYTES, NOT_BLANK, Texts, byte_table, covered, mixed, pieces, span_hashes, sums, whole_windows, window_hashes, words_of

_LINES = byte_table(b"\n")
_CHARACTERS = ~((np.arange(256) & 0xC0) == 0x80)  # a character's first byte


def _only(characters: bytes) -> np.ndarray:
    return ~byte_table(characters)


_SYMBOLS = _only(b"#*$%&|<>")
_CAPITALS = _only(bytes(range(65, 91)))
_DIGITS = _only(bytes(range(48, 58)))
_STOPS = _only(b".,;:?")
_EXCLAIMED = _only(b"!")

#: Counts per text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_stops", "n_exclaimed"]


def _found_before(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text, and per text the number of different entries."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    _, at, back, n = np.unique(mixed(hashes + text * np.uint64(0x2545F4914F6CDD1D)), return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(hashes), np.int64)
    new[at] = 1
    return n[back] > 1, sums(new, first)


def _counts(texts: Texts) -> list[np.ndarray]:
    words = words_of(texts, NOT_BLANK)
    hashes = span_hashes(texts.data, words.starts, words.ends, EXACT_BYTES)
    of = lambda table: sums(table[texts.data], texts.bounds)
    at = whole_windows(words.first, 5)
    again, _ = _found_before(window_hashes(hashes, 5)[at], np.searchsorted(at, words.first))
    repeated = covered(at[again], 5, len(hashes))
    lines = words_of(texts, _LINES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    starts, ends = lines.starts[filled], lines.ends[filled]
    first = np.searchsorted(starts, texts.bounds)
    _, distinct_lines = _found_before(span_hashes(texts.data, starts, ends, EXACT_BYTES), first)
    _, distinct = _found_before(hashes, words.first)
    return [
        words.counts, of(NOT_BLANK & _CHARACTERS), of(_SYMBOLS), np.diff(first) - distinct_lines, sums(repeated, words.first),
        np.diff(first), distinct, of(_CAPITALS), of(_DIGITS), of(_STOPS), of(_EXCLAIMED),
    ]


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS``; a null text counts as an empty one.

    Words are runs of characters other than blank, tab and line ends; ``word_chars`` counts their code
    points. ``n_dup_lines`` counts lines with a word that equal an earlier line of the text, and
    ``n_repeat_words`` the words inside five-word windows that occur twice or more in it."""

    @arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def count(column: pa.Array) -> pa.Array:
        found = [_counts(part) for part in pieces(column)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([f[i] for f in found] or [[]]).astype(np.int64)) for i in range(len(COUNTS))], COUNTS)

    return count(text)


def features() -> dict[str, Column]:
    """What models learn from, by name: ``COUNTS`` in proportion to the text's size, 0 for empty texts."""
    per = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("double")
    return {
        "words": F.log1p(F.col("n_words").cast("double")), "word_length": per("word_chars", "n_words"), "line_words": per("n_words", "n_lines"),
        "symbols": per("n_symbols", "word_chars"), "dup_lines": per("n_dup_lines", "n_lines"), "repeated": per("n_repeat_words", "n_words"),
        "distinct": per("n_distinct", "n_words"), "capitals": per("n_capitals", "word_chars"), "digits": per("n_digits", "word_chars"),
        "stops": per("n_stops", "n_words"), "exclaimed": per("n_exclaimed", "n_words"),
    }


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, COUNTS)``, one row per row of ``docs``; other columns are left out."""
    return docs.select(F.col(id_col), text_counts(F.col(text_col)).alias("_c")).select(id_col, "_c.*")
