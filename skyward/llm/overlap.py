"""Benchmark passages in training texts: find them by a broadcast set of word windows, and remove them.

Words are runs of digits, letters and characters outside ASCII, with A-Z lower-cased. A benchmark item
counts as found where ``width`` consecutive words of it occur; an item with fewer words must occur whole.
Hits of the hash set are compared word by word before they count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.words import LETTERS_DIGITS, Lookup, Texts, Words, covered, pieces, span_hashes, texts_of, whole_windows, window_hashes, words_of

#: Most benchmark text in one broadcast set; a larger benchmark makes several sets, looked up in turn.
SET_BYTES = 32 << 20


class WindowSet:
    """The windows of some benchmark items by width: hash, words, and the items that have them."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        texts = texts_of(pa.array([text for _, text in items], pa.string()))
        words = words_of(texts, LETTERS_DIGITS)
        hashes = span_hashes(texts.data, words.starts, words.ends)
        places: dict[int, list[int]] = {}
        for i, n in enumerate(words.counts.tolist()):
            if n:
                first = int(words.first[i])
                places.setdefault(min(n, width), []).extend(range(first, first + max(1, n - width + 1)))
        self.widths: dict[int, tuple[Lookup, list[bytes], list[set[str]]]] = {}
        owner = np.searchsorted(words.first, np.arange(len(hashes)), "right") - 1
        for size, at in places.items():
            key = window_hashes(hashes, size)[at]
            unique, index = np.unique(key, return_inverse=True)
            plain: list[bytes] = [b""] * len(unique)
            owners: list[set[str]] = [set() for _ in unique]
            for k, place in zip(index.tolist(), at):
                plain[k] = plain[k] or _plain(texts, words, place, size)
                if plain[k] == _plain(texts, words, place, size):
                    owners[k].add(items[owner[place]][0])
            self.widths[size] = (Lookup(unique, np.arange(len(unique))), plain, owners)

    def hits(self, texts: Texts, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in an occurring window, and the items found in each text."""
        hashes = span_hashes(texts.data, words.starts, words.ends)
        starts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        items: list[set[str]] = [set() for _ in range(texts.size)]
        for size, (lookup, plain, owners) in self.widths.items():
            at = whole_windows(words.first, size)
            hit, k = lookup.find(window_hashes(hashes, size)[at])
            at = at[hit]
            same = np.array([_plain(texts, words, a, size) == plain[i] for a, i in zip(at.tolist(), k.tolist())], bool)
            at, k = at[same], k[same]
            for text, i in zip((np.searchsorted(words.first, at, "right") - 1).tolist(), k.tolist()):
                items[text] |= owners[i]
            starts.append(at)
            sizes.append(np.full(len(at), size))
        return covered(np.concatenate(starts), np.concatenate(sizes), len(hashes)), items


def _plain(texts: Texts, words: Words, place: int, size: int) -> bytes:
    spans = zip(words.starts[place : place + size].tolist(), words.ends[place : place + size].tolist())
    return b" ".join(texts.data[a:b].tobytes() for a, b in spans).lower()


def window_sets(benchmark: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text", most: int = SET_BYTES) -> list:
    """Broadcast ``WindowSet``s that hold every window of the benchmark, each from at most about ``most``
    bytes of text. Null texts have no windows; a null id counts as an empty one."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).collect()[0][0]
    n = -(-size // most)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, n)))
    return [spark.sparkContext.broadcast(WindowSet([tuple(r) for r in items.where(part == i).collect()], width)) for i in range(n)]


def _found(text: Column, windows) -> Column:
    kind = "struct<n_words: long, hit: array<int>, items: array<string>>"

    @arrow_udf(kind)
    def scan(column: pa.Array) -> pa.Array:
        n_words, hit, items = [], [], []
        for texts in pieces(column):
            words = words_of(texts, LETTERS_DIGITS)
            inside, found = windows.value.hits(texts, words)
            at = np.flatnonzero(inside)
            cuts = np.searchsorted(at, words.first)
            n_words += words.counts.tolist()
            hit += [(at[a:b] - f).tolist() for a, b, f in zip(cuts[:-1], cuts[1:], words.first)]
            items += [sorted(x) for x in found]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], ["n_words", "hit", "items"]
        )

    return scan(text)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text", most: int = SET_BYTES
) -> DataFrame:
    """``(<id_col>, n_words, hit, items)`` per row: its number of words, the places of the words that lie in
    a benchmark window, and the ids (as sorted strings) of the items found.

    Null and empty texts have no words. Repeated rows give repeated rows; other columns are left out. An
    empty benchmark hits nothing."""
    sets = window_sets(benchmark, width, text_col="text", most=most) or [docs.sparkSession.sparkContext.broadcast(WindowSet([], width))]
    scans = docs.select(F.col(id_col), *[_found(F.col(text_col), s).alias(f"_{i}") for i, s in enumerate(sets)])
    if len(sets) == 1:
        return scans.select(id_col, "_0.n_words", "_0.hit", "_0.items")
    every = lambda field: F.array_sort(F.array_distinct(F.flatten(F.array(*[f"_{i}.{field}" for i in range(len(sets))]))))
    return scans.select(id_col, "_0.n_words", every("hit").alias("hit"), every("items").alias("items"))


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows in whose text a benchmark window occurs."""
    for windows in window_sets(benchmark, width):
        docs = docs.where(F.size(_found(F.col(text_col), windows)["hit"]) == 0)
    return docs


def _cut_out(text: Column, windows) -> Column:
    @arrow_udf("string")
    def cut(column: pa.Array) -> pa.Array:
        out = []
        for texts in pieces(column):
            words = words_of(texts, LETTERS_DIGITS)
            inside, _ = windows.value.hits(texts, words)
            data = texts.data.tobytes()
            for i in range(texts.size):
                a, b = int(words.first[i]), int(words.first[i + 1])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[a:b], [False]]).astype(np.int8)))
                kept, at = [], int(texts.bounds[i])
                for x, y in edges.reshape(-1, 2):
                    kept.append(data[at : words.starts[a + x]])
                    at = int(words.ends[a + y - 1])
                out.append(b"".join([*kept, data[at : texts.bounds[i + 1]]]).decode())
        return pa.array(out, pa.string())

    return cut(text)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its texts; each run of hit words goes with what
    stands between them. Rows and other columns stay, and so does a null text."""
    for windows in window_sets(benchmark, width):
        docs = docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), _cut_out(F.col(text_col), windows)))
    return docs
