"""How two tokenizers divide the same texts: groups of tokens with common ends, and which ids stand for which.

Both tokenizers end a token before a blank or line end that follows anything but white space, and between a
letter and a mark. Texts are cut there, and each different stretch is aligned once per worker. Inside a stretch,
a common end near the middle is sought by bisection, then both halves are treated alike; a part without a common
end is a group.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyward.llm.words import Texts, sums, texts_of
from skyward.session import materialize

#: Different stretches that a worker remembers at least, and at most twice as many; it only saves time.
STRETCHES = 150_000
#: Text aligned at once.
PART_BYTES = 1 << 20
#: Marks that a byte-level tokenizer never joins to a letter before them; an apostrophe can be.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Most pairs of ids whose counts are sent to every executor, at about 60 bytes each.
BROADCAST_PAIRS = 2_000_000
#: Bytes with which white space can end, inside and outside ASCII.
_SPACE_ENDS = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_OPENS, _LETTERS = (np.isin(np.arange(256), list(x.encode())) for x in (" \n", ascii_letters))


def common_groups(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Cuts two lists of ascending token ends, whose last ones are equal, at their common ends.

    Returns per group how many tokens of each list lie before its end."""
    groups = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        middle = (a0 + a1 - 1) // 2
        for step in range(a1 - a0):  # middle, one after, one before, ...
            i = middle + (step + 1) // 2 * (1 if step % 2 else -1)
            if not a0 <= i < a1 - 1:
                continue
            j = bisect_left(b, a[i], b0, b1 - 1)
            if j < b1 - 1 and b[j] == a[i]:
                todo += [(i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)]
                break
        else:
            groups.append((a1, b1))
    return groups


class Aligned(NamedTuple):
    """One stretch of text in both tokenizers. ``pairs`` has one entry per overlap of two tokens."""

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: list[int]


def aligned(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int], ids_b: int) -> Aligned:
    """``a1,a2|b1;a3|b2,b3`` for the ids of each group, and every pair of overlapping tokens as ``a * ids_b + b``."""
    if len(a) == 1 or len(b) == 1:
        return Aligned(f"{','.join(map(str, a))}|{','.join(map(str, b))};", len(a), len(b), 1, [x * ids_b + y for x in a for y in b])
    parts, i, j = [], 0, 0
    for x, y in common_groups(a_ends, b_ends):
        parts.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
        i, j = x, y
    ends = sorted({*a_ends, *b_ends})  # what lies between neighbouring ends belongs to one token of either
    pairs = [a[bisect_left(a_ends, e)] * ids_b + b[bisect_left(b_ends, e)] for e in ends]
    return Aligned(";".join(parts) + ";", len(a), len(b), len(parts), pairs)


def _byte_letters() -> dict[str, int]:
    """The letters of a byte-level vocabulary and their bytes: a byte that can be printed is its own letter,
    the others follow each other from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """``tokenizer_json`` defines a byte-level tokenizer (A); ``model`` is a sentencepiece model (B), which puts a
    blank before each text."""

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        told = json.loads(tokenizer_json)
        told["added_tokens"] = []  # their strings are plain text here
        self.a = Tokenizer.from_str(json.dumps(told))
        self.b = SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in t) for t, i in self.a.get_vocab().items() if letters.keys() >= {*t}}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.blank = self.b.piece_to_id("▁")
        split = told.get("pre_tokenizer") or {}
        self.divides = (
            told.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not any(re.search("[^▁]▁|\n", x) for x in names)
        )
        joined = {mark for x in names for mark in re.findall("(?<=[A-Za-z])[^A-Za-z]", x)}
        self.marks = np.isin(np.arange(256), [ord(x) for x in {*MARKS} - joined])
        self.known: dict[bytes, Aligned | None] = {}
        self.older: dict[bytes, Aligned | None] = {}

    def _learn(self, stretches: list[bytes]) -> None:
        """Aligns new stretches; None where a tokenizer changes the text.

        The model puts a blank before each text, which stands for that of the stretch. Another stretch follows a
        line end, which is always a token of its own, so that both can be taken off."""
        texts = [x.decode() for x in stretches]
        ids_a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = self.b.encode([x[1:] if x[0] == " " else f"\n{x}" for x in texts], num_threads=1)
        for stretch, a, b in zip(stretches, ids_a, ids_b):
            b = (b or [self.blank]) if stretch[0] == 0x20 else b[2:]  # an empty text gets no blank
            of_a, of_b = [self.a_bytes.get(i, b"") for i in a], [self.b_bytes[i] for i in b]
            same = b"".join(of_a) == stretch == b"".join(of_b)
            ends = [list(accumulate(map(len, x))) for x in (of_a, of_b)]
            self.known[stretch] = aligned(a, b, *ends, len(self.b_bytes)) if same else None

    def _starts(self, texts: Texts) -> np.ndarray:
        """Where stretches start; a text's start is one."""
        data, cut = texts.data, np.zeros(len(texts.data), bool)
        if self.divides:
            cut[1:] = _OPENS[data[1:]] & ~_SPACE_ENDS[data[:-1]] | self.marks[data[1:]] & _LETTERS[data[:-1]]
            cut[2:] |= _OPENS[data[2:]] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3)  # no white space has two bytes from C3 up
        cut[texts.bounds[:-1]] = True
        return np.flatnonzero(cut)

    def align(self, column: pa.Array, digest: bool = False) -> pa.StructArray:
        """``ALIGNMENT`` for each text, with ``digest`` the SHA-256 of its groups instead of them. A text that is
        null, empty, or given back changed by a tokenizer has no tokens."""
        filled = column.cast(pa.large_string()).fill_null("")
        texts = texts_of(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), filled, pa.scalar("", pa.large_string())))
        starts = self._starts(texts)
        offsets = np.append(starts, len(texts.data)).astype(np.int64)
        every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]).dictionary_encode()
        names, code = every.dictionary.to_pylist(), every.indices.to_numpy()
        if len(self.known) > STRETCHES:
            self.known, self.older = {}, self.known
        self.known.update((x, self.older[x]) for x in names if x in self.older and x not in self.known)
        self._learn([x for x in names if x not in self.known])
        told = [self.known[x] or Aligned("", 0, 0, 0, []) for x in names]
        first = np.searchsorted(starts, texts.bounds)
        changed = np.array([self.known[x] is None for x in names], bool)
        none = (sums(changed[code], first) > 0) | (pc.binary_length(filled).to_numpy() == 0)
        n_a, n_b, n_groups = (np.where(none, 0, sums(np.array([x[k] for x in told], np.int64)[code], first)) for k in (1, 2, 3))
        groups = pa.array([x.groups for x in told], pa.large_string()).take(every.indices)
        pairs = pa.array([x.pairs for x in told], pa.large_list(pa.int64())).take(every.indices)
        text_at = np.frombuffer(groups.buffers()[1], np.int64)[first] if len(groups) else first
        data = groups.buffers()[2] or b""
        pair_at, values = pairs.offsets.to_numpy()[first], pairs.values.to_numpy()
        joined, unique, times = [], [], []
        for i, empty in enumerate(none.tolist()):
            told_groups = memoryview(data)[text_at[i] : text_at[i + 1] - 1] if not empty else b""
            joined.append(sha256(told_groups).hexdigest() if digest and not empty else str(told_groups, "ascii"))
            found = np.unique(values[:0] if empty else values[pair_at[i] : pair_at[i + 1]], return_counts=True)
            unique.append(found[0])
            times.append(found[1])
        ends = pa.array(np.cumsum([0, *map(len, unique)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([values[:0], *x]), pa.int64())) for x in (unique, times)]
        n_links = np.where(none, 0, pair_at[1:] - pair_at[:-1])
        return pa.StructArray.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(joined, pa.string()), *lists],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
        )


ALIGNMENT = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, pairs: array<long>, times: array<long>>"


@lru_cache(maxsize=2)
def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner per worker process, with what it has learned from earlier tasks."""
    return Aligner(tokenizer_json, model)


def alignment(text: Column, tokenizer_json: str, model: bytes, digest: bool = False) -> Column:
    """Both tokenizers' tokens of a blank and the text, cut at their common ends: how many tokens of each, groups
    and links there are, the ids of every group as text (``digest``: the SHA-256 of that text; empty without tokens),
    and each linked pair of ids with how often it occurs."""

    @arrow_udf(ALIGNMENT)
    def align(column: pa.Array) -> pa.Array:
        own = aligner(tokenizer_json, model)
        bounds = texts_of(column).bounds
        parts, i = [], 0
        while i < len(column):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + PART_BYTES, "right")) - 1)
            parts.append(own.align(column[i:j], digest))
            i = j
        return pa.concat_arrays(parts) if parts else own.align(column, digest)

    return align(text)


def aligned_documents(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document how its tokens in both tokenizers meet, and how usual its pairs of linked ids are in all texts.

    Columns: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups' text; empty without tokens),
    ``n_best`` (links to the id that most documents link with the same id of A, ties included) and ``count_sum``
    (over all links, the number of documents that hold the pair). Null and empty texts, and texts that either
    tokenizer gives back changed, have no tokens: zeros. Repeated rows count each and give repeated rows; other
    columns are left out. An empty table gives no rows."""
    made = docs.select(F.col(id_col).alias("id"), alignment(F.col(text_col), tokenizer_json, model, digest=True).alias("s")).select("id", "s.*")
    made = materialize(made.withColumn("row", F.monotonically_increasing_id()), "aligned")
    ids_b = SentencePieceProcessor(model_proto=model).get_piece_size()
    counts = made.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = counts.withColumn("a", F.floor(F.col("pair") / ids_b))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    known = materialize(counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best")), "pair-counts")
    if known.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    held = made.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    usual = held.join(known, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return made.join(usual, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"),
    )
