"""Near-duplicates by SimHash: fingerprints, pigeonring candidates, and groups of linked documents.

Two fingerprints link when at most ``max_bits`` of their 64 bits differ. With the bits cut into four
segments on a ring, any such pair has a segment from which every chain of consecutive segments differs
in no more bits than its share of ``max_bits`` (pigeonring principle). The first two segments of that
chain make the key under which candidates meet: 32 bits that are equal, or equal but for the bits that
a chain of two may differ in. Within a key, longer chains are checked next and the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.components import components
from skyward.llm.words import pieces
from skyward.session import materialize

SEGMENTS, WIDTH = 4, 16
#: Most fingerprints of one key that a task compares; larger keys are cut into blocks.
BLOCK = 4096


def _votes(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle hashes have it."""
    plain = b" ".join(text.lower().split())
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(plain)]])
    if len(starts) > shingle:
        starts, ends = starts[: len(starts) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    hash_of = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 16):
        spans = zip(starts[i : i + (1 << 16)].tolist(), ends[i : i + (1 << 16)].tolist())
        hashes = np.array([hash_of(plain[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long.

    A-Z are lower-cased, words are runs of characters other than blank, tab and line ends, and every
    run of ``shingle`` words counts once per occurrence, hashed with XXH64 (seed 42). A text with fewer
    words is one shingle; a null text or one without words has fingerprint 0."""

    @arrow_udf("long")
    def bits(column: pa.Array) -> pa.Array:
        found = []
        for part in pieces(column):
            data = part.data.tobytes()
            found += [_votes(data[a:b], shingle) for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64), pa.int64())

    return bits(text)


def _keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(key, turned)``: every fingerprint under each key where it can meet a linked one.

    ``turned`` is the fingerprint rotated so that the key's first segment is lowest; the key holds that
    segment's number in its lowest two bits and the first two segments above. Up to three differing bits
    leave no difference in the first segment and at most one in a chain of two. Of two fingerprints that
    differ in one bit of the second segment, the one that has the bit also goes under the key without it."""
    turns = [F.struct(F.lit(0).cast("long").alias("i"), F.col("fp").alias("turned"))]
    for i in range(1, SEGMENTS):
        turned = F.shiftrightunsigned("fp", i * WIDTH).bitwiseOR(F.shiftleft("fp", 64 - i * WIDTH))
        turns.append(F.struct(F.lit(i).cast("long").alias("i"), turned.alias("turned")))
    cut = prints.select(F.explode(F.array(*turns)).alias("r")).select("r.*", F.col("r.turned").bitwiseAND(0xFFFFFFFF).alias("low"))
    lows = F.array("low")
    if 2 * max_bits // SEGMENTS:
        bits = F.array(*[F.lit(1 << (WIDTH + b)).cast("long") for b in range(WIDTH)])
        held = F.filter(bits, lambda m: F.col("low").bitwiseAND(m) != 0)
        lows = F.concat(lows, F.transform(held, lambda m: F.col("low").bitwiseXOR(m)))
    return cut.select(F.explode(lows).alias("low"), "i", "turned").select((F.col("low") * 4 + F.col("i")).alias("key"), "turned")


def _close(one: np.uint64 | np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs keep the budget of every chain from the key's segment on, the full ring last."""
    differ = one ^ others
    left = np.arange(len(differ))
    for chain in range(1, SEGMENTS + 1):
        mask = np.uint64((1 << (chain * WIDTH)) - 1)
        left = left[np.bitwise_count(differ[left] & mask) <= chain * max_bits // SEGMENTS]
    out = np.zeros(len(differ), bool)
    out[left] = True
    return out


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever close pairs connect. A member leaves the search when it is reached, so
    there are fewer links than members, however many pairs are close."""
    left, links = members, []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            start = front.pop()
            near = _close(start, left, max_bits)
            links += [(start, x) for x in left[near]]
            front += list(left[near])
            left = left[~near]
    return links


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64())])


def _links(keys: np.ndarray, members: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links ``(a, b)`` inside each run of equal keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(keys)]]))
    pairs = first[sizes == 2]
    pairs = pairs[_close(members[pairs], members[pairs + 1], max_bits)]
    a, b, segment = [members[pairs]], [members[pairs + 1]], [keys[pairs] & 3]
    for i, n in zip(first[sizes > 2], sizes[sizes > 2]):
        if found := _spanning_links(members[i : i + n], max_bits):
            x, y = np.array(found, np.uint64).T
            a.append(x)
            b.append(y)
            segment.append(np.full(len(x), keys[i] & 3))
    up = (np.concatenate(segment) * WIDTH).astype(np.uint64)
    down = (np.uint64(64) - up) & np.uint64(63)
    back = [((x << up) | (x >> down)).view(np.int64) for x in (np.concatenate(a), np.concatenate(b))]
    return pa.RecordBatch.from_arrays([pa.array(back[0]), pa.array(back[1]), pa.nulls(len(up), pa.int64())], schema=_FOUND)


def _put_off(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(members.view(np.int64)), pa.nulls(len(keys), pa.int64()), pa.array(keys)], schema=_FOUND)


def _compare(max_bits: int, most: int):
    """For rows sorted by key: links ``(a, b, null)``. Keys of over ``most`` members aren't compared and
    never held whole; their rows come back as ``(turned, null, key)``."""

    def whole_keys(keys: np.ndarray, members: np.ndarray, over: int | None) -> Iterator[pa.RecordBatch]:
        _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
        large = (n[back] > most) | (keys == over if over is not None else False)
        if large.any():
            yield _put_off(keys[large], members[large])
        if not large.all():
            yield _links(keys[~large], members[~large], max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members, over = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last:
                yield from whole_keys(keys[:last], members[:last], over)
                keys, members = keys[last:], members[last:]
            if len(keys) > most or over == keys[0]:
                over = int(keys[0])
                yield _put_off(keys, members)
                keys, members = keys[:0], members[:0]
        if len(keys):
            yield from whole_keys(keys, members, over)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: links between the distinct values of ``prints.fp`` that differ in at most ``max_bits``
    bits; enough of them to connect all that such pairs connect.

    Keys with more than ``block`` fingerprints are cut into blocks, and every two blocks of a key are
    compared by a task of their own."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    kind = "a long, b long, key long"
    keys = _keys(prints.select("fp").distinct(), max_bits).repartition("key").sortWithinPartitions("key")
    found = materialize(keys.mapInArrow(_compare(max_bits, block), kind), "simhash-links")
    links, rest = found.where("b is not null").select("a", "b"), found.where("b is null").select("key", F.col("a").alias("turned"))
    if rest.isEmpty():
        return links
    sizes = rest.groupBy("key").agg(F.ceil(F.count("*") * 2 / F.lit(block)).cast("int").alias("n"))
    mine = F.pmod(F.xxhash64("turned"), F.col("n")).cast("int")
    blocks = rest.join(sizes, "key").select("key", "turned", mine.alias("i"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"))
    pair = F.xxhash64("key", F.least("i", "j"), F.greatest("i", "j"))
    blocks = blocks.select((F.shiftleft(pair, 2) + F.col("key").bitwiseAND(3)).alias("key"), "turned")
    more = blocks.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(max_bits, 1 << 62), kind)
    return links.unionByName(more.select("a", "b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(<id_col>, fp, component_id)``: one row per document with its fingerprint and its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest id that links reach, the document's own included. Repeated rows give repeated rows. A row
    without an id belongs to its group but never names it, so a group of such rows has a null
    ``component_id``. Texts that are null or without words have fingerprint 0 and form one group. Other
    columns are ignored. An empty table gives no rows."""
    return _grouped(docs, id_col, text_col, shingle, max_bits).select(F.col("id").alias(id_col), "fp", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``(id, text_hash, fp, root, component_id)`` per row of ``docs``; rows of one group share ``root``, a fingerprint."""
    text = F.col(text_col)
    prints = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle).alias("fp")), "fingerprints")
    roots = components(fingerprint_links(prints, max_bits))
    per_print = prints.groupBy("fp").agg(F.min("id").alias("least"))
    rooted = per_print.join(roots, per_print["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fp", "root", "component_id"), "fp")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest id.

    Rows without an id come after all others. Of rows that repeat the kept id and text, one stays. Texts that are
    null or without words are near-duplicates of each other, so one of them stays. An empty table gives no rows."""
    rows = materialize(_grouped(docs, id_col, text_col, shingle, max_bits).select("root", F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash").alias("row")), "duplicate-rows")
    first = rows.groupBy("root").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = rows.join(first, "root")
    gone = members.where("row != first").select(F.col("row.id").alias("_gone"), F.col("row.text_hash").alias("_hash")).distinct()
    same = lambda listed: docs[id_col].eqNullSafe(listed["_gone"]) & (F.xxhash64(docs[text_col]) == listed["_hash"])
    kept = docs.join(gone, same(gone), "left_anti")
    repeated = members.where("row = first").groupBy("row").count().where("count > 1").select(F.col("row.id").alias("_gone"), F.col("row.text_hash").alias("_hash"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once)
