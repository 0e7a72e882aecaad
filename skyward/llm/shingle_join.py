"""Documents with nearly the same word shingles: an exact Jaccard join that keeps groups, not pairs.

Equal sets are one set from the start. Two sets of similarity s share most of the tokens with the smallest
hashes, so each set offers those as keys; a set that shares too few of its keys with others has no partner
and leaves. The others are told apart by runs of neighbouring tokens, which sets hardly ever share by chance,
however many texts there are. So they fall apart into small candidate groups, whose sets are sent whole, once
each, to a task that searches the group with a tree of signatures (``signature_tree``).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.components import components
from skyward.llm.signature_tree import SignatureTree
from skyward.llm.words import NOT_BLANK, Texts, mixed, pieces, span_hashes, whole_windows, window_hashes, words_of
from skyward.session import materialize

#: Most tokens of a candidate group that one task holds; larger groups are cut into blocks.
GROUP_TOKENS = 1 << 22
#: Most sets whose digests are sent to every executor, at about 100 bytes each.
BROADCAST_SETS = 1_000_000
#: Most tokens in a run. Longer runs are rarer, but a difference between two sets breaks more of them.
MOST_RUN = 5


def distinct_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes per text: all of them, and the bounds of each text's part.

    A text of fewer than ``width`` words is one shingle, one without words has none."""
    words = words_of(texts, NOT_BLANK)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    tokens, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, width + 1):
        if size < width:
            owner = np.flatnonzero(words.counts == size)
            at = words.first[owner]
        else:
            at = whole_windows(words.first, size)
            owner = np.searchsorted(words.first, at, "right") - 1
        if len(at):
            tokens.append(window_hashes(hashes, size)[at])
            owners.append(owner)
    token, owner = np.concatenate(tokens), np.concatenate(owners)
    order = np.lexsort((token, owner))
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    token, owner = token[new], owner[new]
    return token, np.searchsorted(owner, np.arange(texts.size + 1))


def _spare(n: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens of a set of ``n`` may be missing in a similar one."""
    return n - -(-percent * n // 100)


def _keys_in_common(n: np.ndarray, percent: int) -> np.ndarray:
    """How many keys two similar sets share at least, by the size of the smaller one. More of them tell more
    sets without a partner, but make each set offer more keys."""
    return np.minimum(1 + _spare(n, percent) // 2, n - _spare(n, percent))


def _sets(text: Column, width: int, keys_for: int | None = None) -> Column:
    """``struct<n, digest, short, tokens, needed>``: the number of distinct shingles, a digest of their set, its
    first 64 bits, and the tokens in ascending order.

    With ``keys_for``, a percentage, only the first tokens: those among which similar sets share ``needed``
    or more."""

    @arrow_udf("struct<n: long, digest: binary, short: long, tokens: array<long>, needed: long>")
    def make(column: pa.Array) -> pa.Array:
        counts, lengths, digests, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], [np.zeros(0, np.uint64)]
        for texts in pieces(column):
            token, bounds = distinct_shingles(texts, width)
            n = np.diff(bounds)
            kept = np.minimum(n, _spare(n, keys_for) + _keys_in_common(n, keys_for)) if keys_for else n
            digests += [blake2b(token[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            tokens.append(token[np.arange(len(token)) < np.repeat(bounds[:-1] + kept, n)])
            counts.append(n)
            lengths.append(kept)
        n = np.concatenate(counts)
        needed = _keys_in_common(n - _spare(n, keys_for), keys_for) if keys_for else n
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(digests, pa.binary()), pa.array(np.frombuffer(b"".join(digests), np.int64)[::2]), lists, pa.array(needed)],
            ["n", "digest", "short", "tokens", "needed"],
        )

    return make(text)


def run_keys(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of sorted tokens, hashes of runs of neighbours of which two similar sets share at least one, and the
    bounds of each set's part. The first token follows on the last.

    A token that only one set has breaks every run that holds it there, one that only the other has breaks one run
    less; ``size`` is such that no more than this share of the runs can break."""
    size = max(k for k in range(1, MOST_RUN + 1) if k == 1 or k * (100 - percent) < 100)
    n = np.diff(bounds)
    kept = np.minimum(n, size * (100 - percent) * n // 100 + 1)
    ends = np.concatenate([[0], np.cumsum(kept)])
    first, length = np.repeat(bounds[:-1], kept), np.repeat(n, kept)
    at = np.arange(ends[-1]) - np.repeat(ends[:-1], kept)
    keys = np.zeros(len(at), np.uint64)
    for k in range(size):
        keys = mixed(keys + tokens[first + (at + k) % length])
    return keys, ends


def _run_keys(tokens: Column, percent: int) -> Column:
    @arrow_udf("array<long>")
    def make(column: pa.Array) -> pa.Array:
        bounds = column.offsets.to_numpy().astype(np.int64)
        keys, ends = run_keys(column.flatten().to_numpy().view(np.uint64), bounds - bounds[0], percent)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64)))

    return make(tokens)


def _with_partners(made: DataFrame) -> DataFrame:
    """``(short)``: the sets that share enough keys with others to have a partner.

    Sets go by the first 64 bits of their digests. Should two sets share them, both stay wherever one does."""
    keyed = made.select("short", F.explode("tokens").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1").select("key")
    mine = keyed.join(shared, "key").groupBy("short").agg(F.size(F.collect_set("key")).alias("keys"))
    needed = made.groupBy("short").agg(F.min("needed").alias("needed"))
    return mine.join(needed, "short").where("keys >= needed").select("short")


def _groups(whole: DataFrame, percent: int) -> DataFrame:
    """``(set, root)``: groups of the sets of ``whole(set, tokens)`` outside which no set has a partner; sets without
    one are left out."""
    runs = whole.select("set", F.explode(_run_keys(F.col("tokens"), percent)).alias("key"))
    first = runs.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("last")).where("a < last").select("key", "a")
    return components(runs.join(first, "key").select("a", F.col("set").alias("b"))).withColumnRenamed("node", "set")


def _search(percent: int):
    """Links ``(a, b)`` inside each run of rows ``(key, set, tokens)`` with the same key."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def found(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        links = SignatureTree(sets, percent).links() if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([names[x[k]] for x in links], pa.int64()) for k in (0, 1)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names, sets = None, [], []
        for batch in batches:
            tokens = batch.column(2)
            ends = tokens.offsets.to_numpy()
            values = tokens.values.to_numpy().view(np.uint64)
            for i, (key, name) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if key != now:
                    if names:
                        yield found(names, sets)
                    now, names, sets = key, [], []
                names.append(name)
                sets.append(values[ends[i] : ends[i + 1]].copy())
        if names:
            yield found(names, sets)

    return run


def _links(texts: DataFrame, members: DataFrame, width: int, percent: int, most: int) -> DataFrame:
    """Links between the sets of ``members(digest, set)``, each candidate group searched on its own."""
    if members.count() <= BROADCAST_SETS:
        members = F.broadcast(members)
    whole = texts.select(_sets(F.col("text"), width).alias("s")).select("s.n", "s.digest", "s.tokens").join(members, "digest")
    whole = materialize(whole.dropDuplicates(["set"]).select("set", "n", "tokens"), "shingle-candidates")
    placed = materialize(whole.select("set", "n").join(_groups(whole, percent), "set"), "shingle-groups")
    sizes = placed.groupBy("root").agg(F.sum("n").alias("tokens"))
    blocks = F.when(F.col("tokens") <= most, 1).otherwise(F.ceil(2 * F.col("tokens") / most)).cast("int")
    placed = placed.join(sizes.select("root", blocks.alias("blocks")), "root").select(
        "set", "root", "blocks", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("i")
    )
    pairs = whole.join(placed, "set").select("root", "set", "tokens", "i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    keyed = pairs.select(F.xxhash64("root", F.least("i", "j"), F.greatest("i", "j")).alias("key"), "set", "tokens")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_search(percent), "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)``: one row per document with the size of its set of distinct
    ``width``-word shingles and the smallest id that links reach, its own included.

    A-Z are lower-cased and words are runs of characters other than blank, tab and line ends. A text with
    fewer words is one shingle. Two documents link when 100 times the intersection of their sets is at least
    ``percent`` times the union; no such link is lost. Texts that are null or without words have an empty set,
    link with nothing and keep their own id. Repeated rows give repeated rows. A row without an id belongs to
    its group but never names it. Other columns are ignored. An empty table gives no rows."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must be 50 to 100")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = texts.select("id", _sets(F.col("text"), width, percent).alias("s")).select("id", "s.*")
    made = materialize(made.withColumn("row", F.monotonically_increasing_id()), "shingle-keys")
    classes = made.where("n > 0").groupBy("digest").agg(F.min("row").alias("set"), F.min("id").alias("least"), F.max("n").alias("n"), F.min("short").alias("short"))
    classes = materialize(classes, "shingle-sets")
    members = materialize(classes.join(_with_partners(made.where("n > 0")), "short").select("digest", "set"), "shingle-members")
    links = materialize(_links(texts, members, width, percent, group_tokens), "shingle-links")
    rooted = classes.join(components(links).withColumnRenamed("node", "set"), "set", "left").select("digest", "least", F.coalesce("root", "set").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("digest", "component_id")
    every = made.select("id", "n", "digest").join(named, "digest", "left")
    return every.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
