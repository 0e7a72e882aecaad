"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. The cells' weights are then raked to one set of
targets after the other until all hold, and every document is kept with its cell's probability, drawn
from its id, so the kept tokens meet the targets and a repeated run keeps the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.common import BROADCAST_ROWS
from skyward.llm.words import NOT_BLANK, Texts, pieces, span_hashes, words_of
from skyward.session import materialize

_FEATURES = 256
_WHOLE = (1 << 15) - 1  # a stored profile's 1
_PROFILES_PER_TASK = 1 << 16
DIMENSIONS = ["source", "lang", "topic"]


def _profiles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of words, and the damped counts of their hashes in ``_FEATURES`` bins, of length 1."""
    words = words_of(texts, NOT_BLANK)
    bins = (span_hashes(texts.data, words.starts, words.ends) >> np.uint64(56)).astype(np.int64)
    text = np.repeat(np.arange(texts.size), words.counts)
    counts = np.log1p(np.bincount(text * _FEATURES + bins, minlength=texts.size * _FEATURES).reshape(-1, _FEATURES))
    return words.counts, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _stored_profiles(docs: DataFrame, text_col: str) -> DataFrame:
    """The profiles of all different texts with words, one row each, as whole numbers whose sums don't depend on their order."""

    @arrow_udf("binary")
    def profile(column: pa.Array) -> pa.Array:
        found = [np.rint(x * _WHOLE).astype(np.int16) for _, x in map(_profiles, pieces(column))]
        return pa.array([row.tobytes() if row.any() else None for x in found for row in x], pa.binary())

    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("h"), profile(F.col(text_col)).alias("profile"))
    stored = materialize(texts.dropDuplicates(["h"]).select("profile").where("profile is not null"), "topic-profiles")
    return stored.coalesce(max(1, -(-stored.count() // _PROFILES_PER_TASK)))


def _around(profiles: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centre the number of profiles nearest to it, and their sums and sums of squares in every bin."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(centres), _FEATURES))  # whole numbers below 2^53, so exact
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int16).reshape(-1, _FEATURES).astype(float)
            mine = ((x @ centres.T).argmax(axis=1) == np.arange(len(centres))[:, None]).astype(float)
            sums += np.stack([np.repeat(mine.sum(axis=1)[:, None], _FEATURES, axis=1), mine @ x, mine @ x**2])
        place = np.arange(len(centres) * _FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, *sums.reshape(3, -1).astype(np.int64))], names=["place", "n", "total", "squares"])

    parts = profiles.mapInArrow(add, "place long, n long, total long, squares long")
    found = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).orderBy("place").toArrow()
    n, total, squares = (found.column(c).to_numpy().astype(float).reshape(-1, _FEATURES) for c in ("n", "total", "squares"))
    return n[:, 0], total, squares


def _of_length_one(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_topics(docs: DataFrame, text_col: str = "text", topics: int = 8, passes: int = 20) -> np.ndarray:
    """Centres of word profiles by k-means over all different texts.

    It starts from one centre and splits those whose texts differ most, along the word bin in which they do, until there
    are ``topics``. Up to ``passes`` passes then settle the centres, and a few do after each earlier split."""
    profiles = _stored_profiles(docs, text_col)
    if profiles.isEmpty():
        return np.zeros((1, _FEATURES))
    centres = np.ones((1, _FEATURES))
    while True:
        for _ in range(passes if len(centres) >= topics else 3):
            n, total, squares = _around(profiles, centres)
            before, centres = centres, np.where(n[:, None] > 0, _of_length_one(total), centres)
            if np.abs(centres - before).max() < 1e-3:
                break
        size = np.maximum(n, 1)[:, None]
        spread = np.maximum(squares / size - (total / size) ** 2, 0)
        differ = n * spread.sum(axis=1)
        chosen = [k for k in np.argsort(-differ, kind="stable")[: topics - len(centres)] if differ[k] > 0]
        if not chosen:
            return centres
        apart = np.zeros((len(chosen), _FEATURES))
        widest = spread[chosen].argmax(axis=1)
        apart[np.arange(len(chosen)), widest] = np.sqrt(spread[chosen, widest]) / _WHOLE
        others = centres[chosen] - apart
        centres[chosen] += apart
        centres = _of_length_one(np.concatenate([centres, others]))


def topic_and_size(text: Column, centres: np.ndarray) -> Column:
    """``topic``, the number of the centre nearest to the text's words, and ``n_tokens``, its words."""

    @arrow_udf("struct<topic: int, n_tokens: long>")
    def assign(column: pa.Array) -> pa.Array:
        found = [(n, (profile @ centres.T).argmax(axis=1)) for n, profile in map(_profiles, pieces(column))]
        topic = np.concatenate([np.zeros(0, np.int64), *[t for _, t in found]])
        size = np.concatenate([np.zeros(0, np.int64), *[n for n, _ in found]])
        return pa.StructArray.from_arrays([pa.array(topic.astype(np.int32)), pa.array(size.astype(np.int64))], ["topic", "n_tokens"])

    return assign(text)


def damped_targets(tokens: dict[str, float], power: float = 0.9) -> dict[str, float]:
    """Shares in proportion to the tokens to a power below 1, which lifts small values."""
    raised = {k: v**power for k, v in tokens.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: np.ndarray, index: np.ndarray, targets: list[np.ndarray], keep: float = 1.0, rounds: int = 500, close: float = 1e-6) -> np.ndarray:
    """Probabilities for ``cells`` (tokens) with which every dimension's shares meet its targets and ``keep`` of all
    tokens stay. ``index[d]`` has each cell's value of dimension d. Where a target asks for more tokens than there
    are, all of them stay and the total falls short by as much."""
    chance = np.full(len(cells), keep)
    for _ in range(rounds):
        off = 0.0
        for place, target in zip(index, targets):
            now = np.bincount(place, cells * chance, len(target))
            wanted = np.where(now > 0, target, 0) * keep * cells.sum() / max(target[now > 0].sum(), 1e-12)
            changed = np.minimum(1, chance * np.divide(wanted, now, out=np.ones(len(now)), where=now > 0)[place])
            off = max(off, np.abs(changed - chance).max(initial=0))
            chance = changed
        if off < close:
            break
    return chance


def cell_of(columns: list[Column]) -> Column:
    """A 64-bit key of the values in ``DIMENSIONS``, given as strings."""
    return F.xxhash64(*columns)


def keep_probabilities(tokens: DataFrame, targets: dict[str, dict[str, float]] | None, power: float, keep: float) -> DataFrame:
    """``(cell, probability)`` for every cell of ``tokens``, which has ``DIMENSIONS`` as strings and ``n_tokens``,
    a row per cell. Every value has its own target; only those that given targets leave out share one."""
    cells = tokens.where("n_tokens > 0").select(cell_of([F.col(d) for d in DIMENSIONS]).alias("cell"), *DIMENSIONS, "n_tokens").toArrow().combine_chunks()
    size = cells.column("n_tokens").to_numpy().astype(float)
    index, shares = [], []
    for d in DIMENSIONS:
        coded = pa.array(cells.column(d).to_pylist(), pa.string()).dictionary_encode()
        names, place = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        aim = (targets or {}).get(d) or damped_targets(dict(zip(names, np.bincount(place, size, len(names)))), power)
        place = np.where(np.array([k in aim for k in names], bool)[place], place, len(names))
        share = np.array([*[aim.get(k, 0.0) for k in names], 0.0])
        rest = size[place == len(names)].sum() / max(size.sum(), 1)  # values without a target keep the share that they have
        share *= (1 - rest) / max(share.sum(), 1e-12)
        share[-1] = rest
        index.append(place)
        shares.append(share)
    chance = rake(size, np.array(index), shares, keep)
    found = tokens.sparkSession.createDataFrame(pa.table({"cell": cells.column("cell"), "probability": pa.array(chance, pa.float64())}))
    return F.broadcast(found) if len(chance) <= BROADCAST_ROWS else found


def draw(id_col: Column, text: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone, or on the text where there is no id."""
    return F.pmod(F.coalesce(F.xxhash64(F.when(id_col.isNotNull(), id_col.cast("string")), F.when(id_col.isNull(), text))), F.lit(1 << 40)) / float(1 << 40)


def mix(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, power: float = 0.9, topics: int = 8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with all its columns and ``_mix``: ``topic``, ``n_tokens``, ``probability``, ``kept``.
    A column that is called ``_mix`` already is replaced; any other name is left alone.

    ``targets`` gives token shares by dimension (``source``, ``lang``, ``topic``) and value; a dimension without
    them gets ``damped_targets`` of all its values. About ``keep`` of all tokens stay. Null values of a dimension
    count as one value, as do those that given targets leave out. Texts without words are kept. Rows with the same id are kept or left together."""
    centres = fit_topics(docs, text_col, topics)
    seen = topic_and_size(F.col(text_col), centres)
    sized = docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), seen.alias("t"))
    tokens = sized.groupBy("source", "lang", F.col("t.topic").cast("string").alias("topic")).agg(F.sum("t.n_tokens").alias("n_tokens"))
    cells = keep_probabilities(materialize(tokens, "mixture-tokens"), targets, power, keep)
    # The row travels as one struct, so no column of it can clash with those added here.
    kept_columns = [F.col(f"`{c}`") for c in docs.columns if c != "_mix"]
    named = [F.coalesce(F.col(d).cast("string"), F.lit("")) for d in DIMENSIONS[:2]]
    rows = docs.select(F.struct(*kept_columns).alias("row"), *[c.alias(d) for c, d in zip(named, DIMENSIONS)], seen.alias("seen"), draw(F.col(id_col), F.col(text_col)).alias("draw"))
    joined = rows.withColumn("cell", cell_of([F.col("source"), F.col("lang"), F.col("seen.topic").cast("string")])).join(cells, "cell", "left")
    chance = F.coalesce("probability", F.lit(1.0))
    return joined.select("row.*", F.struct("seen.topic", "seen.n_tokens", chance.alias("probability"), (F.col("draw") < chance).alias("kept")).alias("_mix"))
