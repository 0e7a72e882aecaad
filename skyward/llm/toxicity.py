"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary labelled texts.

A model gives a word the discounted number of different neighbours (the word before with the one after) that
it has in its class, which keeps many copies of one text from lending their words weight. What the discount
frees goes to a backoff that both classes share, counted over both, so a rare word is judged by what all texts
say of it. Every counted word has its log-likelihood difference; that of a word in neither class is the zero.
A text is scored by the sum over all its words, by its most telling word, and by how much likelier it is with
a small part of toxic words than without.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.common import BROADCAST_ROWS, with_labels
from skyward.llm.words import LETTERS_DIGITS, Lookup, mixed, pieces, span_hashes, sums, words_of
from skyward.session import materialize

DISCOUNT = 0.75
#: The part of its words that a toxic text is taken to draw from the toxic model.
PART = 0.01
#: Words that are sent to every executor, about 16 MB: those with most neighbours. All others are joined.
HELD = 1_000_000
#: Parts of the labelled texts; each is judged by counts of the others when probabilities are fitted.
FOLDS = 4
#: Most labelled texts on which log-likelihood differences are turned into probabilities.
FIT_ROWS = 20_000
#: Text whose words and neighbours are made distinct at once.
PAIR_BYTES = 1 << 21


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words with their neighbours in each run of texts, by the bit in the last column of ``batches``."""
    for batch in batches:
        bits = batch.column(1).to_numpy()
        done = 0
        for texts in pieces(batch.column(0), PAIR_BYTES, pc.utf8_lower):
            words = words_of(texts, LETTERS_DIGITS)
            word = span_hashes(texts.data, words.starts, words.ends)
            before = np.concatenate([np.zeros(1, np.uint64), word])[: len(word)]
            before[words.first[:-1][words.counts > 0]] = 0
            after = np.concatenate([word[1:], np.zeros(1, np.uint64)])[: len(word)]
            after[words.first[1:][words.counts > 0] - 1] = 0
            beside = mixed(before * np.uint64(5) + after) >> np.uint64(24)  # 40 bits tell a word's neighbours apart and take less room
            bit = np.repeat(bits[done : done + texts.size], words.counts)
            done += texts.size
            for one in np.unique(bit):
                mine = np.flatnonzero(bit == one)
                at = mine[np.unique(mixed(word[mine] * np.uint64(3) + beside[mine]), return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(word[at].view(np.int64)), pa.array(beside[at].view(np.int64)), pa.array(bit[at])], ["word", "beside", "seen"])


def _count(known: DataFrame) -> DataFrame:
    """Per word, ``toxic`` and ``plain``: how many different neighbours it has in toxic and in ordinary texts, first over all
    texts and then without those of each fold."""
    bit = F.pow(F.lit(2), F.col("_fold") + FOLDS * F.col("_label")).cast("int")
    pairs = known.select("text", bit.alias("bit")).mapInArrow(_pairs, "word long, beside long, seen int")
    pairs = pairs.groupBy("word", "beside").agg(F.bit_or("seen").alias("seen"))
    every = (1 << FOLDS) - 1
    masks = [every, *[every - (1 << fold) for fold in range(FOLDS)]]
    number = lambda shift: F.array(*[F.count_if(F.col("seen").bitwiseAND(mask << shift) != 0) for mask in masks])
    return pairs.groupBy("word").agg(number(FOLDS).alias("toxic"), number(0).alias("plain"))


def _columns(rows: DataFrame) -> list[np.ndarray]:
    table = rows.toArrow()
    return [table.column(i).to_numpy() for i in range(table.num_columns)]


def _evidence(counts: DataFrame, held: int) -> tuple[Lookup, DataFrame | None]:
    """The log-likelihood difference (toxic less ordinary) of every counted word: of the ``held`` words with most
    neighbours for lookup, and, if there are others, of all as ``(word, evidence)``."""
    sizes = counts.agg(F.sum("toxic"), F.count_if(F.col("toxic") > 0), F.sum("plain"), F.count_if(F.col("plain") > 0), F.count("*")).collect()[0]
    n_toxic, types_toxic, n_plain, types_plain, types = (float(max(1, x or 0)) for x in sizes)
    shared = (F.col("toxic") + F.col("plain") + 1) / F.lit(n_toxic + n_plain + types)

    def relative(count: str, n_types: float) -> Column:  # to the probability of a word in neither class
        return 1 + F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / (DISCOUNT * n_types * shared)

    difference = F.log(relative("toxic", types_toxic) / relative("plain", types_plain))
    known = counts.select("word", (F.col("toxic") + F.col("plain")).alias("n"), difference.alias("evidence"))
    if types > held:
        known = materialize(known, "toxicity-evidence")
    word, evidence = _columns(known.orderBy(F.desc("n"), "word").limit(held).select("word", "evidence"))
    return Lookup(word.view(np.uint64), evidence), known.select("word", "evidence") if types > held else None


def _compare(text: Column, evidence, others: bool) -> Column:
    """``n``, the words of a text; the sum, the largest (at least 0) and the likelihood of a toxic part from the
    words in ``evidence``; and, if ``others``, the words that it lacks with their numbers."""

    @arrow_udf("struct<n: long, total: double, most: double, part: double, others: array<struct<word: long, times: long>>>")
    def compare(column: pa.Array) -> pa.Array:
        found = []
        for texts in pieces(column, change=pc.utf8_lower):
            words = words_of(texts, LETTERS_DIGITS)
            hashes = span_hashes(texts.data, words.starts, words.ends)
            at, k = evidence.value.find(hashes)
            value = np.zeros(len(hashes))
            value[at] = evidence.value.values[k]
            most = np.maximum.reduceat(np.append(value, 0), words.first[:-1])
            rest = np.ones(len(hashes), bool) if others else np.zeros(len(hashes), bool)
            rest[at] = False
            rest = np.flatnonzero(rest)
            text_of = np.searchsorted(words.first, rest, "right") - 1
            order = np.lexsort((hashes[rest], text_of))
            word, text_of = hashes[rest][order], text_of[order]
            new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text_of[1:] != text_of[:-1]))[: len(word)])
            lists = pa.StructArray.from_arrays([pa.array(word[new].view(np.int64)), pa.array(np.diff(np.append(new, len(word))))], ["word", "times"])
            bounds = pa.array(np.searchsorted(text_of[new], np.arange(texts.size + 1)).astype(np.int32))
            found.append(pa.StructArray.from_arrays([
                pa.array(words.counts), pa.array(sums(value, words.first)), pa.array(np.where(words.counts > 0, np.maximum(most, 0), 0)),
                pa.array(sums(np.log1p(PART * np.expm1(value)), words.first)), pa.ListArray.from_arrays(bounds, lists),
            ], ["n", "total", "most", "part", "others"]))
        return pa.concat_arrays(found)

    return compare(text)


def _compared(rows: DataFrame, evidence, others: DataFrame | None) -> DataFrame:
    """``rows`` with ``whole``, ``most`` and ``part`` in place of ``text``: the mean log-likelihood difference of its
    words, the largest, and the log-likelihood of a toxic part."""
    names = [c for c in rows.columns if c != "text"]
    seen = rows.select(*names, _compare(F.col("text"), evidence, others is not None).alias("_e"))
    total, most, part = F.col("_e.total"), F.col("_e.most"), F.col("_e.part")
    if others is not None:
        seen = materialize(seen.withColumn("_row", F.monotonically_increasing_id()), "toxicity-texts")
        joined = seen.select("_row", F.explode("_e.others").alias("o")).select("_row", "o.*").join(others, "word")
        more = joined.groupBy("_row").agg(
            F.sum(F.col("times") * F.col("evidence")).alias("_total"), F.max("evidence").alias("_most"), F.sum(F.col("times") * F.log1p(PART * F.expm1("evidence"))).alias("_part")
        )
        seen = seen.join(more, "_row", "left")
        total, most, part = total + F.coalesce("_total", F.lit(0.0)), F.greatest(most, "_most"), part + F.coalesce("_part", F.lit(0.0))
    return seen.select(*names, (total / F.greatest("_e.n", F.lit(1))).alias("whole"), most.alias("most"), part.alias("part"))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights (the constant first) of a logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _scored(rows: DataFrame, docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, held: int, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``rows`` with ``score``, the probability that ``text`` is toxic, in its place; learned from ``docs``."""
    known = with_labels(docs.where(learn).select(F.col(id_col), F.col(text_col).alias("text")), labels, "toxic", id_col)
    known = known.withColumn("_fold", F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(FOLDS)).cast("int"))
    counts = materialize(_count(known), "toxicity-counts")
    context = docs.sparkSession.sparkContext
    without = lambda fold: counts.select("word", F.col("toxic")[fold].alias("toxic"), F.col("plain")[fold].alias("plain")).where("toxic + plain > 0")
    judged = []
    for fold in range(FOLDS):
        table, others = _evidence(without(fold + 1), held)
        seen = _compared(known.where(F.col("_fold") == fold).select(F.xxhash64(id_col).alias("_order"), "_label", "text"), context.broadcast(table), others)
        judged.append(_columns(seen.orderBy("_order").limit(fit_rows // FOLDS).select("_label", "whole", "most", "part")))
    label, *x = [np.concatenate(parts) for parts in zip(*judged)]
    w = [float(v) for v in _logistic(np.column_stack(x), label)]
    table, others = _evidence(without(0), held)
    evidence = context.broadcast(table)
    names = [c for c in rows.columns if c != "text"]
    sum_of = w[0] + w[1] * F.col("whole") + w[2] * F.col("most") + w[3] * F.col("part")
    return _compared(rows, evidence, others).select(*names, (1 / (1 + F.exp(-sum_of))).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", held: int = HELD) -> DataFrame:
    """``(<id_col>, score)`` per row of ``docs``: the probability that its text is toxic. Other columns are left out.

    Only labelled rows for which ``learn``, a condition on the id, holds are learned from: every one of them is
    counted. Probabilities are fitted on at most ``FIT_ROWS`` of them, each judged by counts that leave out its own
    fold (by the id's hash). Null and empty texts show no difference between the models and get that score. Without toxic
    labels all scores are low. ``held`` words are looked up in memory and all others joined; the scores are the
    same for any number."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return _scored(rows, docs, labels, learn, id_col, text_col, held).withColumnRenamed("_id", id_col)


def without_toxic(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text", held: int = HELD) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text scores ``threshold`` or more."""
    rows = docs.select(F.xxhash64(text_col).alias("_toxic"), F.col(text_col).alias("text"))
    scores = _scored(rows, docs, labels, F.lit(True) if learn is None else learn, id_col, text_col, held)
    toxic = materialize(scores.where(F.col("score") >= threshold).select("_toxic").distinct(), "toxic-texts")
    if toxic.count() <= BROADCAST_ROWS:
        toxic = F.broadcast(toxic)
    return docs.join(toxic, F.xxhash64(docs[text_col]) == toxic["_toxic"], "left_anti")
