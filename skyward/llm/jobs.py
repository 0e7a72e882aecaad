"""Jobs over a folder of tables: ``(spark, folder) -> DataFrame``, one per text operator.

Each reads whole tables, applies its operator with the parameters used in production, and returns what a
later step or a report needs per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.llm.alignment import aligned_documents
from skyward.llm.common import id_text_hash
from skyward.llm.mixing import mix
from skyward.llm.overlap import benchmark_overlap
from skyward.llm.pii import personal_data_digest
from skyward.llm.quality import quality_scores
from skyward.llm.rules import quality_rules
from skyward.llm.secrets import secrets_digest
from skyward.llm.shingle_join import similar_documents
from skyward.llm.simhash import near_duplicates
from skyward.llm.tokens import read_documents, write_token_shards
from skyward.llm.toxicity import toxicity_scores
from skyward.llm.urls import Rule, labelled_by_host_words, url_verdicts
from skyward.session import scratch_path
from skyward.sources.tables import read_table

END_OF_TEXT = 2
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
#: Words in host names that mark pages nobody wants to train on; they label the URLs that teach the trees.
UNWANTED_HOST_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "xxx"]


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE definition in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_model(folder: str | None = None) -> bytes:
    """The sentencepiece model in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame) -> DataFrame:
    """Writes the ids of all texts as searchable shards and returns, from those files, where each document
    starts, how many ids it has and their CRC-32."""
    path = scratch_path(docs.sparkSession, "token-shards")
    write_token_shards(docs, path, tokenizer_definition(), END_OF_TEXT)
    return read_documents(docs.sparkSession, path)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    return encode_documents(read_table(spark, base, "documents"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its topic, size, keep probability and whether it is in the mixture."""
    return mix(read_table(spark, base, "documents")).select("doc_id", "source", "lang", "_mix.*")


def _held_out_and_predicted(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    held_out = id_text_hash(F.col("doc_id")) % 3 == 1
    scores = toxicity_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out)
    return _held_out_and_predicted(scores, held_out, 0.7)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    return personal_data_digest(read_table(spark, base, "documents"))


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    return secrets_digest(read_table(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = benchmark_overlap(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    n_hit = F.size("hit").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by what URLs like it are worth."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return url_verdicts(pages, labelled_by_host_words(pages, UNWANTED_HOST_WORDS), URL_RULES)


def documents_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the base rules and those learned from the quality labels."""
    judged = quality_rules(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    held_out = id_text_hash(F.col("doc_id")) % 5 == 0
    scores = quality_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out)
    return _held_out_and_predicted(scores, held_out, 0.3)


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the smallest id among those that share at least 85% of their 4-word shingles."""
    return similar_documents(read_table(spark, base, "documents"))


def tokenizers_compared(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of the byte-level and of the sentencepiece vocabulary meet in every document."""
    return aligned_documents(read_table(spark, base, "documents"), tokenizer_definition(), piece_model())
