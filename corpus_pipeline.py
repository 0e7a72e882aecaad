"""From documents to training tokens: five stages, each written as Parquet and read back by the next.

``run(spark, folder)`` applies them to the folder's ``documents``. A stage takes ``(spark, docs, folder)``; all
but the last return rows of ``docs`` with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyward.llm.jobs import encode_documents
from skyward.llm.mixing import mix
from skyward.llm.overlap import without_benchmark_documents
from skyward.llm.simhash import one_of_each_group
from skyward.llm.toxicity import without_toxic
from skyward.session import materialize
from skyward.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that the models trained on the labelled ones find toxic."""
    return without_toxic(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves one document, that with the smallest id, of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that hold a passage of the benchmark."""
    return without_benchmark_documents(docs, read_table(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Samples documents so that sources, languages and topics have their target shares of the tokens."""
    return mix(docs).where("_mix.kept").drop("_mix")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Writes the token ids and returns where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"corpus-{name}")
    return docs
