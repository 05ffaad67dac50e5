"""Prepare a raw document table for training, in stages that each write what they keep.

``run(spark, tables)`` applies the stages to ``<tables>/documents.parquet``. Each stage reads
the Parquet that the stage before it wrote under the session's checkpoint folder, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import byte_bpe, line_runs, mixing, ngram_join, quality_rules, reports
from meterflow.plans.workspace import work_folder
from meterflow.sources.tables import read_table


def partitions(docs: DataFrame) -> int:
    """Partitions in which ``docs`` is read from its files. A stage that shuffles writes no more files than these."""
    return docs.rdd.getNumPartitions()


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    parts = partitions(docs)
    stripped = line_runs.strip_shared_lines(docs, parts=parts).withColumn("text", F.col("_stripped.text"))
    return stripped.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).coalesce(parts)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose word 5-grams are similar."""
    return ngram_join.keep_one_of_each(docs).coalesce(partitions(docs))


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample in which sources, languages and topics have flattened shares of the tokens."""
    return mixing.sample(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = reports.vocabulary()
    encoded = byte_bpe.encode(docs, ranks)
    return encoded.withColumn("decoded_sha256", F.sha2(byte_bpe.decode("ids", ranks), 256))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("shared_lines", shared_lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of the last stage; every stage's output stays in its own folder."""
    docs, folder = read_table(spark, tables, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
