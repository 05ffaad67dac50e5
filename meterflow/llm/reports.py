"""Corpus operators over the tables of one folder, each with its production parameters."""

from __future__ import annotations

import os
import secrets
import warnings
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    byte_bpe,
    contamination,
    context_tree,
    embedding_groups,
    lexical_search,
    line_runs,
    mixing,
    ngram_join,
    pseudonyms,
    quality_rules,
    secret_scan,
    weak_labels,
)
from meterflow.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary() -> dict[bytes, int]:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id",
        *(f"_measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document how many lines it loses because ten documents share them, and a digest of what stays.

    The table's files are added in batches, each with its own run.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    stripped = line_runs.strip_shared_lines(docs, line_runs.file_batches(docs))
    return stripped.select(
        "doc_id", "_stripped.n_lines", "_stripped.n_dropped", F.sha2(F.col("_stripped.text"), 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = vocabulary()
    encoded = byte_bpe.encode(read_table(spark, tables, "documents"), ranks)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups and link counts of documents whose word 5-grams have a Jaccard similarity of 0.8 or more."""
    found = ngram_join.similar_documents(read_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling probability and fate of every document for flattened source, language and topic shares."""
    return mixing.mix(read_table(spark, tables, "documents")).select("doc_id", "source", "lang", "_mix.*")


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more; the smallest id of a group is kept."""
    found = embedding_groups.near_vectors(read_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def classified_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is good, by the heuristics' votes and by the trained scorer."""
    scored = weak_labels.classify(read_table(spark, tables, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.col("_label").alias("label"), F.col("_quality").alias("quality"), (F.col("_quality") >= 0.5).alias("kept"))


def pseudonymised_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text with its personal data replaced under the key in PSEUDONYM_KEY, and the number of values.

    Without that key a random one is drawn, so that nobody can undo the pseudonyms or link them to those of another run.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode()
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: the pseudonyms of this run have a random key", stacklevel=2)
        key = secrets.token_bytes(32)

    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(None, 0) if text is None else pseudonyms.pseudonymised(text, key) for text in texts]
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", F.pandas_udf(replace, "text string, n_replaced long")("text").alias("new")).select("doc_id", "new.*")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by the context-tree model; a tenth of the ids is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    docs = read_table(spark, tables, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    scored = context_tree.score(docs, "trains")
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and digest of the secrets in plain sight, and the spans of all, in every document."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for plain, spans in map(secret_scan.scan, texts):
                counts = [sum(span[0] == kind for span in plain) for kind in secret_scan.KINDS]
                rows.append((*counts, secret_scan.listed(plain), secret_scan.listed(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    found = F.pandas_udf(find, "n_assign long, n_access long, n_hex long, base string, spans string")("text")
    return read_table(spark, tables, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.base", 256).alias("base_sha256"), "found.spans"
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its words stand in passages of ten words of a benchmark item, and of which items."""
    found = contamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
