"""Joining documents whose sets of word n-grams are similar.

Texts with equal sets form a class at once. One document per class gets MinHash values,
grouped in bands; documents that agree in a band are candidates. Band and row counts follow
from the recall wanted at the threshold. Candidates that hang together are dealt out in
blocks, and each pair of blocks is compared on the full n-gram sets in one task, which
returns a link count and a root per document instead of pairs.

Words are what white space separates, in lower case; a text with fewer words than an n-gram
is one short n-gram. Texts without words and rows with a NULL id are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.graph import components, local_roots
from meterflow.llm.memory import leaves_no_memory
from meterflow.llm.storage import settled

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 512
#: Documents of a block; two blocks are compared in a task.
BLOCK = 1024
#: N-grams that are compared at once; bounds the memory of a task.
COLUMNS = 4096


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair at ``similarity`` with chance ``recall``; the most rows that fit."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, max_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word n-grams."""
    found = (text or "").lower().split()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in found), np.uint64, len(found))
    width = min(words, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for first in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[first : len(mixed) + first]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hashes(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the permutations ``x -> factor * x`` of 32-bit numbers."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), COLUMNS):
        np.minimum(least, (factors[:, None] * short[start : start + COLUMNS]).min(axis=1), out=least)
    return least


def similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have at least this Jaccard similarity."""
    sizes = np.array([len(grams) for grams in left + right])
    grams, column, count = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((count > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sizes), COLUMNS), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    union = sizes[: len(left), None] + sizes[len(left) :] - common.astype(np.float64)
    return common / np.maximum(union, 1) >= similarity


def similar_documents(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per distinct id: its ``component`` (smallest id it is linked with, itself included)
    and ``n_links``, the number of other documents at least this similar."""
    bands, rows = band_plan(similarity, recall)
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * 2 + 1
    texts = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))

    @leaves_no_memory
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(rows, dtype=np.uint64)
        for batch in batches:
            found = []
            for value in batch["text"]:
                grams = ngram_set(value, words)
                if len(grams):
                    values = min_hashes(grams, factors).reshape(bands, rows).astype(np.uint64)
                    keys = (values * powers).sum(axis=1, dtype=np.uint64) * np.uint64(bands) + np.arange(bands, dtype=np.uint64)
                    found.append((blake2b(grams.tobytes(), digest_size=16).digest(), keys.view(np.int64)))
                else:
                    found.append((None, None))
            yield pd.DataFrame({"id": batch["id"], "grams": [x[0] for x in found], "bands": [x[1] for x in found]})

    signed = settled(texts.mapInPandas(sign, "id long, grams binary, bands array<long>"))
    files = signed.rdd.getNumPartitions()
    classes = settled(
        signed.filter("grams is not null")
        .groupBy("grams")
        .agg(F.min("id").alias("first_id"), F.countDistinct("id").alias("copies"), F.first("bands").alias("bands")),
        files,
    )
    # A group of near copies fills at most its own bucket in each of the bands.
    in_band = Window.partitionBy("band")
    buckets = classes.select(F.col("first_id").alias("a"), F.explode("bands").alias("band"))
    candidates = components(buckets.select("a", F.min("a").over(in_band).alias("b")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [ngram_set(value, words) for value in group["text"]]
        ids, copies, block = (group[name].to_numpy(np.int64) for name in ("node", "copies", "block"))
        linked = np.zeros((len(ids), len(ids)), bool)
        if group["i"].iat[0] == group["j"].iat[0]:
            linked[:] = similar(sets, sets, similarity)
            np.fill_diagonal(linked, False)
        else:
            left, right = np.flatnonzero(block == group["i"].iat[0]), np.flatnonzero(block == group["j"].iat[0])
            if len(left) and len(right):
                linked[np.ix_(left, right)] = similar([sets[k] for k in left], [sets[k] for k in right], similarity)
                linked |= linked.T
        return pd.DataFrame({"a": ids, "b": local_roots(linked, ids), "n_links": linked @ copies})

    n_blocks = F.ceil(F.count("*").over(Window.partitionBy("component")) / BLOCK)
    dealt = (
        candidates.withColumn("blocks", n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .join(classes.select(F.col("first_id").alias("node"), "copies"), "node")
        .join(texts.withColumnRenamed("id", "node"), "node")
    )
    links = settled(
        dealt.select("component", "i", "j", "block", "node", "copies", "text")
        .groupBy("component", "i", "j")
        .applyInPandas(compare, "a long, b long, n_links long"),
        files,
    )
    roots = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    linked = (
        classes.select("grams", "first_id", "copies")
        .join(roots, "first_id", "left")
        .join(counts, "first_id", "left")
        .select(
            "grams",
            F.coalesce("component", "first_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
    )
    return (
        signed.select("id", "grams")
        .join(linked, "grams", "left")
        .groupBy("id")
        .agg(F.min("component").alias("component"), F.max("n_links").alias("n_links"))
        .select(F.col("id").alias(id_column), F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def keep_one_of_each(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each group of similar documents; rows with a NULL id all stay."""
    found = similar_documents(docs, text, id_column)
    first = found.filter(F.col(id_column) == F.col("component")).select(id_column)
    with_id = docs.join(first, id_column, "left_semi").dropDuplicates([id_column])
    return with_id.unionByName(docs.filter(F.col(id_column).isNull())).select(*(F.col(f"`{name}`") for name in docs.columns))
