"""A quality classifier trained without labels, from heuristics that vote and overlap.

Each heuristic calls a document good, bad or abstains. Documents with equal votes are counted
together; expectation maximisation on these few counts estimates how often each heuristic is
right, and with that how probably a pattern of votes means a good document. A linear model on
hashed words then learns these probabilities from a bounded sample and scores every document.

A NULL or empty text is judged by the votes on an empty text. Repeated rows score alike. An
empty table gives an empty result. Columns of ``docs`` named ``_label`` or ``_quality`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.quality_rules import MEASURES, measures, shares

#: The scorer is trained on so many documents at most, chosen by a hash of their id and text; copies count once.
SAMPLE = 4_000
BUCKETS = 1 << 16
#: Most good documents that a heuristic may call bad, and least bad ones that it must. Without
#: these bounds the two classes can settle on any split, such as one kind of junk against all else.
FALSE_ALARMS, LEAST_HITS = 0.002, 0.1
STEPS, RATE, DECAY = 150, 0.5, 1e-5


def votes(found: str) -> dict[str, Column]:
    """1 (good), -1 (bad) or 0 (abstains) of each heuristic, from the struct of measures ``found``."""

    def below(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    share, n_words = shares(found), F.col(f"{found}.n_words")
    length = F.coalesce(F.try_divide(F.col(f"{found}.word_chars"), n_words), F.lit(0.0))
    return {
        "symbols": below(share["symbol_share"], 0.01, 0.04),
        "capitals": below(share["capital_share"], 0.1, 0.3),
        "repeats": below(share["repeated_word_share"], 0.1, 0.4),
        "lines": below(share["duplicate_line_share"], 0.1, 0.5),
        "length": F.when(n_words < 20, -1).when(n_words >= 60, 1).otherwise(0),
        "words": F.when(length.between(3, 8), 1).when(length.between(2, 12), 0).otherwise(-1),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each pattern of votes (one row each, -1 to 1) belongs to a good document."""
    seen = np.stack([patterns == vote for vote in (-1, 0, 1)])  # vote, pattern, heuristic
    good = np.where((patterns == -1).any(axis=1), 0.05, 0.95)  # a start at which every heuristic counts
    for _ in range(rounds):
        logs = []
        for weight, alarms in ((counts * good, (0.0, FALSE_ALARMS)), (counts * (1 - good), (LEAST_HITS, 0.99))):
            chance = np.einsum("p,vph->vh", weight, seen) + 1
            chance /= chance.sum(axis=0)
            bounded = np.clip(chance[0], *alarms)
            chance[1:] *= (1 - bounded) / np.maximum(1 - chance[0], 1e-9)
            chance[0] = bounded
            logs.append(np.log(weight.sum() + 1) + np.einsum("vph,vh->p", seen, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def features(word: str) -> tuple[int, int]:
    """Buckets of a word itself and of its form: case, and what surrounds its letters."""
    core = word.strip(".,;:")
    form = f"{core.isupper()} {core.isalpha()} {core[-2:] if not core.isalpha() else ''}"
    return crc32(word.lower().encode("utf-8", "surrogatepass")) % BUCKETS, crc32(form.encode("utf-8", "surrogatepass")) % BUCKETS


class Features(dict):
    """The buckets of the words looked up so far."""

    def __missing__(self, word: str) -> tuple[int, int]:
        self[word] = found = features(word)
        return found


def train(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray) -> np.ndarray:
    """Weights by bucket, the last one constant: logistic regression by AdaGrad on each row's buckets and their shares."""
    row = np.repeat(np.arange(len(rows)), np.array([len(buckets) for buckets, _ in rows], int))
    column = np.concatenate([np.zeros(0, int), *(buckets for buckets, _ in rows)]).astype(int)
    value = np.concatenate([np.zeros(0), *(parts for _, parts in rows)])
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(row, weights[column] * value, len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - targets) / max(len(rows), 1)
        slope = np.append(np.bincount(column, error[row] * value, BUCKETS), error.sum()) + DECAY * weights
        squares += slope**2
        weights -= RATE * slope / np.sqrt(squares)
    return weights


def classify(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``_label`` (probability of a good document by the votes) and ``_quality`` (by the scorer)."""
    spark = docs.sparkSession
    judged = docs.withColumn("_label", F.pandas_udf(measures, MEASURES)(text))
    judged = judged.withColumn("_label", F.concat_ws(",", *votes("_label").values()))
    patterns = judged.groupBy("_label").count().toPandas()  # 3 ** 6 rows at most
    cast = np.array([pattern.split(",") for pattern in patterns["_label"]], int).reshape(len(patterns), len(votes("_label")))
    good = dict(zip(patterns["_label"], estimate(cast, patterns["count"].to_numpy(float)).tolist()))

    def labels(patterns: pd.Series) -> pd.Series:
        return patterns.map(good).astype(float)

    def hashed(texts: pd.Series) -> pd.DataFrame:
        known, rows = Features(), []
        for text in texts:
            buckets, counts = np.unique(np.array([known[word] for word in (text or "").split()], np.int32), return_counts=True)
            rows.append((buckets, counts / max(1, counts.sum())))
        return pd.DataFrame(rows, columns=["buckets", "parts"])

    labelled = judged.withColumn("_label", F.pandas_udf(labels, "double")("_label"))
    part = min(1.0, SAMPLE / max(1, int(patterns["count"].sum())))
    chosen = labelled.select(F.xxhash64(id_column, text).alias("key"), F.col(text).alias("text"), "_label")
    chosen = chosen.filter(F.pmod("key", F.lit(1 << 30)) < int(part * (1 << 30))).dropDuplicates(["key"]).orderBy("key").limit(SAMPLE)
    words = F.pandas_udf(hashed, "buckets array<int>, parts array<double>")("text").alias("words")
    sample = chosen.select(words, "_label").select("words.*", "_label").toPandas()
    sample = sample[sample["buckets"].str.len() > 0]
    weights = spark.sparkContext.broadcast(train(list(zip(sample["buckets"], sample["parts"])), sample["_label"].to_numpy(float)))

    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, table = Features(), weights.value
        for texts in batches:
            scores = []
            for text in texts:
                words = np.array([known[word] for word in (text or "").split()], np.int32).ravel()
                scores.append(table[-1] + (table[words].mean() if len(words) else 0.0))
            known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))), dtype=float)

    return labelled.withColumn("_quality", F.pandas_udf(quality, "double")(text))
