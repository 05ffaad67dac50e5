"""Scoring texts with a context-tree-weighting model of their bytes.

A text is its words, each followed by a space, and one more space for its end. It is coded byte
by byte; the ``DEPTH`` bytes before, also those of earlier words, are the context. A byte is
eight binary decisions, and each decision mixes the Krichevsky-Trofimov estimates of all context
lengths with the weights that context-tree weighting gives them.

A context and the byte after it make a gram. The grams of a block of documents are listed once
each, with their counts, and dealt out by the two latest bytes of the context, so each task holds
whole branches of the tree. The probabilities return to the blocks, where they are added up.

Words are compared with A-Z in lower case. A NULL or empty text is its end alone. Rows are
told apart by nothing but their text and whether they train, so repeated rows score alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import settled
from meterflow.llm.word_blocks import text_blocks
from meterflow.plans.workspace import work_folder

DEPTH = 5
SMOOTHING = 0.1
#: Branches of the tree are dealt to so many buckets; one task works on all grams of a bucket.
BUCKETS = 127
#: Grams that are held before equal ones are brought together.
HELD_GRAMS = 1 << 20
#: Most texts whose grams are sorted together; their numbers take the lowest bits.
HELD_TEXTS = 1 << 8 * (7 - DEPTH)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0: Stirling's series at x + 6, stepped back."""
    z = x + 6
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text and its end, an empty word."""
    return [*text.lower().split(), b""]


def byte_grams(words: list[bytes]) -> np.ndarray:
    """For every byte of a text with these words: context and byte as one number.

    The byte is the lowest of the number; the context follows with its latest byte on top.
    """
    text = b" ".join(words) + b" "
    eight = np.ndarray(len(text), "<i8", bytes(DEPTH) + text + bytes(8 - DEPTH), strides=(1,))
    return (eight & (1 << 8 * DEPTH) - 1) << 8 | np.frombuffer(text, np.uint8)


def gathered(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The grams of texts in lists of about ``HELD_GRAMS`` grams."""
    held, size = [], 0
    for grams in texts:
        held.append(grams)
        size += len(grams)
        if size >= HELD_GRAMS or len(held) == HELD_TEXTS:
            yield held
            held, size = [], 0
    if held:
        yield held


def runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal numbers start, and their lengths."""
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    return first, np.diff(np.append(first, len(numbers)))


def added_up(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all parts in order, and the sums of their counts."""

    def merge() -> tuple[np.ndarray, np.ndarray]:
        grams, counts = map(np.concatenate, zip(*held))
        order = np.argsort(grams, kind="stable")  # fast for sorted parts
        first, _ = runs(grams[order])
        return grams[order][first], np.add.reduceat(counts[order], first)

    held, size, limit = [], 0, HELD_GRAMS
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > limit:
            held = [merge()]
            size = len(held[0][0])
            limit = 2 * size + HELD_GRAMS
    return merge()


def text_sums(texts: Iterable[np.ndarray], grams: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each text the sum of the ``values`` of its grams; ``grams`` are in order."""
    sums, size = [], 8 * (DEPTH + 1)
    for held in gathered(texts):
        numbers = np.concatenate([own << 64 - size | number for number, own in enumerate(held)])
        numbers.sort()
        first, length = runs(numbers >> 64 - size)
        found = values[np.searchsorted(grams, numbers[first] >> 64 - size & (1 << size) - 1)]
        sums.append(np.bincount(numbers & HELD_TEXTS - 1, np.repeat(found, length), len(held)))
    return np.concatenate(sums)


def planes(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes, all their first bytes first; neighbours share most bytes, which then compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


class Tree:
    """The binary nodes of the context lengths from ``DEPTH`` down to 2, for sorted byte grams and their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.up, self.tallies = [grams], [], [counts]
        for _ in range(2, DEPTH):
            shorter, up = np.unique((self.grams[-1] >> 16 << 8) | (self.grams[-1] & 255), return_inverse=True)
            self.tallies.append(np.bincount(up, self.tallies[-1], len(shorter)))
            self.grams.append(shorter)
            self.up.append(up)

    def _nodes(self, bit: int) -> list[dict[str, np.ndarray]]:
        """Per context length the nodes that decide this bit of a byte, longest first."""
        found: list[dict[str, np.ndarray]] = []
        for level, (grams, counts) in enumerate(zip(self.grams, self.tallies)):
            path = grams >> 8 - bit
            first = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(grams))))
            ones = np.add.reduceat(counts * (grams >> 7 - bit & 1), first)
            zeros = np.add.reduceat(counts, first) - ones
            own, share = log_estimate(zeros, ones), np.ones(len(first))
            total = own
            if found:
                below = found[-1]
                longer = np.bincount(group[self.up[level - 1][below["first"]]], below["total"], len(first))
                share, total = mixed(own, longer)
            found.append({"first": first, "group": group, "zeros": zeros, "ones": ones, "share": share, "total": total})
        return found

    def _shortest(self, bit: int, node: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The latest byte and the path of bits of the nodes with the shortest contexts."""
        grams = self.grams[-1][node["first"]]
        return grams >> 16, 1 << bit | (grams & 255) >> 8 - bit

    def summary(self) -> pd.DataFrame:
        """The nodes of the shortest contexts by latest byte and path, for the nodes above them."""
        rows = []
        for bit in range(8):
            node = self._nodes(bit)[-1]
            latest, path = self._shortest(bit, node)
            rows.append(pd.DataFrame({"latest": latest, "path": path} | {name: node[name] for name in ("zeros", "ones", "total")}))
        return pd.concat(rows).groupby(["latest", "path"], as_index=False).sum()

    def log_probabilities(self, top: np.ndarray) -> np.ndarray:
        """Natural log probability of each gram; ``top`` is what ``top_nodes`` returns."""
        result = np.zeros(len(self.grams[0]))
        for bit in range(8):
            levels = self._nodes(bit)
            added, left = top[self._shortest(bit, levels[-1])].T
            for level in range(len(levels) - 1, -1, -1):
                node = levels[level]
                if level < len(levels) - 1:
                    parent = levels[level + 1]["group"][self.up[level][node["first"]]]
                    added, left = added[parent], left[parent]
                added = added + left * node["share"] * (node["ones"] + 0.5) / (node["zeros"] + node["ones"] + 1)
                left = left * (1 - node["share"])
            one = added[levels[0]["group"]]
            result += np.log(np.where(self.grams[0] >> 7 - bit & 1, one, 1 - one))
        return result


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def mixed(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of a node's own estimate against its longer contexts, and the log of their even mixture."""
    return 1 / (1 + np.exp(np.clip(longer - own, -700, 700))), np.logaddexp(own, longer) - np.log(2)


def top_nodes(nodes: pd.DataFrame) -> np.ndarray:
    """What contexts of one byte and none add to the probability of a one, and the weight they leave to longer contexts.

    ``nodes`` has the sums of ``Tree.summary``; the result is indexed by latest byte and path.
    """
    latest, path = nodes["latest"].to_numpy(), nodes["path"].to_numpy()
    zeros, ones, longer = (nodes[name].to_numpy() for name in ("zeros", "ones", "total"))
    share, total = mixed(log_estimate(zeros, ones), longer)
    all_zeros, all_ones, below = (np.bincount(path, values, 256) for values in (zeros, ones, total))
    root, _ = mixed(log_estimate(all_zeros, all_ones), below)
    added, left = root * (all_ones + 0.5) / (all_zeros + all_ones + 1), 1 - root
    top = np.zeros((256, 256, 2))
    top[latest, path, 0] = added[path] + left[path] * share * (ones + 0.5) / (zeros + ones + 1)
    top[latest, path, 1] = left[path] * (1 - share)
    return top


def gram_log_probabilities(lists: DataFrame) -> DataFrame:
    """The rows of ``lists`` with ``log_p``, the natural log probabilities of their grams, in place of ``counts``.

    ``lists`` has the grams of each ``block`` in parts, one per ``bucket``.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["bucket"], batch["grams"], batch["counts"]))
        for bucket, parts in groupby(rows, lambda row: row[0]):
            grams, counts = added_up((from_planes(grams, np.int64), from_planes(counts, np.float64)) for _, grams, counts in parts)
            yield pd.DataFrame({"bucket": [bucket], "grams": [planes(grams)], "counts": [planes(counts)]})

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Tree]]:
        for batch in batches:
            for bucket, grams, counts in zip(batch["bucket"], batch["grams"], batch["counts"]):
                yield bucket, Tree(from_planes(grams, np.int64), from_planes(counts, np.float64))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tree in trees(batches):
            yield tree.summary()

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, tree in trees(batches):
            yield pd.DataFrame({"bucket": [bucket], "grams": [planes(tree.grams[0])], "log_p": [planes(tree.log_probabilities(top))]})

    def hand_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block, grams, log_p in zip(batch["block"], batch["grams"], batch["log_p"]):
                numbers = from_planes(grams, np.int64)
                if block is None:  # comes first in its bucket
                    known, rated = numbers, from_planes(log_p, np.float64)
                else:
                    found.append((block, grams, planes(rated[np.searchsorted(known, numbers)])))
            yield pd.DataFrame(found, columns=["block", "grams", "log_p"])

    # A given number of tasks is kept, however small the packed grams look.
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_buckets = lists.select("bucket", "grams", "counts").repartition(tasks, "bucket").sortWithinPartitions("bucket")
    tallied = settled(in_buckets.mapInPandas(tally, "bucket int, grams binary, counts binary"))
    nodes = tallied.mapInPandas(summaries, "latest int, path int, zeros double, ones double, total double")
    sums = nodes.groupBy("latest", "path").agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "total")))
    top = top_nodes(sums.toPandas())  # 256 * 255 rows at most
    rated = tallied.mapInPandas(rate, "bucket int, grams binary, log_p binary")
    both = lists.select("bucket", "block", "grams").unionByName(rated, allowMissingColumns=True)
    dealt = both.repartition(tasks, "bucket").sortWithinPartitions("bucket", "block")
    return dealt.mapInPandas(hand_out, "block binary, grams binary, log_p binary")


def score(docs: DataFrame, trains: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document with its token counts, a word-frequency score and the model's score, in log10.

    The column ``trains`` says which documents the counts are taken from; all are scored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col(id_column).alias("id"), F.col(trains).alias("trains"), whole)
    listed = pa.schema(
        {"block": pa.binary(), "word": pa.binary(), "count": pa.int64(), "bucket": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}
    )

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words of each block, a row each, and its distinct grams, a row for each bucket."""

        def marked_grams(table: pa.Table) -> Iterator[np.ndarray]:
            for text, use in zip(table["text"], table["trains"]):
                words = words_of(text.as_py())
                learned.update(words) if use.as_py() else others.update(words)
                yield byte_grams(words) << 1 | bool(use.as_py())

        def gram_counts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for held in gathered(marked_grams(table)):
                numbers = np.sort(np.concatenate(held))
                first, length = runs(numbers)
                yield numbers[first] >> 1, (numbers[first] & 1) * length.astype(float)

        for block, table in text_blocks(batches):
            learned, others = Counter(), set()
            grams, counts = added_up(gram_counts(table))
            learned.update(dict.fromkeys(others, 0))
            words = {"word": list(learned), "count": list(learned.values())}
            buckets = (grams >> 8 * DEPTH - 8) % BUCKETS
            order = np.argsort(buckets, kind="stable")
            cuts = np.flatnonzero(np.diff(buckets[order])) + 1
            parts = [[planes(part) for part in np.split(values[order], cuts)] for values in (grams, counts)]
            packed = {"bucket": buckets[order][np.append(0, cuts)], "grams": parts[0], "counts": parts[1]}
            for rows in (words, packed):
                size = len(next(iter(rows.values())))
                rows["block"] = [block] * size
                columns = [pa.array(rows[one.name], one.type) if one.name in rows else pa.nulls(size, one.type) for one in listed]
                yield pa.RecordBatch.from_arrays(columns, schema=listed)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in text_blocks(batches):
            yield from table.append_column("block", pa.array([block] * len(table), pa.binary())).to_batches()

    folder = work_folder(spark, "word-lists")
    texts.mapInArrow(lists, "block binary, word binary, count long, bucket int, grams binary, counts binary").write.parquet(folder)
    stored = spark.read.parquet(folder)
    words = stored.where("word is not null").select("block", "word", "count")
    counts = settled(words.groupBy("word").agg(F.sum("count").alias("count")))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    base = np.log10(total + SMOOTHING * (distinct + 1))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Neighbouring words of a block in one row; a word holds no space."""
        for batch in batches:
            rows = [(block, b" ".join(own["word"]), planes(own["count"].to_numpy(np.int64))) for block, own in batch.groupby("block")]
            yield pd.DataFrame(rows, columns=["block", "words", "counts"])

    def add_up(documents: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        words, parts = found[found["words"].notna()], found[found["grams"].notna()].drop_duplicates("grams")
        count: dict[bytes, int] = {}
        for own, counts in zip(words["words"], words["counts"]):
            count.update(zip(own.split(b" "), from_planes(counts, np.int64).tolist()))
        grams = np.concatenate([from_planes(part, np.int64) for part in parts["grams"]])
        log_p = np.concatenate([from_planes(part, np.float64) for part in parts["log_p"]]) / np.log(10)
        order, rows = np.argsort(grams), []

        def text_grams() -> Iterator[np.ndarray]:
            for text in documents["text"]:
                tokens = words_of(text)
                seen = np.fromiter(map(count.__getitem__, tokens), np.int64, len(tokens))
                rows.append((len(tokens), (seen > 0).sum(), np.log10(seen + SMOOTHING).sum() - len(tokens) * base))
                yield byte_grams(tokens)

        scores = text_sums(text_grams(), grams[order], log_p[order])
        result = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score"])
        return result.assign(score=scores, id=documents["id"].to_numpy(), trains=documents["trains"].to_numpy(), train_tokens=total)

    counted = words.select("block", "word").join(counts, "word").sortWithinPartitions("block", "word")
    known = counted.mapInPandas(packed, "block binary, words binary, counts binary")
    rated = gram_log_probabilities(stored.where("grams is not null"))
    placed = texts.mapInArrow(documents, f"id {id_type}, trains boolean, text binary, block binary")
    result = "id {}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return (
        placed.groupBy("block")
        .cogroup(known.unionByName(rated, allowMissingColumns=True).groupBy("block"))
        .applyInPandas(add_up, result.format(id_type))
        .withColumnsRenamed({"id": id_column, "trains": trains})
    )
