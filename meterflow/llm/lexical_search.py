"""Ranked lexical search: the documents that share the most telling terms with each query text.

Documents are reduced to the terms that the queries use. Documents whose term counts and length
norm are equal (brought together by a hash, then compared in full) form a class, which is scored
once, however many copies it has; its members then take their places in order of their ids.
Since a query returns ``top`` documents, no more than the ``top`` least ids of a class are ever
looked at, and each task hands on only its own best documents per query.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
lower-cased. A NULL or empty text has no terms and is never found; it does not count as a
document either. Every row is a document of its own, also where rows or ids repeat; a query
that repeats is answered once. Documents with a NULL id rank before others of equal score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import settled

TOP = 20
#: Queries are searched in blocks with about so many distinct terms, which bounds what is broadcast.
BLOCK_TERMS = 500_000
#: Scores that a task computes at once; bounds its memory.
CELLS = 2_000_000
#: Term saturation and length norm, as whole numbers: tf * SCALE / (1000 * tf + SATURATION * m).
SCALE, SATURATION = 1_000_000_000, 12

#: Bytes of a text to bytes of its terms: separators become spaces, A-Z become a-z. In UTF-8
#: every byte of a character beyond ASCII is at least 128.
TERM_BYTES = bytes(ord(" ") if code < 128 and not chr(code).isalnum() else code for code in range(256)).lower()
ENTRY = np.dtype("<u4")


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


def _counts(docs: DataFrame, vocabulary: dict[bytes, int], text: str, id_column: str) -> DataFrame:
    """Per document with terms: its id, their number ``n`` and its ``bag``, the counts of the vocabulary's terms.

    A bag holds the numbers of its terms, ascending, then their counts.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value.get
        for batch in batches:
            sizes, bags = [], []
            for value in batch["text"]:
                found = terms(value)
                places = np.array([place for place in map(number, found) if place is not None], ENTRY)
                sizes.append(len(found))
                bags.append(np.concatenate(np.unique(places, return_counts=True)).astype(ENTRY).tobytes())
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "bag": bags}).query("n > 0")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInPandas(count, f"id {id_type}, n long, bag binary")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """For every term of the vocabulary, the number of documents that hold it."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                found = np.frombuffer(bag, ENTRY)
                held[found[: len(found) // 2]] += 1
        term = np.flatnonzero(held)
        yield pd.DataFrame({"term": term, "df": held[term]})

    rows = counted.select("bag").mapInPandas(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    found, total = rows.toPandas(), np.zeros(n_terms, np.int64)
    total[found["term"]] = found["df"]
    return total


class Queries:
    """The queries of a block: which of them use a term, and what a full match of it is worth to them."""

    def __init__(self, texts: list[bytes | None]):
        bags = [terms(text) for text in texts]
        self.vocabulary = {term: place for place, term in enumerate(sorted({term for bag in bags for term in bag}))}
        uses = [np.unique([self.vocabulary[term] for term in bag], return_counts=True) for bag in bags]
        term = np.concatenate([np.zeros(0, np.int64), *(found for found, _ in uses)]).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.size = len(texts)
        self.query = np.repeat(np.arange(len(uses)), [len(found) for found, _ in uses])[order]
        self.worth = np.concatenate([np.zeros(0, np.int64), *(repeats for _, repeats in uses)]).astype(np.int64)[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.vocabulary) + 1))

    def weigh(self, n_docs: int, frequencies: np.ndarray) -> None:
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequencies + 1))).astype(np.int64)
        self.worth = self.worth * np.repeat(weight, np.diff(self.first))

    def scores(self, bags: list[bytes], norms: np.ndarray) -> np.ndarray:
        """The score of every bag (rows) for every query (columns)."""
        entries = [np.frombuffer(bag, ENTRY).reshape(2, -1) for bag in bags]
        term, tf = np.concatenate(entries, axis=1).astype(np.int64)
        row = np.repeat(np.arange(len(bags)), [entry.shape[1] for entry in entries])
        match = SCALE * tf // (1000 * tf + SATURATION * norms[row])
        found = np.zeros(len(bags) * self.size, np.int64)
        uses = self.first[term + 1] - self.first[term]
        step = max(1, CELLS // max(1, int(uses.max(initial=0))))
        for start in range(0, len(term), step):
            part = slice(start, start + step)
            n, end = uses[part], np.cumsum(uses[part])
            use = np.repeat(self.first[term[part]] - end + n, n) + np.arange(end[-1])
            np.add.at(found, np.repeat(row[part], n) * self.size + self.query[use], np.repeat(match[part], n) * self.worth[use])
        return found.reshape(len(bags), self.size)


def _best(found: pd.DataFrame, top: int) -> pd.DataFrame:
    ordered = found.sort_values(["query", "score", "id"], ascending=[True, False, True], na_position="first")
    return ordered.groupby("query").head(top)


def _search_block(docs: DataFrame, items: list, text: str, id_column: str, top: int) -> DataFrame:
    """``query`` (place in ``items``), ``id`` and ``score`` of the candidates that each task puts first."""
    queries = Queries([item["text"] for item in items])
    counted = settled(_counts(docs, queries.vocabulary, text, id_column))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    queries.weigh(n_docs, _document_frequencies(counted, len(queries.vocabulary)))
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    id_type = counted.schema["id"].dataType.simpleString()

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, best = shared.value, []
        rows = max(1, CELLS // max(1, queries.size))
        for batch in batches:
            # Of classes that score the same, the one with the least id comes first.
            batch = batch.sort_values("first", na_position="first")
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                scores = queries.scores(list(part["bag"]), part["m"].to_numpy(np.int64))
                order = np.argsort(-scores, axis=0, kind="stable")[:top]
                query = np.broadcast_to(np.arange(queries.size), order.shape)
                score, members = np.take_along_axis(scores, order, 0), part["ids"].to_numpy()[order]
                found = pd.DataFrame({"query": query.ravel(), "id": members.ravel(), "score": score.ravel()})
                best = [_best(pd.concat([*best, found[found["score"] > 0].explode("id")]), top)]
        yield from best

    norm = F.expr(f"75 + (25 * n * {n_docs}) div {n_terms}")
    member = F.row_number().over(Window.partitionBy("bag", "m").orderBy("id"))
    members = counted.filter(F.length("bag") > 0).select("id", "bag", norm.alias("m")).withColumn("member", member)
    # The order of a class's few ids does not matter here: ranking sorts them again.
    classes = members.filter(F.col("member") <= top).groupBy("bag", "m").agg(
        F.min("id").alias("first"), F.collect_list(F.struct("id")).alias("ids")
    )
    return classes.select("bag", "m", "first", F.col("ids.id").alias("ids")).mapInPandas(rank, f"query long, id {id_type}, score long")


def search(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    top: int = TOP,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Each query's ``top`` documents with a score above 0: its id, ``rank`` from 1, the document's id and ``score``.

    A match is worth more the rarer its term is among the documents, the more often the
    document repeats it and the shorter the document is.
    """
    asked = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("binary").alias("text")).distinct()
    n_bytes = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    # A term takes at least two bytes with its separator.
    blocks = 1 + n_bytes // (2 * block_terms)
    results = []
    for block in range(blocks):
        chosen = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(place, row["item"]) for place, row in enumerate(chosen)], f"query long, item {asked.schema['item'].dataType.simpleString()}"
        )
        results.append((_search_block(docs, chosen, text, id_column, top), names))
    ordered = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    found = None
    for candidates, names in results:
        ranked = candidates.withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= top)
        named = ranked.join(F.broadcast(names), "query").select(
            F.col("item").alias(item_id), "rank", F.col("id").alias(id_column), "score"
        )
        found = named if found is None else found.unionByName(named)
    return found
