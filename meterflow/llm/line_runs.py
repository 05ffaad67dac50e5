"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds one run: its distinct line hashes, sorted, with the number of
documents that hold each. When a level has ``fan_in`` runs, they are merged into one run of
the next level, so a line is rewritten only as often as there are levels. A line is finished
once a run counts ``min_docs`` documents with it. New batches are anti-joined with the finished
lines, so they add only lines that still have to be counted. Lines found in ``min_docs``
documents of all runs together lose every copy; the others stay.

A NULL or empty text is one empty line. Lines that are empty once stripped never count as
shared. Each row counts as a document of its own, also where rows repeat. An empty table gives an
empty result. A column of ``docs`` named ``_stripped`` is replaced; all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.memory import leaves_no_memory
from meterflow.llm.storage import unused_names
from meterflow.plans.workspace import work_folder

MIN_DOCS = 10
#: The files of a table are added in so many batches at most.
BATCHES = 16
RUN = "line binary, n_docs long, finished boolean"
STRIPPED = "text string, n_lines long, n_dropped long"


def line_hash(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None if nothing is left."""
    key = line.strip().lower()
    return blake2b(key, digest_size=16).digest() if key else None


@leaves_no_memory
def hash_lines(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct line hashes of each text."""
    for texts in batches:
        lines = ((text or "").encode("utf-8", "surrogatepass").split(b"\n") for text in texts)
        yield pd.Series([list({key: None for line in each if (key := line_hash(line))}) for each in lines])


@leaves_no_memory
def without_lines(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Each text without the lines whose hashes stand in its list."""
    for texts, shared in columns:
        rows = []
        for text, hashes in zip(texts, shared):
            lines = (text or "").split("\n")
            kept, drop = lines, set(hashes) if hashes is not None else ()
            if drop:
                kept = [line for line in lines if line_hash(line.encode("utf-8", "surrogatepass")) not in drop]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def line_hashes(text: str) -> Column:
    return F.pandas_udf(hash_lines, "array<binary>")(text)


@dataclass
class LineRuns:
    """The runs of one corpus. ``levels`` holds their paths and may be stored to go on later.

    With ``parts``, a run has at most so many partitions, for batches that are large beside their number.
    """

    spark: SparkSession
    folder: str
    min_docs: int = MIN_DOCS
    fan_in: int = 4
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0
    parts: int | None = None

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Add a batch's lines that are not finished as a new run, then merge the levels that are full."""
        lines = docs.select(F.explode(line_hashes(text)).alias("line")).groupBy("line").agg(F.count("*").alias("n_docs"))
        if self.written:
            lines = lines.join(self._runs().filter("finished").hint("merge"), "line", "left_anti")
        self._put(0, lines)

    def _runs(self, paths: list[str] | None = None) -> DataFrame:
        paths = paths or [path for level in self.levels for path in level]
        return reduce(DataFrame.unionByName, (self.spark.read.schema(RUN).parquet(path) for path in paths))

    def _put(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/run-{self.written:06d}"
        self.written += 1
        finished = F.col("n_docs") >= self.min_docs
        run = run.coalesce(self.parts) if self.parts else run
        run.withColumn("finished", finished).sortWithinPartitions("finished", "line").write.partitionBy("finished").parquet(path)
        self.levels.extend([] for _ in range(level + 1 - len(self.levels)))
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(self._runs(full)))

    def _merged(self, runs: DataFrame) -> DataFrame:
        return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def shared(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        return self._merged(self._runs()).filter(F.col("n_docs") >= self.min_docs).select("line")

    def strip(self, docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
        """``docs`` with the struct ``_stripped``: text without shared lines, and line counts."""
        doc, row, drop = unused_names(docs, "_doc", "_row", "_drop")
        key = {doc: F.col(id_column), row: F.xxhash64(id_column, text)}
        found = (
            docs.select(*(value.alias(name) for name, value in key.items()), F.explode(line_hashes(text)).alias("line"))
            .join(self.shared(), "line", "left_semi")
            .groupBy(doc, row)
            .agg(F.collect_set("line").alias(drop))
        )
        same = key[doc].eqNullSafe(F.col(doc)) & (key[row] == F.col(row))
        return docs.join(found, same, "left").withColumn("_stripped", F.pandas_udf(without_lines, STRIPPED)(text, drop)).drop(doc, row, drop)


def file_batches(table: DataFrame) -> list[DataFrame]:
    """The rows of a table as it is stored in Parquet files, in at most ``BATCHES`` groups of whole files."""
    files = sorted(unquote(path) for path in table.inputFiles())
    size = -(-len(files) // BATCHES) or 1
    return [table.sparkSession.read.parquet(*files[start : start + size]) for start in range(0, len(files), size)]


def strip_shared_lines(
    docs: DataFrame, batches: list[DataFrame] | None = None, text: str = "text", id_column: str = "doc_id", parts: int | None = None
) -> DataFrame:
    """``docs`` with ``_stripped``, after every batch (by default all of ``docs`` at once) has added its run of at most ``parts`` partitions."""
    runs = LineRuns(docs.sparkSession, work_folder(docs.sparkSession, "line-runs"), parts=parts)
    for batch in batches or [docs]:
        runs.add(batch, text)
    return runs.strip(docs, text, id_column)
