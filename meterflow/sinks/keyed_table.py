"""A keyed table on Parquet files that accepts merges from batch and streaming jobs.

Each merge writes its rows once, as one committed batch of
``meterflow.sinks.batch_folders.BatchFolders``; reading the table keeps, per
key, the row that ranks highest by the table's ordering (later merges rank
above earlier ones when the ordering ties). A merge replayed with the same id
is skipped, so a replayed micro-batch leaves the table unchanged and nothing
is ever deleted. Reading reduces with a ``max`` over a
struct, which Spark combines map-side, so a hot key costs no more than others.

A database table with ``MERGE`` (``meterflow.sinks.jdbc.merge_rows``) is the
other target for the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sinks.batch_folders import BatchFolders

# The seed rows of a table are merged as this batch, before any micro-batch.
BASE_BATCH = -1


@dataclass(frozen=True)
class KeyedTable:
    """``path`` of the table, its ``keys`` and value ``columns``.

    With ``additive=False`` each merge replaces rows: ``rank`` lists
    expressions over the row's columns, and per key the row with the greatest
    rank wins, then the row from the latest merge. With ``additive=True`` each
    merge adds partial sums: a key's value is the sum of its partials (NULL when
    all are NULL), so a streaming job can merge per-batch sums and keep no
    aggregation state of its own.
    """

    path: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    rank: tuple[str, ...] = field(default_factory=tuple)
    additive: bool = False
    schema: str | None = None

    def _batches(self) -> BatchFolders:
        return BatchFolders(self.path)

    def write_base(self, df: DataFrame) -> None:
        """Seed the table with existing rows; merges rank above them on ties."""
        self.merge(df, BASE_BATCH)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch; at most one row per key is expected."""
        self._batches().write(df.select(*self.keys, *self.columns), batch_id)

    def foreach_batch(self, prepare=None):
        """A ``foreachBatch`` function merging each micro-batch (after ``prepare`` if given)."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = prepare(batch) if prepare is not None else batch
            self.merge(rows, batch_id)

        return write

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: one per key, chosen by rank then by latest merge."""
        if not self._batches().committed_folders(spark):
            return spark.createDataFrame([], self._empty_schema(spark))
        log = self._batches().read(spark)
        if self.additive:
            return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.columns])
        ranks: list[Column] = [F.expr(r).alias(f"_r{i}") for i, r in enumerate(self.rank)]
        best = F.max(F.struct(*ranks, F.col("batch").alias("_batch"), *[F.col(c) for c in self.columns]))
        winners = log.groupBy(*self.keys).agg(best.alias("_best"))
        return winners.select(*self.keys, *[F.col(f"_best.{c}").alias(c) for c in self.columns])

    def snapshot_to(self, spark: SparkSession, path: str) -> "KeyedTable":
        """Write the current rows as the base of a new table at ``path`` and return it.

        Readers of the new table scan one row per key instead of every merge so
        far; switch writers to it between micro-batches. Nothing is removed
        from the old table.
        """
        fresh = KeyedTable(path, self.keys, self.columns, self.rank, self.additive, self.schema)
        fresh.write_base(self.read(spark))
        return fresh

    def _empty_schema(self, spark: SparkSession) -> str:
        """Schema of a table nothing was merged into yet: ``schema`` if given, else text columns."""
        return self.schema or ", ".join(f"`{c}` string" for c in (*self.keys, *self.columns))
