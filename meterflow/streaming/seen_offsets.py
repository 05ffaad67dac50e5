"""Dropping landed copies by the ranges of offsets that a streaming query has handled.

A topic's offsets run on without holes for long stretches, so what a query has seen is a few
ranges per topic partition, however many records there were. Ranges are cut at every ``CHUNK``
offsets: a record then finds its range by an ordinary join on topic, partition and chunk, and
no task ever orders more than one chunk of a busy partition.

The ranges live in ``BatchFolders``: each micro-batch writes those of all batches so far, once
its records are handled. A batch that runs again after a failure starts from the ranges before
it and so handles the same records again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.landed import RECORD_KEY
from meterflow.sinks.batch_folders import BatchFolders

#: One row of state per so many offsets, at least; a chunk with holes takes a row per stretch.
CHUNK = 1 << 20
_CHUNK_KEY = ("topic", "partition_no", "chunk")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges ``first`` to ``last`` per chunk, joined where they overlap or touch."""
    in_order = Window.partitionBy(*_CHUNK_KEY).orderBy("first", "last")
    until = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > until + 1, F.lit(False)).cast("int")
    stretch = F.sum("opens").over(in_order)
    numbered = ranges.withColumn("opens", opens).withColumn("stretch", stretch)
    return numbered.groupBy(*_CHUNK_KEY, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


@dataclass(frozen=True)
class SeenOffsets:
    """The offsets that the query writing to ``path`` has handled."""

    path: str

    def only_new(
        self, handle: Callable[[DataFrame, int], None], prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch
    ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that gives ``handle`` each record once, whenever its copies land.

        ``prepare`` may filter the records and change their values first; the offsets of
        all records are remembered, since those of a few would leave a hole after each.
        """
        state = BatchFolders(self.path)

        def run(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            records, before = prepare(batch).dropDuplicates(list(RECORD_KEY)), state.latest_before(spark, batch_id)
            chunk = F.floor(F.col("msg_offset") / F.lit(CHUNK)).cast("bigint").alias("chunk")
            ranges = batch.select("topic", "partition_no", chunk, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last")).distinct()
            if before:
                seen = spark.read.parquet(before)
                known = seen.select(*(F.col(name).alias(f"_seen_{name}") for name in seen.columns))
                same = F.floor(F.col("msg_offset") / F.lit(CHUNK)) == F.col("_seen_chunk")
                for name in ("topic", "partition_no"):
                    same &= F.col(name) == F.col(f"_seen_{name}")
                records = records.join(known, same & F.col("msg_offset").between(F.col("_seen_first"), F.col("_seen_last")), "left_anti")
                ranges = ranges.unionByName(seen)
            handle(records, batch_id)
            state.write(merge_ranges(ranges), batch_id)

        return run
