"""Landed copies are dropped by ranges of offsets, over restarts and chunk borders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meterflow.sinks.batch_folders import BatchFolders
from meterflow.streaming import seen_offsets
from meterflow.streaming.common import DRAIN, finish, write_new_records
from tests.rows import landed_rows


def test_ranges_equal_the_sets_of_offsets(spark):
    pick = random.Random(4)
    points = [("t", pick.randint(0, 1), 0, first, first + pick.randint(0, 3)) for first in pick.choices(range(60), k=40)]
    table = spark.createDataFrame(points, "topic string, partition_no int, chunk long, first long, last long")
    for partition in (0, 1):
        offsets = {at for _, number, _, first, last in points if number == partition for at in range(first, last + 1)}
        merged = seen_offsets.merge_ranges(table).filter(F.col("partition_no") == partition).orderBy("first").collect()
        assert [at for row in merged for at in range(row["first"], row["last"] + 1)] == sorted(offsets)
        assert all(row["last"] + 1 < after["first"] for row, after in zip(merged, merged[1:]))


def test_late_copies_are_dropped_after_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen_offsets, "CHUNK", 8)
    out = BatchFolders(f"{scratch}/out")

    def run(offsets):
        landed_rows(spark, offsets).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(landed_rows(spark, []).schema).parquet(f"{scratch}/in")
        handle = lambda batch, number: out.write(batch.select("msg_offset"), number)
        finish(DRAIN.apply(write_new_records(stream, handle, f"{scratch}/cp")).start())

    run([*range(10), 3, 3, 20])
    run([0, 9, 10, 11, 20, 21])
    run([*range(22)])
    found = out.read(spark)
    assert sorted(row.msg_offset for row in found.collect()) == list(range(22))
    assert {row.batch: row.n for row in found.groupBy("batch").agg(F.count("*").alias("n")).collect()} == {0: 11, 1: 3, 2: 8}
    state = spark.read.parquet(BatchFolders(f"{scratch}/cp/seen_offsets").committed_folders(spark)[-1])
    assert state.count() == 3  # one row for each chunk without holes


def test_a_batch_that_runs_again_handles_the_same_records(spark, scratch):
    seen, handled = seen_offsets.SeenOffsets(f"{scratch}/seen"), []
    run = seen.only_new(lambda batch, number: handled.append((number, sorted(row.msg_offset for row in batch.collect()))))
    run(landed_rows(spark, [1, 2]), 0)
    for _ in range(2):
        run(landed_rows(spark, [2, 3]), 1)
    assert handled == [(0, [1, 2]), (1, [3]), (1, [3])]
