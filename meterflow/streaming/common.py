"""Pieces shared by the streaming jobs: record de-duplication, triggers and run helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow.operators.landed import RECORD_KEY
from meterflow.streaming.seen_offsets import SeenOffsets

# Copies are dropped however long after the first one they are landed.
ALL_COPIES = "all"
DEFAULT_COPY_WINDOW = ALL_COPIES


def dedupe_records(
    stream: DataFrame, within: str | None = DEFAULT_COPY_WINDOW, time_column: str = "msg_time"
) -> DataFrame:
    """Drop landed copies of a record.

    By default every copy goes and every record stays, however late; the state
    holds the key of each record seen, so jobs that write micro-batches themselves use
    ``write_new_records`` instead. A duration such as ``"1 day"`` bounds the
    state by a watermark, at the price of losing records sent longer than that
    before the newest one. A Kafka source delivers each offset once; pass
    ``within=None`` there to skip the step.
    """
    if within is None:
        return stream
    if within == ALL_COPIES:
        return stream.dropDuplicates(list(RECORD_KEY))
    return stream.withWatermark(time_column, within).dropDuplicatesWithinWatermark(list(RECORD_KEY))


def write_new_records(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    within: str | None = DEFAULT_COPY_WINDOW,
    prepare: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataStreamWriter:
    """A writer that gives ``handle`` the records of each micro-batch, after ``prepare``, without landed copies.

    By default every copy goes, however late, and every record stays; the query remembers
    ranges of offsets beside its checkpoint (see ``meterflow.streaming.seen_offsets``).
    ``within`` is as for ``dedupe_records``.
    """
    if within == ALL_COPIES:
        handle = SeenOffsets(f"{checkpoint.rstrip('/')}/seen_offsets").only_new(handle, prepare)
    else:
        stream = dedupe_records(stream.transform(prepare), within)
    return stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handle)


def query_name(job: str) -> str:
    """A query name for ``job`` that stays unique when the same job runs twice in one session."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Trigger:
    """How a query is triggered: ``available_now`` drains the input and stops."""

    available_now: bool = False
    processing_time: str | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


DRAIN = Trigger(available_now=True)


def finish(*queries: StreamingQuery) -> None:
    """Wait until every query has stopped; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {error}")


def run_until_any_stops(queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` stops, then stop the others and re-raise any failure.

    A job made of several outputs over one source ends as a whole: when one
    output fails or is stopped, the others are stopped too.
    """
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    finish(*queries)
