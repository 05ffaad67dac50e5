"""Alarms for meters that have stopped sending, raised while they are silent and cleared when they send again.

The state holds for each meter the stretches of time in which it sent without a silence, so it grows
with its silences and not with its readings, and a reading that arrives late joins, lengthens or
adds a stretch as if it had come in time. An event-time timer raises the alarm once the newest
reading of any meter is far enough past the meter's last one.

Every call to the state is a round trip, so meters share it in groups: a micro-batch makes a few
calls for each group instead of a few for each meter.

The job needs the RocksDB state store, which it asks for when it starts, and this package on the
Python path of the driver and the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from meterflow.operators.messages import with_decoded
from meterflow.plans.workspace import work_folder
from meterflow.sinks.keyed_table import KeyedTable
from meterflow.sources.tables import read_table_stream
from meterflow.streaming.common import DRAIN, Trigger, finish, query_name

HOUR_MILLIS = 3_600_000
LIMIT_HOURS = 48
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups of meters that share their state and a timer. A checkpoint is bound to this number.
METER_GROUPS = 1024
CHANGES = "num_pce string, silent_since long, cleared_at long, stands boolean"

#: First and last time in milliseconds.
Stretch = tuple[int, int]


def join_stretches(stretches: list[Stretch], limit: int) -> list[Stretch]:
    """The same stretches in order, those joined that lie at most ``limit`` apart."""
    joined: list[Stretch] = []
    for first, last in sorted(stretches):
        if joined and first - joined[-1][1] <= limit:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return joined


def sent_stretches(sent: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The stretches of every meter (``num_pce, first, last``) for the times ``sent`` of its readings."""
    ordered = sent.sort_values(["num_pce", "sent"])
    meter, time = ordered["num_pce"].to_numpy(), ordered["sent"].to_numpy()
    starts = np.ones(len(ordered), bool)
    starts[1:] = (meter[1:] != meter[:-1]) | (time[1:] - time[:-1] > limit)
    return pd.DataFrame({"num_pce": meter[starts], "first": time[starts], "last": time[np.roll(starts, -1)]})


class SilenceTracker(StatefulProcessor):
    """Turns the stretches of a group of meters into changes of their alarms.

    ``clock`` is the event time up to which alarms have been raised, and ``timer`` the time of
    the group's next one (-1 for none).
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: Any) -> None:
        self.handle = handle
        self.state = handle.getValueState("stretches", "clock long, timer long, meters array<string>, firsts array<long>, lasts array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        found = defaultdict(list)
        for batch in rows:
            for meter, first, last in zip(batch["num_pce"], batch["first"].tolist(), batch["last"].tolist()):
                found[meter].append((first, last))
        yield from self._advance(found, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        yield from self._advance({}, timerValues)

    def close(self) -> None:
        pass

    def _alarms(self, stretches: list[Stretch], clock: int) -> dict[int, int | None]:
        """When the meter fell silent and when it sent again; silent means more than the limit."""
        alarms: dict[int, int | None] = {one[1]: two[0] for one, two in zip(stretches, stretches[1:])}
        if stretches and stretches[-1][1] + self.limit < clock:
            alarms[stretches[-1][1]] = None
        return alarms

    def _advance(self, found: dict[str, list[Stretch]], times: Any) -> Iterator[pd.DataFrame]:
        """Add the stretches ``found`` and raise the alarms that are due."""
        before, timer, *columns = self.state.get() or (-1, -1, [], [], [])
        clock = max(before, times.getCurrentWatermarkInMs())
        if clock == before and not found:
            return
        known: dict[str, list[Stretch]] = defaultdict(list)
        for meter, first, last in zip(*columns):
            known[meter].append((first, last))
        changes, ahead = [], -1
        for meter in known.keys() | found.keys():
            old = new = known[meter]
            if meter in found:
                known[meter] = new = join_stretches([*old, *found[meter]], self.limit)
            silent = new[-1][1] + self.limit + 1
            if silent > clock:
                ahead = silent if ahead < 0 else min(ahead, silent)
            if new == old and not before < silent <= clock:
                continue
            was, now = self._alarms(old, before), self._alarms(new, clock)
            changes += [(meter, since, cleared, True) for since, cleared in now.items() if since not in was or was[since] != cleared]
            changes += [(meter, since, None, False) for since in was.keys() - now.keys()]
        if ahead != timer:
            if timer > clock:  # those that are due go by themselves
                self.handle.deleteTimer(timer)
            if ahead >= 0:
                self.handle.registerTimer(ahead)
        flat = [(meter, *stretch) for meter, stretches in known.items() for stretch in stretches]
        self.state.update((clock, ahead, *map(list, zip(*flat))))
        frame = pd.DataFrame(changes, columns=["num_pce", "silent_since", "cleared_at", "stands"])
        yield frame.astype({"silent_since": "Int64", "cleared_at": "Int64", "stands": bool})


def silence_table(path: str) -> KeyedTable:
    """The alarms, keyed on the meter and the time of its last reading; later changes replace earlier ones."""
    return KeyedTable(path, ("num_pce", "silent_since"), ("cleared_at", "stands"), schema=CHANGES)


def silences(table: KeyedTable, spark: SparkSession, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Every silence with the times at which its alarm was raised and cleared (NULL while it lasts)."""
    raised = F.timestamp_millis(F.col("silent_since") + F.lit(limit_hours * HOUR_MILLIS))
    times = [F.timestamp_millis("silent_since").alias("silent_since"), raised.alias("raised_at"), F.timestamp_millis("cleared_at").alias("cleared_at")]
    return table.read(spark).where("stands").select("num_pce", *times)


def start_silent_meters(
    stream: DataFrame, table: KeyedTable, checkpoint: str, limit_hours: int = LIMIT_HOURS, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep ``table`` up to date with the meters that send nothing for more than ``limit_hours``.

    Landed copies change no stretch. Each task joins the readings of a meter into
    stretches first, so a busy meter sends few rows to its state. Records without a
    meter still move the clock, so they are left out only after it has seen them.
    """
    limit = limit_hours * HOUR_MILLIS

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sent_stretches(batch[batch["num_pce"].fillna("") != ""], limit)

    sent = with_decoded(stream.withWatermark("msg_time", "0 seconds"), ["msg_time"]).select("num_pce", F.unix_millis("msg_time").alias("sent"))
    found = sent.mapInPandas(stretches, "num_pce string, first long, last long")
    grouped = found.withColumn("meters", F.pmod(F.xxhash64("num_pce"), F.lit(METER_GROUPS))).groupBy("meters")
    changes = grouped.transformWithStateInPandas(SilenceTracker(limit), CHANGES, "Update", "EventTime")
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        return trigger.apply(writer.foreachBatch(table.foreach_batch())).queryName(query_name("silent_meters")).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_silent_meters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic and return every silence of more than 48 hours."""
    table = silence_table(work_folder(spark, "silent_meters"))
    finish(start_silent_meters(read_table_stream(spark, tables_dir, "reading_events"), table, work_folder(spark, "cp"), trigger=DRAIN))
    return silences(table, spark)
