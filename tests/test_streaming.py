"""Real streaming runs: late data, restarts from checkpoints, replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow.schemas import LANDED_RECORD
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.tables import read_landed_stream
from meterflow.sinks import jdbc
from meterflow.sinks.keyed_table import KeyedTable
from meterflow.sinks.keyvalue import KeyValueFolder
from meterflow.streaming.alert_streams import start_high_volume_codes
from meterflow.streaming.common import DRAIN, finish
from meterflow.streaming.reading_streams import start_volume_totals, start_volume_totals_in_database, totals_table
from tests.conftest import data_dir
from tests.sqlcheck import assert_same_rows, sql_text

ARROW_LANDED = pa.schema(
    [
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
        ("topic", pa.string()),
        ("partition_no", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("msg_time_type", pa.int32()),
    ]
)


def write_batch(folder: str, index: int, rows: list[tuple]) -> None:
    """One landed file per micro-batch, with strictly increasing modification times."""
    columns = list(zip(*rows)) if rows else [[] for _ in ARROW_LANDED]
    table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, ARROW_LANDED)], schema=ARROW_LANDED)
    path = f"{folder}/batch-{index:03d}.parquet"
    pq.write_table(table, path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def alert_rows(start_offset: int, events: list[tuple[int, str]]) -> list[tuple]:
    rows = []
    for i, (second, code) in enumerate(events):
        ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
        line = f'"{ts:%Y-%m-%d %H:%M:%S}", "HIGH", "{code}", "m"'.encode()
        rows.append((b"k", line, "alerts", 0, start_offset + i, ts, 0))
    return rows


def alert_stream(spark, folder):
    return spark.readStream.schema(LANDED_RECORD).option("maxFilesPerTrigger", "1").parquet(folder)


def test_late_alerts_are_dropped_and_restart_resumes(spark, scratch):
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(source)
    # ``second:code`` events per micro-batch; 5:200 arrives after the watermark passed 35.
    batches = [
        [(1, "100"), (2, "100"), (9, "100"), (10, "100"), (3, "200"), (4, "200")],
        [(45, "300")],
        [(46, "300")],
        [(5, "200"), (47, "300")],
    ]
    offset = 0
    for i, events in enumerate(batches):
        write_batch(source, i, alert_rows(offset, events))
        offset += len(events)
    target = KeyValueFolder(sink)
    finish(start_high_volume_codes(alert_stream(spark, source), target, checkpoint, DRAIN, keep_columns=True))
    first = [(r.window_start, r.code, r["count"]) for r in spark.read.parquet(sink).collect()]
    assert first == [(dt.datetime(1970, 1, 1), "100", 3)]

    write_batch(source, 4, alert_rows(offset, [(70, "400")]))
    finish(start_high_volume_codes(alert_stream(spark, source), target, checkpoint, DRAIN, keep_columns=True))
    both = sorted((r.window_start, r.code, r["count"], r.value) for r in spark.read.parquet(sink).collect())
    assert both == [
        (dt.datetime(1970, 1, 1), "100", 3, "0,100,3"),
        (dt.datetime(1970, 1, 1, 0, 0, 40), "300", 3, "40000000,300,3"),
    ]


def test_replayed_batch_leaves_table_unchanged(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ("k",), ("v",))
    write = table.foreach_batch()
    write(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    write(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    before = sorted(map(tuple, table.read(spark).collect()))
    write(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    assert sorted(map(tuple, table.read(spark).collect())) == before == [("a", 5.0), ("b", 2.0)]


def test_snapshot_keeps_current_rows(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ("k",), ("v",))
    table.merge(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    table.merge(spark.createDataFrame([("a", 3.0)], "k string, v double"), 1)
    fresh = table.snapshot_to(spark, f"{scratch}/t2")
    fresh.merge(spark.createDataFrame([("b", 4.0)], "k string, v double"), 2)
    assert sorted(map(tuple, fresh.read(spark).collect())) == [("a", 3.0), ("b", 4.0)]


def _split_runs(spark, scratch, table_name):
    """Landed table split by send time into two folders; returns a factory of streams over what has landed."""
    tables = data_dir("sf0.001")
    events = spark.read.parquet(f"{tables}/{table_name}.parquet")
    middle = events.select(F.percentile_approx("msg_time", 0.5)).collect()[0][0]
    source = f"{scratch}/in"

    def land(part: int) -> None:
        rows = events.where(F.col("msg_time") <= middle) if part == 0 else events.where(F.col("msg_time") > middle)
        rows.write.parquet(f"{source}/part={part}")

    def stream():
        return read_landed_stream(spark, source)

    return tables, land, stream


def test_meter_latest_resumes_across_runs(spark, scratch):
    from meterflow.streaming.reading_streams import meter_table, seed_meter_table, start_meter_latest

    tables, land, stream = _split_runs(spark, scratch, "reading_events")
    table, checkpoint = meter_table(f"{scratch}/meters"), f"{scratch}/cp"
    seed_meter_table(table, spark.read.parquet(f"{tables}/meter_state.parquet"))
    for part in (0, 1):
        land(part)
        finish(start_meter_latest(stream(), table, checkpoint, trigger=DRAIN))
    result = table.read(spark).select("num_pce", "arf_type_releve", "date_debut_consommation",
                                      "date_fin_consommation", "volume_brut", "volume_converti", "energie")
    assert_same_rows(result, tables, sql_text("stream_meter_latest"))


def test_routing_ends_when_one_output_stops(spark, scratch):
    from meterflow.streaming.alert_streams import start_alert_routing
    from meterflow.streaming.common import run_until_any_stops

    source = f"{scratch}/in"
    os.makedirs(source)
    write_batch(source, 0, alert_rows(0, [(1, "100"), (2, "100"), (3, "100"), (30, "100")]))
    queries = start_alert_routing(
        alert_stream(spark, source),
        KeyValueFolder(f"{scratch}/critical"),
        KeyValueFolder(f"{scratch}/high"),
        f"{scratch}/cp",
        enrich=lambda df: df.where(F.col("msg_offset") >= 0),
    )
    queries[0].processAllAvailable()
    queries[0].stop()
    run_until_any_stops(queries)
    assert not any(q.isActive for q in queries)


def test_additive_table_replay_adds_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ("k",), ("v",), additive=True)
    write = table.foreach_batch()
    write(spark.createDataFrame([("a", 1.0), ("b", None)], "k string, v double"), 0)
    write(spark.createDataFrame([("a", 2.0), ("b", None)], "k string, v double"), 1)
    write(spark.createDataFrame([("a", 2.0), ("b", None)], "k string, v double"), 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 3.0), ("b", None)]


def test_dropped_and_quarantined_records_are_counted(spark, scratch):
    from meterflow.sources.tables import read_table_stream
    from meterflow.streaming.reading_streams import start_quarantine_split

    tables = data_dir("odd")
    stream = read_table_stream(spark, tables, "reading_events")
    totals = start_volume_totals(stream, totals_table(f"{scratch}/t"), f"{scratch}/cp1", trigger=DRAIN)
    finish(totals)
    dropped = sum(p.observedMetrics["no_meter"]["records"] for p in totals.recentProgress if "no_meter" in p.observedMetrics)
    split = start_quarantine_split(stream, f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/cp2", trigger=DRAIN)
    finish(split)
    metrics = [p.observedMetrics["quarantined"] for p in split.recentProgress if "quarantined" in p.observedMetrics]
    quarantined = sum(sum(m.asDict().values()) for m in metrics)
    assert quarantined == spark.read.parquet(f"{scratch}/bad").count() > 0
    assert dropped > 0


def test_late_alert_log_follows_the_batch_watermark(spark, scratch):
    from meterflow.sinks.batch_folders import BatchFolders
    from meterflow.streaming.alert_streams import start_late_alert_log

    source = f"{scratch}/in"
    os.makedirs(source)
    batches = [
        [(1, "100"), (2, "100"), (9, "100"), (10, "100"), (3, "200"), (4, "200")],
        [(45, "300")],
        [(46, "300")],
        [(5, "200"), (47, "300")],
    ]
    offset = 0
    for i, events in enumerate(batches):
        write_batch(source, i, alert_rows(offset, events))
        offset += len(events)
    late, marks = BatchFolders(f"{scratch}/late"), BatchFolders(f"{scratch}/marks")
    finish(start_late_alert_log(alert_stream(spark, source), late, marks, f"{scratch}/cp", trigger=DRAIN))
    rows = late.read(spark).collect()
    assert [(r.code, r.timestamp, r.watermark) for r in rows] == [
        ("200", dt.datetime(1970, 1, 1, 0, 0, 5), dt.datetime(1970, 1, 1, 0, 0, 36))
    ]


def test_empty_keyed_table_has_its_schema(spark, scratch):
    table = totals_table(f"{scratch}/never")
    assert table.read(spark).schema.simpleString() == "struct<interval_timestamp:string,pce:string,total_volume:double>"


def test_late_copies_of_critical_alerts_are_forwarded_once(spark, scratch):
    from meterflow.sinks.batch_folders import BatchFolders
    from meterflow.streaming.alert_streams import start_critical_alerts

    source, target, checkpoint = f"{scratch}/in", KeyValueFolder(f"{scratch}/out"), f"{scratch}/cp"
    os.makedirs(source)
    sent = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)

    def record(offset: int, days_late: int = 0) -> tuple:
        time_sent = sent - dt.timedelta(days=days_late)
        return b"k", b'"2024-01-01 00:00:01", "CRITICAL", "100", "made up"', "alerts", 0, offset, time_sent, 0

    def forwarded() -> int:
        finish(start_critical_alerts(alert_stream(spark, source), target, checkpoint, DRAIN))
        return BatchFolders(target.path).read(spark, "value string").count()

    for index, rows in enumerate([[record(1), record(2)], [record(1), record(3, days_late=3)]]):
        write_batch(source, index, rows)
    assert forwarded() == 3
    write_batch(source, 2, [record(2), record(4)])
    assert forwarded() == 4


def test_retries_in_later_batches_are_dropped_before_both_outputs(spark, scratch):
    from meterflow.sinks.batch_folders import BatchFolders
    from meterflow.streaming.alert_streams import drop_retries, start_alert_routing

    source = f"{scratch}/in"
    os.makedirs(source)

    def record(key: bytes | None, offset: int, second: int) -> tuple:
        line = f'"2024-01-01 00:00:{second:02d}", "CRITICAL", "100", "made up"'.encode()
        return key, line, "alerts", 0, offset, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0

    batches = [
        [record(b"1", 1, 1), record(b"2", 2, 2), record(None, 3, 3)],
        [record(b"1", 4, 1), record(None, 5, 3), record(None, 5, 3)],  # a retry, and two records without a key
        [record(b"6", 6, 45)],
        [record(b"7", 7, 46)],
    ]
    for index, rows in enumerate(batches):
        write_batch(source, index, rows)
    critical, high = KeyValueFolder(f"{scratch}/critical"), KeyValueFolder(f"{scratch}/high")
    stream = alert_stream(spark, source)
    finish(*start_alert_routing(stream, critical, high, f"{scratch}/cp", DRAIN, drop_retries, ("msg_key", "msg_value")))
    assert BatchFolders(critical.path).read(spark, "value string").count() == 6
    assert [row.value.split(",")[1:] for row in spark.read.parquet(high.path).collect()] == [["100", "4"]]


def test_totals_merge_into_a_database_batch_by_batch(spark, scratch, monkeypatch):
    """Each micro-batch merges the whole totals it changed; no database takes part."""
    source = f"{scratch}/in"
    os.makedirs(source)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # meter, volume and second of sending; the last reading comes two days late
    batches = [[("a", 1.5, 200_000), ("a", 2.0, 200_004), ("b", 4.0, 200_000)], [("a", 8.0, 200_001)], [("b", 1.0, 3)]]
    for i, readings in enumerate(batches):
        rows = [
            (None, b'{"num_pce":"%s","volume_brut":%f,"volume_converti":1}' % (meter.encode(), volume), "readings", i, n, start + dt.timedelta(seconds=second), 0)
            for n, (meter, volume, second) in enumerate(readings)
        ]
        write_batch(source, i, rows)
    merged = []

    def merge_rows(rows, target, staging, keys):
        assert (target.table, staging, keys) == ("volume_total", "volume_total_stage", ["interval_timestamp", "pce"])
        merged.append({(row.interval_timestamp, row.pce): row.total_volume for row in rows.collect()})

    monkeypatch.setattr(jdbc, "merge_rows", merge_rows)
    stream = spark.readStream.schema(LANDED_RECORD).option("maxFilesPerTrigger", "1").parquet(source)
    target = JdbcTarget("jdbc:postgresql://db/meters", "volume_total", {})
    finish(start_volume_totals_in_database(stream, target, "volume_total_stage", f"{scratch}/cp", trigger=DRAIN))
    window, early = "2024-01-03 07:33:20 - 2024-01-03 07:33:25", "2024-01-01 00:00:00 - 2024-01-01 00:00:05"
    assert merged == [{(window, "a"): 5.5, (window, "b"): 5.0}, {(window, "a"): 14.5}, {(early, "b"): 2.0}]
