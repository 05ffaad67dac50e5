"""Golden cases for alert parsing, routing payloads and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import alerts as ops
from tests.rows import ALERT_LINES, landed


def alerts_of(spark, lines):
    return landed(spark, [None if line is None else line.encode() for line in lines])


def test_quote_aware_payloads(spark):
    parsed = ops.parse_alerts(alerts_of(spark, ALERT_LINES))
    values = [r.value for r in ops.critical_alerts(parsed).orderBy("msg_offset").collect()]
    assert values == [
        "1704067201250000,100,pressure drop",
        "1704067202000000,100,valve stuck, line 3",
        "null,200,bad clock",
    ]
    short = parsed.where("msg_offset = 3").collect()[0]
    assert short.level == "HIGH" and short.code is None and short.message is None


def test_split_payloads_keep_legacy_shape(spark):
    parsed = ops.parse_alerts_split(alerts_of(spark, ALERT_LINES))
    values = [r.value for r in ops.critical_alerts(parsed).orderBy("msg_offset").collect()]
    assert values == [
        "1704067201250000, 100, pressure drop ",
        "1704067202000000, 100, valve stuck",
        "null, 200, bad clock",
    ]


def test_iso_payload_has_six_fraction_digits(spark):
    parsed = ops.parse_alerts(alerts_of(spark, ALERT_LINES[:1]))
    assert ops.critical_alerts_iso(parsed).collect()[0].value == "2024-01-01 00:00:01.250000,100,pressure drop"


def test_quoted_fields_commas_and_doubled_quotes(spark):
    line = '"2024-01-01 00:00:01", " critical\t", "7", "say ""hi"", then leave", "extra"'
    row = ops.parse_alerts(alerts_of(spark, [line])).collect()[0]
    assert row.level == "critical\t" and row.message == 'say "hi", then leave'
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_parse_failure_reasons(spark):
    lines = [None, "  ", '"2024-01-01 00:00:01", "HIGH"', '"yesterday", "HIGH", "1", "m"',
             '"2024-01-01 00:00:01", "HIGH", "1", "m", "x"', '"2024-01-01 00:00:01", "LOW", "1", "m"']
    got = {r.msg_offset: r.reason for r in ops.alert_parse_failures(alerts_of(spark, lines)).collect()}
    assert got == {0: "null_value", 1: "empty", 2: "missing_fields", 3: "bad_time", 4: "extra_fields"}


def test_encoded_lines_parse_back(spark):
    lines = ALERT_LINES + ['"2024-01-01 00:00:04", "HIGH", "", "a ""quoted"" word, and a comma"']
    source = alerts_of(spark, lines)
    encoded = ops.alert_lines(source)
    back = landed(spark, [r.value.encode() for r in encoded.collect()])
    original = ops.parse_alerts(source, ()).where(F.col("timestamp").isNotNull())
    again = ops.parse_alerts(back, ())
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, original.collect()), key=str)


def test_threshold_counts_and_peaks(spark):
    # Seconds since the epoch and codes, as ``second:code`` events.
    events = [(1, "100"), (2, "100"), (9, "100"), (10, "100"), (3, "200"), (4, "200")]
    lines = [f'"{dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s):%Y-%m-%d %H:%M:%S}", "HIGH", "{c}", "m"' for s, c in events]
    alerts = ops.parse_alerts(alerts_of(spark, lines), ())
    high = [(r.window_start, r.code, r["count"], r.value) for r in ops.high_volume_codes(alerts).collect()]
    assert high == [(dt.datetime(1970, 1, 1), "100", 3, "0,100,3")]
    peaks = {r.code: (r.peak, r.peak_start, r.windows_over, r.alerts) for r in ops.code_burst_peaks(alerts).collect()}
    assert peaks["100"] == (3, dt.datetime(1970, 1, 1), 1, 4)
    assert peaks["200"] == (2, dt.datetime(1970, 1, 1), 0, 2)


def test_critical_prefilter_loses_nothing(spark):
    from tests.conftest import data_dir

    landed_rows = spark.read.parquet(f"{data_dir('odd')}/alert_events.parquet")
    plain = ops.critical_alerts_iso(ops.alert_records(landed_rows))
    filtered = ops.critical_alerts_iso(ops.alert_records(ops.may_be_critical(landed_rows)))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, filtered.collect()))


def test_bursts_stitch_across_blocks(spark):
    import random

    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    events = []
    for code in ("100", "200", None):
        t = 0.0
        for _ in range(60):
            t += rng.choice([0.5, 3, 20, 59.9, 60, 61, 400])
            events.append((code, base + dt.timedelta(seconds=t), rng.choice(["CRITICAL", "HIGH"])))
    df = spark.createDataFrame(events, "code string, timestamp timestamp, level string")
    expected = []
    for code in ("100", "200", None):
        times = sorted((t, lvl) for c, t, lvl in events if c == code)
        run = [times[0]]
        for prev, cur in zip(times, times[1:]):
            if (cur[0] - prev[0]).total_seconds() <= 60:
                run.append(cur)
            else:
                expected.append((code, run[0][0], run[-1][0], len(run), sum(lvl == "CRITICAL" for _, lvl in run)))
                run = [cur]
        expected.append((code, run[0][0], run[-1][0], len(run), sum(lvl == "CRITICAL" for _, lvl in run)))
    for block in (7, 120, 3600):
        got = [tuple(r) for r in ops.alert_bursts(df, block_seconds=block).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
