"""Golden cases for the export cleaning steps and the meter-table load."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from meterflow.functions.validate import is_meter_number
from meterflow.operators import readings as ops
from meterflow.operators.meters import as_meter_rows, meter_changes, upsert_meters
from meterflow.plans.export_jobs import json_documents, load_readings, reading_messages
from meterflow.schemas import METER_TABLE
from tests.rows import export_frame


def by_position(rows):
    return {i: r for i, r in enumerate(rows, start=1)}


def test_normalize_keeps_rows_and_nulls_bad_values(spark):
    rows = by_position(ops.normalize_readings(export_frame(spark)).collect())
    assert len(rows) == 7
    assert rows[1].energie == Decimal("106.57")
    assert rows[4].date_debut_consommation is None and rows[4].energie is None
    assert rows[5].energie == Decimal("1.01")
    assert rows[5].date_debut_consommation == dt.datetime(2022, 1, 11, 6, 0)
    assert rows[3].volume_converti is None


def test_numeric_key_filter(spark):
    kept = ops.numeric_key_filter(export_frame(spark)).select("num_pce").collect()
    assert sorted(r.num_pce for r in kept) == [1, 1, 2, 1100140000001]


def test_meter_number_validator_width_four(spark):
    df = export_frame(spark).select("num_pce", is_meter_number(F.col("num_pce"), 4).alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True, True, False, False, False, False]


def test_validator_rejects_trailing_newline_and_zeros(spark):
    df = spark.createDataFrame([("0042\n",), ("0000",), ("0042",), (None,)], "v string")
    got = [r.ok for r in df.select(is_meter_number(F.col("v"), 4).alias("ok")).collect()]
    assert got == [False, False, True, False]


def test_dedupe_keeps_latest_period_and_is_idempotent(spark):
    once = ops.dedupe_by_meter(ops.normalize_readings(export_frame(spark)))
    rows = {r.num_pce: r for r in once.collect()}
    assert len(rows) == 6
    assert rows["0001"].date_debut_consommation == dt.datetime(2022, 1, 12, 6, 0)
    twice = ops.dedupe_by_meter(once)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_dedupe_does_not_depend_on_partitioning(spark):
    df = ops.normalize_readings(export_frame(spark))
    one = sorted(map(tuple, ops.dedupe_by_meter(df.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, ops.dedupe_by_meter(df.repartition(5)).collect()), key=str)
    assert one == many


def test_quarantine_reasons(spark):
    reasons = [r.reason for r in ops.quarantine_readings(export_frame(spark)).collect()]
    assert reasons == ["meter"] * 7
    counts = {r.outcome: r.row_count for r in ops.reading_quality_counts(export_frame(spark)).collect()}
    assert counts == {"valid": 0, "meter": 7, "start_date": 0, "end_date": 0, "measure": 0}


def test_quarantine_measure_and_date_checks(spark):
    rows = [
        ("00000000000001", "11/01/2022 06:00", "12/01/2022 06:00", 1e8),
        ("00000000000001", "n/a", "12/01/2022 06:00", 1.0),
        ("00000000000001", "11/01/2022 06:00", "31/02/2022 06:00", 1.0),
        ("00000000000001", "11/01/2022 06:00", "12/01/2022 06:00", -5.0),
    ]
    df = spark.createDataFrame(rows, "num_pce string, date_debut_consommation string, date_fin_consommation string, energie double")
    df = df.withColumns({"volume_brut": F.lit(1.0), "volume_converti": F.lit(None).cast("double")})
    reasons = [r.reason for r in ops.quarantine_readings(df).collect()]
    assert reasons == ["measure", "start_date", "end_date"]


def test_load_sets_aside_rows_without_meter(spark, scratch):
    result = load_readings(export_frame(spark), f"{scratch}/table", f"{scratch}/set_aside")
    assert result == type(result)(rows_written=5, set_aside=1)
    table = spark.read.parquet(f"{scratch}/table")
    assert table.columns == [
        "num_pce", "arf_type_releve", "date_debut_consommation", "date_fin_consommation",
        "volume_brut", "volume_converti", "energie",
    ]
    counts = ops.load_row_count(export_frame(spark)).collect()[0]
    assert (counts.row_count, counts.set_aside) == (5, 1)


def test_reload_twice_changes_nothing(spark):
    load = as_meter_rows(ops.meter_load(export_frame(spark)))
    state = spark.createDataFrame(
        [("9999", "95", None, None, 1.0, 1.0, 1.0), ("0001", "95", None, None, 2.0, 2.0, 2.0)],
        METER_TABLE,
    )
    once = upsert_meters(state, load)
    twice = upsert_meters(once, load)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    actions = {r.num_pce: r.action for r in meter_changes(state, load).collect()}
    assert actions["9999"] == "absent" and actions["0001"] == "update" and actions["0002"] == "insert"
    assert {r.action for r in meter_changes(once, load).collect()} <= {"same", "absent"}


def test_messages_leave_out_null_fields(spark):
    rows = by_position(reading_messages(export_frame(spark)).collect())
    assert rows[7].key == ""
    third = json.loads(rows[3].value)
    assert "volume_converti" not in third and third["num_pce"] == "0002"
    assert third["date_debut_consommation"] == "2022-01-11T06:00:00.000Z"
    assert "date_debut_consommation" not in json.loads(rows[4].value)
    documents = json_documents(export_frame(spark)).collect()
    assert [d.num_pce for d in documents][-1] == ""


def test_export_daily_totals_skip_null_volume(spark):
    totals = {(r.interval_timestamp, r.pce): r.total_volume for r in ops.export_daily_volume_totals(export_frame(spark)).collect()}
    assert totals[("2022-01-11 00:00:00 - 2022-01-12 00:00:00", "0001")] == 11.75
    assert totals[("2022-01-11 00:00:00 - 2022-01-12 00:00:00", "0002")] is None


def test_date_patterns_are_a_parameter(spark):
    df = spark.createDataFrame([("2022.01.11 06:00", "11/01/2022 06:00")], "date_debut_consommation string, date_fin_consommation string")
    df = df.withColumns({c: F.lit(None).cast("double") for c in ("volume_brut", "volume_converti", "energie")})
    default = ops.normalize_readings(df).collect()[0]
    assert default.date_debut_consommation is None
    custom = ops.normalize_readings(df, ("yyyy.MM.dd HH:mm", "dd/MM/yyyy HH:mm")).collect()[0]
    assert custom.date_debut_consommation == dt.datetime(2022, 1, 11, 6, 0) == custom.date_fin_consommation


def test_keep_latest_with_any_keys_and_order(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 3, "w")], "k string, t int, v string")
    got = sorted(map(tuple, ops.keep_latest(df, ["k"], [F.col("t")]).collect()))
    assert got == [("a", 3, "y"), ("b", 2, "z")]


def test_dates_are_read_in_utc_only_and_times_take_no_line_break(spark):
    from meterflow.functions.time import parse_alert_time, parse_export_date, parse_message_date

    texts = ["2024-01-01T00:00:00.000+0000", "2024-01-01T00:00:00.000+0200", "2024-01-01T00:00:00.000+0000\n"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(parse_export_date(F.col("t")).isNotNull())
    assert [row[0] for row in rows.collect()] == [True, False, False]
    times = spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-01T00:00:00.000Z")], "a string, m string")
    for end, known in (("", True), ("\n", False)):
        ended = times.select(*(F.concat(name, F.lit(end)).alias(name) for name in times.columns))
        assert ended.select(parse_alert_time(F.col("a")).isNotNull(), parse_message_date(F.col("m")).isNotNull()).first() == (known, known)
