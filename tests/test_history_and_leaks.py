"""Meter history over several exports, coverage from stored summaries, silences and edge cases of the consumption reports.

All readings here are made up for the tests.
"""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators import consumption
from meterflow.plans import export_jobs
from meterflow.sources.tables import read_table
from meterflow.streaming import silent_meters
from meterflow.streaming.common import DRAIN, finish
from meterflow.streaming.silent_meters import join_stretches, silence_table, silences, start_silent_meters
from tests.conftest import data_dir
from tests.rows import LANDED_SCHEMA

PERIOD = "num_pce string, date_debut_consommation timestamp, date_fin_consommation timestamp, volume_brut decimal(10,2), date_derniere_modif_mesure string"


def days(spark, rows):
    """Normalised periods of one meter from (first day, last day, volume), days counted from 2023-01-01."""
    day = lambda number: dt.datetime(2023, 1, 1) + dt.timedelta(days=number)
    return spark.createDataFrame([("m", day(a), day(b), None, None) for a, b, _ in rows], PERIOD).join(
        spark.createDataFrame([(day(a), day(b), float(v)) for a, b, v in rows], "date_debut_consommation timestamp, date_fin_consommation timestamp, v double"),
        ["date_debut_consommation", "date_fin_consommation"],
    ).select("num_pce", "date_debut_consommation", "date_fin_consommation", F.col("v").cast("decimal(10,2)").alias("volume_brut"), "date_derniere_modif_mesure")


def test_history_does_not_depend_on_how_exports_are_split(spark, scratch):
    export = read_table(spark, data_dir("odd"), "meter_readings")
    whole = export_jobs.meter_history_job(spark, data_dir("odd"))
    part = F.pmod(F.xxhash64("num_pce", "date_derniere_modif_mesure", "volume_brut"), F.lit(3))
    for number in (2, 0, 1, 0):
        export_jobs.extend_meter_history(export.where(part == number), f"{scratch}/history")
    split = export_jobs.read_meter_history(spark, f"{scratch}/history")
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0 < whole.count()


def test_a_leak_is_found_and_a_steady_meter_is_not(spark):
    pick = random.Random(2)
    usual = [(day, day + 1, 10 + pick.random()) for day in range(365)]
    leak = [(a, b, v + (1.2 if 200 <= a < 230 else 0)) for a, b, v in usual]
    assert consumption.slow_leaks(days(spark, [(a, b, 5) for a, b, _ in usual])).count() == 0
    found = consumption.slow_leaks(days(spark, leak)).collect()
    assert any(dt.datetime(2023, 7, 15) <= row.rise_start <= dt.datetime(2023, 8, 1) and row.peak_score > 4 for row in found)


def test_long_periods_overlap_once_with_each_period_inside(spark):
    rows = [(0, 4000, 9), (10, 11, 1), (11, 12, 1), (300, 331, 3), (3999, 4001, 1), (4000, 4001, 1)]
    found = consumption.overlapping_periods(days(spark, rows)).collect()
    assert len(found) == 5
    assert sorted(row.shared_hours for row in found) == [24, 24, 24, 24, 24 * 31]


def test_parts_of_a_gap_add_up(spark):
    known = [(0, 31, 62), (31, 59, 28), (365, 366, 2)]
    whole = consumption.estimate_gaps(days(spark, known)).collect()
    cut = consumption.estimate_gaps(days(spark, [*known, (200, 201, 0)]).withColumn("volume_brut", F.when(F.col("volume_brut") > 0, F.col("volume_brut")))).collect()
    assert len(whole) == 1 and len(cut) == 2
    missing = whole[0].estimated_volume * 1 / (365 - 59)  # the day that is read now, at the overall rate
    assert abs(sum(row.estimated_volume for row in cut) + missing - whole[0].estimated_volume) < 1e-6


def test_stretches_equal_the_times_they_stand_for():
    pick = random.Random(6)
    for _ in range(200):
        times, known = pick.choices(range(60), k=12), []
        for start in range(0, 12, 3):
            known = join_stretches([*known, *((time, time) for time in times[start : start + 3])], 4)
        assert known == join_stretches([(time, time) for time in times], 4)


def test_alarms_are_raised_cleared_and_withdrawn_over_restarts(spark, scratch):
    """A meter falls silent, sends again, and a late reading shows that an alarm was wrong."""
    table = silence_table(f"{scratch}/alarms")

    def run(*rows):
        sent = [(None, f'{{"num_pce":"{meter}"}}'.encode(), "t", 0, hour, dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour), 0) for meter, hour in rows]
        spark.createDataFrame(sent, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(LANDED_SCHEMA).parquet(f"{scratch}/in")
        finish(start_silent_meters(stream, table, f"{scratch}/cp", trigger=DRAIN))
        hours = lambda time: None if time is None else (time - dt.datetime(2024, 1, 1)) / dt.timedelta(hours=1)
        return sorted((row.num_pce, hours(row.silent_since), hours(row.cleared_at)) for row in silences(table, spark).collect())

    assert run(("a", 0), ("b", 0), ("b", 48)) == []
    assert run(("", 49)) == [("a", 0, None)]
    assert run(("a", 60)) == [("a", 0, 60)]
    assert run(("a", 30)) == []
    assert run(("b", 150), ("b", 48)) == [("a", 60, None), ("b", 48, 150)]


def test_meters_share_their_state(spark, scratch, monkeypatch):
    """Calls to the state follow the groups of meters, not the meters."""
    monkeypatch.setattr(silent_meters, "METER_GROUPS", 4)
    start, table = dt.datetime(2024, 1, 1), silence_table(f"{scratch}/alarms")
    sent = [(None, f'{{"num_pce":"{number}"}}'.encode(), "t", 0, number, start + dt.timedelta(hours=number), 0) for number in range(100)]
    spark.createDataFrame(sent, LANDED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    query = start_silent_meters(spark.readStream.schema(LANDED_SCHEMA).parquet(f"{scratch}/in"), table, f"{scratch}/cp", trigger=DRAIN)
    finish(query)
    assert 0 < max(progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress) <= 4 * 4
    assert sorted(int(row.num_pce) for row in silences(table, spark).collect()) == list(range(99 - 48))
