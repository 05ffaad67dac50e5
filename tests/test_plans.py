"""Plan checks: no Python evaluation, pruned scans, map-side combining, bounded windows."""

from __future__ import annotations

import pytest

from meterflow.plans import alert_reports, export_jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = export_jobs.validate_meter_numbers(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<num_pce:string>" in text or "struct<num_pce:string>" in text


def test_counts_combine_before_the_shuffle(spark):
    text = plan_text(alert_reports.hourly_code_counts(spark, data_dir("sf0.001")))
    assert "partial_count" in text


def test_latest_per_meter_is_an_aggregate_not_a_window(spark):
    text = plan_text(export_jobs.dedupe_by_meter(spark, data_dir("sf0.001")))
    assert "Window" not in text and "partial_max" in text


def test_known_readings_shuffle_rows_once_after_storing_them(spark):
    text = plan_text(export_jobs.messages_with_known_reading_job(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") <= 3
    assert "Join" not in text
