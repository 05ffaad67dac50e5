"""Queries whose result SQL cannot state exactly: checked by brute force, laws and bounds."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb
import pytest

from meterflow.operators.messages import window_totals
from meterflow.operators.store import volume_store_dedupe
from meterflow.plans import alert_reports, export_jobs, store_jobs
from tests.conftest import data_dir
from tests.sqlcheck import duckdb_rows, normalized

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_within_rank_error(spark, folder):
    tables = data_dir(folder)
    parsed = alert_reports.parse_alerts(spark, tables).where("timestamp is not null")
    landed = spark.read.parquet(f"{tables}/alert_events.parquet").dropDuplicates(["topic", "partition_no", "msg_offset"])
    lags = defaultdict(list)
    for r in parsed.join(landed.select("topic", "partition_no", "msg_offset", "msg_time"), ["topic", "partition_no", "msg_offset"]).collect():
        lags[r.msg_time.date()].append((r.msg_time - r.timestamp).total_seconds())
    report = {r.day_utc: r for r in alert_reports.alert_lag_quantiles(spark, tables).collect()}
    assert set(report) == set(lags)
    for day, values in lags.items():
        values.sort()
        row, n = report[day], len(values)
        assert row.records == n and math.isclose(row.max_lag, values[-1], abs_tol=1e-6)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-6)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("job", [export_jobs.publish_readings_job, export_jobs.json_documents_job])
def test_published_json_matches_export(spark, job):
    tables = data_dir("odd")
    names, expected = duckdb_rows(
        tables,
        """
        SELECT coalesce(num_pce, '') AS k, arf_type_releve, volume_brut, volume_converti, energie,
               strftime(coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                                 try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP),
                        '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS d1,
               strftime(coalesce(try_strptime(date_fin_consommation, '%d/%m/%Y %H:%M'),
                                 try_strptime(date_fin_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP),
                        '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS d2
        FROM meter_readings
        """,
    )
    out = job(spark, tables).collect()
    got = []
    for row in out:
        key, doc = (row.key, row.value) if "key" in row else (row.num_pce, row.conso)
        obj = json.loads(doc)
        assert obj["num_pce"] == key
        got.append((key, obj.get("arf_type_releve"), obj.get("volume_brut"), obj.get("volume_converti"),
                    obj.get("energie"), obj.get("date_debut_consommation"), obj.get("date_fin_consommation")))
    assert normalized(got) == normalized(expected)


def test_random_ids_are_distinct_version_four(spark):
    rows = store_jobs.random_row_ids(spark, data_dir("sf0.001")).collect()
    ids = [r.row_id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 32 and i[12] == "4" and i[16] in "89ab" for i in ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_merge_laws(spark, folder):
    tables = data_dir(folder)
    merged = store_jobs.volume_store_merge(spark, tables)
    fresh = {(r.interval_timestamp, r.pce): r.total_volume for r in window_totals(spark.read.parquet(f"{tables}/reading_events.parquet")).collect()}
    store = spark.read.parquet(f"{tables}/volume_store.parquet").collect()
    rows = merged.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.interval_timestamp, r.pce)].append(r)
    for key, total in fresh.items():
        assert len(by_key[key]) == 1
        got = by_key[key][0].total_volume
        assert (got is None and total is None) or math.isclose(got, total, rel_tol=1e-9)
    untouched = [tuple(r) for r in store if (r.interval_timestamp, r.pce) not in fresh]
    kept = [tuple(r) for r in rows if (r.interval_timestamp, r.pce) not in fresh]
    assert normalized(untouched) == normalized(kept)
