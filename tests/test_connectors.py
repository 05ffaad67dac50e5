"""Connector settings that can be checked without a broker or a database."""

from __future__ import annotations

import pytest

from meterflow.sinks.jdbc import merge_statement
from meterflow.sinks.keyvalue import KafkaTopic
from meterflow.sources.csv_export import MissingColumnError, read_export_declared
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.kafka import DEFAULT_MAX_OFFSETS_PER_TRIGGER, kafka_source_options


def test_reading_topic_replays_with_a_rate_cap():
    options = kafka_source_options("b:9092", "readings", "earliest", DEFAULT_MAX_OFFSETS_PER_TRIGGER)
    assert options == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "200",
    }


def test_alert_topic_tolerates_lost_offsets():
    options = kafka_source_options("b:9092", "alerts", fail_on_data_loss=False)
    assert options["startingOffsets"] == "latest" and options["failOnDataLoss"] == "false"
    assert "maxOffsetsPerTrigger" not in options


def test_topic_and_table_targets():
    assert KafkaTopic("b:9092", "t", {"kafka.acks": "all"}).writer_options() == {
        "kafka.bootstrap.servers": "b:9092",
        "topic": "t",
        "kafka.acks": "all",
    }
    # Made-up credentials for the test.
    target = JdbcTarget("jdbc:postgresql://db/meters", "conso", {"user": "u", "password": "p"})
    assert target.options(truncate="true")["dbtable"] == "conso"


def test_merge_statement_updates_and_inserts():
    sql = merge_statement("volume_total", "volume_total_stage", ["interval_timestamp", "pce"],
                          ["interval_timestamp", "pce", "total_volume"])
    assert sql == (
        "MERGE INTO volume_total t USING volume_total_stage s "
        "ON t.interval_timestamp = s.interval_timestamp AND t.pce = s.pce "
        "WHEN MATCHED THEN UPDATE SET total_volume = s.total_volume "
        "WHEN NOT MATCHED THEN INSERT (interval_timestamp, pce, total_volume) "
        "VALUES (s.interval_timestamp, s.pce, s.total_volume)"
    )


def test_declared_scan_binds_by_name_and_rejects_missing_columns(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w") as handle:
        handle.write("energie;num_pce;extra;volume_brut;volume_converti;date_fin_consommation;date_debut_consommation;arf_type_releve\n")
        handle.write("1,5;0042;x;2.5;;12/01/2022 06:00;11/01/2022 06:00;95\n")
    row = read_export_declared(spark, path).collect()[0]
    assert (row.num_pce, row.volume_brut, row.volume_converti, row.energie, row.arf_type_releve) == ("0042", 2.5, None, None, 95.0)
    assert row.date_debut_consommation == "11/01/2022 06:00"
    short = f"{scratch}/short.csv"
    with open(short, "w") as handle:
        handle.write("num_pce;energie\n0042;1\n")
    with pytest.raises(MissingColumnError):
        read_export_declared(spark, short)
