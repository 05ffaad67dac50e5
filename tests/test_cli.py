"""The command line runs a report and writes its result."""

from __future__ import annotations

from pathlib import Path

import meterflow.__main__ as command_line
from meterflow.__main__ import main
from meterflow.sinks.keyvalue import KafkaTopic
from meterflow.sources import kafka
from meterflow.streaming import alert_streams, reading_streams
from meterflow.streaming.reading_streams import totals_table
from tests.conftest import data_dir


def test_cli_writes_the_report(spark, scratch):
    out = f"{scratch}/report"
    main(["hourly_code_counts", "--tables", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_export_jobs_start_from_a_csv_file(spark, scratch):
    rows = ["0042;95;11/01/2022 06:00;12/01/2022 06:00;2.5;1;10", "0042;95;12/01/2022 06:00;13/01/2022 06:00;3;1;10", ";95;;;1;1;1"]
    header = "num_pce;arf_type_releve;date_debut_consommation;date_fin_consommation;volume_brut;volume_converti;energie"
    Path(f"{scratch}/export.csv").write_text("\n".join([header, *rows]))
    export = ["--export", f"{scratch}/export.csv"]
    main(["load-export", *export, "--output", f"{scratch}/meters"])
    main(["store-documents", *export, "--output", f"{scratch}/documents"])
    main(["publish-export", *export, "--topic", f"{scratch}/readings"])
    assert [(row.num_pce, float(row.volume_brut)) for row in spark.read.parquet(f"{scratch}/meters").collect()] == [("0042", 3.0)]
    assert spark.read.parquet(f"{scratch}/documents").count() == spark.read.parquet(f"{scratch}/readings").count() == 3


def test_topics_and_databases_are_passed_on(monkeypatch, scratch):
    """Without a broker or database, what the jobs would be started with is looked at."""
    seen = {}
    monkeypatch.setenv("DATABASE_PASSWORD", "made up for the test")
    monkeypatch.setattr(kafka, "read_topic_stream", lambda spark, **options: options)
    monkeypatch.setattr(reading_streams, "start_volume_totals_in_database", lambda *args, **options: seen.update(totals=args, **options))
    monkeypatch.setattr(alert_streams, "start_alert_routing", lambda *args: seen.update(alerts=args) or [])
    monkeypatch.setattr(command_line, "finish", lambda *queries: None)
    source = ["--servers", "b:9092", "--topic", "t", "--checkpoint", scratch, "--drain"]
    main(["stream-totals", *source, "--database", "jdbc:x", "--table", "totals", "--staging", "stage", "--property", "user=me"])
    stream, target, staging = seen["totals"]
    assert stream["max_offsets_per_trigger"] == 200 and stream["starting_offsets"] == "earliest" and seen["copy_window"] is None
    assert (target.table, target.properties, staging) == ("totals", {"user": "me", "password": "made up for the test"}, "stage")
    main(["stream-alerts", *source, "--critical", "c", "--high-volume", "h"])
    assert seen["alerts"][1:3] == (KafkaTopic("b:9092", "c"), KafkaTopic("b:9092", "h"))
