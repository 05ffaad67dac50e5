"""Command line of the library: reports over a folder of tables, loads of an export, and streaming jobs.

    spark-submit --py-files meterflow.zip -m meterflow daily_volume_totals \\
        --tables s3a://bucket/metering --output s3a://bucket/reports/daily_totals

    ... -m meterflow load-export --export readings.csv --database jdbc:postgresql://host/meters --table conso
    ... -m meterflow publish-export --export readings.csv --servers broker:9092 --topic readings
    ... -m meterflow stream-totals --servers broker:9092 --topic readings --checkpoint s3a://bucket/cp \\
        --database jdbc:postgresql://host/meters --table volume_total --staging volume_total_stage
    ... -m meterflow stream-alerts --servers broker:9092 --topic alarms --checkpoint s3a://bucket/cp \\
        --critical alerts.critical --high-volume alerts.high_volume

Every ``(spark, tables_dir)`` function of ``meterflow.plans`` is a report. Streams run until they
are stopped; ``--drain`` handles what has arrived and ends. ``--landed`` reads a folder
of landed records instead of a topic, and outputs without a broker or database go to folders.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.readings import REVISION_COLUMN
from meterflow.plans import alert_reports, export_jobs, reading_reports, store_jobs
from meterflow.sinks.keyvalue import KafkaTopic, KeyValueFolder, Target
from meterflow.sources import kafka
from meterflow.sources.csv_export import read_export_declared
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.tables import read_landed_stream
from meterflow.streaming import alert_streams, reading_streams
from meterflow.streaming.common import DRAIN, Trigger, finish, run_until_any_stops

PLAN_MODULES = (alert_reports, export_jobs, reading_reports, store_jobs)


def available_jobs() -> dict[str, object]:
    """Public functions of the plan modules that take ``(spark, tables_dir)``."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    result = available_jobs()[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)


def database(args: argparse.Namespace) -> JdbcTarget:
    """The table named on the command line; the password comes from DATABASE_PASSWORD."""
    properties = dict(pair.split("=", 1) for pair in args.property)
    if "DATABASE_PASSWORD" in os.environ:
        properties["password"] = os.environ["DATABASE_PASSWORD"]
    return JdbcTarget(args.database, args.table, properties)


def topic_or_folder(args: argparse.Namespace, name: str) -> Target:
    return KafkaTopic(args.servers, name) if args.servers else KeyValueFolder(name)


def read_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_export_declared(spark, args.export, also=(REVISION_COLUMN,))


def load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a CSV export into the meter table: one latest reading per meter."""
    target = database(args) if args.database else args.output
    loaded = export_jobs.load_readings(read_export(spark, args), target, args.set_aside)
    print(f"{loaded.rows_written} rows written, {loaded.set_aside} set aside")


def store_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the documents table with one JSON document per row of a CSV export."""
    written = export_jobs.store_json_documents(read_export(spark, args), database(args) if args.database else args.output)
    print(f"{written} documents written")


def publish_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every row of a CSV export as a keyed JSON message."""
    export_jobs.publish_readings(read_export(spark, args), topic_or_folder(args, args.topic))


def _trigger(args: argparse.Namespace) -> Trigger:
    return DRAIN if args.drain else Trigger()


def stream_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Total the volume per meter in 5-second windows, merged into a database table or a keyed folder."""
    if args.landed:
        stream = read_landed_stream(spark, args.landed)
    else:
        stream = kafka.read_reading_topic_stream(spark, args.servers, args.topic, args.records_per_batch)
    # A topic delivers each record once; landed folders may hold copies.
    options = {"checkpoint": args.checkpoint, "trigger": _trigger(args), "copy_window": "all" if args.landed else None}
    if args.database:
        finish(reading_streams.start_volume_totals_in_database(stream, database(args), args.staging, **options))
    else:
        finish(reading_streams.start_volume_totals(stream, reading_streams.totals_table(args.output), **options))


def stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route critical alerts to one topic or folder and codes seen too often to another."""
    stream = read_landed_stream(spark, args.landed) if args.landed else kafka.read_alert_topic_stream(spark, args.servers, args.topic)
    targets = [topic_or_folder(args, name) for name in (args.critical, args.high_volume)]
    queries = alert_streams.start_alert_routing(stream, *targets, args.checkpoint, _trigger(args))
    if args.drain:
        finish(*queries)
    else:
        run_until_any_stops(queries)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="meterflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = top.add_subparsers(dest="job", required=True, metavar="JOB")

    def command(name: str, run, *options: str, required: tuple[str, ...] = ()) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=run.__doc__)
        added.set_defaults(run=run)
        for option in (*required, *options):
            added.add_argument(f"--{option}", required=option in required)
        return added

    for name in sorted(available_jobs()):
        command(name, report, required=("tables", "output")).add_argument("--format", default="parquet", help="parquet, csv or json")
    for name, run, more in (("load-export", load_export, ("set-aside",)), ("store-documents", store_documents, ())):
        added = command(name, run, "output", "database", "table", *more, required=("export",))
        added.add_argument("--property", action="append", default=[], help="database option as name=value, such as user=me")
    command("publish-export", publish_export, "servers", required=("export", "topic"))
    totals = command("stream-totals", stream_totals, "servers", "topic", "landed", "output", "database", "table", "staging", required=("checkpoint",))
    totals.add_argument("--property", action="append", default=[], help="database option as name=value, such as user=me")
    totals.add_argument("--records-per-batch", type=int, default=kafka.DEFAULT_MAX_OFFSETS_PER_TRIGGER)
    alerts = command("stream-alerts", stream_alerts, "servers", "topic", "landed", required=("checkpoint", "critical", "high-volume"))
    for added in (totals, alerts):
        added.add_argument("--drain", action="store_true", help="handle what has arrived, then end")
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"meterflow-{args.job}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main()
