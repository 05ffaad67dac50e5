"""Jobs and reports over the readings export (table ``meter_readings``).

The export table holds the rows as a CSV scan by header name gives them
(``meterflow.sources.csv_export.read_export_declared`` plus the other export
columns); jobs take that DataFrame, so they run the same on a CSV export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.reading_messages import encode_reading
from meterflow.functions.time import parse_export_date
from meterflow.operators import consumption, history
from meterflow.operators import readings as ops
from meterflow.operators.messages import decoded_records
from meterflow.operators.meters import as_meter_rows, meter_changes, stale_meters, upsert_meters
from meterflow.plans.workspace import work_folder
from meterflow.sinks import jdbc as jdbc_sink
from meterflow.sinks.batch_folders import BatchFolders
from meterflow.sinks.keyvalue import KeyValueFolder, Target, write_key_values
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.tables import read_table

EXPORT_TABLE = "meter_readings"
METER_TABLE = "meter_state"
MESSAGE_TABLE = "reading_events"


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_TABLE)


@dataclass(frozen=True)
class LoadResult:
    """Rows written to the meter table and export rows set aside for lacking a meter."""

    rows_written: int
    set_aside: int


def load_readings(export: DataFrame, target: JdbcTarget | str, set_aside_folder: str | None = None) -> LoadResult:
    """Load the export into the meter table: latest normalised row per meter, seven columns.

    Rows without a meter number are set aside (written to ``set_aside_folder``
    when given) and counted. The rows are counted while they are written, in
    the same pass. ``target`` is a JDBC table (appended to) or a Parquet folder
    that does not exist yet. A write error propagates and fails the job.
    """
    set_aside = export.where(~ops.has_meter(export))
    if set_aside_folder:
        set_aside.write.mode("errorifexists").parquet(set_aside_folder)
        set_aside_count = export.sparkSession.read.parquet(set_aside_folder).count()
    else:
        set_aside_count = set_aside.count()
    load = ops.meter_load(export)
    if isinstance(target, JdbcTarget):
        written = jdbc_sink.append_rows(load, target)
    else:
        seen = Observation("rows_written")
        load.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        written = int(seen.get["rows"])
    return LoadResult(written, set_aside_count)


def load_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load into a fresh meter-table folder and return the table it wrote."""
    folder = work_folder(spark, "meter_table")
    load_readings(_export(spark, tables_dir), folder, work_folder(spark, "set_aside"))
    return spark.read.parquet(folder)


def reload_readings(export: DataFrame, table: DataFrame) -> DataFrame:
    """The meter table after reloading the export: loaded meters replace or add rows."""
    return upsert_meters(table, as_meter_rows(ops.meter_load(export)))


def reload_readings_in_database(export: DataFrame, target: JdbcTarget, staging: str) -> None:
    """Merge the export's load into a meter table in a database, through the table ``staging``."""
    jdbc_sink.merge_rows(as_meter_rows(ops.meter_load(export)), target, staging, ["num_pce"])


def reload_readings_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export's load into the current meter table and return the merged table."""
    table = read_table(spark, tables_dir, METER_TABLE)
    folder = work_folder(spark, "meter_table")
    reload_readings(_export(spark, tables_dir), table).write.parquet(folder)
    return spark.read.parquet(folder)


def meter_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, what a reload would do: insert, update, same or absent."""
    load = as_meter_rows(ops.meter_load(_export(spark, tables_dir)))
    return meter_changes(read_table(spark, tables_dir, METER_TABLE), load)


def reading_messages(export: DataFrame) -> DataFrame:
    """Every export row as a keyed JSON message (key: meter number, '' when NULL)."""
    value = encode_reading(
        F.col("num_pce"),
        F.col("arf_type_releve"),
        parse_export_date(F.col("date_debut_consommation")),
        parse_export_date(F.col("date_fin_consommation")),
        F.col("volume_brut"),
        F.col("volume_converti"),
        F.col("energie"),
    )
    return export.select(F.coalesce(F.col("num_pce"), F.lit("")).alias("key"), value.alias("value"))


def publish_readings(export: DataFrame, target: Target) -> None:
    """Publish every export row, repeats included, to the readings topic or a folder."""
    write_key_values(reading_messages(export), target)


def publish_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the export to a key/value folder and return what was published."""
    folder = KeyValueFolder(work_folder(spark, "readings_topic"))
    publish_readings(_export(spark, tables_dir), folder)
    return spark.read.parquet(folder.path)


def json_documents(export: DataFrame) -> DataFrame:
    """One JSON document per export row: ``num_pce`` ('' when NULL) and ``conso``."""
    return reading_messages(export).select(F.col("key").alias("num_pce"), F.col("value").alias("conso"))


def store_json_documents(export: DataFrame, target: JdbcTarget | str) -> int:
    """Replace the documents table with this export's documents; returns the rows written.

    A JDBC table is truncated, not dropped, so its JSON column type survives;
    a Parquet folder target must not exist yet (each run writes a new one).
    """
    documents = json_documents(export)
    if isinstance(target, JdbcTarget):
        return jdbc_sink.replace_rows(documents, target)
    seen = Observation("rows_written")
    documents.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
    return int(seen.get["rows"])


def json_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the export as JSON documents in a fresh folder and return the table."""
    folder = work_folder(spark, "conso_json")
    store_json_documents(_export(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def numeric_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose meter number is a non-negative integer, the number as bigint."""
    return ops.numeric_key_filter(_export(spark, tables_dir))


def normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with parsed dates and two-decimal measures."""
    return ops.normalize_readings(_export(spark, tables_dir))


def dedupe_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised export row per meter number."""
    return ops.dedupe_by_meter(ops.normalize_readings(_export(spark, tables_dir)))


def latest_revision_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of each meter's reading for each period."""
    return ops.latest_revision_per_period(ops.normalize_readings(_export(spark, tables_dir)))


def load_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the meter-table load writes and rows it sets aside."""
    return ops.load_row_count(_export(spark, tables_dir))


def validate_meter_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct meter number with its validity (14 digits) and row count."""
    return ops.validate_meter_numbers(_export(spark, tables_dir))


def split_quarantine(export: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write failing export rows with their reason to a new folder; return the passing rows."""
    ops.quarantine_readings(export).write.mode("errorifexists").parquet(quarantine_folder)
    return ops.passing_readings(export)


def quarantine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine export rows that cannot be loaded and return the quarantine."""
    folder = work_folder(spark, "reading_quarantine")
    split_quarantine(_export(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def reading_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows per validation outcome (five rows)."""
    return ops.reading_quality_counts(_export(spark, tables_dir))


def export_daily_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per meter and UTC day of the period start, over the whole export."""
    return ops.export_daily_volume_totals(_export(spark, tables_dir))


def monthly_meter_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: periods read and summed measures, latest revisions only."""
    return ops.monthly_consumption(ops.normalize_readings(_export(spark, tables_dir)))


def stale_meter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters of the meter table more than 35 days behind the export's newest period."""
    return stale_meters(read_table(spark, tables_dir, METER_TABLE), _export(spark, tables_dir))


def reading_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time without a reading, per meter, so that missing consumption can be requested."""
    return ops.reading_gaps(ops.normalize_readings(_export(spark, tables_dir)))


def unusual_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods far outside the meter's own usual consumption, a sign of leaks or faulty meters."""
    return ops.unusual_consumption(ops.normalize_readings(_export(spark, tables_dir)))


def reconcile_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the export and the reading messages lack or state differently, period by period."""
    messages = decoded_records(read_table(spark, tables_dir, MESSAGE_TABLE), ["msg_time"])
    return ops.reconcile_readings(ops.normalize_readings(_export(spark, tables_dir)), messages)


def estimate_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each meter consumed during its reading gaps, estimated from its usual rates in that season."""
    return consumption.estimate_gaps(ops.normalize_readings(_export(spark, tables_dir)))


def overlapping_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a meter's periods that overlap, whose consumption is counted twice."""
    return consumption.overlapping_periods(ops.normalize_readings(_export(spark, tables_dir)))


def slow_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small but lasting rises of a meter's consumption above its usual level for the season."""
    return consumption.slow_leaks(ops.normalize_readings(_export(spark, tables_dir)))


def extend_meter_history(export: DataFrame, folder: str) -> None:
    """Add an export to the stored history in ``folder``; rows that it holds already are not stored again."""
    spark, store = export.sparkSession, BatchFolders(folder)
    revisions = history.meter_revisions(export)
    stored = store.committed_folders(spark)
    if stored:
        revisions = revisions.subtract(store.read(spark).select(*revisions.columns))
    store.write(revisions, len(stored))


def read_meter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each meter's row from the stored history."""
    return history.meter_versions(BatchFolders(folder).read(spark).drop("batch"))


def meter_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the export's history in a fresh folder and return every version of each meter's row."""
    folder = work_folder(spark, "meter_history")
    extend_meter_history(_export(spark, tables_dir), folder)
    return read_meter_history(spark, folder)


def messages_with_known_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading message beside what the export said of its meter when the message was sent."""
    versions = history.meter_versions(history.meter_revisions(_export(spark, tables_dir)))
    messages = decoded_records(read_table(spark, tables_dir, MESSAGE_TABLE), ["msg_time"])
    return history.messages_with_known_reading(messages, versions)
