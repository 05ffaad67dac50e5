"""Jobs over the window-totals store (table ``volume_store``) and the meter table ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import store as ops
from meterflow.operators.ids import random_row_ids as random_ids
from meterflow.operators.ids import stable_row_ids
from meterflow.operators.messages import window_totals
from meterflow.plans.workspace import work_folder
from meterflow.sinks import jdbc as jdbc_sink
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.tables import read_table

STORE_TABLE = "volume_store"
READING_TABLE = "reading_events"
METER_TABLE = "meter_state"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE_TABLE)


def repair_volume_store(store: DataFrame, target: JdbcTarget | str, staging_folder: str) -> int:
    """Replace the store's contents with its newest row per window and meter; returns the rows kept.

    The kept rows are written to ``staging_folder`` first, so the store is not
    read while it is being emptied. A JDBC store is truncated, not dropped; a
    folder target must not exist yet.
    """
    ops.volume_store_dedupe(store).write.mode("errorifexists").parquet(staging_folder)
    kept = store.sparkSession.read.parquet(staging_folder)
    if isinstance(target, JdbcTarget):
        return jdbc_sink.replace_rows(kept, target)
    kept.write.mode("errorifexists").parquet(target)
    return kept.count()


def merge_into_volume_store(totals: DataFrame, target: JdbcTarget, staging_table: str) -> None:
    """Merge fresh window totals into a database store keyed on label and meter (one ``MERGE``)."""
    jdbc_sink.merge_rows(totals.select(*ops.STORE_KEY, "total_volume"), target, staging_table, list(ops.STORE_KEY))


def volume_store_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the store: newest row per window and meter, written as the store's new contents."""
    folder = work_folder(spark, "volume_store")
    repair_volume_store(_store(spark, tables_dir), folder, work_folder(spark, "volume_staging"))
    return spark.read.parquet(folder)


def volume_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the window totals of the reading topic, then merge them into the store once."""
    staging = work_folder(spark, "volume_staging")
    window_totals(read_table(spark, tables_dir, READING_TABLE)).write.parquet(staging)
    totals = spark.read.parquet(staging)
    merged = work_folder(spark, "volume_store")
    # The kept rows are written first; the greatest kept id is then read back from the
    # written id column alone, so the store is joined against the totals only once.
    ops.rows_kept_by_merge(_store(spark, tables_dir), totals).write.mode("errorifexists").parquet(merged)
    top = spark.read.parquet(merged).agg(F.max("id")).first()[0] or 0
    ops.totals_with_free_ids(totals, top + 1).write.mode("append").parquet(merged)
    return spark.read.parquet(merged)


def parse_interval_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows with window start, end and length read from their labels."""
    return ops.parse_interval_labels(_store(spark, tables_dir))


def volume_store_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals rolled up per UTC day and meter, repeats removed."""
    return ops.volume_store_daily_rollup(_store(spark, tables_dir))


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable 32-hex-digit id per meter of the meter table."""
    return stable_row_ids(read_table(spark, tables_dir, METER_TABLE))


def random_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh random 32-hex-digit id per meter of the meter table."""
    return random_ids(read_table(spark, tables_dir, METER_TABLE))
