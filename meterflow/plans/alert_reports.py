"""Reports and jobs over the landed alert topic (table ``alert_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import alerts as ops
from meterflow.operators.landed import RECORD_KEY
from meterflow.plans.workspace import work_folder
from meterflow.sinks.keyvalue import KeyValueFolder, Target, write_key_values
from meterflow.sources.tables import read_table

ALERT_TABLE = "alert_events"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_TABLE)


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alert_records(_landed(spark, tables_dir))


def _split_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_alerts_split(_landed(spark, tables_dir)).dropDuplicates(list(RECORD_KEY))


def parse_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct alert record parsed quote-aware into time, level, code and message."""
    return _alerts(spark, tables_dir)


def parse_alerts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct alert record parsed the legacy way (quotes dropped, split at commas)."""
    return _split_alerts(spark, tables_dir)


def alert_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records that are not a full alert, with the line and first reason."""
    return ops.alert_parse_failures(read_table(spark, tables_dir, ALERT_TABLE))


def critical_alerts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical-alert payloads from the legacy parser (leading spaces, cut messages)."""
    candidates = ops.may_be_critical(_landed(spark, tables_dir), drop_quotes=True)
    return ops.critical_alerts(ops.parse_alerts_split(candidates).dropDuplicates(list(RECORD_KEY)))


def critical_alerts_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical-alert payloads with readable UTC times."""
    candidates = ops.may_be_critical(_landed(spark, tables_dir))
    return ops.critical_alerts_iso(ops.alert_records(candidates))


def high_volume_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with more than two alerts in a 10-second window, every window included."""
    return ops.high_volume_codes(_alerts(spark, tables_dir))


def hourly_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and critical alerts per UTC hour and code."""
    return ops.hourly_code_counts(_alerts(spark, tables_dir))


def alert_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC day and normalised level."""
    return ops.alert_level_counts(_alerts(spark, tables_dir))


def code_burst_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: busiest 10-second window and how many windows pass the threshold."""
    return ops.code_burst_peaks(_alerts(spark, tables_dir))


def alert_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how long alerts take to reach the broker (max and approximate quantiles)."""
    return ops.alert_lag_quantiles(read_table(spark, tables_dir, ALERT_TABLE))


def publish_alert_lines(spark: SparkSession, alerts: DataFrame, target: Target) -> None:
    """Encode landed alert records back into keyed lines and publish them."""
    write_key_values(ops.alert_lines(alerts), target)


def alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the alert lines to a key/value folder and return what was published."""
    folder = KeyValueFolder(work_folder(spark, "alert_lines"))
    publish_alert_lines(spark, read_table(spark, tables_dir, ALERT_TABLE), folder)
    return spark.read.parquet(folder.path)


def alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of alerts per code (alerts at most a minute apart), with alert and critical counts."""
    return ops.alert_bursts(_alerts(spark, tables_dir))


def top_alert_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most frequent alert messages."""
    return ops.top_messages(_alerts(spark, tables_dir))
