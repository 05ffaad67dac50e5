"""Streaming jobs over the alert topic: critical routing, high-volume codes, hourly counts.

As for the reading streams, each job takes a stream of landed-record columns,
its checkpoint folder and targets, and returns the started queries; the
``(spark, tables_dir)`` functions at the end drain the landed ``alert_events``
table once and return what the sinks received.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.alert_lines import is_level
from meterflow.functions.time import bucket_start
from meterflow.operators import alerts as ops
from meterflow.operators.landed import RECORD_KEY
from meterflow.plans.workspace import work_folder
from meterflow.sinks.batch_folders import BatchFolders
from meterflow.sinks.keyed_table import KeyedTable
from meterflow.sinks.keyvalue import KeyValueFolder, KafkaTopic, Target, write_key_values
from meterflow.sources.tables import read_table, read_table_stream
from meterflow.streaming.common import ALL_COPIES, DEFAULT_COPY_WINDOW, DRAIN, Trigger, finish, query_name, write_new_records

ALERT_TABLE = "alert_events"
WINDOW = "10 seconds"
DELAY = "10 seconds"
HOUR_SECONDS = 3_600


def _parsed(stream: DataFrame, keep=RECORD_KEY) -> DataFrame:
    """Alerts parsed from landed records; a stream that is parsed already stays as it is."""
    return stream if "level" in stream.columns else ops.parse_alerts(stream, keep)


def start_critical_alerts(
    stream: DataFrame, target: Target, checkpoint: str, trigger: Trigger = Trigger(), drop_copies: bool = True
) -> StreamingQuery:
    """Forward every critical alert as ``<time µs>,<code>,<message>`` as it arrives, however late.

    The query remembers ranges of the offsets it has read, so a copy
    landed later is not forwarded again. A Kafka source delivers each offset
    once; ``drop_copies=False`` saves that. A folder target takes each batch
    once (``BatchFolders``), so a replayed batch does not publish twice there.
    """
    folders = None if isinstance(target, KafkaTopic) else BatchFolders(target.path)

    def critical(records: DataFrame) -> DataFrame:
        return ops.critical_alerts(records if "level" in records.columns else _parsed(ops.may_be_critical(records)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("value")
        if folders is None:
            write_key_values(rows, target)
        else:
            folders.write(rows, batch_id)

    writer = write_new_records(stream, publish, checkpoint, ALL_COPIES if drop_copies else None, critical)
    return trigger.apply(writer).queryName(query_name("critical_alerts")).start()


def high_volume_stream(stream: DataFrame, threshold: int = ops.THRESHOLD, drop_copies: bool = True) -> DataFrame:
    """Closed 10-second windows whose code has more than ``threshold`` alerts (append mode).

    The watermark trails the newest alert time by 10 seconds; a window is
    emitted once, after the watermark passes its end, and alerts for closed
    windows are dropped. Landed copies are dropped while their window is open;
    a Kafka source delivers each offset once, so ``drop_copies=False`` saves that state.
    """
    # Rows without a time fall out of the windowing itself (its own not-NULL filter).
    parsed = _parsed(stream).withWatermark("timestamp", DELAY)
    windowed = parsed.withColumn("window", F.window("timestamp", WINDOW))
    # With the window in the key, a copy is remembered and an alert accepted until its window closes.
    unique = windowed.dropDuplicates(["window", *RECORD_KEY]) if drop_copies else windowed
    counts = unique.groupBy("window", "code").count().where(F.col("count") > threshold)
    return counts.select(
        F.col("window.start").alias("window_start"),
        "code",
        "count",
        ops.count_payload(F.col("window.start"), F.col("code"), F.col("count")).alias("value"),
    )


def start_high_volume_codes(
    stream: DataFrame, target: Target, checkpoint: str, trigger: Trigger = Trigger(), keep_columns: bool = False
) -> StreamingQuery:
    """Publish closed high-volume windows to the high-volume topic or folder."""
    rows = high_volume_stream(stream)
    if not keep_columns or isinstance(target, KafkaTopic):
        rows = rows.select("value")
    if isinstance(target, KafkaTopic):
        writer = rows.writeStream.format("kafka").options(**target.writer_options())
    else:
        writer = rows.writeStream.format("parquet").option("path", target.path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return trigger.apply(writer).queryName(query_name("high_volume_codes")).start()


def start_alert_routing(
    stream: DataFrame,
    critical: Target,
    high_volume: Target,
    checkpoint_root: str,
    trigger: Trigger = Trigger(),
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    carry: tuple[str, ...] = (),
) -> list[StreamingQuery]:
    """One alert stream feeding two independent outputs, each with its own checkpoint.

    The stream is parsed first; ``enrich`` may change, add or filter the parsed
    alerts before both outputs (it must keep the record key and the alert's fields) and
    also sees the columns of the landed records named in ``carry``. Use
    ``meterflow.streaming.common.run_until_any_stops`` to end the job when
    either output stops.
    """
    stream = _parsed(stream, (*RECORD_KEY, *carry))
    if enrich is not None:
        stream = stream.transform(enrich)
    return [
        start_critical_alerts(stream, critical, f"{checkpoint_root}/critical", trigger),
        start_high_volume_codes(stream, high_volume, f"{checkpoint_root}/high_volume", trigger),
    ]


def drop_retries(alerts: DataFrame) -> DataFrame:
    """One alert per topic, ``msg_key`` and ``msg_value``, which producers repeat at new offsets when they retry.

    Alerts without a key or value are told apart by their record. Retries are
    dropped however far apart they come; the state holds a digest per alert.
    """
    unnamed = F.col("msg_key").isNull() | F.col("msg_value").isNull()
    identity = {
        "_digest": F.sha2("msg_value", 256),
        "_partition": F.when(unnamed, F.col("partition_no")),
        "_offset": F.when(unnamed, F.col("msg_offset")),
    }
    return alerts.withColumns(identity).drop("msg_value").dropDuplicates(["topic", "msg_key", *identity]).drop("msg_key", *identity)


def hourly_counts_table(path: str) -> KeyedTable:
    """Hourly counts keyed on hour and code, merged as per-batch partial counts."""
    schema = "hour_start timestamp, code string, alerts bigint, critical bigint"
    return KeyedTable(path, ("hour_start", "code"), ("alerts", "critical"), additive=True, schema=schema)


def hourly_counts_view(table: KeyedTable, spark: SparkSession) -> DataFrame:
    """The hourly counts table with ``above_threshold`` (more than two alerts)."""
    return table.read(spark).withColumn("above_threshold", F.col("alerts") > ops.THRESHOLD)


def start_hourly_code_counts(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Hourly alert and critical counts per code, merged into an additive ``table`` as alerts arrive.

    Late alerts still count: each micro-batch counts its own alerts per hour
    and code and merges the partial counts, so no aggregation state is kept;
    landed copies are dropped within ``copy_window`` of send time.
    """
    parsed = _parsed(stream, [*RECORD_KEY, "msg_time"])

    def partial_counts(batch: DataFrame) -> DataFrame:
        timed = batch.where(F.col("timestamp").isNotNull())
        hour = bucket_start(F.col("timestamp"), HOUR_SECONDS)
        return timed.groupBy(hour.alias("hour_start"), "code").agg(
            F.count(F.lit(1)).alias("alerts"), F.count_if(is_level(F.col("level"))).alias("critical")
        )

    writer = write_new_records(parsed, table.foreach_batch(partial_counts), checkpoint, copy_window)
    return trigger.apply(writer).queryName(query_name("hourly_code_counts")).start()


def start_late_alert_log(
    stream: DataFrame,
    late: BatchFolders,
    marks: BatchFolders,
    checkpoint: str,
    delay_seconds: int = 10,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Log the alerts that a ``delay_seconds`` watermark drops as late, batch by batch.

    Spark drops a row as late when its event time is below the watermark the
    micro-batch starts with: the greatest alert time of all earlier batches
    minus the delay. Each batch records the greatest alert time seen so far
    in ``marks`` (one row per batch, carried forward from the previous mark),
    so a batch reads a single earlier row to get its watermark; it writes its
    late alerts, with that watermark, to ``late``. Both are written once per
    batch id, so replays add nothing.
    """
    parsed = _parsed(stream, [*RECORD_KEY, "msg_time"])

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = marks.latest_before(spark, batch_id)
        seen = spark.read.parquet(previous).first()["max_time"] if previous else None
        if seen is not None:
            watermark = F.lit(seen) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
            flagged = batch.where(F.col("timestamp") < watermark).withColumn("watermark", watermark)
            late.write(flagged.dropDuplicates(list(RECORD_KEY)), batch_id)
        newest = batch.agg(F.max("timestamp").alias("max_time"))
        if seen is not None:
            newest = newest.select(F.greatest("max_time", F.lit(seen)).alias("max_time"))
        marks.write(newest, batch_id)

    writer = parsed.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return trigger.apply(writer.foreachBatch(record)).queryName(query_name("late_alerts")).start()


# ---- drained runs over a folder of landed tables -------------------------------------------


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, ALERT_TABLE)


def _routed(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Drain the alert topic through both routes; ``(route, value)`` as published."""
    critical = KeyValueFolder(work_folder(spark, "critical_topic"))
    high = KeyValueFolder(work_folder(spark, "high_volume_topic"))
    finish(*start_alert_routing(_source(spark, tables_dir), critical, high, work_folder(spark, "cp"), DRAIN, **options))
    critical_rows = BatchFolders(critical.path).read(spark, "value string").select(
        F.lit("critical").alias("route"), "value"
    )
    high_rows = spark.read.parquet(high.path).select(F.lit("high_volume").alias("route"), "value")
    return critical_rows.unionByName(high_rows)


def stream_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the alert topic through both routes; return ``(route, value)`` as published."""
    return _routed(spark, tables_dir)


def stream_alerts_without_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both routes of the alert topic after producer retries were dropped, so no alert is reported or counted twice."""
    return _routed(spark, tables_dir, enrich=drop_retries, carry=("msg_key", "msg_value"))


def stream_critical_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the alert topic through the critical route; return the published values."""
    target = KeyValueFolder(work_folder(spark, "critical_topic"))
    finish(start_critical_alerts(_source(spark, tables_dir), target, work_folder(spark, "cp"), DRAIN))
    return BatchFolders(target.path).read(spark, "value string").select("value")


def stream_high_volume_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the alert topic through the high-volume route; return the closed windows."""
    target = KeyValueFolder(work_folder(spark, "high_volume_topic"))
    query = start_high_volume_codes(
        _source(spark, tables_dir), target, work_folder(spark, "cp"), DRAIN, keep_columns=True
    )
    finish(query)
    return spark.read.parquet(target.path)


def stream_hourly_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the alert topic into the hourly counts table and return it."""
    table = hourly_counts_table(work_folder(spark, "hourly_counts"))
    finish(start_hourly_code_counts(_source(spark, tables_dir), table, work_folder(spark, "cp"), trigger=DRAIN))
    return hourly_counts_view(table, spark)


def stream_late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts a 10-second watermark advancing in broker-time order would drop as late."""
    return ops.late_alerts(read_table(spark, tables_dir, ALERT_TABLE))
