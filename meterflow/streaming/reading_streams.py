"""Streaming jobs over the reading topic: totals, landing, quarantine and the meter table.

Every job takes a streaming DataFrame of landed-record columns (a Kafka topic
through ``meterflow.sources.kafka.read_topic_stream`` or a landed table through
``meterflow.sources.tables.read_table_stream``), a checkpoint folder and its
targets, and returns the started queries. The ``(spark, tables_dir)`` functions
at the end drain the landed ``reading_events`` table once and return what the
sinks received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.numbers import shortest_double_text
from meterflow.functions.time import bucket_label, bucket_start, interval_label
from meterflow.operators.landed import RECORD_KEY
from meterflow.operators.messages import DAY_SECONDS, reading_corrections, split_by_quality, with_decoded
from meterflow.operators.readings import MEASURE_COLUMNS, METER_COLUMNS
from meterflow.plans.workspace import work_folder
from meterflow.operators.ids import dense_serials
from meterflow.sinks import jdbc
from meterflow.sinks.batch_folders import BatchFolders
from meterflow.sinks.keyed_table import KeyedTable
from meterflow.sources.jdbc import JdbcTarget
from meterflow.sources.tables import read_table, read_table_stream
from meterflow.streaming.common import DEFAULT_COPY_WINDOW, DRAIN, Trigger, dedupe_records, finish, query_name, write_new_records

READING_TABLE = "reading_events"
METER_TABLE = "meter_state"
TOTALS_SECONDS = 5
TOTALS_WINDOW = f"{TOTALS_SECONDS} seconds"
TOTALS_SCHEMA = "interval_timestamp string, pce string, total_volume double"


def _volume() -> F.Column:
    """Raw plus converted volume; NULL when either is NULL."""
    return F.col("volume_brut") + F.col("volume_converti")


def totals_table(path: str) -> KeyedTable:
    """The totals store keyed on window label and meter, merged as per-batch partial sums."""
    return KeyedTable(path, ("interval_timestamp", "pce"), ("total_volume",), additive=True, schema=TOTALS_SCHEMA)


def start_volume_totals(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """5-second send-time totals of raw plus converted volume per meter, merged into an additive ``table``.

    Records without a meter are dropped; the query's observed metric ``no_meter``
    counts them as they are landed, copies included. Each micro-batch sums its own records and merges the
    partial sums, so a record counts however late it arrives and no window is
    kept open; a replayed batch adds nothing.
    """
    records = with_decoded(stream, [*RECORD_KEY, "msg_time"])
    counted = records.observe("no_meter", F.count_if(F.col("num_pce").isNull()).alias("records"))

    def partial_sums(batch: DataFrame) -> DataFrame:
        start = bucket_start(F.col("msg_time"), TOTALS_SECONDS)
        timed = batch.where(F.col("num_pce").isNotNull())
        sums = timed.groupBy(start.alias("start"), F.col("num_pce").alias("pce")).agg(F.sum(_volume()).alias("total_volume"))
        return sums.select(bucket_label(F.col("start"), TOTALS_SECONDS).alias("interval_timestamp"), "pce", "total_volume")

    writer = write_new_records(counted, table.foreach_batch(partial_sums), checkpoint, copy_window)
    return trigger.apply(writer).queryName(query_name("volume_totals")).start()


def start_volume_totals_in_database(
    stream: DataFrame,
    target: JdbcTarget,
    staging: str,
    checkpoint: str,
    copy_window: str | None = None,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """The same totals merged into a database table keyed on ``interval_timestamp`` and ``pce``.

    The query's state holds the running total of every window and meter. Each micro-batch
    merges the totals it changed, through the table ``staging``; a replayed batch merges
    the same totals again. A Kafka source delivers each offset once, so copies are not
    looked for unless ``copy_window`` asks for it.
    """
    records = dedupe_records(with_decoded(stream, [*RECORD_KEY, "msg_time"]), copy_window)
    start = bucket_start(F.col("msg_time"), TOTALS_SECONDS)
    timed = records.where(F.col("num_pce").isNotNull())
    sums = timed.groupBy(start.alias("start"), F.col("num_pce").alias("pce")).agg(F.sum(_volume()).alias("total_volume"))
    totals = sums.select(bucket_label(F.col("start"), TOTALS_SECONDS).alias("interval_timestamp"), "pce", "total_volume")

    def merge(batch: DataFrame, batch_id: int) -> None:
        jdbc.merge_rows(batch, target, staging, ["interval_timestamp", "pce"])

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return trigger.apply(writer.foreachBatch(merge)).queryName(query_name("volume_totals")).start()


def daily_totals_table(path: str) -> KeyedTable:
    """Daily totals keyed on day label and meter, merged as per-batch partial sums."""
    return KeyedTable(path, ("interval_timestamp", "pce"), ("total_volume",), additive=True, schema=TOTALS_SCHEMA)


def start_daily_totals(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Daily totals per meter by reading period, merged into an additive ``table`` as records arrive.

    No record is dropped for lateness: a reading for any past day adds to that
    day. Each micro-batch sums its own records and merges the partial sums, so
    the query keeps no aggregation state; a replayed batch adds nothing.
    """
    decoded = with_decoded(stream, [*RECORD_KEY, "msg_time"])

    def partial_sums(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("num_pce").isNotNull() & F.col("date_debut_consommation").isNotNull())
        day = bucket_start(F.col("date_debut_consommation"), DAY_SECONDS)
        sums = rows.groupBy(day.alias("day"), F.col("num_pce").alias("pce")).agg(
            F.sum(_volume()).alias("total_volume")
        )
        return daily_totals_label(sums)

    writer = write_new_records(decoded, table.foreach_batch(partial_sums), checkpoint, copy_window)
    return trigger.apply(writer).queryName(query_name("daily_totals")).start()


def daily_totals_label(totals: DataFrame) -> DataFrame:
    """Daily totals with the day written as a ``start - end`` label."""
    end = F.timestamp_micros(F.unix_micros("day") + F.lit(DAY_SECONDS * 1_000_000))
    return totals.select(
        interval_label(F.col("day"), end).alias("interval_timestamp"), "pce", "total_volume"
    )


def start_complete_totals(
    stream: DataFrame,
    store_path: str,
    checkpoint: str,
    processing_time: bool,
    trigger: Trigger = Trigger(),
    copy_window: str | None = DEFAULT_COPY_WINDOW,
) -> StreamingQuery:
    """Window totals in complete mode, every trigger appending every window so far to a store.

    This is the legacy sink behaviour: the store fills with repeats of each
    window, which ``meterflow.operators.store.volume_store_dedupe`` repairs.
    With ``processing_time`` the windows follow the clock at which each
    micro-batch runs instead of the send time. Each batch is written once
    (``BatchFolders``), so a replayed batch does not insert twice; ids are
    ``batch << 32 | row``.
    """
    records = dedupe_records(with_decoded(stream, [*RECORD_KEY, "msg_time"]), copy_window)
    decoded = records.where(F.col("num_pce").isNotNull())
    if processing_time:
        decoded = decoded.withColumn("msg_time", F.current_timestamp())
    totals = decoded.groupBy(F.window("msg_time", TOTALS_WINDOW), F.col("num_pce").alias("pce")).agg(
        F.sum(_volume()).alias("total_volume")
    )
    labelled = totals.select(
        interval_label(F.col("window.start"), F.col("window.end")).alias("interval_timestamp"),
        "pce",
        "total_volume",
    )

    store = BatchFolders(store_path)

    def insert_all(batch: DataFrame, batch_id: int) -> None:
        numbered = dense_serials(batch, [F.col("interval_timestamp"), F.col("pce")], F.lit(batch_id << 32))
        rows = numbered.select(F.col("serial").alias("id"), "interval_timestamp", "pce", "total_volume")
        store.write(rows, batch_id)

    writer = labelled.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return trigger.apply(writer.foreachBatch(insert_all)).queryName(query_name("complete_totals")).start()


def start_landing(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Append decoded rows, one per record, to a folder (``BatchFolders``), which takes each micro-batch once."""
    decoded = with_decoded(stream, [*RECORD_KEY, "msg_time"])
    writer = write_new_records(decoded, BatchFolders(folder).write, checkpoint, copy_window)
    return trigger.apply(writer).queryName(query_name("reading_landing")).start()


def start_quarantine_split(
    stream: DataFrame,
    clean_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Write clean readings and quarantined records (with reason) to separate folders.

    Quarantined records per reason are counted in the observed metric
    ``quarantined``. Each micro-batch writes its own sub-folder on both sides,
    so a replayed batch replaces its own output.
    """
    from meterflow.functions.reading_messages import FAILURE_REASONS

    assessed = dedupe_records(split_by_quality(stream, ["msg_time"]), copy_window).drop("msg_time").observe(
        "quarantined", *[F.count_if(F.col("reason") == r).alias(r) for r in FAILURE_REASONS]
    )

    clean, quarantine = BatchFolders(clean_folder), BatchFolders(quarantine_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean.write(batch.where(F.col("reason").isNull()).drop("reason"), batch_id)
            quarantine.write(batch.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason"), batch_id)
        finally:
            batch.unpersist()

    writer = assessed.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return trigger.apply(writer.foreachBatch(write)).queryName(query_name("reading_quarantine")).start()


def start_correction_log(
    stream: DataFrame,
    log: BatchFolders,
    checkpoint: str,
    copy_window: str | None = DEFAULT_COPY_WINDOW,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep what was sent for every meter and period in ``log``, each record once.

    ``reading_corrections`` over the log gives the corrections known so far; a record that
    arrives late takes its place there by its time of sending.
    """
    decoded = with_decoded(stream, [*RECORD_KEY, "msg_time"]).drop("arf_type_releve")
    writer = write_new_records(decoded, log.write, checkpoint, copy_window)
    return trigger.apply(writer).queryName(query_name("reading_corrections")).start()


METER_RANK = ("date_debut_consommation", "_from_stream", "_sent", "_partition", "_offset")


def meter_table(path: str) -> KeyedTable:
    """The meter table as a keyed table: latest period wins, stream rows over stored rows."""
    columns = (*METER_COLUMNS[1:], "_from_stream", "_sent", "_partition", "_offset")
    return KeyedTable(path, ("num_pce",), columns, METER_RANK)


def seed_meter_table(table: KeyedTable, current: DataFrame) -> None:
    """Seed the keyed meter table with the current meter rows."""
    table.write_base(
        current.select(
            *METER_COLUMNS,
            F.lit(False).alias("_from_stream"),
            F.lit(None).cast("timestamp").alias("_sent"),
            F.lit(None).cast("int").alias("_partition"),
            F.lit(None).cast("bigint").alias("_offset"),
        )
    )


def start_meter_latest(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Upsert each meter's latest decoded reading into the meter table every micro-batch.

    Per batch, each meter's candidate is its reading with the latest period
    start, then send time, partition and offset (one ``max`` per meter,
    combined map-side). The table keeps the higher-ranked of stored and
    candidate rows, so replays, landed copies and out-of-order batches change nothing.
    """
    decoded = with_decoded(stream, [*RECORD_KEY, "msg_time"]).where(F.coalesce(F.col("num_pce") != "", F.lit(False)))

    def candidates(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            "num_pce",
            shortest_double_text(F.col("arf_type_releve")).alias("arf_type_releve"),
            "date_debut_consommation",
            "date_fin_consommation",
            *[F.col(c).cast("double").alias(c) for c in MEASURE_COLUMNS],
            F.lit(True).alias("_from_stream"),
            F.col("msg_time").alias("_sent"),
            F.col("partition_no").alias("_partition"),
            F.col("msg_offset").alias("_offset"),
        )
        ranks = [F.col(c).alias(f"_r{i}") for i, c in enumerate(METER_RANK)]
        rank = F.struct(*ranks, *[F.col(c) for c in table.columns])
        best = rows.groupBy("num_pce").agg(F.max(rank).alias("_best"))
        return best.select("num_pce", *[F.col(f"_best.{c}").alias(c) for c in table.columns])

    writer = decoded.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(table.foreach_batch(candidates))
    return trigger.apply(writer).queryName(query_name("meter_latest")).start()


# ---- drained runs over a folder of landed tables -------------------------------------------


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, READING_TABLE)


def stream_volume_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic into the 5-second totals store and return the store."""
    table = totals_table(work_folder(spark, "volume_totals"))
    finish(start_volume_totals(_source(spark, tables_dir), table, work_folder(spark, "cp"), trigger=DRAIN))
    return table.read(spark)


def stream_daily_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic into the daily totals table and return it."""
    table = daily_totals_table(work_folder(spark, "daily_totals"))
    finish(start_daily_totals(_source(spark, tables_dir), table, work_folder(spark, "cp"), trigger=DRAIN))
    return table.read(spark)


def stream_volume_totals_complete_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic with the legacy complete-mode insert sink; return the store."""
    store = work_folder(spark, "volume_store")
    query = start_complete_totals(_source(spark, tables_dir), store, work_folder(spark, "cp"), False, DRAIN)
    finish(query)
    return BatchFolders(store).read(spark).drop("batch")


def stream_processing_time_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic into processing-time window totals (complete mode); return the store."""
    store = work_folder(spark, "volume_store")
    query = start_complete_totals(_source(spark, tables_dir), store, work_folder(spark, "cp"), True, DRAIN)
    finish(query)
    return BatchFolders(store).read(spark).drop("batch")


def stream_decode_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the reading topic as decoded rows in a folder and return the folder's rows."""
    folder = work_folder(spark, "decoded_readings")
    finish(start_landing(_source(spark, tables_dir), folder, work_folder(spark, "cp"), trigger=DRAIN))
    return BatchFolders(folder).read(spark).drop("batch")


def stream_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the reading topic into clean and quarantine folders; return both sides together."""
    clean, quarantine = work_folder(spark, "clean"), work_folder(spark, "quarantine")
    query = start_quarantine_split(
        _source(spark, tables_dir), clean, quarantine, work_folder(spark, "cp"), trigger=DRAIN
    )
    finish(query)
    clean_rows = BatchFolders(clean).read(spark).drop("batch").withColumn("reason", F.lit(None).cast("string"))
    bad_rows = BatchFolders(quarantine).read(spark).drop("batch")
    return clean_rows.unionByName(bad_rows, allowMissingColumns=True).select(
        *RECORD_KEY, "reason", *METER_COLUMNS
    )


def stream_meter_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a copy of the meter table current from the reading topic; return the table."""
    table = meter_table(work_folder(spark, "meter_table"))
    seed_meter_table(table, read_table(spark, tables_dir, METER_TABLE))
    finish(start_meter_latest(_source(spark, tables_dir), table, work_folder(spark, "cp"), trigger=DRAIN))
    return table.read(spark).select(*METER_COLUMNS)


def stream_reading_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading topic and return for each meter and period whether and how later messages corrected it."""
    log = BatchFolders(work_folder(spark, "reading_corrections"))
    finish(start_correction_log(_source(spark, tables_dir), log, work_folder(spark, "cp"), trigger=DRAIN))
    return reading_corrections(log.read(spark))
