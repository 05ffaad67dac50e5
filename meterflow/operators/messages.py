"""Steps over reading messages: decode, check, and total the landed reading topic.

Input is a landed topic table (see ``meterflow.operators.landed``) whose
``msg_value`` holds one reading as JSON. Reports that speak of records first
reduce landed copies to one row per (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.reading_messages import READING_FIELDS, decode_messages
from meterflow.functions.time import bucket_label, bucket_start, utc_day
from meterflow.operators.landed import RECORD_KEY
from meterflow.operators.scans import max_before

DAY_SECONDS = 86_400
# The streaming totals job sums volumes in 5-second windows.
TOTALS_WINDOW_SECONDS = 5


def with_decoded(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns followed by the seven decoded reading fields."""
    return decode_messages(df, keep)


def decoded_records(df: DataFrame, keep: list[str] | tuple[str, ...] = (), with_reason: bool = False) -> DataFrame:
    """One decoded row per distinct record: record key, ``keep`` columns, the seven fields.

    Messages are decoded before copies are dropped: the shuffle then carries
    the decoded fields instead of the raw JSON, and later filters on decoded
    fields stop at the de-duplication instead of re-parsing the payload.
    """
    decoded = decode_messages(df, [*RECORD_KEY, *keep], with_reason=with_reason)
    return decoded.dropDuplicates(list(RECORD_KEY))


def decode_readings(df: DataFrame) -> DataFrame:
    """Seven reading columns per landed row; malformed messages give all-NULL rows."""
    return with_decoded(df)


def decode_failures(df: DataFrame) -> DataFrame:
    """One row per distinct failing record with its first failure reason."""
    assessed = decoded_records(df, ["msg_key"], with_reason=True)
    return assessed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "msg_key", "reason")


def split_by_quality(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every record on one side: quarantined with a reason, or clean with decoded fields."""
    assessed = decode_messages(df, [*RECORD_KEY, *keep], with_reason=True)
    fields = [F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in READING_FIELDS]
    return assessed.select(*RECORD_KEY, *keep, "reason", *fields)


def reading_volumes(df: DataFrame) -> DataFrame:
    """Per record: meter, period start and raw plus converted volume (NULL if either is)."""
    decoded = decoded_records(df)
    return decoded.select(
        *RECORD_KEY,
        "num_pce",
        "date_debut_consommation",
        (F.col("volume_brut") + F.col("volume_converti")).alias("value"),
    )


def daily_totals(decoded: DataFrame) -> DataFrame:
    """Volume per meter and UTC day of the period start, from decoded readings.

    Rows without a meter or period start are dropped; a reading with either
    volume NULL adds nothing and a group with no value totals NULL.
    """
    rows = decoded.select(
        F.col("num_pce").alias("pce"),
        bucket_start(F.col("date_debut_consommation"), DAY_SECONDS).alias("day"),
        (F.col("volume_brut") + F.col("volume_converti")).alias("value"),
    ).where(F.col("pce").isNotNull() & F.col("day").isNotNull())
    totals = rows.groupBy("day", "pce").agg(F.sum("value").alias("total_volume"))
    return totals.select(
        bucket_label(F.col("day"), DAY_SECONDS).alias("interval_timestamp"), "pce", "total_volume"
    )


def volume_window_totals(
    decoded: DataFrame, time_column: str = "msg_time", seconds: int = TOTALS_WINDOW_SECONDS
) -> DataFrame:
    """Volume per meter in epoch-aligned windows of ``time_column``, labelled ``start - end``.

    Readings without a meter are dropped; a reading with either volume NULL
    adds nothing and a window with no value totals NULL. Works on streams too.
    """
    rows = decoded.where(F.col("num_pce").isNotNull()).select(
        F.col("num_pce").alias("pce"),
        bucket_start(F.col(time_column), seconds).alias("start"),
        (F.col("volume_brut") + F.col("volume_converti")).alias("value"),
    )
    totals = rows.groupBy("start", "pce").agg(F.sum("value").alias("total_volume"))
    return totals.select(bucket_label(F.col("start"), seconds).alias("interval_timestamp"), "pce", "total_volume")


def window_totals(df: DataFrame, seconds: int = TOTALS_WINDOW_SECONDS) -> DataFrame:
    """5-second send-time window totals per meter from the landed reading topic, each record once."""
    return volume_window_totals(decoded_records(df, ["msg_time"]), "msg_time", seconds)


def daily_volume_totals(df: DataFrame) -> DataFrame:
    """Daily volume per meter from the landed reading topic, each record once."""
    return daily_totals(decoded_records(df))


def meter_volume_totals(df: DataFrame) -> DataFrame:
    """Per meter: record count, total volume, span of period starts and last send time."""
    decoded = decoded_records(df, ["msg_time"]).where(F.col("num_pce").isNotNull())
    return decoded.groupBy("num_pce").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("volume_brut") + F.col("volume_converti")).alias("total_volume"),
        F.min("date_debut_consommation").alias("first_start"),
        F.max("date_debut_consommation").alias("last_start"),
        F.max("msg_time").alias("last_sent"),
    )


def reading_corrections(records: DataFrame) -> DataFrame:
    """Per meter and period sent: when first, how often and when last its measures changed, and from what to what.

    ``records`` are distinct decoded records with their key and ``msg_time``. They are
    compared in order of sending, so it does not matter in which order they arrived.
    """
    dates = ["date_debut_consommation", "date_fin_consommation"]
    measures = ["volume_brut", "volume_converti", "energie"]
    known = records.where((F.col("num_pce") != "") & F.col(dates[0]).isNotNull() & F.col(dates[1]).isNotNull())
    sent = known.select(
        "num_pce", *dates, F.struct("msg_time", *RECORD_KEY).alias("sent"), F.struct(*measures).alias("measures")
    )
    before = F.lag("measures").over(Window.partitionBy("num_pce", *dates).orderBy("sent"))
    corrected = before.isNotNull() & ~before.eqNullSafe(F.col("measures"))
    reading = F.struct("sent", "measures")
    found = sent.withColumn("corrected", corrected).groupBy("num_pce", *dates).agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.count_if("corrected").alias("corrections"),
        F.max(F.when(F.col("corrected"), F.col("sent.msg_time"))).alias("last_corrected"),
    )
    values = [F.col(f"{side}.measures.{name}").alias(f"{side}_{name}") for name in measures for side in ("first", "last")]
    return found.select("num_pce", *dates, F.col("first.sent.msg_time").alias("first_sent"), "corrections", "last_corrected", *values)


def late_reading_records(df: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Records sent more than ``delay_seconds`` behind an earlier record of their partition.

    ``lead`` is the greatest send time among records of the same topic
    partition with a smaller offset. A topic partition can hold a large share
    of all records, so the running maximum is a range-partitioned parallel scan
    (``meterflow.operators.scans.max_before``), not one window per partition.
    """
    records = df.select(*RECORD_KEY, "msg_time")
    scanned = max_before(records, "msg_time", ["msg_offset"], ["topic", "partition_no"], out="lead", distinct=True)
    behind_us = F.unix_micros("lead") - F.unix_micros("msg_time")
    return scanned.where(behind_us > F.lit(delay_seconds * 1_000_000)).select(
        *RECORD_KEY,
        "msg_time",
        F.floor(behind_us / F.lit(1000)).cast("bigint").alias("behind_ms"),
    )


# Sketches of 2 ** 14 registers are off by about 1%.
SKETCH_BITS = 14


def distinct_meters_per_day(df: DataFrame) -> DataFrame:
    """Estimated distinct meters per UTC day of send time (sketches, mergeable map-side)."""
    decoded = with_decoded(df, ["msg_time"])
    # NULL meters are not counted by either aggregate; days with none are dropped afterwards,
    # so the filter never reaches below the decoding.
    per_day = decoded.groupBy(utc_day(F.col("msg_time")).alias("day_utc")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("num_pce", F.lit(SKETCH_BITS))).cast("double").alias("meters"),
        F.count("num_pce").alias("_records"),
    )
    return per_day.where(F.col("_records") > 0).drop("_records")
