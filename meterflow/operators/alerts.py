"""Steps over alert lines: parse, route, count and report.

Input is a landed alert topic table (see ``meterflow.operators.landed``) whose
``msg_value`` holds a line ``"<time>", "<level>", "<code>", "<message>"``.
Reports that speak of records first reduce landed copies to one row per
(topic, partition, offset); producer retries are separate records and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.alert_lines import (
    ALERT_TIME_FORMAT,
    CRITICAL_LEVEL,
    decode_utf8,
    encode_line,
    is_level,
    normalized_level,
    null_text,
    parse_lines,
    payload,
    split_outside_quotes,
    clean_field,
)
from meterflow.functions.time import (
    bucket_start,
    parse_alert_time,
    epoch_micros_text,
    shift_seconds,
    utc_day,
    utc_text,
)
from meterflow.operators.landed import RECORD_KEY
from meterflow.operators.scans import max_before

ALERT_COLUMNS = ("timestamp", "level", "code", "message")
# Defaults of the alert job: 10-second windows, codes seen more than twice.
WINDOW_SECONDS = 10
THRESHOLD = 2
HOUR_SECONDS = 3_600


def parse_alerts(df: DataFrame, keep: tuple[str, ...] | list[str] = RECORD_KEY) -> DataFrame:
    """Quote-aware parse of each line into timestamp, level, code and message.

    Works on batch and streaming input; ``keep`` columns are carried along.
    """
    return parse_lines(df, keep)


def alert_records(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One parsed alert per distinct record: record key, ``keep`` columns, the four fields.

    Lines are parsed before copies are dropped, so later filters on parsed
    fields stop at the de-duplication instead of splitting the line again.
    """
    return parse_alerts(df, [*RECORD_KEY, *keep]).dropDuplicates(list(RECORD_KEY))


def parse_alerts_split(df: DataFrame, keep: tuple[str, ...] | list[str] = RECORD_KEY) -> DataFrame:
    """Legacy parse: quotes dropped, split at every comma, first four pieces as they are."""
    return parse_lines(df, keep, legacy=True)


def alert_parse_failures(df: DataFrame) -> DataFrame:
    """Distinct records whose line is not a full alert, with the line and first reason.

    Reasons, first match wins: ``null_value``, ``empty`` (only spaces),
    ``missing_fields`` (fewer than four), ``bad_time``, ``extra_fields``.
    """
    lines = df.select(*RECORD_KEY, "msg_value", decode_utf8(F.col("msg_value")).alias("line"))
    split = lines.select(*RECORD_KEY, "msg_value", "line", split_outside_quotes(F.col("line")).alias("_f"))
    count = F.size("_f")
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.coalesce(F.btrim("line", F.lit(" ")) == "", F.lit(False)), F.lit("empty"))
        .when(count < 4, F.lit("missing_fields"))
        .when(parse_alert_time(clean_field(F.get("_f", 0))).isNull(), F.lit("bad_time"))
        .when(count > 4, F.lit("extra_fields"))
    )
    assessed = split.select(*RECORD_KEY, "line", reason.alias("reason")).dropDuplicates(list(RECORD_KEY))
    return assessed.where(F.col("reason").isNotNull())


def may_be_critical(df: DataFrame, level: str = CRITICAL_LEVEL, drop_quotes: bool = False) -> DataFrame:
    """Landed records whose raw line mentions ``level`` in any case: a cheap, exact pre-filter.

    A record whose parsed level normalises to ``level`` always contains it in
    its upper-cased line, so dropping the others first loses nothing and keeps
    non-critical alerts out of the de-duplication shuffle. The legacy parser
    needs ``drop_quotes``, since it also drops quotes inside a level.
    """
    line = F.col("msg_value").cast("string")
    return df.where(F.upper(F.translate(line, '"', "") if drop_quotes else line).contains(level.upper()))


def critical_payloads(alerts: DataFrame, time_text: F.Column, keep=RECORD_KEY) -> DataFrame:
    """Critical alerts as ``<time>,<code>,<message>``; the level is left out, NULL prints ``null``."""
    return alerts.where(is_level(F.col("level"))).select(
        *keep, payload(time_text, null_text(F.col("code")), null_text(F.col("message"))).alias("value")
    )


def critical_alerts(alerts: DataFrame, keep=RECORD_KEY) -> DataFrame:
    """Critical alerts with the time as epoch microseconds (the topic's format)."""
    return critical_payloads(alerts, epoch_micros_text(F.col("timestamp")), keep)


def critical_alerts_iso(alerts: DataFrame, keep=RECORD_KEY) -> DataFrame:
    """Critical alerts with the time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` UTC text."""
    return critical_payloads(alerts, null_text(utc_text(F.col("timestamp"), ALERT_TIME_FORMAT)), keep)


def code_window_counts(alerts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Alert count per epoch-aligned window and code; rows without a time are dropped.

    Counts are combined map-side, so a hot code does not gather in one task.
    """
    timed = alerts.where(F.col("timestamp").isNotNull())
    counts = timed.groupBy(bucket_start(F.col("timestamp"), seconds).alias("window_start"), "code").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.withColumn("window_end", shift_seconds(F.col("window_start"), seconds))


def count_payload(window_start: F.Column, code: F.Column, count: F.Column) -> F.Column:
    """High-volume payload ``<window start epoch µs>,<code>,<count>``."""
    return payload(epoch_micros_text(window_start), null_text(code), count.cast("string"))


def high_volume_codes(
    alerts: DataFrame, seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD
) -> DataFrame:
    """Windows and codes with more than ``threshold`` alerts, every window included."""
    counts = code_window_counts(alerts, seconds).where(F.col("count") > threshold)
    return counts.select(
        "window_start",
        "window_end",
        "code",
        "count",
        count_payload(F.col("window_start"), F.col("code"), F.col("count")).alias("value"),
    )


def hourly_code_counts(alerts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Alerts and critical alerts per UTC hour and code, flagged above ``threshold``."""
    timed = alerts.where(F.col("timestamp").isNotNull())
    counts = timed.groupBy(bucket_start(F.col("timestamp"), HOUR_SECONDS).alias("hour_start"), "code").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(is_level(F.col("level"))).alias("critical"),
    )
    return counts.withColumn("above_threshold", F.col("alerts") > threshold)


def alert_level_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day and normalised level; unknown, empty and NULL levels show as they are."""
    return alerts.groupBy(
        utc_day(F.col("timestamp")).alias("day_utc"), normalized_level(F.col("level")).alias("level")
    ).agg(F.count(F.lit(1)).alias("alerts"))


def code_burst_peaks(
    alerts: DataFrame, seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD
) -> DataFrame:
    """Per code: busiest window count and its earliest start, windows over threshold, total."""
    counts = code_window_counts(alerts, seconds)
    # Greatest count first, then the earliest start: negate the start inside the struct.
    peak = F.max(F.struct(F.col("count"), (-F.unix_micros("window_start")).alias("neg_start")))
    per_code = counts.groupBy("code").agg(
        peak.alias("peak"),
        F.count_if(F.col("count") > threshold).alias("windows_over"),
        F.sum("count").alias("alerts"),
    )
    return per_code.select(
        "code",
        F.col("peak.count").alias("peak"),
        F.timestamp_micros(-F.col("peak.neg_start")).alias("peak_start"),
        "windows_over",
        "alerts",
    )


def alert_lines(df: DataFrame) -> DataFrame:
    """Parsed alerts with a time encoded back into keyed quoted lines (inverse of parsing)."""
    alerts = alert_records(df, ["msg_key"]).where(F.col("timestamp").isNotNull())
    return alerts.select(
        decode_utf8(F.col("msg_key")).alias("key"),
        encode_line(F.col("timestamp"), F.col("level"), F.col("code"), F.col("message")).alias("value"),
    )


def alert_lag_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of broker time: records, max lag and approximate lag quantiles in seconds.

    ``percentile_approx`` keeps a mergeable summary per task; with the default
    accuracy the rank error is at most n / 10000.
    """
    alerts = alert_records(df, ["msg_time"]).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("msg_time") - F.unix_micros("timestamp")) / F.lit(1e6)
    rows = alerts.select(utc_day(F.col("msg_time")).alias("day_utc"), lag.alias("lag"))
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    stats = rows.groupBy("day_utc").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"), quantiles.alias("q")
    )
    return stats.select(
        "day_utc",
        "records",
        "max_lag",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def late_alerts(df: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Alerts a watermark of ``delay_seconds`` would drop as late, arrivals taken one by one.

    Records arrive in broker-time order (then partition, offset and topic).
    When a record arrives, the watermark is the greatest alert time seen so far
    minus the delay; a record whose alert time is below it is late for the
    windowed counts. The running maximum is a range-partitioned parallel scan,
    so a burst of arrivals is spread over many tasks.
    """
    # Landed copies agree on every column, so the scan drops them while it partitions.
    alerts = parse_alerts(df, [*RECORD_KEY, "msg_time"])
    arrival = ["msg_time", "partition_no", "msg_offset", "topic"]
    scanned = max_before(alerts, "timestamp", arrival, out="seen", distinct=True)
    scanned = scanned.where(F.col("timestamp").isNotNull())
    watermark = shift_seconds(F.col("seen"), -delay_seconds)
    return scanned.withColumn("watermark", watermark).where(F.col("timestamp") < F.col("watermark")).select(
        *RECORD_KEY,
        "msg_time",
        "timestamp",
        "code",
        "level",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("behind_seconds"),
    )


def alert_bursts(alerts: DataFrame, gap_seconds: int = 60, block_seconds: int = 3_600) -> DataFrame:
    """Bursts of one code: runs of alerts at most ``gap_seconds`` apart, with their size.

    NULL code is its own group; rows without a time are dropped. A hot code
    must not gather in one task, so bursts are found in two passes of Spark's
    session windows: first per code and block of ``block_seconds`` (many small
    groups in parallel), then the partial bursts of each code are joined where
    one ends less than ``gap_seconds`` before the next starts. The second pass
    sees one row per partial burst, not one per alert. Like Spark's session
    windows, alerts exactly ``gap_seconds`` apart belong to the same burst.
    """
    gap = f"{gap_seconds} seconds"
    timed = alerts.where(F.col("timestamp").isNotNull()).withColumn(
        "block", F.floor(F.unix_seconds("timestamp") / F.lit(block_seconds))
    )
    partial = timed.groupBy(F.session_window("timestamp", gap).alias("s"), "code", "block").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(is_level(F.col("level"))).alias("critical"),
    )
    pieces = partial.select(
        "code",
        F.col("s.start").alias("first"),
        shift_seconds(F.col("s.end"), -gap_seconds).alias("last"),
        "alerts",
        "critical",
    )
    # Each piece reaches ``gap_seconds`` past its last alert; pieces within that reach merge.
    reach = F.concat(
        (F.unix_micros("last") - F.unix_micros("first") + F.lit(gap_seconds * 1_000_000)).cast("string"),
        F.lit(" microseconds"),
    )
    bursts = pieces.groupBy(F.session_window("first", reach).alias("b"), "code").agg(
        F.min("first").alias("burst_start"),
        F.max("last").alias("burst_end"),
        F.sum("alerts").alias("alerts"),
        F.sum("critical").alias("critical"),
    )
    return bursts.select("code", "burst_start", "burst_end", "alerts", "critical")


def top_messages(alerts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent messages of each UTC day, ranked from 1; equal counts in order of their text.

    Alerts are counted map-side, and every task drops the messages that its own counts
    already rule out before the days are put together.
    """
    known = alerts.where(F.col("timestamp").isNotNull() & F.col("message").isNotNull())
    counts = known.groupBy(utc_day(F.col("timestamp")).alias("day_utc"), "message").agg(F.count(F.lit(1)).alias("alerts"))
    order = Window.partitionBy("day_utc").orderBy(F.desc("alerts"), "message")
    return counts.select("day_utc", F.row_number().over(order).alias("rank"), "message", "alerts").where(F.col("rank") <= top)
