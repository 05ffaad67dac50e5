"""Timestamp parsing, bucketing and formatting, independent of the session time zone.

Every time in the data is UTC. Spark parses zone-less text and renders
timestamps in the session time zone, so the helpers here append an explicit
offset before parsing and shift before formatting; the results are the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export period dates: the day-first pattern of the export, then the ISO form, always in UTC.
DAY_FIRST_PATTERN = "dd/MM/yyyy HH:mm"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'"
# Reading messages carry dates as yyyy-MM-ddTHH:mm:ss.SSSZ with a literal Z.
MESSAGE_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
MESSAGE_DATE_REGEX = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"
# Alert times: yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
ALERT_TIME_REGEX = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse zone-less ``text`` with ``pattern`` as a UTC time; NULL when it does not match."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


EXPORT_DATE_PATTERNS = (DAY_FIRST_PATTERN, ISO_UTC_PATTERN)
# Pattern letters that read a zone or offset from the text itself.
ZONE_LETTERS = ("Z", "X", "x", "O", "V", "z")


def parse_with_patterns(text: Column, patterns: tuple[str, ...] | list[str]) -> Column:
    """The first pattern that reads ``text`` wins; zone-less patterns are read as UTC; else NULL."""

    def one(pattern: str) -> Column:
        unquoted = "".join(part for i, part in enumerate(pattern.split("'")) if i % 2 == 0)
        if any(letter in unquoted for letter in ZONE_LETTERS):
            return F.try_to_timestamp(text, F.lit(pattern))
        return parse_utc(text, pattern)

    return F.coalesce(*[one(p) for p in patterns])


def parse_export_date(text: Column, patterns: tuple[str, ...] | list[str] = EXPORT_DATE_PATTERNS) -> Column:
    """Parse an export date: day-first ``dd/MM/yyyy HH:mm``, else ISO text ending in ``+0000``, else NULL."""
    return parse_with_patterns(text, patterns)


def parse_iso_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS+0000``; NULL otherwise, also for other offsets."""
    return parse_utc(text, ISO_UTC_PATTERN)


def parse_message_date(text: Column) -> Column:
    """Parse a message date ``yyyy-MM-ddTHH:mm:ss.SSSZ``; NULL for any other shape."""
    return F.when(
        text.rlike(MESSAGE_DATE_REGEX), F.try_to_timestamp(text, F.lit(MESSAGE_DATE_PATTERN))
    )


def parse_alert_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as UTC; NULL for other text or impossible dates."""
    return F.when(
        text.rlike(ALERT_TIME_REGEX),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def utc_text(ts: Column, pattern: str) -> Column:
    """Render ``ts`` as UTC date and time; the session time zone and its clock changes play no part.

    ``pattern`` is ``yyyy-MM-dd HH:mm:ss`` with an optional ``'T'`` between date and
    time, a fraction of up to six ``S`` and a final ``'Z'``.
    """
    second = F.unix_seconds(ts)
    day = F.floor(second / F.lit(SECONDS_PER_DAY)).cast("int")
    since = F.make_dt_interval(day, F.lit(0), F.lit(0), F.pmod(second, F.lit(SECONDS_PER_DAY)).cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    if "'T'" in pattern:
        text = F.replace(text, F.lit(" "), F.lit("T"))
    if digits := pattern.count("S"):
        micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)).cast("string")
        text = F.concat(text, F.lit("."), F.substring(F.lpad(micros, 6, "0"), 1, digits))
    return F.concat(text, F.lit("Z")) if pattern.endswith("'Z'") else text


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def shift_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a fixed number of seconds (no calendar or time-zone rules)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def bucket_label(start: Column, seconds: int) -> Column:
    """Label of the bucket of ``seconds`` that starts at ``start``: ``start - end``."""
    return interval_label(start, shift_seconds(start, seconds))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts`` as a ``date``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def interval_label(start: Column, end: Column) -> Column:
    """Window label ``yyyy-MM-dd HH:mm:ss - yyyy-MM-dd HH:mm:ss`` in UTC."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return F.concat_ws(" - ", utc_text(start, fmt), utc_text(end, fmt))


def epoch_micros_text(ts: Column) -> Column:
    """Epoch microseconds as text, ``null`` for NULL (the payload convention)."""
    return F.coalesce(F.unix_micros(ts).cast("string"), F.lit("null"))
