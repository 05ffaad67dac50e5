"""Steps over the window-totals store ``(id, interval_timestamp, pce, total_volume)``.

The streaming totals job used to insert every window total on every trigger, so
the store holds repeats of the same window and meter, later copies with larger
totals, and NaN where a total was missing. ``id`` increases in insert order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import parse_utc, utc_day
from meterflow.operators.ids import dense_serials

STORE_COLUMNS = ("id", "interval_timestamp", "pce", "total_volume")
STORE_KEY = ("interval_timestamp", "pce")
LABEL_REGEX = r"\A(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\z"
LABEL_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def nan_as_null(value: F.Column) -> F.Column:
    """NaN totals (missing totals written through pandas) become NULL."""
    return F.when(~F.isnan(value), value)


def volume_store_dedupe(store: DataFrame) -> DataFrame:
    """Newest row (greatest id) per window label and meter; NaN totals as NULL. Idempotent.

    Both maxima are combined map-side, so many repeats of one
    window and meter never gather in one task.
    """
    newest = store.groupBy(*STORE_KEY).agg(F.max("id").alias("id"), F.max_by("total_volume", "id").alias("total_volume"))
    return newest.select("id", *STORE_KEY, nan_as_null(F.col("total_volume")).alias("total_volume"))


def rows_kept_by_merge(store: DataFrame, totals: DataFrame) -> DataFrame:
    """Store rows whose (label, meter) has no fresh total, exactly as they are.

    NULL labels or meters never match, as in a SQL ``MERGE``.
    """
    key_match = [store[c] == totals[c] for c in STORE_KEY]
    return store.join(totals, key_match, "left_anti").select(*STORE_COLUMNS)


def numbered_totals(totals: DataFrame, first_id: int) -> DataFrame:
    """Fresh totals as store rows with ids ``first_id, first_id + 1, ...`` in key order."""
    fresh = dense_serials(totals.select(*STORE_KEY, "total_volume"), [F.col(c) for c in STORE_KEY], F.lit(first_id))
    return fresh.select(F.col("serial").alias("id"), *STORE_KEY, "total_volume")


def totals_with_free_ids(totals: DataFrame, first_id: int) -> DataFrame:
    """Fresh totals as store rows with increasing unused ids from ``first_id`` on, with gaps between partitions."""
    serial = F.monotonically_increasing_id() + F.lit(first_id)
    return totals.select(serial.alias("id"), *STORE_KEY, "total_volume")


def merge_totals(store: DataFrame, totals: DataFrame) -> DataFrame:
    """The store after a keyed merge of fresh totals ``(interval_timestamp, pce, total_volume)``.

    Store rows whose (label, meter) has a fresh total are replaced by exactly one
    row; other rows stay as they are, id included. Merged rows are numbered
    after the greatest kept id, in key order, so repeating the merge gives the
    same rows and ids. Jobs that write the result can save one pass over the
    store by writing ``rows_kept_by_merge`` first and numbering from what they
    wrote (see ``meterflow.plans.store_jobs.volume_store_merge``).
    """
    kept = rows_kept_by_merge(store, totals)
    # A single value, aggregated map-side from the kept rows.
    top = kept.agg(F.max("id")).first()[0] or 0
    return kept.unionByName(numbered_totals(totals, top + 1))


def parse_interval_labels(store: DataFrame) -> DataFrame:
    """Window start and end read from the text label; NULL unless the label has the exact shape."""
    label = F.col("interval_timestamp")
    texts = F.when(label.rlike(LABEL_REGEX), F.split(label, " - "))
    times = store.select("id", "pce", "total_volume", texts.alias("_t")).select(
        "id", "pce", "total_volume", *(parse_utc(F.get("_t", i), LABEL_TIME_PATTERN).alias(f"_{i}") for i in (0, 1))
    )
    both = F.col("_0").isNotNull() & F.col("_1").isNotNull()
    return times.select(
        "id",
        F.when(both, F.col("_0")).alias("window_start"),
        F.when(both, F.col("_1")).alias("window_end"),
        "pce",
        nan_as_null(F.col("total_volume")).alias("total_volume"),
    ).select(
        "id",
        "window_start",
        "window_end",
        (F.unix_seconds("window_end") - F.unix_seconds("window_start")).alias("seconds"),
        "pce",
        "total_volume",
    )


def volume_store_daily_rollup(store: DataFrame) -> DataFrame:
    """Per UTC day and meter: windows and summed totals, after removing repeated inserts."""
    labelled = parse_interval_labels(volume_store_dedupe(store))
    rows = labelled.where(F.col("pce").isNotNull() & F.col("window_start").isNotNull())
    return rows.groupBy(utc_day(F.col("window_start")).alias("day_utc"), "pce").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("total_volume").alias("total_volume")
    )
