"""Cleaning and reduction of the readings export.

The export has one row per meter and period, with revisions of the same period
and exact repeats. Column names keep the export's vocabulary: ``num_pce`` meter
number, ``volume_brut`` raw volume, ``volume_converti`` converted volume,
``energie`` energy, ``date_derniere_modif_mesure`` last revision time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numbers import integer_key, measure_out_of_range, to_measure
from meterflow.functions.time import (
    EXPORT_DATE_PATTERNS,
    bucket_label,
    bucket_start,
    parse_export_date,
    parse_iso_utc,
    utc_day,
)
from meterflow.functions.validate import is_meter_number

DATE_COLUMNS = ("date_debut_consommation", "date_fin_consommation")
MEASURE_COLUMNS = ("volume_brut", "volume_converti", "energie")
METER_COLUMNS = (
    "num_pce",
    "arf_type_releve",
    "date_debut_consommation",
    "date_fin_consommation",
    "volume_brut",
    "volume_converti",
    "energie",
)
REVISION_COLUMN = "date_derniere_modif_mesure"
QUALITY_OUTCOMES = ("valid", "meter", "start_date", "end_date", "measure")
DAY_SECONDS = 86_400


def normalize_readings(df: DataFrame, date_patterns: tuple[str, ...] = EXPORT_DATE_PATTERNS) -> DataFrame:
    """Parse the period dates and cast the measures to ``decimal(10,2)``; keeps every row.

    Dates are read with the first of ``date_patterns`` that fits (by default
    day-first ``dd/MM/yyyy HH:mm``, then ISO text ending in ``+0000``), zone-less
    patterns in UTC; anything else becomes NULL. Measures that are NULL, NaN or
    reach 10^8 become NULL. Other columns are unchanged.
    """
    changes = {c: parse_export_date(F.col(c), date_patterns) for c in DATE_COLUMNS}
    changes.update({c: to_measure(F.col(c)) for c in MEASURE_COLUMNS})
    return df.withColumns(changes)


def numeric_key_filter(df: DataFrame, key: str = "num_pce") -> DataFrame:
    """Keep rows whose key is a non-negative integer and replace the key by that integer."""
    return df.withColumn(key, integer_key(F.col(key))).where(F.col(key) >= 0)


def keep_latest(df: DataFrame, keys: list[str], order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """One row per key group: the greatest by ``order``, then by the columns in order.

    ``columns`` (default: all) are kept and also break ties, in their order.
    Implemented as a ``max`` over a struct, so the reduction is combined
    map-side before the shuffle and a hot key never gathers in one task. In a
    struct comparison NULL sorts lowest and ``false`` below ``true``.
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in carried])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def revision_time(df: DataFrame) -> Column:
    """Revision time of a row read as ISO text in UTC; NULL when unparsable."""
    return parse_iso_utc(F.col(REVISION_COLUMN))


def dedupe_by_meter(df: DataFrame) -> DataFrame:
    """One normalised reading per meter number (exact text; NULL and '' are groups).

    Keeps the latest period start (NULL oldest), then the latest revision, then
    the greatest values column by column. Idempotent.
    """
    columns = df.columns
    order = [F.col("date_debut_consommation"), revision_time(df)]
    return keep_latest(df, ["num_pce"], order, columns)


def latest_revision_per_period(df: DataFrame) -> DataFrame:
    """One normalised reading per meter and period: the latest revision wins."""
    columns = df.columns
    keys = ["num_pce", "date_debut_consommation", "date_fin_consommation"]
    return keep_latest(df, keys, [revision_time(df)], columns)


def has_meter(df: DataFrame) -> Column:
    """True for rows that carry a meter number (neither NULL nor empty)."""
    return F.col("num_pce").isNotNull() & (F.col("num_pce") != "")


def meter_load(df: DataFrame) -> DataFrame:
    """The rows a meter-table load writes: normalised, one latest row per meter, seven columns.

    Rows without a meter number are left out; see ``has_meter``.
    """
    normalized = normalize_readings(df.where(has_meter(df)))
    order = [F.col("date_debut_consommation"), revision_time(normalized)]
    return keep_latest(normalized, ["num_pce"], order, list(METER_COLUMNS))


def quarantine_reason(df: DataFrame) -> Column:
    """First check an export row fails, NULL when it passes all four."""
    measure_bad = F.lit(False)
    for c in MEASURE_COLUMNS:
        measure_bad = measure_bad | measure_out_of_range(F.col(c))
    return (
        F.when(~is_meter_number(F.col("num_pce")), F.lit("meter"))
        .when(parse_export_date(F.col("date_debut_consommation")).isNull(), F.lit("start_date"))
        .when(parse_export_date(F.col("date_fin_consommation")).isNull(), F.lit("end_date"))
        .when(measure_bad, F.lit("measure"))
    )


def quarantine_readings(df: DataFrame) -> DataFrame:
    """Export rows that cannot be loaded, unchanged, with the first failing check as ``reason``."""
    return df.withColumn("reason", quarantine_reason(df)).where(F.col("reason").isNotNull())


def passing_readings(df: DataFrame) -> DataFrame:
    """Export rows that pass every check, unchanged."""
    return df.where(quarantine_reason(df).isNull())


def reading_quality_counts(df: DataFrame) -> DataFrame:
    """Row count per validation outcome; always five rows, zero when an outcome is absent.

    One global aggregate: each task reduces its rows to five counters.
    """
    outcome = F.coalesce(quarantine_reason(df), F.lit("valid"))
    counts = df.select(outcome.alias("outcome")).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in QUALITY_OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in QUALITY_OUTCOMES)
    return counts.selectExpr(f"stack({len(QUALITY_OUTCOMES)}, {pairs}) as (outcome, row_count)")


def validate_meter_numbers(df: DataFrame, width: int = 14) -> DataFrame:
    """Each distinct meter number (NULL included) with its validity and row count."""
    return (
        df.groupBy("num_pce")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("num_pce", is_meter_number(F.col("num_pce"), width).alias("valid"), "row_count")
    )


def load_row_count(df: DataFrame) -> DataFrame:
    """Rows a meter-table load writes (distinct meters) and rows it sets aside (no meter)."""
    meter = F.when(has_meter(df), F.col("num_pce"))
    return df.agg(
        F.count_distinct(meter).alias("row_count"),
        F.count_if(~has_meter(df)).alias("set_aside"),
    )


def export_daily_volume_totals(df: DataFrame) -> DataFrame:
    """Raw plus converted volume per meter and UTC day of the period start, over every row."""
    start = parse_export_date(F.col("date_debut_consommation"))
    value = F.col("volume_brut") + F.col("volume_converti")
    rows = df.select(
        F.col("num_pce").alias("pce"), bucket_start(start, DAY_SECONDS).alias("day"), value.alias("value")
    ).where(F.col("pce").isNotNull() & F.col("day").isNotNull())
    totals = rows.groupBy("day", "pce").agg(F.sum("value").alias("total_volume"))
    return totals.select(
        bucket_label(F.col("day"), DAY_SECONDS).alias("interval_timestamp"),
        "pce",
        "total_volume",
    )


def monthly_consumption(normalized: DataFrame) -> DataFrame:
    """Consumption per meter and UTC calendar month of the period start, revisions resolved.

    Summing the raw export counts a revised period once per revision; this keeps
    only the latest revision of each meter's period first. Rows without a meter
    or a parsable start are left out. Measures are the two-decimal values.
    """
    latest = latest_revision_per_period(normalized)
    rows = latest.where(F.col("num_pce").isNotNull() & F.col("date_debut_consommation").isNotNull())
    month = F.trunc(utc_day(F.col("date_debut_consommation")), "month")
    return rows.groupBy(month.alias("month_utc"), "num_pce").agg(
        F.count(F.lit(1)).alias("periods"),
        *[F.sum(c).alias(c) for c in MEASURE_COLUMNS],
    )


def read_periods(normalized: DataFrame) -> DataFrame:
    """Rows with a meter whose period has a start and a later end."""
    ends_later = F.col("date_fin_consommation") > F.col("date_debut_consommation")  # NULL when either is
    return normalized.where(has_meter(normalized) & ends_later)


def reading_gaps(normalized: DataFrame) -> DataFrame:
    """Longest stretches between a meter's first start and last end that no reading covers.

    Equal starts are reduced map-side first. Periods are then joined into
    stretches per meter and month of their start, and only these few stretches
    meet per meter, so a meter with very many readings is spread over its months.
    """
    start, end = F.col("start"), F.col("end")
    month = F.trunc(utc_day(start), "month")
    periods = read_periods(normalized).groupBy("num_pce", F.col("date_debut_consommation").alias("start"))
    periods = periods.agg(F.max("date_fin_consommation").alias("end")).withColumn("month", month)

    def covered_until(*keys: str) -> Column:
        """Latest end among the earlier periods."""
        return F.max(end).over(Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))

    so_far = Window.partitionBy("num_pce", "month").orderBy("start")
    opens = periods.withColumn("opens", F.coalesce(start > covered_until("num_pce", "month"), F.lit(False)).cast("int"))
    stretches = opens.withColumn("stretch", F.sum("opens").over(so_far)).groupBy("num_pce", "month", "stretch")
    joined = stretches.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    gaps = joined.withColumn("gap_start", covered_until("num_pce")).where(start > F.col("gap_start"))
    hours = (F.unix_micros("start") - F.unix_micros("gap_start")) / F.lit(3_600_000_000)
    return gaps.select("num_pce", "gap_start", start.alias("gap_end"), hours.alias("hours"))


def rated_periods(normalized: DataFrame) -> DataFrame:
    """Each meter's periods with a volume, latest revisions only, with their volume per day as ``daily_rate``."""
    latest = read_periods(latest_revision_per_period(normalized)).where(F.col("volume_brut").isNotNull())
    micros = F.unix_micros("date_fin_consommation") - F.unix_micros("date_debut_consommation")
    rate = F.col("volume_brut").cast("double") * F.lit(DAY_SECONDS * 1_000_000) / micros
    return latest.select("num_pce", *DATE_COLUMNS, "volume_brut", rate.alias("daily_rate"))


def rate_quartiles(rated: DataFrame) -> DataFrame:
    """Exact quartiles ``q1`` and ``q3`` of each meter's daily rates."""
    usual = rated.groupBy("num_pce").agg(F.percentile("daily_rate", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    return usual.select("num_pce", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def unusual_consumption(normalized: DataFrame, factor: float = 3.0) -> DataFrame:
    """Periods whose volume per day lies more than ``factor`` quartile ranges outside the meter's quartiles.

    Only the latest revision of a period counts. The quartiles are exact aggregates: they
    are combined map-side, but the distinct rates of one meter meet in one buffer.
    """
    rated = rated_periods(normalized)
    reach, rounded = factor * (F.col("q3") - F.col("q1")), F.round("daily_rate", 6)
    side = F.when(rounded > F.round(F.col("q3") + reach, 6), "high").when(rounded < F.round(F.col("q1") - reach, 6), "low")
    return rated.join(rate_quartiles(rated), "num_pce").withColumn("side", side).where(F.col("side").isNotNull())


def reconcile_readings(normalized: DataFrame, messages: DataFrame) -> DataFrame:
    """Export and messages side by side per meter and period, with what differs in ``status``.

    ``messages`` are decoded records with their record key and ``msg_time``;
    the last one sent for a period counts, as does the export's latest revision.
    """
    keys = ["num_pce", *DATE_COLUMNS]

    def side(df: DataFrame, name: str) -> DataFrame:
        known = df.where(has_meter(df) & F.col(DATE_COLUMNS[0]).isNotNull() & F.col(DATE_COLUMNS[1]).isNotNull())
        return known.select(*keys, F.lit(True).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in MEASURE_COLUMNS])

    sent = messages.withColumns({c: to_measure(F.col(c)) for c in MEASURE_COLUMNS})
    order = [F.col(c) for c in ("msg_time", "topic", "partition_no", "msg_offset")]
    last_sent = keep_latest(sent, keys, order, [*keys, *MEASURE_COLUMNS])
    both = side(latest_revision_per_period(normalized), "export").join(side(last_sent, "message"), keys, "full_outer")
    same = F.lit(True)
    for c in MEASURE_COLUMNS:
        same = same & F.col(f"export_{c}").eqNullSafe(F.col(f"message_{c}"))
    status = (
        F.when(F.col("message").isNull(), "export_only")
        .when(F.col("export").isNull(), "message_only")
        .when(same, "same")
        .otherwise("different")
    )
    measures = [f"{name}_{c}" for name in ("export", "message") for c in MEASURE_COLUMNS]
    return both.select(*keys, status.alias("status"), *measures)
