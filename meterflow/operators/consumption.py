"""What meters usually consume, and what follows from it: gap estimates, slow leaks, double counts.

Input is the normalised export (``meterflow.operators.readings.normalize_readings``). Only the
latest revision of a period counts, so repeated and revised rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.operators.readings import (
    DATE_COLUMNS,
    latest_revision_per_period,
    rate_quartiles,
    rated_periods,
    read_periods,
    reading_gaps,
)

MICROS_PER_DAY, MICROS_PER_HOUR = 86_400_000_000, 3_600_000_000
START, END = DATE_COLUMNS

#: Widths in days of the bins in which overlaps are looked for, and how many of the smaller a period may fill.
BIN_DAYS, WIDE_BIN_DAYS, MOST_BINS = 7, 7_000, 30


def usual_rates(rated: DataFrame) -> DataFrame:
    """Per meter ``hourly``, its volume per hour in each of the twelve calendar months, all years together.

    A month in which no period starts gets the rate of all periods.
    """
    hours = (F.unix_micros(END) - F.unix_micros(START)) / F.lit(MICROS_PER_HOUR)
    parts = rated.select("num_pce", F.month(utc_day(F.col(START))).alias("month"), F.col("volume_brut").cast("double").alias("volume"), hours.alias("hours"))
    months = range(1, 13)
    sums = [F.sum(F.when(F.col("month") == month, F.col(name))).alias(f"{name}_{month}") for month in months for name in ("volume", "hours")]
    totals = parts.groupBy("num_pce").agg(*sums, F.sum("volume").alias("volume"), F.sum("hours").alias("hours"))
    overall = F.col("volume") / F.col("hours")
    rates = [F.coalesce(F.col(f"volume_{month}") / F.col(f"hours_{month}"), overall) for month in months]
    return totals.select("num_pce", F.array(*rates).alias("hourly"))


def estimate_gaps(normalized: DataFrame) -> DataFrame:
    """Each reading gap with what the meter would have consumed at its usual rates; NULL if it has none.

    The hours of a gap are counted per calendar month inside the row, so parts of a gap add up.
    """

    def midnight(day: Column) -> Column:
        return F.unix_date(day) * F.lit(MICROS_PER_DAY)

    def add(total: Column, month: Column) -> Column:
        until = F.least(F.unix_micros("gap_end"), midnight(F.add_months(month, 1)))
        since = F.greatest(F.unix_micros("gap_start"), midnight(month))
        return total + (until - since) / F.lit(MICROS_PER_HOUR) * F.element_at("hourly", F.month(month))

    first = F.trunc(utc_day(F.col("gap_start")), "month").cast("date")
    months = F.sequence(first, utc_day(F.col("gap_end")), F.expr("INTERVAL 1 MONTH"))
    estimated = F.when(F.col("hourly").isNotNull(), F.aggregate(months, F.lit(0.0), add))
    gaps = reading_gaps(normalized).join(usual_rates(rated_periods(normalized)), "num_pce", "left")
    return gaps.select("num_pce", "gap_start", "gap_end", estimated.alias("estimated_volume"))


def overlapping_periods(normalized: DataFrame) -> DataFrame:
    """Pairs of a meter's periods that share some time, each pair once, the one that starts (then ends) first in front.

    The first period is looked for in every time bin that it touches, the second only in the
    bin of its start, where it meets the first exactly once. Long periods use wide bins.
    """
    periods = read_periods(latest_revision_per_period(normalized)).select(
        "num_pce", F.col(START).alias("start"), F.col(END).alias("end"), "volume_brut"
    )

    def bin_of(time: str | Column, days: Column | int) -> Column:
        return F.floor(F.unix_micros(time) / (F.lit(days) * F.lit(MICROS_PER_DAY)))

    length = F.unix_micros("end") - F.unix_micros("start")
    width = F.when(length < F.lit(BIN_DAYS * MOST_BINS * MICROS_PER_DAY), BIN_DAYS).otherwise(WIDE_BIN_DAYS).cast("bigint")
    first = periods.withColumn("width", width).withColumn("bin", F.explode(F.sequence(bin_of("start", F.col("width")), bin_of("end", F.col("width")))))
    second = periods.withColumn("width", F.explode(F.array(*(F.lit(days).cast("bigint") for days in (BIN_DAYS, WIDE_BIN_DAYS)))))
    second = second.withColumn("bin", bin_of("start", F.col("width")))
    keys = ["num_pce", "width", "bin"]
    first = first.select(*keys, *(F.col(name).alias(f"first_{name}") for name in ("start", "end", "volume_brut")))
    second = second.select(*keys, *(F.col(name).alias(f"second_{name}") for name in ("start", "end", "volume_brut")))
    later = (F.col("second_start") > F.col("first_start")) | (
        (F.col("second_start") == F.col("first_start")) & (F.col("second_end") > F.col("first_end"))
    )
    pairs = first.join(second, keys).where(later & (F.col("second_start") < F.col("first_end")))
    shared = F.unix_micros(F.least("first_end", "second_end")) - F.unix_micros("second_start")
    return pairs.select(
        "num_pce", "first_start", "first_end", "second_start", "second_end",
        (shared / F.lit(MICROS_PER_HOUR)).alias("shared_hours"), "first_volume_brut", "second_volume_brut",
    )


def slow_leaks(normalized: DataFrame, most: float = 2.0, slack: float = 0.25, limit: float = 4.0) -> DataFrame:
    """Lasting rises of consumption above the meter's usual level for the season.

    Each period adds its excess over the usual rate, in quartile ranges (``most`` at the
    highest) and less ``slack``, to a score that never falls below 0. A rise is a run of periods
    with a score above 0; those whose score passes ``limit`` are returned. The score is the running sum
    minus its least value so far. Both are taken per meter and month first; then only
    the months of a meter are put in order, so the readings of a busy meter never meet.
    """
    rated = rated_periods(normalized)
    usual = F.element_at("hourly", F.month(utc_day(F.col(START)))) * 24
    excess = F.least((F.col("daily_rate") - usual) / (F.col("q3") - F.col("q1")), F.lit(most)) - F.lit(slack)
    known = rate_quartiles(rated).where("q1 < q3").join(usual_rates(rated), "num_pce")
    steps = rated.join(known, "num_pce").select(
        "num_pce", F.trunc(utc_day(F.col(START)), "month").alias("month"), F.struct(F.col(START).alias("start"), F.col(END).alias("end")).alias("period"), excess.alias("step")
    )
    inside = Window.partitionBy("num_pce", "month").orderBy("period")
    earlier = Window.partitionBy("num_pce").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def with_earlier(rows: DataFrame, carried: DataFrame) -> DataFrame:
        return rows.join(carried, ["num_pce", "month"])

    summed = steps.withColumn("sum", F.sum("step").over(inside)).withColumn("least", F.min("sum").over(inside))
    months = summed.groupBy("num_pce", "month").agg(F.sum("step").alias("total"), F.min("sum").alias("least"))
    months = months.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    months = months.withColumn("floor", F.least(F.lit(0.0), F.min(F.col("before") + F.col("least")).over(earlier)))
    level = F.col("before") + F.col("sum")
    score = F.round(level - F.least("floor", F.col("before") + F.col("least")), 6)
    scored = with_earlier(summed, months.select("num_pce", "month", "before", "floor")).select("num_pce", "month", "period", score.alias("score"))
    # A rise is named by the last period before it whose score is 0.
    zero = F.max(F.when(F.col("score") <= 0, F.col("period")))
    last_zero = scored.groupBy("num_pce", "month").agg(zero.alias("zero")).withColumn("zero_before", F.max("zero").over(earlier)).drop("zero")
    rises = with_earlier(scored.withColumn("zero", zero.over(inside)), last_zero).where("score > 0")
    found = rises.groupBy("num_pce", F.coalesce("zero", "zero_before").alias("after")).agg(
        F.min("period").alias("first"),
        F.min(F.when(F.col("score") > limit, F.col("period"))).alias("detected"),
        F.max("period").alias("last"),
        F.max("score").alias("peak_score"),
    )
    return found.where(F.col("detected").isNotNull()).select(
        "num_pce", F.col("first.start").alias("rise_start"), F.col("detected.end").alias("detected_at"), F.col("last.end").alias("rise_end"), "peak_score"
    )
