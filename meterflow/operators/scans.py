"""Running maxima in a global order, computed without gathering an ordered group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from meterflow.functions.time import utc_day


def _slice(place: Column, borders: list[int], number: int = 0) -> Column:
    """``number`` plus how many of the ascending ``borders`` lie at or below ``place``, by halving."""
    if not borders:
        return F.lit(number)
    middle = len(borders) // 2
    below, above = borders[:middle], borders[middle + 1 :]
    return F.when(place < borders[middle], _slice(place, below, number)).otherwise(_slice(place, above, number + middle + 1))


def max_before(
    df: DataFrame,
    value: str,
    order: list[str],
    groups: list[str] | tuple[str, ...] = (),
    out: str = "max_before",
    parts: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among earlier rows of the same ``groups`` in ``order``.

    A group with more than its share of the rows (one of ``parts``) is cut into slices at
    approximate quantiles of the first column of ``order``, so neither such a group nor a
    few values far from all others are a burden to one task. The greatest value of all earlier
    slices joins each slice as its first row. Other groups stay whole, so every row is
    shuffled once. The borders and the groups that are cut are part of the plan: a row's slice
    follows from its own values, however often the rows are read. ``df`` is read several times, so
    store it first if it is costly. ``order`` must identify rows uniquely within a group for the
    result to be deterministic. With ``distinct=True`` rows equal in ``groups + order`` are
    taken as copies and one is kept, within the same shuffle.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, first = list(groups), F.col(order[0])
    place = F.unix_micros(first) if df.schema[order[0]].dataType == TimestampType() else first.cast("long")
    quantiles = F.percentile_approx(place, [at / parts for at in range(1, parts)] or [0.5], F.lit(max(10_000, 10 * parts)))
    rows, found = df.agg(F.count(F.lit(1)), quantiles).first() if parts > 1 else (0, None)
    borders = sorted(set(found or []))
    cut = F.lit(bool(borders))
    if groups and borders:
        # Groups of equal hashes are cut together, which changes no result.
        group = F.xxhash64(*groups)
        sizes = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
        large = [row["_group"] for row in sizes.where(F.col("_rows") * parts > rows).collect()]
        cut = group.isin(large) if large else F.lit(False)
    # NULLs come first in the order.
    number = F.when(~cut, F.lit(0)).when(place.isNull(), F.lit(-1)).otherwise(_slice(place, borders))
    sliced = df.withColumn("_slice", number).withColumn("_carried", F.lit(False))
    slice_max = sliced.where(cut).groupBy("_slice", *groups).agg(F.max(value).alias("_slice_max"))
    earlier_slices = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_max.select("_slice", *groups, F.max("_slice_max").over(earlier_slices).alias(value), F.lit(True).alias("_carried"))
    sliced = sliced.unionByName(carry, allowMissingColumns=True).repartition("_slice", *groups)
    if distinct:
        sliced = sliced.dropDuplicates(["_slice", "_carried", *groups, *order])
    inside = Window.partitionBy("_slice", *groups).orderBy(F.desc("_carried"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return sliced.withColumn(out, F.max(value).over(inside)).where(~F.col("_carried")).drop("_slice", "_carried")


def next_after(df: DataFrame, time: str, groups: list[str], out: str) -> DataFrame:
    """Adds ``out``: the next greater ``time`` of the same ``groups``, NULL for the last; times are unique in a group.

    Rows meet per group and calendar month; only the first time of each month is
    looked at per group.
    """
    month = F.trunc(utc_day(F.col(time)), "month")
    monthly = df.withColumn("_month", month)
    later = Window.partitionBy(*groups).orderBy("_month")
    first = monthly.groupBy(*groups, "_month").agg(F.min(time).alias("_first"))
    first = first.withColumn("_first", F.lead("_first").over(later))
    inside = Window.partitionBy(*groups, "_month").orderBy(time)
    return (
        monthly.withColumn(out, F.lead(time).over(inside))
        .join(first, [*groups, "_month"])
        .withColumn(out, F.coalesce(out, "_first"))
        .drop("_month", "_first")
    )
