"""Row identifiers: stable digests, random ids, dense serial numbers, id validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.validate import is_hex_id

# Fewest buckets used to number rows densely without a single global sort.
SERIAL_BUCKETS = 256


def stable_row_ids(df: DataFrame, key: str = "num_pce") -> DataFrame:
    """``row_id``: MD5 of the key's UTF-8 bytes as 32 lower-case hex digits; same on every run."""
    return df.select(key, F.md5(F.col(key)).alias("row_id"))


def random_row_ids(df: DataFrame, key: str = "num_pce") -> DataFrame:
    """``row_id``: a fresh random version-4 UUID written as 32 hex digits without dashes."""
    return df.select(key, F.translate(F.expr("uuid()"), "-", "").alias("row_id"))


def validate_hex_ids(df: DataFrame, column: str = "candidate") -> DataFrame:
    """Adds ``valid``: exactly 32 hexadecimal digits and nothing else; NULL is invalid."""
    return df.withColumn("valid", is_hex_id(F.col(column)))


def dense_serials(df: DataFrame, order: list[Column], first: Column, buckets: int | None = None) -> DataFrame:
    """Adds ``serial``: distinct consecutive numbers from ``first``, deterministic for the same rows.

    Rows are hashed into buckets by their ordering values; a tiny table of bucket
    sizes gives each bucket its starting number, and rows are numbered inside
    their bucket. No step sorts all rows in one task. ``order`` must identify a
    row uniquely for the numbering to be repeatable; ``first`` may refer to a
    one-row column joined beforehand.
    """
    if buckets is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(SERIAL_BUCKETS, 4 * partitions)
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*order)
    numbered = hashed.join(F.broadcast(offsets), "_bucket").withColumn(
        "serial", first + F.col("_offset") + F.row_number().over(inside) - F.lit(1)
    )
    return numbered.drop("_bucket", "_offset")
