"""Readers for ``;``-separated readings exports with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import DECLARED_EXPORT

EXPORT_OPTIONS = {"sep": ";", "header": "true", "mode": "PERMISSIVE"}


class MissingColumnError(ValueError):
    """An export lacks a declared column."""


def read_export_declared(spark: SparkSession, path: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Scan an export binding the seven declared columns by header name.

    Every column is read as text first, so meter numbers keep leading zeros,
    spaces and commas; measures are then cast to double (unparsable text gives
    NULL) and dates stay text. Other columns are ignored, whatever their
    position, but for those named in ``also``, which stay text and are NULL where
    the export lacks them. A missing declared column raises ``MissingColumnError``.
    """
    raw = spark.read.options(**EXPORT_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [f.name for f in DECLARED_EXPORT.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"export {path} lacks columns {missing}")
    return raw.select(
        *[
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            if f.dataType.typeName() != "string"
            else F.col(f.name)
            for f in DECLARED_EXPORT.fields
        ],
        *[F.col(name) if name in raw.columns else F.lit(None).cast("string").alias(name) for name in also],
    )


def read_export_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan an export with column types inferred from the data.

    Inference reads the files an extra time and turns all-digit meter numbers
    into numbers (losing leading zeros); prefer ``read_export_declared``.
    """
    return spark.read.options(**EXPORT_OPTIONS).option("inferSchema", "true").csv(path)
