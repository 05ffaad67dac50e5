"""Parquet tables kept side by side in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import LANDED_RECORD


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; filters and column choices reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one landed-topic table, whether a single file or a folder of files.

    A landed table stands in for the topic: the stream sees its files as they
    arrive, with the fixed landed schema.
    """
    reader = (
        spark.readStream.format("parquet")
        .schema(LANDED_RECORD)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Only a pattern may name a file as well as a folder.
    return reader.load(f"{folder.rstrip('/')}/{name}.[p]arquet")


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder where landed topic records arrive as Parquet files.

    New files are picked up as they appear (oldest first); ``max_files_per_trigger``
    caps how many one micro-batch takes.
    """
    reader = spark.readStream.format("parquet").schema(LANDED_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
