"""Kafka topics read with Spark's Kafka source, renamed to the landed-record columns.

The Kafka connector (``spark-sql-kafka``) must be on the classpath. Records
come out as ``msg_key, msg_value, topic, partition_no, msg_offset, msg_time,
msg_time_type`` so every operator written for landed tables applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The reading job replays a topic 200 records per micro-batch.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 200


def as_landed(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the landed-record columns."""
    return df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"),
    )


def kafka_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic_stream(spark: SparkSession, **options) -> DataFrame:
    """Streaming read of a topic; see ``kafka_source_options`` for the keyword arguments."""
    return as_landed(spark.readStream.format("kafka").options(**kafka_source_options(**options)).load())


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Batch read of a whole topic, earliest to latest offsets."""
    options = kafka_source_options(servers, topic, starting_offsets="earliest")
    options["endingOffsets"] = "latest"
    return as_landed(spark.read.format("kafka").options(**options).load())


def read_reading_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_offsets_per_trigger: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """The reading topic replayed from the earliest offset, capped per micro-batch (200 by default)."""
    return read_topic_stream(
        spark,
        servers=servers,
        topic=topic,
        starting_offsets="earliest",
        max_offsets_per_trigger=max_offsets_per_trigger,
    )


def read_alert_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The alert topic from the latest offset, tolerating offsets lost to retention."""
    return read_topic_stream(spark, servers=servers, topic=topic, fail_on_data_loss=False)
