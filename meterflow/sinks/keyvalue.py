"""Key/value outputs: a Kafka topic, or a Parquet folder with ``key`` and ``value`` columns.

The folder form lets a job run where no broker is reachable and is read back
with ``spark.read.parquet``. Values are text; Kafka receives them as UTF-8.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to publish to; ``options`` may add producer settings (``kafka.*``)."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic, **self.options}


@dataclass(frozen=True)
class KeyValueFolder:
    """A Parquet folder holding published ``key``/``value`` rows."""

    path: str


Target = KafkaTopic | KeyValueFolder


def write_key_values(df: DataFrame, target: Target, mode: str = "append") -> None:
    """Batch publish of a ``value`` column and an optional ``key`` column."""
    if isinstance(target, KafkaTopic):
        df.write.format("kafka").options(**target.writer_options()).save()
    else:
        df.write.mode(mode).parquet(target.path)


def stream_key_values(df: DataFrame, target: Target, checkpoint: str) -> DataStreamWriter:
    """Streaming publisher with its own checkpoint (append mode; call ``start()``)."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if isinstance(target, KafkaTopic):
        return writer.format("kafka").options(**target.writer_options())
    return writer.format("parquet").option("path", target.path)
