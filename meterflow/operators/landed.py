"""Steps over landed topic records (Kafka records copied to a table).

A landed table has the columns ``msg_key, msg_value, topic, partition_no,
msg_offset, msg_time, msg_time_type``. The same record (topic, partition,
offset) may be landed more than once; the copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

RECORD_KEY = ("topic", "partition_no", "msg_offset")
LANDED_COLUMNS = (
    "msg_key",
    "msg_value",
    "topic",
    "partition_no",
    "msg_offset",
    "msg_time",
    "msg_time_type",
)


def dedupe_landed(df: DataFrame) -> DataFrame:
    """One row per topic record; producer retries (new offsets) stay.

    The shuffle is on the record key, which has no hot values, and Spark
    drops copies map-side before the exchange. Idempotent.
    """
    return df.dropDuplicates(list(RECORD_KEY))
