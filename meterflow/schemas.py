"""Schemas of the data the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven declared columns of a readings CSV export, dates still as text.
DECLARED_EXPORT = T.StructType(
    [
        T.StructField("num_pce", T.StringType()),
        T.StructField("arf_type_releve", T.DoubleType()),
        T.StructField("date_debut_consommation", T.StringType()),
        T.StructField("date_fin_consommation", T.StringType()),
        T.StructField("volume_brut", T.DoubleType()),
        T.StructField("volume_converti", T.DoubleType()),
        T.StructField("energie", T.DoubleType()),
    ]
)

# A topic record as landed in a table; Kafka source columns are renamed to these.
LANDED_RECORD = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_time_type", T.IntegerType()),
    ]
)

# The meter table, one row per meter number.
METER_TABLE = T.StructType(
    [
        T.StructField("num_pce", T.StringType()),
        T.StructField("arf_type_releve", T.StringType()),
        T.StructField("date_debut_consommation", T.TimestampType()),
        T.StructField("date_fin_consommation", T.TimestampType()),
        T.StructField("volume_brut", T.DoubleType()),
        T.StructField("volume_converti", T.DoubleType()),
        T.StructField("energie", T.DoubleType()),
    ]
)

# The window-totals store.
VOLUME_STORE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("interval_timestamp", T.StringType()),
        T.StructField("pce", T.StringType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)
