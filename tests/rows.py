"""Small hand-made inputs for golden cases (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Seven export rows: normal, revision, missing volume, negative key with an
# impossible date and an out-of-range energy, a 13-digit key with an ISO date,
# a junk key, and a missing key.
EXPORT_ROWS = [
    ("0001", 95.0, "11/01/2022 06:00", "12/01/2022 06:00", 10.5, 1.25, 106.565),
    ("0001", 95.0, "12/01/2022 06:00", "13/01/2022 06:00", 4.0, 0.0, 40.594),
    ("0002", 95.0, "11/01/2022 06:00", "12/01/2022 06:00", 3.0, None, 30.4),
    ("-7", 95.0, "31/02/2022 06:00", "01/03/2022 06:00", 1.0, 1.0, 100000000.0),
    ("1100140000001", 95.0, "2022-01-11T06:00:00.000+0000", "12/01/2022 06:00", 2.0, 2.0, 1.005),
    ("ABC", None, "11/01/2022 06:00", "12/01/2022 06:00", 1.0, 1.0, 1.0),
    (None, 95.0, "11/01/2022 06:00", "12/01/2022 06:00", 5.0, 5.0, 5.0),
]
EXPORT_SCHEMA = (
    "num_pce string, arf_type_releve double, date_debut_consommation string, "
    "date_fin_consommation string, volume_brut double, volume_converti double, energie double"
)

# Four alert lines: a critical alert with a fraction, a lower-case critical
# alert whose message holds a comma, an unreadable time, and a short line.
ALERT_LINES = [
    '"2024-01-01 00:00:01.250000", "CRITICAL", "100", "pressure drop "',
    '"2024-01-01 00:00:02", "critical", "100", "valve stuck, line 3"',
    '"not a time", "CRITICAL", "200", "bad clock"',
    '"2024-01-01 00:00:03", "HIGH"',
]

LANDED_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "msg_time timestamp, msg_time_type int"
)


def export_frame(spark: SparkSession) -> DataFrame:
    rows = [(*r[:2], r[2], r[3], *r[4:]) for r in EXPORT_ROWS]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    return df.selectExpr(
        "*",
        "cast(null as string) as journee_gaziere",
        "cast(null as string) as date_derniere_modif_mesure",
    )


def landed(spark: SparkSession, values: list[bytes | None], topic: str = "t", start: dt.datetime | None = None) -> DataFrame:
    """Landed records with one partition and increasing offsets and send times."""
    start = start or dt.datetime(2024, 1, 1)
    rows = [
        (str(i).encode(), v, topic, 0, i, start + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def landed_rows(spark: SparkSession, offsets: list[int], topic: str = "t") -> DataFrame:
    """Landed records without content at the given offsets of one partition."""
    rows = [(None, None, topic, 0, offset, dt.datetime(2024, 1, 1), 0) for offset in offsets]
    return spark.createDataFrame(rows, LANDED_SCHEMA)
