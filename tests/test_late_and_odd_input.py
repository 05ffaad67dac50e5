"""Input that is late, split over files or oddly shaped. All lines and messages are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.functions.alert_lines import quoted_fields
from meterflow.functions.reading_messages import decode_messages
from meterflow.functions.time import interval_label
from meterflow.operators.scans import max_before
from meterflow.sinks.batch_folders import BatchFolders
from meterflow.streaming.common import finish


@pytest.mark.parametrize(
    "line, fields",
    [
        ("x" * 50_000, ["x" * 50_000]),
        ('"' + '""' * 20_000 + '"', ['"' * 20_000]),
        (",HIGH,100,m", [None, "HIGH", "100", "m"]),
        ('"a, b", c', ["a, b", "c"]),
    ],
)
def test_alert_fields_of_long_and_empty_pieces(spark, line, fields):
    found = spark.createDataFrame([(line,)], "line string").select(quoted_fields(F.col("line"))).first()[0]
    assert found == fields


@pytest.mark.parametrize(
    "text, meter, reason",
    [
        ('\n{"num_pce": "3"}\n', "3", None),
        ('{"num_pce": "3"} {"num_pce": "4"}', None, "not_json"),
        ('{"num_pce": "5"} x}', None, "not_json"),
        ('{"num_pce": "5"}, {"num_pce": "6"}', None, "not_json"),
        ("7", None, "not_json"),
    ],
)
def test_a_message_is_one_whole_document(spark, text, meter, reason):
    row = decode_messages(spark.createDataFrame([(text.encode(),)], "msg_value binary"), with_reason=True).first()
    assert row.num_pce == meter and (row.reason == reason or reason is None and row.reason in (None, "bad_field"))


def test_labels_do_not_follow_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.range(1).select(F.timestamp_seconds(F.lit(1711852200)).alias("a"), F.timestamp_seconds(F.lit(1711855800)).alias("b"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert times.select(interval_label(F.col("a"), F.col("b"))).first()[0] == "2024-03-31 02:30:00 - 2024-03-31 03:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_running_maximum_over_many_files(spark, scratch):
    rows = spark.range(300_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"), F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"))
    rows.repartition(7).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    plain = rows.selectExpr("*", "max(v) over (partition by g order by o rows between unbounded preceding and 1 preceding) as m")
    for _ in range(2):
        found = max_before(rows, "v", ["o"], ["g"], out="m")
        assert found.exceptAll(plain.select(*found.columns)).count() == 0 and found.count() == 300_000


def test_every_writer_keeps_its_batches(spark, scratch):
    source = f"{scratch}/in"
    spark.range(5).write.parquet(source)
    folders = BatchFolders(f"{scratch}/out")
    for checkpoint in ("a", "b", "b"):
        stream = spark.readStream.schema("id long").parquet(source)
        write = stream.writeStream.foreachBatch(folders.write).option("checkpointLocation", f"{scratch}/{checkpoint}")
        finish(write.trigger(availableNow=True).start())
    assert folders.read(spark).count() == 10
