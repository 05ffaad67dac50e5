"""Reading message decoding, failure reasons, totals and the window-totals store."""

from __future__ import annotations

import datetime as dt

from meterflow.operators import messages as ops
from meterflow.operators import store
from meterflow.plans.export_jobs import reading_messages
from meterflow.schemas import VOLUME_STORE
from tests.rows import export_frame, landed

GOOD = b'{"num_pce":"0001","arf_type_releve":95.0,"date_debut_consommation":"2024-03-01T06:00:00.000Z","volume_brut":1.5,"volume_converti":2,"energie":3.25}'
# Messages made up for the tests: wrong types, a cut-short payload, bytes that
# are not UTF-8, a JSON array, a numeric meter, an empty meter, trailing text.
ODD = [
    GOOD,
    b'{"num_pce":"0002","volume_brut":"28,91","volume_converti":1.0}',
    b'{"num_pce":"0003","date_debut_consommation":"2024-03-01 06:00:00"}',
    b'{"num_pce":"0004","arf_type_releve',
    b'{"num_pce":"\xff\xfe0005"}',
    b"[1, 2]",
    b'{"num_pce":12}',
    b'{"num_pce":""}',
    None,
    b'{"num_pce":"0009"} trailing',
    b'{"num_pce":"0010","energie":null,"source":"t\xc3\xa9l\xc3\xa9"}',
]


def canon(df):
    """Rows as sortable tuples with NaN made comparable."""
    return sorted((tuple("nan" if v != v else v for v in r) for r in df.collect()), key=str)


def test_decoding_is_strict_per_field(spark):
    rows = ops.decode_readings(landed(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    first = rows[0]
    assert (first.num_pce, first.volume_converti, first.energie) == ("0001", 2.0, 3.25)
    assert first.date_debut_consommation == dt.datetime(2024, 3, 1, 6, 0)
    assert rows[1].volume_brut is None and rows[1].volume_converti == 1.0
    assert rows[2].num_pce == "0003" and rows[2].date_debut_consommation is None
    assert all(all(v is None for v in rows[i]) for i in (3, 4, 5, 8, 9))
    assert rows[6].num_pce is None and rows[10].num_pce == "0010"


def test_failure_reasons_first_match(spark):
    got = {r.msg_offset: r.reason for r in ops.decode_failures(landed(spark, ODD)).collect()}
    assert got == {
        1: "bad_field", 2: "bad_field", 3: "not_json", 4: "not_utf8", 5: "not_json",
        6: "no_meter", 7: "no_meter", 8: "null_value", 9: "not_json",
    }


def test_published_messages_decode_to_the_export(spark):
    messages = reading_messages(export_frame(spark)).collect()
    decoded = ops.decode_readings(landed(spark, [m.value.encode() for m in messages])).collect()
    assert [d.volume_brut for d in decoded] == [10.5, 4.0, 3.0, 1.0, 2.0, 1.0, 5.0]
    assert decoded[4].date_debut_consommation == dt.datetime(2022, 1, 11, 6, 0)
    assert decoded[6].num_pce == ""


def test_late_records_within_a_partition(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(b"k", GOOD, "t", 0, i, base + dt.timedelta(seconds=s), 0) for i, s in enumerate([0, 10, 4, 11, 3])]
    rows.append((b"k", GOOD, "t", 1, 0, base, 0))
    df = spark.createDataFrame(rows, landed(spark, []).schema)
    late = {r.msg_offset: r.behind_ms for r in ops.late_reading_records(df).collect()}
    assert late == {2: 6000, 4: 8000}


def test_store_dedupe_merge_and_labels(spark):
    rows = [
        (1, "2024-03-01 00:00:00 - 2024-03-01 00:00:05", "a", 1.0),
        (2, "2024-03-01 00:00:00 - 2024-03-01 00:00:05", "a", float("nan")),
        (3, "2024-03-01 00:00:05 - 2024-03-01 00:00:10", "b", 2.0),
        (4, "garbage", None, 3.0),
    ]
    df = spark.createDataFrame(rows, VOLUME_STORE)
    kept = {(r.interval_timestamp, r.pce): (r.id, r.total_volume) for r in store.volume_store_dedupe(df).collect()}
    assert kept[("2024-03-01 00:00:00 - 2024-03-01 00:00:05", "a")] == (2, None)
    assert store.volume_store_dedupe(store.volume_store_dedupe(df)).count() == 3
    labels = {r.id: (r.window_start, r.seconds) for r in store.parse_interval_labels(df).collect()}
    assert labels[1] == (dt.datetime(2024, 3, 1), 5) and labels[4] == (None, None)
    fresh = spark.createDataFrame(
        [("2024-03-01 00:00:05 - 2024-03-01 00:00:10", "b", 9.0), ("2024-03-01 00:00:10 - 2024-03-01 00:00:15", "c", None)],
        "interval_timestamp string, pce string, total_volume double",
    )
    once = store.merge_totals(df, fresh)
    twice = store.merge_totals(once, fresh)
    assert canon(once) == canon(twice)
    merged = {(r.interval_timestamp, r.pce): (r.id, r.total_volume) for r in once.collect()}
    assert merged[("2024-03-01 00:00:05 - 2024-03-01 00:00:10", "b")] == (5, 9.0)
    assert merged[("2024-03-01 00:00:10 - 2024-03-01 00:00:15", "c")] == (6, None)
    assert once.count() == 5


def test_text_after_an_object_and_repeated_fields(spark):
    values = [b'{"num_pce":"x"},0] junk', b'{"num_pce":"x"},0', b'{"num_pce":"x","num_pce":"y"}', b'{"num_pce":"x"} ']
    failures = ops.decode_failures(landed(spark, values)).collect()
    assert {row.msg_offset: row.reason for row in failures} == {0: "not_json", 1: "not_json"}
    assert [row.num_pce for row in ops.decode_readings(landed(spark, values)).collect()] == [None, None, "y", "x"]
