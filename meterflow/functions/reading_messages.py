"""Reading message codec: one reading as a JSON object, keyed by meter number.

Decoding is strict about types so that a message can be assessed field by field:
``num_pce`` must be a JSON string, the four measures JSON numbers (a quoted
number is the wrong type) and the two dates text shaped
``yyyy-MM-ddTHH:mm:ss.SSSZ``. A wrong or missing field decodes to NULL while
the others survive; a payload that is NULL, not UTF-8 or not one JSON object
decodes to all NULL.

The payload is parsed once into a ``variant`` and every field is read from it,
all inside the JVM. Decoding runs as a few stacked projections (text, then
document, then fields, then typed values) so that each step is computed once
per row rather than once per use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.alert_lines import decode_utf8
from meterflow.functions.time import parse_message_date, utc_text

NUMBER_FIELDS = ("arf_type_releve", "volume_brut", "volume_converti", "energie")
DATE_FIELDS = ("date_debut_consommation", "date_fin_consommation")
# Column order of a decoded reading.
READING_FIELDS = (
    "num_pce",
    "arf_type_releve",
    "date_debut_consommation",
    "date_fin_consommation",
    "volume_brut",
    "volume_converti",
    "energie",
)
MESSAGE_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Variant type names of JSON numbers (decimals carry their precision, e.g. DECIMAL(4,2)).
NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Reasons a message fails to decode, in the order they are checked.
FAILURE_REASONS = ("null_value", "not_utf8", "not_json", "no_meter", "bad_field")


def decode_messages(
    df: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    value: str = "msg_value",
    with_reason: bool = False,
) -> DataFrame:
    """``keep`` columns, the seven decoded reading fields and, if asked, ``reason``.

    ``reason`` is the first check the message fails (see ``FAILURE_REASONS``),
    NULL when it decodes cleanly. Works on batch and streaming input.
    """
    keep = list(keep)
    raw = df.select(*keep, F.col(value).alias("_raw"))
    text = raw.select(*keep, "_raw", decode_utf8(F.col("_raw")).alias("_text"))
    # The list ends with text that no message can know, so nothing in the message can close it early.
    end = uuid.uuid4().hex
    with _repeated_fields_allowed(df.sparkSession):
        parsed = text.select(*keep, "_raw", "_text", _in_list(F.col("_text"), end).alias("_parsed"))
    # The list then holds an object and the end exactly if the text is one complete object.
    is_object = F.btrim("_text", F.lit(" \t\r\n")).startswith("{") & (F.try_variant_get("_parsed", "$[1]", "string") == end)
    document = F.variant_get("_parsed", "$[0]", "variant")
    docs = parsed.select(*keep, "_raw", "_text", F.when(is_object, document).alias("_doc"))
    fields = docs.select(
        *keep,
        "_raw",
        "_text",
        "_doc",
        *[F.variant_get("_doc", f"$.{name}", "variant").alias(f"_v_{name}") for name in READING_FIELDS],
    )
    kinds = fields.select(
        *keep,
        "_raw",
        "_text",
        "_doc",
        *[F.col(f"_v_{name}") for name in READING_FIELDS],
        *[_kind(F.col(f"_v_{name}")).alias(f"_k_{name}") for name in READING_FIELDS],
    )
    typed = kinds.select(
        *keep,
        "_raw",
        "_text",
        "_doc",
        *[F.col(f"_k_{name}") for name in READING_FIELDS],
        *[_typed(name).alias(name) for name in READING_FIELDS],
    )
    out = [*keep, *READING_FIELDS]
    if with_reason:
        return typed.select(*keep, *READING_FIELDS, _reason().alias("reason"))
    return typed.select(*out)


@contextmanager
def _repeated_fields_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON objects read by expressions built meanwhile may repeat a field; the last one counts."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _in_list(text: Column, end: str) -> Column:
    """The text parsed as the first item of a JSON list whose second item is ``end``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{end}"]')))


def _kind(field: Column) -> Column:
    """Type name of a JSON field, ``missing`` when absent, ``null`` for JSON null."""
    return (
        F.when(field.isNull(), F.lit("missing"))
        .when(F.is_variant_null(field), F.lit("null"))
        .otherwise(F.schema_of_variant(field))
    )


def _typed(name: str) -> Column:
    field, kind = F.col(f"_v_{name}"), F.col(f"_k_{name}")
    if name in NUMBER_FIELDS:
        is_number = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
        return F.when(is_number, F.variant_get(field, "$", "double"))
    text = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
    if name in DATE_FIELDS:
        return parse_message_date(text)
    return text


def _reason() -> Column:
    def present(name: str) -> Column:
        return ~F.col(f"_k_{name}").isin("missing", "null")

    bad = F.lit(False)
    for name in (*NUMBER_FIELDS, *DATE_FIELDS):
        bad = bad | (present(name) & F.col(name).isNull())
    meter_ok = F.coalesce(F.col("num_pce") != "", F.lit(False))
    return (
        F.when(F.col("_raw").isNull(), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~meter_ok, F.lit("no_meter"))
        .when(bad, F.lit("bad_field"))
    )


def encode_reading(
    num_pce: Column,
    arf_type_releve: Column,
    date_debut: Column,
    date_fin: Column,
    volume_brut: Column,
    volume_converti: Column,
    energie: Column,
) -> Column:
    """JSON text of one reading; NULL fields are left out, NULL meter becomes ''.

    Dates must already be timestamps; they are written in UTC as
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
    """
    return F.to_json(
        F.struct(
            F.coalesce(num_pce, F.lit("")).alias("num_pce"),
            arf_type_releve.alias("arf_type_releve"),
            utc_text(date_debut, MESSAGE_DATE_FORMAT).alias("date_debut_consommation"),
            utc_text(date_fin, MESSAGE_DATE_FORMAT).alias("date_fin_consommation"),
            volume_brut.alias("volume_brut"),
            volume_converti.alias("volume_converti"),
            energie.alias("energie"),
        )
    )
