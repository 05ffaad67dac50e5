"""Alert line codec: ``"<time>", "<level>", "<code>", "<message>"``.

Two parsers are offered. The quote-aware parser splits at commas outside double
quotes, trims spaces and removes the enclosing quotes, so a message may hold
commas and quotes. The legacy parser drops every quote and splits at every
comma, which keeps leading spaces and cuts messages at their first comma; it
reproduces what existing consumers of the alert topic received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import parse_alert_time, utc_text

ALERT_FIELDS = ("timestamp", "level", "code", "message")
# One field per match, read left to right: a comma (one is put before the line), then runs of
# characters other than comma and quote, or quoted sections running to the next quote (or
# the end of an unbalanced line). Commas inside quoted sections belong to the field. No run
# is ever given back, so long fields need no deep stack.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
ALERT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CRITICAL_LEVEL = "CRITICAL"


def decode_utf8(value: Column) -> Column:
    """Binary payload as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def split_outside_quotes(line: Column) -> Column:
    """Raw pieces of a line split at commas outside double quotes (each quote toggles)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))


def clean_field(piece: Column) -> Column:
    """One quote-aware field: spaces (U+0020 only) trimmed, one pair of enclosing
    quotes removed, inner spaces trimmed, doubled quotes made single; empty is NULL."""
    outer = F.btrim(piece, F.lit(" "))
    is_quoted = (F.length(outer) >= 2) & outer.startswith('"') & outer.endswith('"')
    inner = F.btrim(F.substring(outer, F.lit(2), F.length(outer) - 2), F.lit(" "))
    text = F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(outer)
    return F.when(text != "", text)


def quoted_fields(line: Column) -> Column:
    """All quote-aware fields of a line as an array (see ``clean_field``)."""
    return F.transform(split_outside_quotes(line), clean_field)


def parse_lines(
    df: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    value: str = "msg_value",
    legacy: bool = False,
) -> DataFrame:
    """``keep`` columns plus ``timestamp, level, code, message`` parsed from a binary line column.

    The quote-aware parser is the default; ``legacy=True`` drops every quote and
    splits at every comma. Parsing runs as stacked projections (text, then
    fields, then columns) so the line is split once per row however many
    columns read the pieces. A NULL or empty line gives four NULLs (the legacy
    parser keeps its piece count).
    """
    keep = list(keep)
    text = df.select(*keep, decode_utf8(F.col(value)).alias("_line"))
    if legacy:
        pieces = text.select(*keep, F.split(F.translate("_line", '"', ""), ",", -1).alias("_f"))
        fields = [F.btrim(F.get("_f", 0), F.lit(" "))] + [F.get("_f", i) for i in (1, 2, 3)]
    else:
        has_text = F.col("_line").isNotNull() & (F.col("_line") != "")
        pieces = text.select(*keep, F.when(has_text, split_outside_quotes(F.col("_line"))).alias("_f"))
        fields = [clean_field(F.get("_f", i)) for i in range(4)]
    return pieces.select(
        *keep,
        parse_alert_time(fields[0]).alias("timestamp"),
        fields[1].alias("level"),
        fields[2].alias("code"),
        fields[3].alias("message"),
    )


def normalized_level(level: Column) -> Column:
    """Level with spaces (not tabs) trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.btrim(level, F.lit(" ")))


def is_level(level: Column, wanted: str = CRITICAL_LEVEL) -> Column:
    """True when the normalised level equals ``wanted``; NULL levels are False."""
    return F.coalesce(normalized_level(level) == F.lit(wanted.upper()), F.lit(False))


def null_text(value: Column) -> Column:
    """Value as text with NULL printed as ``null`` (the payload convention)."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def payload(*parts: Column) -> Column:
    """Comma-joined payload of already-rendered parts."""
    return F.concat_ws(",", *parts)


def encode_line(ts: Column, level: Column, code: Column, message: Column) -> Column:
    """Write an alert as a quoted line; quotes inside fields are doubled, NULL is empty."""

    def quoted(value: Column) -> Column:
        text = F.coalesce(F.replace(value, F.lit('"'), F.lit('""')), F.lit(""))
        return F.concat(F.lit('"'), text, F.lit('"'))

    return F.concat_ws(
        ", ",
        quoted(utc_text(ts, ALERT_TIME_FORMAT)),
        quoted(level),
        quoted(code),
        quoted(message),
    )
