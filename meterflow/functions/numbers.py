"""Numeric casts for meter measures and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are stored with two decimals; magnitudes of 10^8 and above do not fit.
MEASURE_TYPE = "decimal(10,2)"
MEASURE_LIMIT = 1e8
# A meter key is an optional sign followed by decimal digits.
INTEGER_KEY_REGEX = r"^[+-]?[0-9]+$"


def to_measure(value: Column) -> Column:
    """Cast a double to ``decimal(10,2)``, rounding half up from its shortest spelling.

    NULL, NaN and magnitudes that do not fit become NULL instead of raising.
    """
    return value.try_cast(MEASURE_TYPE)


def measure_out_of_range(value: Column) -> Column:
    """True when a non-NULL measure's magnitude reaches 10^8 (NaN has no magnitude)."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) >= F.lit(MEASURE_LIMIT)), F.lit(False))


def integer_key(text: Column) -> Column:
    """The text as a signed 64-bit integer when it is only digits (white space around allowed)."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(INTEGER_KEY_REGEX), trimmed.try_cast("bigint"))


def shortest_double_text(value: Column) -> Column:
    """A double written in its shortest text form, as Spark casts it (95.0 gives '95.0')."""
    return value.cast("string")
