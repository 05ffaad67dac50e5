"""Predicates that tell valid identifiers from invalid ones.

Each predicate is never NULL: a NULL input is invalid, so a row lands on exactly
one side of a valid/rejected split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter numbers of the export are 14 digits; the original helper checked 4.
METER_NUMBER_WIDTH = 14


def is_meter_number(text: Column, width: int = METER_NUMBER_WIDTH) -> Column:
    """Exactly ``width`` ASCII digits, not all zeros, nothing else (no newline either)."""
    pattern = rf"\A[0-9]{{{width}}}\z"
    return F.coalesce(text.rlike(pattern) & ~text.rlike(r"\A0+\z"), F.lit(False))


def is_hex_id(text: Column) -> Column:
    """Exactly 32 hexadecimal digits of either case, with no dashes or other characters."""
    return F.coalesce(text.rlike(r"\A[0-9a-fA-F]{32}\z"), F.lit(False))
