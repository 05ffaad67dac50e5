"""The meter table: one current reading per meter number.

Table columns: ``num_pce`` (text, the key), ``arf_type_releve`` (text),
the two period timestamps and three measures as doubles. A load built from the
export (``meterflow.operators.readings.meter_load``) is merged into it keyed on
the exact meter text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.numbers import shortest_double_text
from meterflow.operators.readings import MEASURE_COLUMNS, METER_COLUMNS

COMPARED_COLUMNS = METER_COLUMNS[1:]


def as_meter_rows(load: DataFrame) -> DataFrame:
    """Load rows in table types: read type as the double's shortest text, measures as doubles."""
    changes: dict[str, Column] = {"arf_type_releve": shortest_double_text(F.col("arf_type_releve"))}
    changes.update({c: F.col(c).cast("double") for c in MEASURE_COLUMNS})
    return load.withColumns(changes).select(*METER_COLUMNS)


def upsert_meters(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table after a keyed merge: ``rows`` replace or add meters, others stay unchanged.

    ``rows`` must hold one row per meter. Merging the same rows again changes nothing.
    """
    untouched = table.join(rows.select("num_pce"), "num_pce", "left_anti")
    return rows.select(*METER_COLUMNS).unionByName(untouched.select(*METER_COLUMNS))


def meter_changes(table: DataFrame, rows: DataFrame) -> DataFrame:
    """What merging ``rows`` would do per meter: insert, update, same, or absent (untouched)."""
    t = table.select(*[F.col(c).alias(f"t_{c}") for c in METER_COLUMNS])
    r = rows.select(*[F.col(c).alias(f"r_{c}") for c in METER_COLUMNS], F.lit(True).alias("_in_load"))
    joined = r.join(t, F.col("r_num_pce") == F.col("t_num_pce"), "full_outer")
    same = F.lit(True)
    for c in COMPARED_COLUMNS:
        same = same & F.col(f"r_{c}").eqNullSafe(F.col(f"t_{c}"))
    in_load = F.col("_in_load").isNotNull()
    in_table = F.col("t_num_pce").isNotNull()
    action = (
        F.when(in_load & ~in_table, F.lit("insert"))
        .when(~in_load, F.lit("absent"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select(F.coalesce(F.col("r_num_pce"), F.col("t_num_pce")).alias("num_pce"), action.alias("action"))


def stale_meters(table: DataFrame, export: DataFrame, max_days: int = 35) -> DataFrame:
    """Meters of the table whose loaded period lags the export's newest period start.

    ``days_behind`` counts UTC days from the meter's loaded period start to the
    newest parsable period start anywhere in the export; ``in_export`` tells
    whether the export has any row for the meter (exact text). A meter is
    stale when it is more than ``max_days`` behind or has no loaded period.
    The export is reduced to its distinct meters and one newest day before it
    meets the table, so no large side is broadcast or gathered.
    """
    from meterflow.functions.time import parse_export_date, utc_day

    starts = export.select("num_pce", utc_day(parse_export_date(F.col("date_debut_consommation"))).alias("day"))
    newest = starts.agg(F.max("day")).first()[0]
    seen = starts.where(F.col("num_pce").isNotNull()).select("num_pce").distinct().withColumn("_seen", F.lit(True))
    behind = F.datediff(F.lit(newest), utc_day(F.col("date_debut_consommation")))
    joined = table.join(seen, "num_pce", "left")
    return joined.select(
        "num_pce",
        F.col("date_debut_consommation").alias("last_start"),
        behind.alias("days_behind"),
        F.coalesce(F.col("_seen"), F.lit(False)).alias("in_export"),
        F.coalesce(behind > max_days, F.lit(True)).alias("stale"),
    )
