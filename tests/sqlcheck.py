"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("meter_readings", "reading_events", "alert_events", "meter_state", "volume_store")
SQL_DIR = Path(__file__).resolve().parent.parent / "meterflow" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


# Moves values off the exact halves, which sums added in another order would round apart.
NUDGE = 3.7e-8


def _significant(value: float, decimals: int) -> float:
    """Rounded to ``decimals`` places, or to 12 significant digits for large values,
    so sums added in another order still compare equal."""
    return float(f"{round(value + NUDGE, decimals):.12g}")


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return _significant(value, digits)
    if isinstance(value, decimal.Decimal):
        return _significant(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    names, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*names).collect()
    want, have = normalized(expected, digits), normalized(got, digits)
    missing, extra = want - have, have - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
