"""JDBC table writers: append, replace keeping the table, and keyed merge through a staging table.

Rows are written from the executors by Spark's JDBC writer; only the final
``MERGE`` statement runs on the driver, as one statement. Errors propagate, so
a failed write fails the job or micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterflow.sources.jdbc import JdbcTarget


def append_rows(df: DataFrame, target: JdbcTarget) -> int:
    """Append rows and return how many were written, counted during the same pass."""
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("jdbc").options(
        **target.options()
    ).mode("append").save()
    return int(seen.get["rows"])


def replace_rows(df: DataFrame, target: JdbcTarget) -> int:
    """Empty the table without dropping it (column types such as JSONB survive), then write.

    Text is sent untyped so the server can coerce it into JSON columns.
    """
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("jdbc").options(
        **target.options(truncate="true", stringtype="unspecified")
    ).mode("overwrite").save()
    return int(seen.get["rows"])


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """SQL ``MERGE`` that updates matching keys and inserts new ones from a staging table."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def merge_rows(df: DataFrame, target: JdbcTarget, staging: str, keys: list[str]) -> None:
    """Keyed upsert: overwrite ``staging`` with the rows, then one ``MERGE`` into the target.

    Repeating it with the same rows leaves the target unchanged, which makes it
    safe inside ``foreachBatch`` when a micro-batch is replayed.
    """
    stage = JdbcTarget(target.url, staging, target.properties)
    df.write.format("jdbc").options(**stage.options(truncate="true")).mode("overwrite").save()
    statement = merge_statement(target.table, staging, keys, df.columns)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()
