"""JDBC connection settings shared by readers and writers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where a JDBC table lives; ``properties`` holds user, password and driver options."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self, **extra: str) -> dict[str, str]:
        """Spark JDBC options for this table."""
        return {"url": self.url, "dbtable": self.table, **self.properties, **extra}


def read_jdbc(spark: SparkSession, target: JdbcTarget, **extra: str) -> DataFrame:
    """Batch read of a JDBC table."""
    return spark.read.format("jdbc").options(**target.options(**extra)).load()
