"""Per-micro-batch Parquet outputs that are written once and never deleted.

A streaming ``foreachBatch`` function may run again for the same batch id
after a restart. Each batch is written into a fresh attempt folder
``batch=<number>/attempt=<uuid>``; once the write has finished, an empty marker
file in ``_commits`` names the commit's number, the writing query, its batch id and
the attempt. A batch that its query has committed is skipped when replayed; other
queries, and a query with a new checkpoint, add batches of their own. Nothing is
removed, and readers see only committed attempts. One listing on the driver finds
them; all rows are written and read by executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BatchFolders:
    """Committed per-batch outputs under ``path``."""

    path: str

    def _fs(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
        return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self, spark: SparkSession) -> list[list[str]]:
        """Number, writer, batch and attempt of every commit, in order."""
        folder, fs = self._fs(spark, f"{self.path.rstrip('/')}/_commits")
        if not fs.exists(folder):
            return []
        names = (status.getPath().getName().split(".") for status in fs.listStatus(folder))
        return sorted(name for name in names if len(name) == 4 and name[0].isdigit())

    @staticmethod
    def _writer(spark: SparkSession) -> str:
        """The streaming query that is writing; its id lives in its checkpoint, so restarts keep it."""
        return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this writer has written batch ``batch_id`` completely."""
        return [self._writer(spark), str(batch_id)] in [commit[1:3] for commit in self._commits(spark)]

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write the rows of one batch unless this writer has committed it; True when written."""
        spark = df.sparkSession
        if self.committed(spark, batch_id):
            return False
        commits = self._commits(spark)
        number = int(commits[-1][0]) + 1 if commits else 0
        # A letter first, so partition discovery always reads the attempt as text.
        attempt = f"a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(self._folder(number, attempt))
        # The name says it all, so a marker is never there in part.
        marker, fs = self._fs(spark, f"{self.path.rstrip('/')}/_commits/{number:012d}.{self._writer(spark)}.{batch_id}.{attempt}")
        fs.create(marker, False).close()
        return True

    def _folder(self, number: int, attempt: str) -> str:
        return f"{self.path.rstrip('/')}/batch={number}/attempt={attempt}"

    def committed_folders(self, spark: SparkSession) -> list[str]:
        """Folders of the committed attempts, one per batch, in the order of their commits."""
        return [self._folder(int(number), attempt) for number, _, _, attempt in self._commits(spark)]

    def latest_before(self, spark: SparkSession, batch_id: int) -> str | None:
        """Folder of the newest commit before this writer's batch ``batch_id``, if any."""
        own, latest = [self._writer(spark), str(batch_id)], None
        for number, writer, batch, attempt in self._commits(spark):
            if [writer, batch] == own:
                break
            latest = self._folder(int(number), attempt)
        return latest

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All committed rows, with the ``batch`` id as a column."""
        folders = self.committed_folders(spark)
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no committed batches under {self.path}")
            return spark.createDataFrame([], f"{schema}, batch int")
        rows = spark.read.option("basePath", self.path).parquet(*folders)
        return rows.drop("attempt")
