"""Cutting the lineage of intermediate results in storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.plans.workspace import checkpoint_root

BROADCAST_ROWS = 100_000


def settled(df: DataFrame, files: int | None = None) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there.

    What follows neither computes it again nor loses it with an executor. With ``files``, partitions
    are put together so that there are at most so many files. Each file costs a task and, on local
    disks, the start of a process, however few rows it holds.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return (df.coalesce(files) if files else df).checkpoint(eager=True)


def cores(df: DataFrame) -> int:
    """How many tasks run at once: enough files for a result that is small beside its input."""
    return df.sparkSession.sparkContext.defaultParallelism


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    ``df`` should be settled and narrow, since its rows are counted here.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until ``df`` has no column of that name."""
    taken, free = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
