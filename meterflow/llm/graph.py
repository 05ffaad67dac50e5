"""Connected components of links that are spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import cores, settled

#: Links that are gathered in one partition. Fewer links than these need no shuffle.
PART = 50_000


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest of ``a`` and the nodes linked to it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with directly or through others.

    ``links`` has two long columns ``a`` and ``b``; nodes without links to others do not
    appear. Each round links the larger neighbours of every node to its smallest neighbour,
    then the smaller ones, until only stars around the smallest nodes remain.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = settled(pairs, cores(links))
    before, now = None, _state(edges)
    while now != before:
        parts = 1 + now[0] // PART
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        larger = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _with_least(larger.distinct())
        moved = smaller.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settled(smaller.select("a", F.col("least").alias("b")).unionByName(moved).distinct(), parts)
        before, now = now, _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def by_rows(matrix: np.ndarray, reduce: Callable[[np.ndarray], np.ndarray], rows: int = 512) -> np.ndarray:
    """One value per row, from a few rows at a time, so that no second matrix of full size is needed."""
    return np.concatenate([reduce(matrix[start : start + rows]) for start in range(0, max(len(matrix), 1), rows)])


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest id among the rows it reaches."""
    roots, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        reached = np.minimum(by_rows(linked, lambda part: np.where(part, roots, none).min(axis=1, initial=none)), roots)
        if (reached == roots).all():
            return roots
        roots = reached
