"""Grouping near-equal vectors with spherical k-means cells and blocked cosine products.

Cell centres are fitted on a bounded sample. The cell of its nearest centre is a vector's home,
where it is compared with everyone there. For two vectors with different homes, the numbers of
the cells decide which of them is the host and which the guest, so that every pair meets once.

The difference of two similar vectors is at most sqrt(2 - 2 * similarity) long. A vector is
therefore a guest in every cell whose border is no farther than that, and no neighbour is missed,
whatever the vectors' number of dimensions or main directions. Hosts and guests of a cell are
multiplied in blocks, in double precision.

Only vectors of equal length are compared. The centres are fitted on those of the most common
length; for others they are cut or filled up with zeros, which leaves every distance bound valid.

Vectors that are NULL, empty or zero, or hold NULL or non-finite components, are linked with
nothing. Repeated ids count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.graph import by_rows, components, local_roots
from meterflow.llm.storage import broadcast_if_small, settled

SIMILARITY = 0.95
#: Centres are fitted on so many vectors at most, those with the least hash of their id.
SAMPLE = 20_000
CELL, MAX_CELLS = 4096, 8192
STEPS = 10
BLOCK = 4096


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit centres that were moved to the mean direction of their vectors."""
    centres = rows[np.random.default_rng(5).permutation(len(rows))[:cells]]
    for _ in range(STEPS):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def nearness(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Products of vectors with centres, where the shorter ones count as filled up with zeros."""
    width = min(rows.shape[1], centres.shape[1])
    return rows[:, :width] @ centres[:, :width].T


def cells_of(rows: np.ndarray, centres: np.ndarray, similarity: float) -> np.ndarray:
    """Which cells (columns) each vector is compared in: its home and those where it is a guest."""
    near = nearness(rows, centres)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    home, cell = near.argmax(axis=1)[:, None], np.arange(len(centres))
    hosts = (cell == home) | (((cell + home) % 2 == 0) == (cell < home))
    return hosts & (near.max(axis=1, keepdims=True) - near <= np.sqrt(2 - 2 * similarity) * apart[home[:, 0]] + 1e-9)


def near_vectors(vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per id: ``n_links``, other vectors at least this similar, and ``component_id``, the smallest id reached."""
    rows = vectors.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter((F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0))
    everyone = rows.select("id").distinct()
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return everyone.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = usable.filter(F.size("v") == width["width"]).select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    centres = fit_centres(np.unique(unit_rows(sample["v"]), axis=0), min(MAX_CELLS, 1 + width["count"] // CELL))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["v"].str.len()):
                for start in range(0, len(same), BLOCK):
                    part = same.iloc[start : start + BLOCK]
                    unit = unit_rows(part["v"])
                    visits = cells_of(unit, centres, similarity)
                    home = nearness(unit, centres).argmax(axis=1)
                    yield part.assign(width=width, home=home, cells=[np.flatnonzero(row) for row in visits])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hosts, guests = group[group["hosts"]], group[~group["hosts"]]
        linked = unit_rows(hosts["v"]) @ unit_rows(guests["v"]).T >= similarity if len(hosts) and len(guests) else np.zeros((len(hosts), len(guests)), bool)
        linked &= hosts["node"].to_numpy()[:, None] != guests["node"].to_numpy()
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked, hosts, guests = linked[np.ix_(rows, columns)], hosts.iloc[rows], guests.iloc[columns]
        ids = np.union1d(hosts["node"], guests["node"]).astype(np.int64)
        host, guest = np.searchsorted(ids, hosts["node"]), np.searchsorted(ids, guests["node"])
        n_links = np.zeros(len(ids), np.int64)
        n_links[host] += by_rows(linked, lambda part: part @ guests["copies"].to_numpy())
        # Guests that are at home here count their links as hosts.
        away = (guests["home"] != guests["cell"]).to_numpy()
        n_links[guest[away]] += by_rows(linked.T[away], lambda part: part @ hosts["copies"].to_numpy())
        both = np.zeros((len(ids), len(ids)), bool)
        both[np.ix_(host, guest)] = linked
        both |= both.T
        return pd.DataFrame({"a": ids, "b": local_roots(both, ids), "n_links": n_links})

    # Equal vectors are compared once; a group of copies then has the size of one vector.
    copies = usable.groupBy("v").agg(F.min("id").alias("node"), F.countDistinct("id").alias("copies"))
    kind = usable.schema["v"].dataType.simpleString()
    nodes = settled(copies.mapInPandas(assign, f"v {kind}, node long, copies long, width int, home int, cells array<int>"))
    visits = nodes.withColumn("cell", F.explode("cells")).drop("cells")
    blocks = lambda rows: F.ceil(rows / BLOCK).alias
    sizes = visits.groupBy("width", "cell").agg(blocks(F.count_if(F.col("cell") == F.col("home")))("i"), blocks(F.count("*"))("j"))
    placed = visits.join(broadcast_if_small(settled(sizes.filter("i > 0"))), ["width", "cell"])
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    hosts = placed.filter("cell = home").withColumn("i", own("i")).withColumn("j", every("j"))
    guests = placed.withColumn("j", own("j")).withColumn("i", every("i"))
    dealt = hosts.withColumn("hosts", F.lit(True)).unionByName(guests.withColumn("hosts", F.lit(False)))
    links = settled(dealt.groupBy("width", "cell", "i", "j").applyInPandas(compare, "a long, b long, n_links long"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "_node")
    counts = links.groupBy(F.col("a").alias("_counted")).agg(F.sum("n_links").alias("found"))
    # Two hashes of a vector stand for it, so that the vectors themselves need not be moved again.
    digest = {"_forward": F.xxhash64("v"), "_backward": F.xxhash64(F.reverse("v"))}
    grouped = (
        nodes.withColumns(digest)
        .join(roots, F.col("node") == F.col("_node"), "left")
        .join(counts, F.col("node") == F.col("_counted"), "left")
        .select(*digest, (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = usable.select("id", *(value.alias(name) for name, value in digest.items())).join(grouped, list(digest))
    linked = linked.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return everyone.join(linked, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
