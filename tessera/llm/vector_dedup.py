"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of their centres form a grid of
cells. A vector lives in the cell of its nearest centres. It also visits the cells next to it, found
by walking both lists of centres in order of distance, as far as a near duplicate can be expected.
In every cell the visitors are compared with those who live there.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.neighbours import usable_vectors
from tessera.llm.steps import stored
from tessera.sources.tables import read_table

#: The codebooks are fitted to so many vectors at most.
SAMPLE = 10_000
#: Vectors on either side of a comparison; more of them in a cell are dealt into blocks.
BLOCK = 2048


def centres(sample: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """``n`` centres of a sample by k-means; one that loses all its vectors stays where it is."""
    found = sample[rng.choice(len(sample), n, replace=False)]
    for _ in range(rounds):
        nearest = ((found**2).sum(1) - 2 * sample @ found.T).argmin(1)
        size, total = np.bincount(nearest, minlength=n)[:, None], np.zeros_like(found)
        np.add.at(total, nearest, sample)
        found = np.where(size > 0, total / np.maximum(size, 1), found)
    return found


class MultiIndex:
    """Two codebooks, and how far to walk to meet a near duplicate.

    ``reach`` is fitted on made-up duplicates: each vector of the sample gets one at exactly the least
    similarity, in a random direction, and the share ``recall`` of these pairs must meet in the cell of
    one of them. Closer duplicates are found more often.
    """

    def __init__(self, sample: np.ndarray, codewords: int, least: float, recall: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.codebooks = [centres(part, min(codewords, len(part)), rng) for part in (sample[:, : self.half], sample[:, self.half:])]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        one, other = self.detours(sample), self.detours(least * sample + np.sqrt(1 - least**2) * aside)
        meet = np.minimum(self.detour_to(one, self.homes(other)), self.detour_to(other, self.homes(one)))
        self.reach = float(np.quantile(meet, recall))

    def detours(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each half, how much farther each centre is than the nearest one (squared distances)."""
        far = [(book**2).sum(1) - 2 * part @ book.T for part, book in zip((unit[:, : self.half], unit[:, self.half:]), self.codebooks)]
        return [x - x.min(1, keepdims=True) for x in far]

    def homes(self, detours: list[np.ndarray]) -> np.ndarray:
        return detours[0].argmin(1) * len(self.codebooks[1]) + detours[1].argmin(1)

    def detour_to(self, detours: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
        first, second = np.divmod(cells, len(self.codebooks[1]))
        rows = np.arange(len(cells))
        return detours[0][rows, first] + detours[1][rows, second]

    def visits(self, detours: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for each cell within reach: for the next centre of the first half, the second
        half's centres are taken in order until both detours together are too long."""
        order = [np.argsort(d, axis=1, kind="stable") for d in detours]
        near = [np.take_along_axis(d, o, 1) for d, o in zip(detours, order)]
        rows, cells = [], []
        walking = np.arange(len(near[0]))
        for i in range(near[0].shape[1]):
            walking = walking[near[0][walking, i] <= self.reach]
            if not len(walking):
                break
            row, j = np.nonzero(near[0][walking, i, None] + near[1][walking] <= self.reach)
            rows.append(walking[row])
            cells.append(order[0][rows[-1], i] * len(self.codebooks[1]) + order[1][rows[-1], j])
        return np.concatenate(rows), np.concatenate(cells)


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` nodes with links between ``a`` and ``b``, the smallest node that each is connected to."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def near_duplicate_vectors(table: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           group_col: str = "label", recall: float = 0.98, codewords: int | None = None) -> DataFrame:
    """The groups of near-duplicate vectors.

    Two vectors are linked when they have the same ``group_col``, not null, and a cosine of ``least``
    or more; about ``recall`` of the pairs just at the limit are found, and nearly all closer ones.
    Vectors that are null, zero or of an unusual length, or that have a null or non-finite component,
    link with nothing. Returns for each row the id, ``n_links`` (vectors linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept`` (whether that
    is its own). Ids are whole numbers and not null; rows that share one count as one vector and all
    give the same result. Other columns are ignored; an empty table gives no rows.

    Equal vectors are one point with a weight. No pair leaves the task that compares it: what is
    shuffled is a count for each vector and cell, and a link from each vector to its group there.
    """
    vector_type = table.schema[vector_col].dataType
    named = table.where(F.col(group_col).isNotNull()).select(F.struct(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("label")).alias("key"), vector_col)
    usable = usable_vectors(named, "key", vector_col).select("id.*", F.col("vector").cast(vector_type).alias("vector"))
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select(
        "id", "v.*", F.struct(F.xxhash64("v.vector"), F.xxhash64(F.lit(1), "v.vector")).alias("content")), "vectors")
    points = stored(rows.groupBy("label", "content").agg(F.min("id").alias("point"), F.count("*").alias("weight"), F.min("vector").alias("vector")), "points")

    n = points.count()
    found = rows.sparkSession.createDataFrame([], "point long, links long, root long")
    if n:
        sample = _units(points.select("vector").orderBy(F.xxhash64("point")).limit(SAMPLE).toPandas()["vector"])
        index = MultiIndex(sample, codewords or min(256, max(4, int(n**0.5) // 8)), least, recall)

        def visit(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    detours = index.detours(_units(batch["vector"]))
                    row, cell = index.visits(detours)
                    yield batch.iloc[row].assign(cell=cell, home=index.homes(detours)[row])

        types = ", ".join(f"{name} {points.schema[name].dataType.simpleString()}" for name in ("label", "point", "weight", "vector"))
        visits = stored(points.select("label", "point", "weight", "vector").mapInPandas(visit, f"{types}, cell long, home long"), "visits")
        lives = F.col("cell") == F.col("home")
        sizes = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("askers"), F.ceil(F.count_if(lives) / BLOCK).alias("residents"))
        placed = visits.join(sizes.where("residents > 0"), ["label", "cell"])
        block = lambda blocks: F.pmod(F.xxhash64("point"), F.col(blocks))
        each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
        asking = placed.withColumn("a", block("askers")).withColumn("b", each("residents"))
        living = placed.where(lives).withColumn("b", block("residents")).withColumn("a", each("askers")).select(
            "label", "cell", "a", "b", "point", "weight", "vector").toDF("of", "place", "from", "to", "resident", "copies", "embedding")

        def compare(asking: pd.DataFrame, living: pd.DataFrame) -> pd.DataFrame:
            """Both sides of a pair count it, unless the other one asks here or there as well."""
            if not len(asking) or not len(living):
                return pd.DataFrame({"point": [], "links": [], "root": []})
            one, other = _units(asking["vector"]), _units(living["embedding"])
            ids = np.concatenate([asking["point"], living["resident"]])
            a, b = np.nonzero(one @ other.T >= least)
            apart = ids[a] != ids[len(one) + b]
            a, b = a[apart], b[apart]
            detours = index.detours(other)
            alone = index.detour_to([d[b] for d in detours], asking["home"].to_numpy()[a]) > index.reach
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, a, living["copies"].to_numpy()[b])
            np.add.at(links, len(one) + b[alone], asking["weight"].to_numpy()[a[alone]])
            root = ids[_groups(a, len(one) + b, len(ids))]
            some = np.unique(np.concatenate([a, len(one) + b]))
            return pd.DataFrame({"point": ids[some], "links": links[some], "root": root[some]})

        found = stored(asking.select("label", "cell", "a", "b", "point", "weight", "vector", "home").groupBy("label", "cell", "a", "b").cogroup(
            living.groupBy("of", "place", "from", "to")).applyInPandas(compare, found.schema), "links")

    # the hash of a single number is a rearrangement of all numbers, so no two points share a node
    node = lambda name: F.xxhash64(F.col(name).cast("long"))
    roots = connected(found.select(node("point").alias("a"), node("root").alias("b"))).withColumnRenamed("root", "top")
    counted = found.groupBy("point").agg(F.sum("links").alias("links"))
    tops = points.select("label", "content", "point", "weight").join(counted, "point", "left").withColumn("node", node("point")).join(roots, "node", "left")
    least_ids = tops.where("top is not null").groupBy("top").agg(F.min("point").alias("least"))
    groups = tops.join(least_ids, "top", "left").select(
        "label", "content", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("least", "point").alias("component_id"))
    linked = rows.select("id", "label", "content").join(groups, ["label", "content"]).select("id", "n_links", "component_id")
    own = F.col(id_col)
    return table.select(id_col).join(linked, own == F.col("id"), "left").select(
        own, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", own.cast("long")).alias("component_id"),
    ).withColumn("kept", F.col("component_id") == own)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its group of near duplicates of the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
