"""Nearest vectors by space-filling curves.

Vectors are projected onto a few random directions and put in the order of a Hilbert curve through
that space, several times with other directions and shifts. Vectors that are near each other are
often near on some curve. A query is compared with the stretch of each curve around it, and the
best of all stretches are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import running_total, stored
from tessera.sources.tables import read_table

#: Directions of a curve and bits for each; the key has their product.
DIRECTIONS, BITS = 6, 4
#: Vectors of a curve that are compared in one go.
STRETCH = 1024
#: Queries that a task holds against a stretch.
QUERIES = 16_384
#: The positions of the curve are fitted to so many vectors at most.
SAMPLE = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of whole numbers below 2**bits) on the Hilbert curve."""
    axes = list(cells.T.astype(np.int64))
    for bit in reversed(range(1, bits)):  # undo the turns and flips of the larger cubes
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ flips) >> bit & 1
    return key


class Curves:
    """Several shifted curves, fitted so that each passes through the vectors evenly."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(curves, sample.shape[1], DIRECTIONS))
        self.shifts = rng.random((curves, DIRECTIONS))
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.marks = np.quantile(unit @ self.directions, np.linspace(0, 1, 257)[1:-1], axis=1)

    def keys(self, vectors: np.ndarray) -> Iterable[np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for n, directions in enumerate(self.directions):
            along = unit @ directions
            rank = np.column_stack([np.searchsorted(self.marks[:, n, i], along[:, i]) for i in range(DIRECTIONS)]) / 256
            yield hilbert_keys(((rank + self.shifts[n]) / 2 * (1 << BITS)).astype(int), BITS)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without vectors that are null or zero, have a null, NaN or infinite component,
    or another length than most."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(whole & F.exists(vector, lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def asked_stretches(queries: DataFrame, last: int, reach: int) -> tuple[DataFrame, int]:
    """``queries`` (point, curve, stretch) with a row for each stretch within ``reach``, up to ``last``.

    The queries that meet in a stretch are dealt into blocks of about ``QUERIES`` at most, so that a
    task's share does not grow with the table. Adds ``block`` and returns the number of blocks.
    """
    around = Window.partitionBy("curve").orderBy("stretch").rangeBetween(-reach, reach)
    crowds = queries.groupBy("curve", "stretch").count().select(F.sum("count").over(around).alias("n"))
    blocks = (crowds.agg(F.max("n")).first()[0] or 0) // QUERIES + 1
    near = F.sequence(F.greatest(F.lit(0), F.col("stretch") - reach), F.least(F.lit(last), F.col("stretch") + reach))
    return queries.withColumns({"stretch": F.explode(near), "block": F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int")}), blocks


def nearest(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            curves: int = 16, window: float = 0.1) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row that ``is_query`` (a condition on ``id``) holds for.

    Each query is compared with about the share ``window`` of every curve. Wider windows and more
    curves find more of the true neighbours; where vectors have no structure, most of the table
    has to be seen. Equal vectors are one point of the curve and are all found together. Returns
    ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to the smaller id, and a
    query is not its own neighbour. Ids must be unique.
    """
    rows = stored(usable_vectors(table, id_col, vector_col), "vectors")
    # of many equal vectors, only the smallest ids can be among the nearest
    by_id = Window.partitionBy("vector").orderBy("id")
    points = stored(
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0]), "points")
    queries = rows.where(is_query).join(points.select("vector", "point"), "vector").select(F.col("id").alias("query_id"), "point")

    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("vector").toPandas()["vector"]
    result = "query_point long, point long, score double"
    if len(sample):
        fitted = Curves(np.stack(sample), curves)

        def place(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    for n, keys in enumerate(fitted.keys(np.stack(batch["vector"]))):
                        yield pd.DataFrame({"point": batch["point"], "curve": n, "key": keys})

        keys = stored(points.select("point", "vector").mapInPandas(place, "point long, curve int, key long").withColumns(
            {"block": F.shiftright("key", DIRECTIONS * BITS - 10), "one": F.lit(1)}), "curves")
        stretch = F.floor(F.col("position") / STRETCH)
        on_curve = stored(running_total(keys, "one", "block", ["key", "point"], ["curve"], "position").select("point", "curve", stretch.alias("stretch")), "stretches")
        last = points.count() // STRETCH
        reach = int(np.ceil(last * window / 2)) if last else 0

        vectors = points.select("point", "vector")
        asked, blocks = asked_stretches(on_curve.join(queries.select("point").distinct(), "point"), last, reach)

        def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(there):
                return pd.DataFrame({"query_point": [], "point": [], "score": []})
            b, found = np.stack(there["vector"]), []
            for at in range(0, len(asked), STRETCH):
                some = asked.iloc[at: at + STRETCH]
                a = np.stack(some["vector"])
                score = a @ b.T / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
                best = np.lexsort((np.broadcast_to(there["point"], score.shape), -score))[:, : k + 1]
                found.append(pd.DataFrame({"query_point": np.repeat(some["point"].to_numpy(), best.shape[1]),
                                           "point": there["point"].to_numpy()[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}))
            return pd.concat(found)

        there = on_curve.join(vectors, "point").toDF("point", "on", "at", "vector").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = asked.join(vectors, "point").groupBy("curve", "stretch", "block").cogroup(there.groupBy("on", "at", "part")).applyInPandas(compare, result)
    else:
        found = rows.sparkSession.createDataFrame([], result)

    best_points = Window.partitionBy("query_point").orderBy(F.desc("score"), "point")
    merged = found.groupBy("query_point", "point").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(best_points)).where(F.col("n") <= k + 1).join(points.select("point", "ids"), "point")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        queries.withColumnRenamed("point", "query_point").join(merged.drop("point"), "query_point")
        .select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
