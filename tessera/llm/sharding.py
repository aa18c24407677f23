"""Shards by weighted rendezvous hashing.

Every record draws a number for each shard from a hash of its key and the shard, and goes where
the weighted draw is highest. The place of a record depends on nothing but its key and the
weights, and one more shard only takes the records whose highest draw is now its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import block_of, running_total, stored
from tessera.sources.tables import read_table


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key, for shards with these weights.

    Equal keys share a shard; so do all null keys.
    """

    def draw(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))  # never 0 or 1
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(n, w) for n, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def numbered_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, numbered from 0 without gaps.

    Pass narrow rows; both columns replace any of these names. Repeated rows each get a slot.
    """
    placed = rows.withColumns({"shard": shard_of(key, weights), "_block": block_of(key), "_one": F.lit(1)})
    return running_total(stored(placed, "shards"), "_one", "_block", [key], ["shard"], "slot").drop("_block", "_one")


def write_shards(docs: DataFrame, path: str, key: str, weights: Sequence[float], files: int = 1) -> None:
    """Write ``docs`` to a new folder, one subfolder for each shard with about ``files`` files."""
    placed = docs.withColumn("shard", shard_of(key, weights))
    spread = F.pmod(F.xxhash64(F.lit("file"), key), F.lit(files))
    placed.repartition(len(weights) * files, "shard", spread).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))
    return numbered_shards(rows, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
