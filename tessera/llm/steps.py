"""Steps that several operators share: written intermediate tables and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir

#: Rows of a group are numbered in so many blocks, so that no group has to fit one task.
BLOCKS = 1024


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    It cuts the lineage: what follows reads files that outlive any executor, and values that
    depend on the order of rows stay as they were written.
    """
    path = f"{fresh_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_order() -> Column:
    """Sorts the rows of a table read from Spark's files as they were when it was written.

    Reading alone does not keep the order: Spark deals out files by size.
    """
    name = F.col("_metadata.file_name")
    return F.struct(F.regexp_extract(name, r"part-(\d+)", 1).cast("int").alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("row"))


def block_of(*cols: str) -> Column:
    """A block number from the values of ``cols``, the same in every run."""
    return F.pmod(F.xxhash64(*cols), F.lit(BLOCKS))


def running_total(df: DataFrame, value: str, block: str, order: Sequence[str | Column],
                  within: Sequence[str] = (), name: str = "before") -> DataFrame:
    """``df`` with the sum of ``value`` over all rows that precede a row of the same ``within``.

    Rows are ordered by ``block``, then by ``order`` inside a block. Sums per block come first,
    so a task holds one block of a group and never the whole group. ``df`` is read twice and
    should be a stored table; ``within`` and ``block`` must not be null.
    """
    keys = [*within, block]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, keys)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_start")
    )
