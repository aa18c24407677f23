"""Gapless numbers for the rows of a large table, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def numbered(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """``df`` with ``name``: 0 to n - 1 in the order of the columns ``order``.

    Rows are dealt to ranges of the order and written to the work folder, so that the numbers stay
    what they are. Each range then starts with the number of rows in the ranges before it and
    numbers its own rows: only one row per range meets in a single task. Rows with equal ``order``
    are numbered in any way, and lie in one range.
    """
    path = f"{fresh_dir(df.sparkSession, 'numbered')}/rows"
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return rows.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + inside).drop("_range", "_start")
