"""Row-frame windows per key that stay parallel when keys hold very many rows.

A window partitioned by key alone sorts each key in one task. A frame of ``frame`` rows (the
current row and the ``frame - 1`` before it in the key's order) only ever looks back
``frame - 1`` rows, so a key with more than ``rows_per_chunk`` rows is cut into chunks of time,
and each chunk is windowed on its own after it is given the last ``frame - 1`` rows that precede
it. Every other key is windowed whole. Spark's range partitioning sets the limits of the chunks at
sampled quantiles, so chunks have about equally many rows however unevenly the times lie.

Finding those rows uses only bounded equi-joins, and only rows of keys that are cut:

1. per (key, chunk), its last ``frame - 1`` rows (a window group limit, computed before
   the shuffle);
2. per key, the chunks in order with running counts of those tail rows (one small row per
   chunk);
3. each chunk is paired with the ``frame - 1`` chunks before it, and a tail row of an
   earlier chunk is carried into a later chunk when fewer than ``frame - 1`` tail rows
   lie between them.

No step pairs all chunks or rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir

_CHUNK = "_chunk"
_CARRY = "_carry"


def _eq(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def frequent_keys(df: DataFrame, key: str, rows_per_chunk: int) -> DataFrame:
    """The keys (``_key``) with more than ``rows_per_chunk`` rows, and their number of rows.

    Counts combine on the map side, and the table has at most one row per ``rows_per_chunk`` rows."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)


def time_chunks(df: DataFrame, key: str, time_col: str, chunks: int) -> DataFrame:
    """``df`` with the chunk of each row, for about so many chunks of equal size; rows of a key with
    the same time share one. It is written, so that a row's chunk stays what it is."""
    path = f"{fresh_dir(df.sparkSession, 'chunks')}/rows"
    df.repartitionByRange(chunks, key, time_col).withColumn(_CHUNK, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def chunked_frame(
    df: DataFrame,
    key: str,
    order: tuple[str, ...],
    frame: int,
    apply: Callable[[Window], dict[str, Column]],
    rows_per_chunk: int = 5_000_000,
) -> DataFrame:
    """``df`` with the columns ``apply(w)`` returns, where ``w`` is a window partitioned
    by key and chunk, ordered by ``order``; results are those of the same window
    partitioned by key alone, for frames reaching at most ``frame - 1`` rows back (one or more).

    The first order column must be a timestamp. Rows of one key with the same time stay in one chunk.
    """
    back = frame - 1
    cols = df.columns
    frequent = frequent_keys(df, key, rows_per_chunk)
    # written, so Spark knows their size when it picks the kind of join
    path = f"{fresh_dir(df.sparkSession, 'frequent-keys')}/rows"
    frequent.write.parquet(path)
    frequent = df.sparkSession.read.schema(frequent.schema).parquet(path)
    n = frequent.agg(F.sum("_n")).first()[0]
    by_key = Window.partitionBy(key).orderBy(*order)
    if not n:
        return df.withColumns(apply(by_key))
    is_frequent = F.col(key).eqNullSafe(F.col("_key"))
    whole = df.join(frequent, is_frequent, "left_anti").withColumns(apply(by_key))
    rows = time_chunks(df.join(frequent, is_frequent, "left_semi"), key, order[0], -(-n // rows_per_chunk))

    # 1. Last `back` rows of every (key, chunk), ranked 1 = last.
    desc = Window.partitionBy(key, _CHUNK).orderBy(*[F.col(c).desc() for c in order])
    tails = rows.withColumn("_r", F.row_number().over(desc)).filter(F.col("_r") <= back)

    # 2. Chunks of each key in order with running counts of their tail rows.
    per_chunk = tails.groupBy(key, _CHUNK).agg(F.count(F.lit(1)).alias("_t"))
    in_order = Window.partitionBy(key).orderBy(_CHUNK)
    chunks = per_chunk.select(
        key,
        _CHUNK,
        "_t",
        F.row_number().over(in_order).alias("_k"),
        (F.sum("_t").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_t")).alias("_g"),
    )

    # 3. Pair each chunk with up to `back` later chunks of its key, keep the pairs that
    #    lie within `back` tail rows, then carry the qualifying tail rows.
    src = chunks.select(key, F.col(_CHUNK).alias("_src"), F.col("_k").alias("_ks"), F.col("_g").alias("_gs"), "_t")
    src = src.withColumn("_kt", F.explode(F.sequence(F.col("_ks") + 1, F.col("_ks") + F.lit(back))))
    dst = chunks.select(key, F.col(_CHUNK).alias("_dst"), F.col("_k").alias("_kt"), F.col("_g").alias("_gt"))
    pairs = src.join(dst, _eq(src, dst, [key, "_kt"])).select(
        src[key], "_src", "_dst", "_gs", "_t", "_gt"
    ).filter(F.col("_gt") - (F.col("_gs") + F.col("_t")) < F.lit(back))
    tail_rows = tails.select(*cols, F.col(_CHUNK).alias("_src"), "_r")
    carried = tail_rows.join(pairs, _eq(tail_rows, pairs, [key, "_src"])).select(
        *[tail_rows[c] for c in cols], "_dst", "_r", "_gs", "_t", "_gt"
    )
    # Distance back from the target chunk's first row: rows in chunks between, plus rank.
    carried = carried.filter((F.col("_gt") - (F.col("_gs") + F.col("_t"))) + F.col("_r") <= F.lit(back))
    carried = carried.select(*cols, F.col("_dst").alias(_CHUNK), F.lit(True).alias(_CARRY))

    both = rows.withColumn(_CARRY, F.lit(False)).unionByName(carried)
    w = Window.partitionBy(key, _CHUNK).orderBy(*order)
    return both.withColumns(apply(w)).filter(~F.col(_CARRY)).drop(_CHUNK, _CARRY).unionByName(whole)
