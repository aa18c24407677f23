"""The chunked row-frame window equals the plain per-key window, on random ticks built
here with dense and sparse keys, NULL keys, NULL prices and tied timestamps."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.chunked import chunked_frame, frequent_keys, time_chunks

T0 = dt.datetime(2026, 3, 2)


def _ticks(spark, n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        stock = "HOT" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c d"] + [f"s{k}" for k in range(40)])
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 7200) if stock == "HOT" else rnd.randint(0, 86400))
        price = None if rnd.random() < 0.1 else rnd.randint(1, 1000)
        rows.append((i // 2 if rnd.random() < 0.05 else i, stock, ts, price))
    return spark.createDataFrame(rows, "tick_id bigint, stock string, timestamp timestamp, price bigint")


@pytest.mark.parametrize(
    "frame,per_chunk", [(50, 10), (50, 100), (2, 1), (5, 7), (3, 10_000)],
)
def test_chunked_equals_plain(spark, frame, per_chunk):
    df = _ticks(spark)
    order = ("timestamp", "tick_id")

    def fns(w):
        rows = w.rowsBetween(-(frame - 1), Window.currentRow)
        return {"avg": F.avg("price").over(rows), "n": F.count("price").over(rows), "prev": F.lag("price").over(w)}

    plain = df.withColumns(fns(Window.partitionBy("stock").orderBy(*order)))
    chunked = chunked_frame(df, "stock", order, frame, fns, per_chunk)
    key = lambda r: (r.tick_id, str(r.stock), r.timestamp, r.price if r.price is not None else -1)
    a = sorted(((key(r), r.n, None if r.avg is None else round(r.avg, 9)) for r in plain.collect()))
    b = sorted(((key(r), r.n, None if r.avg is None else round(r.avg, 9)) for r in chunked.collect()))
    assert a == b
    if frame == 2:
        pa = sorted((key(r), r.prev if r.prev is not None else -1) for r in plain.collect())
        pb = sorted((key(r), r.prev if r.prev is not None else -1) for r in chunked.collect())
        assert pa == pb


def test_only_keys_above_the_chunk_size_are_cut(spark):
    assert [r["_key"] for r in frequent_keys(_ticks(spark), "stock", 600).collect()] == ["HOT"]


def test_chunks_are_of_equal_size_when_nearly_all_rows_lie_in_one_hour(spark):
    hour = "if(id % 1000 = 0, id * 25, 1200000 + id / 28)"  # 99.9% of the rows in an hour of a month
    df = spark.range(100_000).selectExpr("id AS tick_id", "'HOT' AS stock", f"timestamp_seconds({hour}) AS timestamp")
    sizes = [r["count"] for r in time_chunks(df, "stock", "timestamp", 20).groupBy("_chunk").count().collect()]
    assert sum(sizes) == 100_000 and len(sizes) >= 15 and max(sizes) <= 2 * 5000


def test_thousands_of_keys_can_be_cut(spark):
    df = spark.range(20_000).selectExpr(
        "id as tick_id", "concat('s', id % 2000) as stock", "timestamp_seconds(id) as timestamp", "id as price")
    got = chunked_frame(df, "stock", ("timestamp", "tick_id"), 2, lambda w: {"prev": F.lag("price").over(w)}, 9)
    assert frequent_keys(df, "stock", 9).count() == 2000
    wrong = F.when(F.col("tick_id") < 2000, F.col("prev").isNotNull()).otherwise(~F.col("prev").eqNullSafe(F.col("price") - 2000))
    assert got.count() == 20_000 and got.where(wrong).isEmpty()
