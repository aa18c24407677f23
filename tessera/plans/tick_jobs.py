"""Batch jobs over ``ticks``: binding, de-duplication, per-stock windows and summaries.

Stocks are compared exactly as written (case and spaces matter; NULL is its own key).
Where a job works on distinct ticks, copies are removed first with a hash ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import grids as G
from tessera.operators import ticks as K
from tessera.operators.comovement import correlated_pairs, daily_changes
from tessera.operators.messages import json_text, kv_messages
from tessera.operators.records import bind_record
from tessera.sources.csv_files import csv_scan
from tessera.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]
#: A row of a tick file.
LANDED_TICK = T.StructType([T.StructField(name, kind) for name, kind in (
    ("tick_id", T.LongType()), ("timestamp", T.TimestampType()), ("stock", T.StringType()), ("price", T.LongType()), ("received_at", T.TimestampType()))])
TICK_COLUMNS = ["tick_id", "timestamp", "stock", "price", "received_at", "source_file"]


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def _distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return K.distinct_ticks(_ticks(spark, data_dir).select(*columns))


# SQL over the same tables that states each job's result (DuckDB dialect).

BIND_TICK_RECORDS_SQL = "SELECT tick_id, timestamp, stock, CAST(price AS DOUBLE) AS value FROM ticks"

DISTINCT_TICKS_SQL = "SELECT DISTINCT * FROM ticks"

TICK_COUNTS_PER_STOCK_SQL = """
SELECT stock, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tick_id) AS BIGINT) AS ticks
FROM ticks GROUP BY stock
"""

TICK_FILE_AUDIT_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tick_id) AS BIGINT) AS ticks,
       CAST(count(DISTINCT stock) AS BIGINT) AS stocks, min(timestamp) AS first_event, max(timestamp) AS last_event,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ticks GROUP BY source_file
"""

MOVING_AVERAGE_PRICE_SQL = """
SELECT tick_id, stock, timestamp, price,
       CAST(sum(price) OVER w AS DOUBLE) / nullif(count(price) OVER w, 0) AS movingAverage
FROM ticks
WINDOW w AS (PARTITION BY stock ORDER BY timestamp, tick_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

RECENT_TICKS_PER_STOCK_SQL = """
SELECT stock, CAST(rank AS INTEGER) AS rank, tick_id, timestamp, price FROM (
  SELECT *, row_number() OVER (PARTITION BY stock ORDER BY timestamp DESC, tick_id DESC) AS rank
  FROM (SELECT DISTINCT tick_id, timestamp, stock, price FROM ticks WHERE stock IS NOT NULL))
WHERE rank <= 50
"""

TICK_PRICE_CHANGES_SQL = """
SELECT tick_id, stock, timestamp, price, prev_price, price - prev_price AS change FROM (
  SELECT *, lag(price) OVER (PARTITION BY stock ORDER BY timestamp, tick_id) AS prev_price
  FROM (SELECT DISTINCT tick_id, stock, timestamp, price FROM ticks WHERE stock IS NOT NULL AND price IS NOT NULL))
"""

ACTIVITY_GRID_CELLS_SQL = """
SELECT stock, strftime(timestamp, '%Y-%m-%d') AS yAxis, lpad(CAST(hour(timestamp) AS VARCHAR), 2, '0') AS xAxis,
       CAST(max(price) AS DOUBLE) AS value
FROM (SELECT DISTINCT tick_id, stock, timestamp, price FROM ticks WHERE stock IS NOT NULL)
GROUP BY 1, 2, 3 HAVING max(price) > 0
"""

STOCK_KEY_VARIANTS_SQL = r"""
WITH s AS (SELECT stock, upper(regexp_replace(stock, '^\s+|\s+$', '', 'g')) AS symbol FROM ticks WHERE stock IS NOT NULL)
SELECT symbol, CAST(count(DISTINCT stock) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE stock <> symbol) AS BIGINT) AS odd_rows
FROM s GROUP BY symbol HAVING count(DISTINCT stock) >= 2
"""

HEAVY_HITTER_STOCKS_SQL = """
SELECT stock, CAST(count(*) AS BIGINT) AS rows FROM ticks WHERE stock IS NOT NULL GROUP BY stock
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ticks)
"""

TICK_MESSAGES_COUNT_SQL = "SELECT stock AS key FROM ticks"


def bind_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks bound to the tick record by name: price becomes value as DOUBLE."""
    return K.bind_ticks(_ticks(spark, data_dir))


def distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tick, re-sent copies removed."""
    return K.distinct_ticks(_ticks(spark, data_dir).select(*TICK_COLUMNS))


def tick_counts_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream key: delivered rows and distinct ticks."""
    return K.tick_counts(_ticks(spark, data_dir))


def tick_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct ticks, stocks, event and arrival ranges."""
    return K.file_audit(_ticks(spark, data_dir))


def moving_average_price(spark: SparkSession, data_dir: str, frame: int = 50) -> DataFrame:
    """Per stock in event order, the mean price of each tick and the ticks before it."""
    ticks = _ticks(spark, data_dir).select("tick_id", "stock", "timestamp", "price")
    return K.moving_average(ticks, frame=frame)


def recent_ticks_per_stock(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Per stock, its ``k`` latest distinct ticks by event time, ranked from 1."""
    ticks = _ticks(spark, data_dir).select("tick_id", "timestamp", "stock", "price").filter(F.col("stock").isNotNull())
    return K.latest_per_key(ticks, k).select("stock", "rank", "tick_id", "timestamp", "price")


def tick_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced tick with the previous priced tick's price of its stock and the change."""
    ticks = _distinct(spark, data_dir, "tick_id", "stock", "timestamp", "price").filter(
        F.col("stock").isNotNull() & F.col("price").isNotNull()
    )
    return K.price_changes(ticks)


def tick_activity_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grid per stock: days by hours, each cell the highest price in that hour."""
    ticks = _distinct(spark, data_dir, "tick_id", "stock", "timestamp", "price").filter(F.col("stock").isNotNull())
    first, last = K.day_bounds(_ticks(spark, data_dir))
    return K.activity_grids(ticks, first, last)


def activity_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity grids flattened, keeping hours with a positive peak price."""
    cells = G.grid_to_cells(tick_activity_grids(spark, data_dir))
    return G.filter_above(cells, "value", 0.0)


def approx_distinct_stocks_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day with ticks, the number of distinct stocks, estimated with HyperLogLog++. Ticks
    without a stock do not count as one; a day that has no others gives 0."""
    return _ticks(spark, data_dir).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("stock", rsd).alias("stocks")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per stock, estimated 50th, 90th and 99th percentile of distinct ticks' prices."""
    ticks = _distinct(spark, data_dir, "tick_id", "stock", "price").filter(
        F.col("stock").isNotNull() & F.col("price").isNotNull()
    )
    est = ticks.groupBy("stock").agg(F.percentile_approx("price", QUANTILES, accuracy).alias("_q"))
    return est.select("stock", *[F.col("_q")[i].cast("long").alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)])


def heavy_hitter_stocks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Stocks holding at least ``share`` of all tick rows, with their exact row counts.

    The total comes from the parquet footers; per-stock counts combine on the map side.
    """
    ticks = _ticks(spark, data_dir)
    total = ticks.count()
    counts = ticks.filter(F.col("stock").isNotNull()).groupBy("stock").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(share * total))


def stock_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols split into several stream keys by case or surrounding spaces."""
    return K.key_variants(_ticks(spark, data_dir))


def scan_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """The tick files that have landed under ``path`` as one table, for a look at a feed without a
    stream. Column types are inferred and then bound by name, so a file with prices that are not
    whole numbers, or without one of the columns, fails."""
    return bind_record(csv_scan(spark, path), LANDED_TICK)


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks as key/value messages: key the stock, value JSON of id, time and price."""
    ticks = _ticks(spark, data_dir)
    return kv_messages(ticks, "stock", json_text("tick_id", "timestamp", "price"))


DAILY_CLOSING_PRICES_SQL = """
WITH t AS (SELECT DISTINCT tick_id, stock, timestamp, price FROM ticks WHERE stock IS NOT NULL AND price IS NOT NULL),
d AS (SELECT stock, CAST(timestamp AS DATE) AS day, last(price ORDER BY timestamp, tick_id) AS close, count(*) AS ticks
      FROM t GROUP BY 1, 2),
days AS (SELECT stock, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
         FROM d GROUP BY stock)
SELECT stock, day, last_value(close IGNORE NULLS) OVER (PARTITION BY stock ORDER BY day) AS close,
       CAST(coalesce(ticks, 0) AS BIGINT) AS ticks
FROM days LEFT JOIN d USING (stock, day)
"""


def daily_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock's closing price for every day up to the latest tick of any stock; days without
    ticks keep the last known price."""
    priced = F.col("stock").isNotNull() & F.col("price").isNotNull()
    _, last = K.day_bounds(_ticks(spark, data_dir).filter(priced))
    return K.daily_closes(_distinct(spark, data_dir, "tick_id", "stock", "timestamp", "price").filter(priced), last)


STOCKS_MOVING_TOGETHER_SQL = f"""
WITH c AS (SELECT *, close - lag(close) OVER (PARTITION BY stock ORDER BY day) AS change FROM ({DAILY_CLOSING_PRICES_SQL})),
     m AS (SELECT stock, day, CAST(change AS DOUBLE) AS change FROM c WHERE ticks > 0 AND change IS NOT NULL),
     p AS (SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS days, corr(a.change, b.change) AS correlation,
                  min(a.change) < max(a.change) AND min(b.change) < max(b.change) AS moves
           FROM m a JOIN m b ON a.day = b.day AND a.stock < b.stock GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT stock_a, stock_b, days, correlation FROM p WHERE moves AND correlation >= 0.7
"""


def stocks_moving_together(spark: SparkSession, data_dir: str, least_days: int = 10, least: float = 0.7) -> DataFrame:
    """The pairs of stocks whose closing prices rise and fall together: their daily changes correlate
    by ``least`` or more over at least ``least_days`` days on which both have one."""
    return correlated_pairs(daily_changes(daily_closing_prices(spark, data_dir)), least_days, least)


TICK_LATENESS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS ticks,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(timestamp) > 60000000) AS BIGINT) AS late_ticks,
       max(epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS max_lateness_s
FROM (SELECT DISTINCT tick_id, timestamp, received_at FROM ticks)
GROUP BY 1
"""


def tick_lateness(spark: SparkSession, data_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """Per UTC day of event time: distinct ticks, ticks that arrived more than
    ``late_after_s`` after their event time, and the largest delay in seconds; the delay
    a stream's watermark or state horizon must cover so that no tick is dropped."""
    ticks = _distinct(spark, data_dir, "tick_id", "timestamp", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return ticks.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(delay_us > F.lit(int(late_after_s * 1_000_000)), 1)).alias("late_ticks"),
        (F.max(delay_us) / F.lit(1e6)).alias("max_lateness_s"),
    )
