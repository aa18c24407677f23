"""Operators on stock ticks: binding, de-duplication, per-stock windows and summaries.

Ticks arrive re-sent (exact copies share a tick_id), late and out of order, and one
symbol can hold a large share of all rows. The operators here are aggregations with
map-side combining, or windows whose per-stock work is cut by a group limit below the
shuffle (top-k); none gathers a stock's rows into one array.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import canonical_symbol
from tessera.operators.chunked import chunked_frame
from tessera.operators.records import bind_record

TICK_RECORD = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("stock", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
HOURS = [f"{h:02d}" for h in range(24)]


def bind_ticks(ticks: DataFrame) -> DataFrame:
    """Landed ticks bound to the tick record: ``price`` renamed to ``value`` as DOUBLE."""
    return bind_record(ticks, TICK_RECORD, renames={"price": "value"})


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id. Re-sent copies are equal in every column, so this is a plain
    ``distinct``: a hash aggregation on the row, combined on the map side."""
    return ticks.distinct()


def tick_counts(ticks: DataFrame, key: str = "stock") -> DataFrame:
    """Per key: delivered rows and distinct tick ids. Pre-aggregates by (key, tick_id), so
    a hot key is spread over the shuffle by its tick ids."""
    per_tick = ticks.groupBy(key, "tick_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_tick.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("ticks"))


def file_audit(ticks: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct ticks, distinct stocks and event/arrival ranges.

    Rows are first reduced to one per (file, tick, stock). Re-sent copies are equal rows,
    so a tick has one stock and the distinct ticks are the reduced rows; the stocks are the
    one distinct aggregate left, which Spark plans without row expansion.
    """
    per_tick = ticks.groupBy("source_file", "tick_id", "stock").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("_e0"),
        F.max("timestamp").alias("_e1"),
        F.min("received_at").alias("_r0"),
        F.max("received_at").alias("_r1"),
    )
    return per_tick.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct("stock").alias("stocks"),
        F.min("_e0").alias("first_event"),
        F.max("_e1").alias("last_event"),
        F.min("_r0").alias("first_received"),
        F.max("_r1").alias("last_received"),
    )


def moving_average(
    df: DataFrame,
    key: str = "stock",
    order: tuple[str, ...] = ("timestamp", "tick_id"),
    value: str = "price",
    frame: int = 50,
    alias: str = "movingAverage",
    rows_per_chunk: int | None = 5_000_000,
) -> DataFrame:
    """Append the mean of the non-NULL ``value`` over each row and the ``frame - 1`` rows
    before it in its key's order (fewer at the start; NULL if all are NULL).

    Keys with more than ``rows_per_chunk`` rows are windowed in time chunks of about that
    many rows (see ``chunked_frame``), so they are spread over many tasks; None windows each
    key whole.
    """

    def avg(w: Window) -> dict[str, Column]:
        return {alias: F.avg(F.col(value).cast("double")).over(w.rowsBetween(-(frame - 1), Window.currentRow))}

    if rows_per_chunk is None:
        return df.withColumns(avg(Window.partitionBy(key).orderBy(*order)))
    return chunked_frame(df, key, order, frame, avg, rows_per_chunk=rows_per_chunk)


def latest_per_key(df: DataFrame, k: int, key: str = "stock", order: tuple[str, ...] = ("timestamp", "tick_id")) -> DataFrame:
    """The ``k`` distinct rows with the greatest ``order`` per key, ranked from 1 (latest).

    The rank filter becomes a group limit that runs before the shuffle as well, so each
    task sends only the copies of at most ``k`` rows per key. Copies share a rank and go
    afterwards, where all rows of a key already lie together.
    """
    others = [c for c in df.columns if c != key and c not in order]
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in (*order, *others)])
    return df.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= k).distinct()


def daily_closes(ticks: DataFrame, last_day: date | None, key: str = "stock") -> DataFrame:
    """Per key and day, from its first tick to ``last_day``: the latest price up to the end of the
    day and the day's ``ticks``. ``ticks`` must be distinct and have prices.

    Ticks are reduced to one row per key and day first; each is then repeated over the days up to
    the key's next one.
    """
    daily = ticks.groupBy(key, F.to_date("timestamp").alias("_day")).agg(
        F.max_by("price", F.struct("timestamp", "tick_id")).alias("close"), F.count(F.lit(1)).alias("_n"))
    following = F.date_sub(F.lead("_day").over(Window.partitionBy(key).orderBy("_day")), 1)
    until = F.coalesce(following, F.lit(last_day).cast("date"))
    days = daily.withColumn("_until", until).select("*", F.explode(F.sequence("_day", "_until")).alias("day"))
    return days.select(key, "day", "close", F.when(F.col("day") == F.col("_day"), F.col("_n")).otherwise(0).alias("ticks"))


def price_changes(
    ticks: DataFrame,
    key: str = "stock",
    order: tuple[str, ...] = ("timestamp", "tick_id"),
    rows_per_chunk: int | None = 5_000_000,
) -> DataFrame:
    """Each tick with the previous tick's price in its key's order and the change.

    Keys with more than ``rows_per_chunk`` rows are windowed in time chunks (``chunked_frame``)."""

    def lag(w: Window) -> dict[str, Column]:
        return {"prev_price": F.lag("price").over(w)}

    if rows_per_chunk is None:
        out = ticks.withColumns(lag(Window.partitionBy(key).orderBy(*order)))
    else:
        out = chunked_frame(ticks, key, order, 2, lag, rows_per_chunk=rows_per_chunk)
    return out.withColumn("change", F.col("price") - F.col("prev_price"))


def day_bounds(ticks: DataFrame) -> tuple:
    """First and last UTC date of the table's timestamps (one small aggregation)."""
    row = ticks.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    return row[0], row[1]


def activity_grids(ticks: DataFrame, first_day, last_day, key: str = "stock") -> DataFrame:
    """One labelled grid per key: days from ``first_day`` to ``last_day`` by hours 00-23,
    each cell the greatest price in that hour as DOUBLE, 0.0 where there is none.

    One aggregation per (key, day) computes the 24 hourly maxima as conditional maxima in
    generated code; a grid then only places its days, so its cost follows the days that
    have ticks, whatever the number of ticks. Without days (an empty table) there are no grids.
    """
    if first_day is None:
        return activity_grids(ticks.limit(0), date(1970, 1, 1), date(1970, 1, 1), key)
    ndays = (last_day - first_day).days + 1
    first = F.lit(first_day).cast("date")
    hour = F.hour("timestamp")
    daily = ticks.groupBy(key, F.datediff(F.to_date("timestamp"), first).alias("_d")).agg(
        *[F.max(F.when(hour == F.lit(h), F.col("price"))).alias(f"_h{h}") for h in range(24)]
    )
    row = F.array(*[F.coalesce(F.col(f"_h{h}").cast("double"), F.lit(0.0)) for h in range(24)])
    per_key = daily.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_d", row))).alias("_m"))
    zero_row = F.array_repeat(F.lit(0.0), 24)
    days = F.transform(F.sequence(F.lit(0), F.lit(ndays - 1)), lambda d: F.date_format(F.date_add(first, d), "yyyy-MM-dd"))
    value = F.transform(F.sequence(F.lit(0), F.lit(ndays - 1)), lambda d: F.coalesce(F.col("_m")[d], zero_row))
    return per_key.select(
        key,
        days.alias("yAxis"),
        F.array(*[F.lit(h) for h in HOURS]).alias("xAxis"),
        value.alias("value"),
    )


def key_variants(ticks: DataFrame, key: str = "stock") -> DataFrame:
    """Canonical symbols (trimmed, upper-cased) written in at least two ways."""
    keyed = ticks.filter(F.col(key).isNotNull()).select(F.col(key), canonical_symbol(key).alias("symbol"))
    per_spelling = keyed.groupBy("symbol", key).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_spelling.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(key) != F.col("symbol"), F.col("_n")).otherwise(0)).alias("odd_rows"),
    )
    return grouped.filter(F.col("spellings") >= 2)
