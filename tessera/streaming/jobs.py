"""Stream jobs over landed files: each function returns a configured stream writer
(not started), so the caller chooses the trigger: a processing-time interval in
production, or ``availableNow`` (see ``runs.run_available``) to drain what has landed.

Every writer checkpoints offsets and state under ``checkpoint``; started again from the
same folder it reads only files it has not read before and keeps its state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tessera.operators import grids as G
from tessera.operators.chunked import chunked_frame
from tessera.operators.lines import derive_enriched
from tessera.operators.messages import json_text, kv_messages
from tessera.operators.numbering import numbered
from tessera.operators.records import bind_record, tag_literal
from tessera.operators.ticks import TICK_RECORD
from tessera.session import fresh_dir
from tessera.sinks.keyed_table import merge_by_key, read_current, replace_by_key
from tessera.sinks.topics import topic_stream_writer
from tessera.sources.csv_files import csv_stream
from tessera.streaming import state as S
from tessera.streaming.runs import BatchTable, run_numbered

TICK_FILE_SCHEMA = "tick_id BIGINT, timestamp TIMESTAMP, stock STRING, price BIGINT, received_at TIMESTAMP"
# Landed files carry timestamps to the microsecond.
TICK_FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
NUMBER_FILE_SCHEMA = "name STRING, number INT, line_id BIGINT"
#: A row of a generated feed, before it is tagged with a stock.
FEED_RECORD = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.DoubleType())])
TRIGGER_EVERY = "10 seconds"
OPEN_SESSIONS = "1 day"


def tick_files(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The tick CSV files landing in ``landing`` as a stream with the declared schema and
    a checked header, plus the name of each row's file as ``source_file``."""
    return csv_stream(spark, landing, TICK_FILE_SCHEMA, files_per_trigger, "source_file", TICK_FILE_OPTIONS)


def bound_ticks(stream: DataFrame) -> DataFrame:
    """Tick rows bound to the tick record, keeping the landed file's name."""
    return bind_record(stream.drop("received_at"), TICK_RECORD, renames={"price": "value"}, keep_extra=True)


def _batch_sink(
    df: DataFrame, name: str, sink: str, checkpoint: str, mode: str = "update",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(BatchTable(sink, prepare))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER_EVERY)
    )


def _file_sink(df: DataFrame, name: str, sink: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    return (
        df.writeStream.queryName(name)
        .outputMode("append")
        .format(fmt)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER_EVERY)
    )


def tick_history(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    idle_timeout: str = "15 seconds",
    max_rows: int | None = None,
    spread: dict[str, int] | None = None,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Ticks keyed by stock as written: each row is appended to its stock's history in
    state (dropped after ``idle_timeout`` without input) and emitted unchanged, in
    update mode, to a per-batch table at ``sink``. ``spread`` deals the histories of hot stocks
    into slices, and ``history`` takes over those of another stream, which may have had another
    number of state partitions (see ``state.keyed_history``)."""
    ticks = bound_ticks(tick_files(spark, landing, files_per_trigger))
    out = S.keyed_history(ticks, "stock", idle_timeout, max_rows, spread=spread, history=history)
    return _batch_sink(out, "tick_history", sink, checkpoint)


def expired_histories(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1, idle_timeout: str = "15 seconds"
) -> DataStreamWriter:
    """Stocks whose tick history is dropped after ``idle_timeout`` without ticks, and its length."""
    ticks = bound_ticks(tick_files(spark, landing, files_per_trigger))
    return _batch_sink(S.expired_keys(ticks, "stock", idle_timeout), "expired_histories", sink, checkpoint)


def first_tick_per_batch(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """Per micro-batch, the first tick of every stock in each landed file."""
    ticks = bound_ticks(tick_files(spark, landing, files_per_trigger))
    return _batch_sink(S.first_per_batch(ticks), "first_tick_per_batch", sink, checkpoint)


def arrival_moving_average(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1, frame: int = 50
) -> DataStreamWriter:
    """Per stock, each arriving distinct tick with the mean price of it and the ticks of
    its stock that arrived before it."""
    ticks = tick_files(spark, landing, files_per_trigger)
    return _batch_sink(S.arrival_moving_average(ticks, "stock", frame), "streaming_moving_average", sink, checkpoint)


def crossing_signals(averages: DataFrame, frame: int = 50) -> DataFrame:
    """The ticks at which a stock's price crosses its moving average: tick_id, stock, received_at,
    price, movingAverage and ``direction`` (``up`` or ``down``).

    ``averages`` are the rows of ``arrival_moving_average``. Ticks without a price or with one equal
    to the average are skipped, so directions alternate; a stock's first tick gives no signal.
    Prices are whole numbers, so one that differs from the mean of at most ``frame`` prices
    differs by 1 / ``frame`` or more, and rounding cannot make up a crossing.
    """
    apart = F.col("price") - F.col("movingAverage")
    sides = averages.where(F.col("stock").isNotNull() & (F.abs(apart) > 0.5 / frame)).withColumn("_up", apart > 0)
    last = chunked_frame(sides, "stock", ("received_at", "tick_id"), 2, lambda w: {"_before": F.lag("_up").over(w)})
    return last.where(F.col("_up") != F.col("_before")).select(
        "tick_id", "stock", "received_at", "price", "movingAverage", F.when(F.col("_up"), "up").otherwise("down").alias("direction"))


def tick_sessions(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    gap: str = "15 seconds",
    horizon: str | None = OPEN_SESSIONS,
) -> DataStreamWriter:
    """Per stock, activity sessions over distinct ticks by event time (a tick less than
    ``gap`` after the previous one continues its session), kept open in state across
    micro-batches; each batch writes the sessions of the stocks it touched. Sessions that
    ended more than ``horizon`` before the newest tick leave the state; a later tick for
    them starts a part of its own, which ``final_sessions`` joins to them."""
    ticks = tick_files(spark, landing, files_per_trigger).filter(F.col("stock").isNotNull())
    sessions = S.activity_sessions(ticks, "stock", gap, horizon)
    return _batch_sink(sessions, "tick_sessions", sink, checkpoint)


def final_sessions(spark: SparkSession, sink: str, gap: str = "15 seconds") -> DataFrame:
    """The sessions after the stream: every finalised session and the open sessions written
    by the last batch that touched each stock, joined where less than ``gap`` lies between."""
    rows = BatchTable(sink).all_rows(spark)
    last = rows.groupBy("stock").agg(F.max("batch").alias("_last"))
    open_now = rows.filter(~F.col("final")).join(last, "stock").filter(F.col("batch") == F.col("_last"))
    done = rows.filter(F.col("final"))
    cols = ["stock", "session_start", "session_end", "ticks"]
    parts = done.select(*cols).unionByName(open_now.select(*cols))
    in_order = Window.partitionBy("stock").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("session_start") - before >= F.expr(f"INTERVAL {gap}")
    return (
        parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_n", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("stock", "_n")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("ticks").alias("ticks"))
        .select(*cols)
    )


def partial_bars(ticks: DataFrame) -> DataFrame:
    """What the distinct priced ticks of one micro-batch add to the one-minute bars.

    Copies of a tick are in the same file, and a file is read by one batch."""
    order = F.struct("timestamp", "tick_id", "price")
    priced = ticks.filter(F.col("stock").isNotNull() & F.col("price").isNotNull())
    distinct = priced.select("tick_id", "timestamp", "stock", "price").distinct()
    return distinct.groupBy("stock", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.min(order).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"), F.max(order).alias("last"),
        F.count(F.lit(1)).alias("ticks"),
    )


def minute_bars(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """One-minute open/high/low/close bars per stock over distinct priced ticks. Each batch
    writes its part of every bar it has ticks for, and ``current_bars`` folds the parts, so a
    tick revises its bar however late it comes and no state is held."""
    return _batch_sink(tick_files(spark, landing, files_per_trigger), "minute_bars", sink, checkpoint, "append", partial_bars)


def current_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The bars of all ticks that ``minute_bars`` has read so far."""
    folded = BatchTable(sink).all_rows(spark).groupBy("stock", "minute").agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"),
        F.sum("ticks").alias("ticks"),
    )
    return folded.select("stock", "minute", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "ticks")


def ingest_tick_files(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """Landed tick files appended to a parquet table, each file exactly once."""
    return _file_sink(tick_files(spark, landing, files_per_trigger), "ingest_tick_files", sink, checkpoint)


def publish_tick_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    topic: str,
    bootstrap_servers: str = "localhost:9092",
    files_per_trigger: int | None = 1,
    fmt: str = "kafka",
    path: str | None = None,
) -> DataStreamWriter:
    """Landed ticks published as key/value messages (key the stock, value JSON of id,
    time and price) as their files land; at least once across restarts."""
    ticks = tick_files(spark, landing, files_per_trigger)
    messages = kv_messages(ticks, "stock", json_text("tick_id", "timestamp", "price"))
    writer = topic_stream_writer(messages, topic, checkpoint, bootstrap_servers, fmt=fmt)
    if path is not None:
        writer = writer.option("path", path)
    return writer.queryName("publish_tick_stream").trigger(processingTime=TRIGGER_EVERY)


def _grid_files(spark: SparkSession, landing: str, files_per_trigger: int | None) -> DataFrame:
    """The grid revisions landing as parquet files."""
    grids = spark.readStream.schema(G.GRID_SCHEMA)
    if files_per_trigger:
        grids = grids.option("maxFilesPerTrigger", files_per_trigger)
    return grids.parquet(landing)


def stream_grid_cells(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1, threshold: float = 0.0
) -> DataStreamWriter:
    """Grid revisions landing as parquet files, flattened to their positive cells with no
    state across rows, appended to a parquet table."""
    cells = G.filter_above(G.grid_to_cells(_grid_files(spark, landing, files_per_trigger)), "value", threshold)
    return _file_sink(cells, "stream_grid_cells", sink, checkpoint)


def maintain_grid_cells(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """A keyed table at ``target`` with the current cells of every grid, kept in step with the
    revisions that land as parquet files: a higher revision replaces all cells of its grid, any
    other changes nothing, so files may come in any order and more than once. A revision without
    cells leaves a mark in the table; ``current_grid_cells`` reads the cells."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(batch.sparkSession, target, G.newest_checked(batch), ["id"], "rev", G.cells_or_mark)

    return (
        _grid_files(spark, landing, files_per_trigger).writeStream.queryName("maintain_grid_cells")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER_EVERY)
    )


def current_grid_cells(spark: SparkSession, target: str) -> DataFrame:
    """The cells that ``maintain_grid_cells`` holds, with their positions in the matrix."""
    table = read_current(spark, target)
    if table is None:
        raise FileNotFoundError(f"no grid revision was merged into {target}")
    return table.where(F.col("row_index").isNotNull())


def stream_enrich_number_files(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """Uploaded number files enriched line by line as they land, read with a declared
    schema (header checked) instead of inference: a number that is not a 32-bit integer
    reads as NULL, and no file is rejected."""
    lines = csv_stream(spark, landing, NUMBER_FILE_SCHEMA, files_per_trigger, "source_file")
    named = lines.withColumn("name", F.nullif(F.col("name"), F.lit("")))
    out = derive_enriched(named).select("line_id", "source_file", "name", "number", "doubledNumber", "nameUppercase")
    return _file_sink(out, "stream_enrich_number_files", sink, checkpoint)


def continuous_binding(stream: DataFrame, sink_format: str, checkpoint: str, **options: str) -> DataStreamWriter:
    """Ticks bound to the tick record row by row, with no grouping or state, on a
    continuous trigger with a 1 s checkpoint interval. Spark's continuous mode reads
    Kafka and rate sources and writes Kafka, memory, console and foreach sinks."""
    bound = bind_record(stream, TICK_RECORD, renames={"price": "value"})
    return (
        bound.writeStream.format(sink_format)
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(continuous="1 second")
    )


def rate_ticks(spark: SparkSession, rows: int, sink: str, checkpoint: str, rows_per_second: int = 1, stock: str = "msft") -> DataFrame:
    """A live stand-in for the tick feed: ``rows`` rows from Spark's rate source, each with the time
    it was generated, its number as ``value`` and the constant ``stock``, bound to the tick record.
    They go to a per-batch table at ``sink``; the stream stops after the last one. Returns the table."""
    table = BatchTable(sink, lambda batch: tag_literal(bind_record(batch, FEED_RECORD), "stock", stock))
    run_numbered(rate_stream(spark, rows_per_second), rows, table, checkpoint, name="rate_ticks")
    return table.all_rows(spark).drop("batch") if rows else spark.createDataFrame([], "timestamp timestamp, value double, stock string")


def replay_ticks(
    spark: SparkSession, ticks: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], rows_per_second: int = 1
) -> None:
    """Send recorded ticks as a live feed, in the order in which they were received.

    Spark's rate source sets the pace: its rows are numbered and carry the time they were generated
    (``emitted_at``), and each takes along the tick with its number (``seq``). ``write`` gets the
    batches, as in ``foreachBatch``; the stream stops once every tick is sent. Only the part of the
    recording that a batch needs is read for it.
    """
    recorded = bind_record(numbered(ticks, ["received_at", "tick_id"]).drop("received_at"), TICK_RECORD, {"price": "value"}, keep_extra=True)
    path = f"{fresh_dir(spark, 'recorded-ticks')}/ticks"
    recorded.write.parquet(path)
    recorded = spark.read.parquet(path)

    def send(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("value"), F.max("value")).first()
        if low is not None:
            due = recorded.where(F.col("seq").between(low, high))
            write(due.join(batch.select(F.col("value").alias("seq"), F.col("timestamp").alias("emitted_at")), "seq").select(
                "seq", "emitted_at", "tick_id", "timestamp", "stock", "value"), batch_id)

    run_numbered(rate_stream(spark, rows_per_second), recorded.count(), send, checkpoint, name="replay_ticks")


def latest_prices(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = 1
) -> DataStreamWriter:
    """Each micro-batch of landed ticks merged into a table keyed by stock, holding the
    priced tick with the greatest (timestamp, tick_id): a late tick never replaces a
    newer one, and merging a file twice changes nothing."""
    ticks = tick_files(spark, landing, files_per_trigger).filter(
        F.col("stock").isNotNull() & F.col("price").isNotNull()
    )
    cols = ["stock", "tick_id", "timestamp", "price", "received_at"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, target, batch.select(*cols), key=["stock"], order=["timestamp", "tick_id"])

    return (
        ticks.writeStream.queryName("upsert_latest_prices")
        .outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER_EVERY)
    )


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Spark's rate source: ``timestamp`` and a rising ``value``, at wall-clock rate."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def named_sink(
    stream: DataFrame,
    name: str,
    fmt: str = "console",
    mode: str = "update",
    every: str | None = TRIGGER_EVERY,
    checkpoint: str | None = None,
    **options: str,
) -> DataStreamWriter:
    """A named stream writer: ``fmt`` (console by default), output ``mode`` and a
    processing-time trigger; start it and wait with ``awaitTermination``. Console and
    memory sinks gather rows on the driver and suit only small streams."""
    writer = stream.writeStream.queryName(name).format(fmt).outputMode(mode).options(**options)
    if every:
        writer = writer.trigger(processingTime=every)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer
