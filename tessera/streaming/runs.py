"""Running stream queries to completion and an idempotent per-batch table sink.

``run_numbered`` runs a live source for a given number of rows. ``run_available`` drains whatever input exists (``availableNow``) and stops; the same
query started again from its checkpoint carries on with files that landed since. A
processing-time state timeout keeps scheduling empty batches, so while draining, empty
batches are switched off for the session and timeouts fire in batches that have data.

``BatchTable`` is a ``foreachBatch`` sink for update-mode streams: each attempt at a
micro-batch is written to its own folder and readers take one committed attempt per
batch, so a batch replayed after a failure counts once. ``latest`` reads the final state
of the table: per key, the row of the highest batch.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_available(spark: SparkSession, writer: DataStreamWriter, timeout_s: float = 1800.0) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger, wait until it has read all
    input present at start, and stop it. Raises if the query failed or timed out."""
    previous = spark.conf.get(NO_DATA_BATCHES, "true")
    spark.conf.set(NO_DATA_BATCHES, "false")
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_s} s")
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        query.stop()
        spark.conf.set(NO_DATA_BATCHES, previous)
    return query


def run_numbered(
    stream: DataFrame, rows: int, write: Callable[[DataFrame, int], None], checkpoint: str, number: str = "value", name: str | None = None,
    timeout_s: float = 1800.0,
) -> None:
    """Run a live stream whose rows are numbered from 0 by ``number`` until row ``rows - 1`` is written.

    Every batch's rows below ``rows`` are handed to ``write`` with the number of the batch. Started
    again from its checkpoint, the stream goes on where it stopped.
    """
    complete = threading.Event()

    def each(batch: DataFrame, batch_id: int) -> None:
        write(batch.where(F.col(number) < rows), batch_id)
        highest = batch.agg(F.max(number)).first()[0]
        if highest is not None and highest >= rows - 1:
            complete.set()

    if rows <= 0:
        return
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    query = (writer.queryName(name) if name else writer).start()
    until = time.monotonic() + timeout_s
    try:
        while not complete.wait(0.1):
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            if time.monotonic() > until:
                raise TimeoutError(f"the stream did not send {rows} rows within {timeout_s} s")
    finally:
        query.stop()


class BatchTable:
    """A ``foreachBatch`` target that keeps each micro-batch's rows in its own folder.

    Every attempt at a batch writes a new ``batch=<id>/attempt=<n>`` folder and nothing is
    ever overwritten or deleted; readers take, per batch, the latest attempt whose write
    committed, so a batch replayed after a failure replaces its earlier attempt instead of
    duplicating it. ``prepare`` turns a batch into the rows to keep.
    """

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        batch = self.prepare(batch) if self.prepare else batch
        batch.write.mode("errorifexists").parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")

    def committed(self, spark: SparkSession) -> list[str]:
        """The folder of the latest committed attempt of every batch."""
        jvm = spark.sparkContext._jvm
        Path = jvm.org.apache.hadoop.fs.Path
        root = Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        chosen = []
        for batch in fs.listStatus(root):
            if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
                continue
            attempts = [
                a.getPath()
                for a in fs.listStatus(batch.getPath())
                if a.isDirectory() and a.getPath().getName().startswith("attempt=") and fs.exists(Path(a.getPath(), "_SUCCESS"))
            ]
            if attempts:
                best = max(attempts, key=lambda p: int(p.getName().split("=", 1)[1]))
                chosen.append(best.toString())
        return chosen

    def all_rows(self, spark: SparkSession) -> DataFrame:
        paths = self.committed(spark)
        if not paths:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return spark.read.option("basePath", self.path).parquet(*paths).drop("attempt")

    def latest(self, spark: SparkSession, key: list[str]) -> DataFrame:
        """Per key, the row written by the highest batch."""
        rows = self.all_rows(spark)
        cols = [c for c in rows.columns if c != "batch" and c not in key]
        best = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
        return best.select(*key, "_r.*")
