"""Message payloads read back exactly: the values parsed from the JSON text equal the
source rows, compared with DuckDB over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import grid_jobs, tick_jobs
from tests.sql_check import assert_matches


def test_positive_cell_messages_round_trip(spark, odd_dir):
    messages = grid_jobs.publish_positive_cells(spark, odd_dir)
    back = messages.select(
        F.col("key").cast("bigint").alias("id"),
        F.from_json("value", "rev INT, yAxis STRING, xAxis STRING, value DOUBLE").alias("j"),
    ).select("id", "j.rev", "j.yAxis", "j.xAxis", "j.value")
    latest = grid_jobs.GRID_CELLS_SQL.replace("FROM grids", f"FROM ({grid_jobs.LATEST_GRID_VERSIONS_SQL})")
    sql = f"SELECT id, rev, yAxis, xAxis, value FROM ({latest}) WHERE value > 0"
    assert_matches(back, sql, odd_dir, places=12)


def test_tick_messages_round_trip(spark, odd_dir):
    messages = tick_jobs.tick_messages(spark, odd_dir)
    back = messages.select(
        F.col("key").alias("stock"),
        F.from_json("value", "tick_id BIGINT, timestamp TIMESTAMP, price BIGINT").alias("j"),
    ).select("stock", "j.tick_id", "j.timestamp", "j.price")
    assert_matches(back, "SELECT stock, tick_id, timestamp, price FROM ticks", odd_dir)
    raw = [r.value for r in messages.limit(50).collect()]
    assert all('"price":' in v for v in raw)
