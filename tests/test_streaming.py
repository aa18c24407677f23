"""Stream replays over tick files written here, one landed file per run, including
restarts from the checkpoint and a real idle timeout.

The ticks below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tessera.streaming import jobs as SJ
from tessera.streaming.runs import BatchTable, run_available
from tessera.streaming.state import merge_sessions

HEADER = "tick_id,timestamp,stock,price,received_at\n"


def _tick(tick_id, stock, price, second, received=None):
    ts = f"2026-03-02T00:00:{second:02d}.000000Z"
    rec = f"2026-03-02T00:00:{(received if received is not None else second):02d}.500000Z"
    return f"{tick_id},{ts},{stock},{'' if price is None else price},{rec}\n"


class Landing:
    def __init__(self, root):
        self.root = str(root)
        self.landing = os.path.join(self.root, "landing")
        self.sink = os.path.join(self.root, "sink")
        self.checkpoint = os.path.join(self.root, "checkpoint")
        os.makedirs(self.landing)
        self.n = 0

    def land(self, *ticks):
        self.n += 1
        path = os.path.join(self.landing, f"ticks_{self.n:03d}.csv")
        with open(path, "w") as f:
            f.write(HEADER + "".join(ticks))
        os.utime(path, ns=(0, self.n * 1_000_000_000_000))


def test_first_tick_per_file_and_state_alternation(spark, tmp_path):
    run = Landing(tmp_path)
    files = [
        [_tick(1, "a", 5, 3), _tick(2, "a", 6, 1), _tick(2, "a", 6, 1), _tick(3, "", None, 2)],
        [_tick(4, "a", 7, 9), _tick(5, "b", 8, 8)],
        [_tick(6, "a", 1, 12)],
    ]
    for f in files:
        run.land(*f)
        run_available(spark, SJ.first_tick_per_batch(spark, run.landing, run.sink, run.checkpoint, 1))
    got = {(r.source_file, r.stock): r.tick_id for r in BatchTable(run.sink).all_rows(spark).collect()}
    assert got == {
        ("ticks_001.csv", "a"): 2, ("ticks_001.csv", None): 3,
        ("ticks_002.csv", "a"): 4, ("ticks_002.csv", "b"): 5,
        ("ticks_003.csv", "a"): 6,
    }
    held = {r.key.stock for r in spark.read.format("statestore").load(run.checkpoint).collect()}
    # a: stored, removed, stored; b: stored; the NULL key: stored.
    assert held == {"a", "b", None}


def _brute_average(ticks, frame=50):
    seen, out, per = set(), {}, {}
    for t in sorted(ticks, key=lambda t: (t[4], t[0])):
        if t[0] in seen:
            continue
        seen.add(t[0])
        hist = per.setdefault(t[1], [])
        hist.append(t[2])
        window = [p for p in hist[-frame:] if p is not None]
        out[t[0]] = sum(window) / len(window) if window else None
    return out


def test_arrival_moving_average_across_restarts(spark, tmp_path):
    run = Landing(tmp_path)
    batches = [
        [(1, "a", 10, 0, 1), (2, "a", None, 1, 2), (3, "b", 5, 1, 2)],
        [(4, "a", 20, 2, 3), (2, "a", None, 1, 2), (5, "a", 30, 3, 4)],
        [(6, "b", 7, 5, 6), (7, "a", 40, 4, 7)],
    ]
    for b in batches:
        run.land(*[_tick(i, s, p, sec, rec) for i, s, p, sec, rec in b])
        run_available(spark, SJ.arrival_moving_average(spark, run.landing, run.sink, run.checkpoint, 1, frame=3))
    got = {r.tick_id: r.movingAverage for r in BatchTable(run.sink).latest(spark, ["tick_id"]).collect()}
    want = _brute_average([t for b in batches for t in b], frame=3)
    assert got == pytest.approx(want)


def test_arrival_moving_average_revises_after_a_late_arrival(spark, tmp_path):
    run = Landing(tmp_path)
    batches = [
        [(1, "a", 10, 0, 10), (2, "a", 20, 1, 20)],
        [(3, "a", 40, 2, 15), (4, "a", None, 3, 30)],
        [(5, "a", 80, 4, 5)],
    ]
    for b in batches:
        run.land(*[_tick(i, s, p, sec, rec) for i, s, p, sec, rec in b])
        run_available(spark, SJ.arrival_moving_average(spark, run.landing, run.sink, run.checkpoint, 1, frame=2))
    got = {r.tick_id: r.movingAverage for r in BatchTable(run.sink).latest(spark, ["tick_id"]).collect()}
    assert got == pytest.approx(_brute_average([t for b in batches for t in b], frame=2))


def test_signals_alternate_and_skip_ticks_at_the_average(spark):
    price = [10, 10, 12, None, 9, 9, 11, 11, 7, 30]
    average = [10.0, 10.0, 10.0 + 2 / 3, 10.0, 10.25, 9 + 1e-12, 10.0, 10.5, 8.0, 12.0]
    rows = [(n, stock, n, p, a) for stock in ("a", None) for n, (p, a) in enumerate(zip(price, average))]
    averages = spark.createDataFrame(rows, "tick_id long, stock string, t long, price long, movingAverage double").selectExpr(
        "tick_id", "stock", "timestamp_seconds(t) AS received_at", "price", "movingAverage")
    found = SJ.crossing_signals(averages).orderBy("tick_id").collect()
    assert [(r.tick_id, r.direction) for r in found] == [(4, "down"), (6, "up"), (8, "down"), (9, "up")]


def test_merge_sessions():
    assert merge_sessions([(0, 0, 1), (10, 10, 1), (30, 30, 1)], 15) == [(0, 10, 2), (30, 30, 1)]
    assert merge_sessions([(0, 5, 2), (20, 20, 1), (6, 19, 3)], 15) == [(0, 20, 6)]
    assert merge_sessions([(0, 0, 1), (15, 15, 1)], 15) == [(0, 0, 1), (15, 15, 1)]


def test_sessions_merge_when_a_late_tick_bridges_them(spark, tmp_path):
    run = Landing(tmp_path)
    run.land(_tick(1, "a", 1, 0), _tick(2, "a", 1, 20), _tick(3, "b", 1, 5))
    run_available(spark, SJ.tick_sessions(spark, run.landing, run.sink, run.checkpoint, 1))
    run.land(_tick(4, "a", 1, 10), _tick(4, "a", 1, 10), _tick(5, "a", 1, 50))
    run_available(spark, SJ.tick_sessions(spark, run.landing, run.sink, run.checkpoint, 1))
    got = sorted((r.stock, r.session_start.second, r.session_end.second, r.ticks)
                 for r in SJ.final_sessions(spark, run.sink).collect())
    assert got == [("a", 0, 20, 3), ("a", 50, 50, 1), ("b", 5, 5, 1)]


def test_ingest_resumes_without_repeats(spark, tmp_path):
    run = Landing(tmp_path)
    run.land(_tick(1, " a", 1, 0), _tick(1, " a", 1, 0))
    run_available(spark, SJ.ingest_tick_files(spark, run.landing, run.sink, run.checkpoint, 1))
    run.land(_tick(2, "B", None, 3))
    run_available(spark, SJ.ingest_tick_files(spark, run.landing, run.sink, run.checkpoint, 1))
    rows = spark.read.parquet(run.sink).collect()
    assert sorted((r.tick_id, r.stock, r.price, r.source_file) for r in rows) == [
        (1, " a", 1, "ticks_001.csv"), (1, " a", 1, "ticks_001.csv"), (2, "B", None, "ticks_002.csv")]
    assert {r.timestamp.microsecond for r in rows} == {0}


def test_rate_ticks_carry_the_time_they_were_made(spark, tmp_path):
    begin = dt.datetime.now()
    rows = SJ.rate_ticks(spark, 25, str(tmp_path / "s"), str(tmp_path / "c"), 10).orderBy("value").collect()
    assert [(r.value, r.stock) for r in rows] == [(float(i), "msft") for i in range(25)]
    times = [r.timestamp for r in rows]
    assert times == sorted(times) and times[-1] <= dt.datetime.now() and times[0] >= begin - dt.timedelta(seconds=1)
    assert times[-1] - times[0] >= dt.timedelta(seconds=2)


def test_a_replay_sends_every_tick_once_in_order_of_arrival(spark, tmp_path):
    rows = [(n, None if n % 5 == 0 else "a", n, None if n % 7 == 0 else n * 2, (n * 37) % 50) for n in range(60)]
    rows += rows[:4]  # re-sent copies
    ticks = spark.createDataFrame(rows, "tick_id long, stock string, t long, price long, r long").selectExpr(
        "tick_id", "timestamp_seconds(t) AS timestamp", "stock", "price", "timestamp_seconds(r) AS received_at").repartition(5)
    late = []

    def write(batch, batch_id, table=BatchTable(str(tmp_path / "sent"))):
        late.append(batch.where("emitted_at > current_timestamp()").count())
        table(batch, batch_id)

    SJ.replay_ticks(spark, ticks, str(tmp_path / "checkpoint"), write, 40)
    found = BatchTable(str(tmp_path / "sent")).all_rows(spark).orderBy("seq").collect()
    arrived = sorted(rows, key=lambda r: (r[4], r[0]))
    assert [(r.seq, r.tick_id, r.stock, r.value) for r in found] == [(n, r[0], r[1], r[3] and float(r[3])) for n, r in enumerate(arrived)]
    times = [r.emitted_at for r in found]
    assert times == sorted(times) and not any(late)


def _late(tick_id, stock, price, day, second):
    """A tick of 2 March at ``second`` that arrives ``day`` days later."""
    return f"{tick_id},2026-03-02T00:00:{second:02d}.000000Z,{stock},{price},2026-03-{2 + day:02d}T00:00:{second:02d}.500000Z\n"


def _newer(tick_id, stock, price, day, second):
    return _late(tick_id, stock, price, day, second).replace("2026-03-02", f"2026-03-{2 + day:02d}", 1)


def test_bars_take_ticks_of_any_lateness(spark, tmp_path):
    run = Landing(tmp_path)
    run.land(_late(1, "a", 10, 0, 5), _late(1, "a", 10, 0, 5), _late(2, "a", 30, 0, 50))
    run.land(_newer(3, "a", 7, 5, 0), _late(4, "a", 20, 3, 55), _late(5, "a", 40, 3, 1))
    run_available(spark, SJ.minute_bars(spark, run.landing, run.sink, run.checkpoint, 1))
    bars = sorted((r.minute.day, r.open, r.high, r.low, r.close, r.ticks) for r in SJ.current_bars(spark, run.sink).collect())
    assert bars == [(2, 40, 40, 10, 20, 4), (7, 7, 7, 7, 7, 1)]


def test_sessions_take_ticks_of_any_lateness(spark, tmp_path):
    run = Landing(tmp_path)
    run.land(_late(1, "a", 1, 0, 0), _late(2, "a", 1, 0, 20), _late(3, "a", 1, 0, 50))
    run.land(_newer(4, "a", 1, 5, 0))
    run.land(_late(5, "a", 1, 3, 10), _late(5, "a", 1, 3, 10))
    run_available(spark, SJ.tick_sessions(spark, run.landing, run.sink, run.checkpoint, 1))
    got = sorted((r.session_start.day, r.session_start.second, r.session_end.second, r.ticks) for r in SJ.final_sessions(spark, run.sink).collect())
    assert got == [(2, 0, 20, 3), (2, 50, 50, 1), (7, 0, 0, 1)]


def test_moving_average_takes_arrivals_of_any_lateness(spark, tmp_path):
    run = Landing(tmp_path)
    run.land(_newer(1, "a", 10, 0, 0), _newer(2, "a", 20, 3, 0), _newer(3, "a", 30, 3, 1))
    run.land(_newer(4, "a", 60, 6, 0))
    run.land(_newer(5, "a", 40, 1, 0), _newer(4, "a", 60, 6, 0))
    run_available(spark, SJ.arrival_moving_average(spark, run.landing, run.sink, run.checkpoint, 1, frame=3))
    got = {r.tick_id: r.movingAverage for r in BatchTable(run.sink).latest(spark, ["tick_id"]).collect()}
    assert got == pytest.approx({1: 10, 5: 25, 2: 70 / 3, 3: 30, 4: 110 / 3})


def test_expired_stocks_are_reported_even_if_they_come_back(spark, tmp_path):
    run = Landing(tmp_path)

    def step(*ticks):
        run.land(*ticks)
        run_available(spark, SJ.expired_histories(spark, run.landing, run.sink, run.checkpoint, 1, "5 seconds"))

    step(_tick(1, "a", 1, 0), _tick(2, "a", 2, 1), _tick(3, "b", 9, 2))
    time.sleep(6)
    step(_tick(4, "c", 3, 10))
    step(_tick(5, "a", 4, 20))
    assert {("a", 2), ("b", 1)} <= {(r.stock, r.ticks_dropped) for r in BatchTable(run.sink).all_rows(spark).collect()}


def test_continuous_binding_of_a_live_feed(spark, tmp_path):
    feed = SJ.rate_stream(spark, 20).selectExpr("value as tick_id", "timestamp", "'msft' as stock", "value * 2 as price")
    query = SJ.continuous_binding(feed, "memory", str(tmp_path / "checkpoint")).queryName("bound_live").start()
    time.sleep(8)
    query.stop()
    rows = spark.table("bound_live").collect()
    assert rows and {r.stock for r in rows} == {"msft"} and all(r.value == 2.0 * r.tick_id for r in rows)
    assert sorted(r.tick_id for r in rows) == sorted({r.tick_id for r in rows})
