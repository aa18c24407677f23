"""Keyed stream state with pandas callbacks.

* ``keyed_history``: appends each key's new rows to its history (append-only list state,
  ``transformWithStateInPandas``) and emits them unchanged; a key idle for the timeout
  (processing time) loses its history.
* ``first_per_batch``: per key and micro-batch, the first row of each landed file; the
  stored first row alternates between kept and removed, and a timeout only removes it.
* ``arrival_moving_average``: per key, the mean of each new tick's price with the ticks
  that arrived before it, kept in map state by arrival time.
* ``expired_keys``: the keys whose history was dropped, reported by the timer that drops it.

Keys are hashed over the shuffle like any grouping; all state lives in Spark's state
store and is checkpointed with the query, so a restart carries on where it stopped.
Timestamps are kept in state as integer microseconds, and NULL doubles with an explicit
mask, so that no value changes on its way through pandas.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

TICK_OUT = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("stock", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
HISTORY_STATE = T.StructType(
    [
        T.StructField("tick_id", T.ArrayType(T.LongType())),
        T.StructField("ts_us", T.ArrayType(T.LongType())),
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("value_null", T.ArrayType(T.BooleanType())),
    ]
)
FIRST_OUT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("tick_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
FIRST_STATE = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)
AVERAGE_OUT = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("stock", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("price", T.LongType()),
        T.StructField("movingAverage", T.DoubleType()),
    ]
)
#: A tick as the moving average keeps it.
AVERAGE_ITEM = np.dtype([("recv", "<i8"), ("tick", "<i8"), ("price", "<f8")])


def _micros(ts: pd.Series) -> np.ndarray:
    if getattr(ts.dt, "tz", None) is not None:
        ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
    return ts.astype("datetime64[us]").astype("int64").to_numpy()


def _concat(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def _timeout_ms(duration: str | int) -> int:
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    scale = {
        "ms": 1,
        "millisecond": 1,
        "milliseconds": 1,
        "second": 1000,
        "seconds": 1000,
        "minute": 60_000,
        "minutes": 60_000,
        "hour": 3_600_000,
        "hours": 3_600_000,
        "day": 86_400_000,
        "days": 86_400_000,
    }
    return int(float(amount) * scale[unit])


#: A tick of a history; ``at`` is the time of the micro-batch that added it.
HISTORY_ITEM = T.StructType(
    [
        T.StructField("at", T.LongType()),
        T.StructField("tick_id", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)
HISTORY_LIST = "history"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


class TickHistory(StatefulProcessor):
    """Appends each key's new ticks to a list in state and emits them unchanged.

    The list is append-only state: a batch writes only its new entries, never the
    history again. A processing-time timer, moved on every input, clears the key's state
    after ``idle_ms`` without input. ``max_rows`` keeps only the newest entries.
    """

    def __init__(self, idle_ms: int, max_rows: int | None = None):
        self.idle_ms = idle_ms
        self.max_rows = max_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.items = handle.getListState(HISTORY_LIST, HISTORY_ITEM)
        self.size = handle.getValueState("size", T.StructType([T.StructField("n", T.LongType())]))
        self.timer = handle.getValueState("timer", T.StructType([T.StructField("at", T.LongType())]))

    def _append(self, ticks: pd.DataFrame, at: Iterable[int]) -> None:
        values = [None if pd.isna(v) else float(v) for v in ticks["value"]]
        self.items.appendList(list(zip(at, ticks["tick_id"].astype("int64").tolist(), _micros(ticks["timestamp"]).tolist(), values)))

    def _wait(self, now: int) -> None:
        """Move the timer that ends the history."""
        previous = self.timer.get()
        if previous is not None:
            self.handle.deleteTimer(previous[0])
        self.timer.update((now + self.idle_ms,))
        self.handle.registerTimer(now + self.idle_ms)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Take over what another stream held for the key."""
        self._append(initialState, initialState["at"].astype("int64").tolist())
        if self.timer.get() is None:
            self._wait(timerValues.getCurrentProcessingTimeInMs())

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added, now = 0, timerValues.getCurrentProcessingTimeInMs()
        for chunk in rows:
            if "alive" in chunk:
                chunk = chunk[~chunk["alive"].astype(bool)]
            if chunk.empty:
                continue
            chunk = chunk.sort_values("tick_id", kind="stable")
            self._append(chunk, repeat(now))
            added += len(chunk)
            yield chunk[["tick_id", "timestamp", "stock", "value"]]
        if self.max_rows:
            stored = self.size.get()
            size = (stored[0] if stored else 0) + added
            if size > self.max_rows:
                kept = list(self.items.get())[-self.max_rows :]
                self.items.put([tuple(r) for r in kept])
                size = len(kept)
            self.size.update((size,))
        self._wait(now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.items.clear()
        if self.max_rows:
            self.size.clear()
        self.timer.clear()
        return iter([])

    def close(self) -> None:
        pass


def _sliced(df: DataFrame, key: str, spread: dict[str, int]) -> DataFrame:
    """``df`` with the ``slice`` of its key's history that each tick belongs to."""
    slices = F.coalesce(F.create_map(*[F.lit(x) for pair in spread.items() for x in pair])[F.col(key)], F.lit(1)) if spread else F.lit(1)
    return df.withColumn("slice", F.pmod(F.xxhash64("tick_id"), slices).cast("int"))


def _kept_alive(stream: DataFrame, key: str, spread: dict[str, int]) -> DataFrame:
    """``stream`` with a row ``alive`` for every slice of the spread keys that a task sees, so that all
    slices of a key are idle only when the key is."""
    stream = stream.withColumn("alive", F.lit(False))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            seen = set(batch.column(key).unique().to_pylist()) & set(spread)
            if seen:
                yield pa.RecordBatch.from_pylist([{key: k, "slice": n, "alive": True} for k in seen for n in range(spread[k])], batch.schema)

    return stream.mapInArrow(add, T.StructType([T.StructField(f.name, f.dataType) for f in stream.schema]))


def keyed_history(
    stream: DataFrame,
    key: str = "stock",
    idle_timeout: str | int = "15 seconds",
    max_rows: int | None = None,
    output_mode: str = "update",
    spread: dict[str, int] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Emit each new tick unchanged and append it to its key's history in state.

    The state is an append-only list per key (``max_rows`` keeps only the newest rows
    when set), dropped after ``idle_timeout`` of processing time without input for its
    key. Rows are never revised, so ``output_mode`` may be "update" or "append" (for file
    sinks). List state needs the RocksDB state store, which is selected for the session
    when another provider is configured; it applies to queries started afterwards.

    ``spread`` names keys with very many rows and into how many slices to deal the history of
    each, so that no task gets all of them; slices are joined when the state is read. A key must
    not get fewer slices in a restart. ``history`` (see ``snapshots.stored_history``) starts the
    state with the histories of another stream.
    """
    if spread and max_rows:
        raise ValueError("a history with a limit cannot be spread")
    mode = "Append" if output_mode.lower() == "append" else "Update"
    ticks = _sliced(_with_rocksdb(stream).select("tick_id", "timestamp", "stock", "value"), key, spread or {})
    if spread:
        ticks = _kept_alive(ticks, key, spread)
    initial = None if history is None else _sliced(history, key, spread or {}).groupBy(key, "slice")
    return ticks.groupBy(key, "slice").transformWithStateInPandas(
        TickHistory(_timeout_ms(idle_timeout), max_rows), TICK_OUT, mode, "ProcessingTime", initial
    )


EXPIRED_OUT = T.StructType([T.StructField("stock", T.StringType()), T.StructField("ticks_dropped", T.LongType())])


class ExpiredHistory(TickHistory):
    """Keeps histories like ``TickHistory`` and emits only what its timer drops."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _ in super().handleInputRows(key, rows, timerValues):
            pass
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        dropped = sum(1 for _ in self.items.get())
        super().handleExpiredTimer(key, timerValues, expiredTimerInfo)
        yield pd.DataFrame({"stock": [key[0]], "ticks_dropped": [dropped]})


def expired_keys(stream: DataFrame, key: str = "stock", idle_timeout: str | int = "15 seconds") -> DataFrame:
    """A row for each time a key's history is dropped after ``idle_timeout`` without input, with
    the number of ticks in it. A key that comes back later is reported all the same."""
    return _with_rocksdb(stream).select("tick_id", "timestamp", "stock", "value").groupBy(key).transformWithStateInPandas(
        ExpiredHistory(_timeout_ms(idle_timeout)), EXPIRED_OUT, "Update", "ProcessingTime"
    )


def first_per_batch(stream: DataFrame, key: str = "stock", idle_timeout: str | int = "15 seconds") -> DataFrame:
    """Per key and landed file in each micro-batch, the row with the smallest
    (timestamp, tick_id). A key with no stored row stores its first one with a timer; a
    key with one removes it; a timeout removes it and emits nothing."""
    timeout = _timeout_ms(idle_timeout)

    def update(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = _concat(chunks)
        if rows.empty:
            return
        rows = rows.sort_values(["timestamp", "tick_id"], kind="stable")
        firsts = rows.drop_duplicates("source_file", keep="first")
        if state.exists:
            state.remove()
        else:
            head = firsts.iloc[0]
            state.update((int(head["tick_id"]), int(_micros(firsts["timestamp"].iloc[:1])[0]), head["source_file"]))
            state.setTimeoutDuration(timeout)
        yield firsts[["source_file", "stock", "tick_id", "timestamp", "value"]]

    cols = stream.select("source_file", "stock", "tick_id", "timestamp", "value")
    return cols.groupBy(key).applyInPandasWithState(
        update, FIRST_OUT, FIRST_STATE, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


class ArrivalAverage(StatefulProcessor):
    """Averages each new tick with the ``frame - 1`` ticks of its key that arrived before it.

    The key's ticks lie in map state, one packed entry for each ``bucket_us`` of arrival time.
    A batch reads the buckets its ticks fall into and as many neighbours as the frames reach,
    and writes only the former, so neither grows with the length of the history.
    """

    def __init__(self, frame: int, bucket_us: int):
        self.frame = frame
        self.bucket_us = bucket_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        packed = T.StructType([T.StructField("ticks", T.BinaryType())])
        self.buckets = handle.getMapState("buckets", T.StructType([T.StructField("bucket", T.LongType())]), packed)
        # bucket numbers and their sizes, in order
        self.sizes = handle.getValueState("sizes", packed)

    def _load(self, bucket: int) -> np.ndarray:
        return np.frombuffer(self.buckets.getValue((bucket,))[0], AVERAGE_ITEM)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _concat(rows)
        if new.empty:
            return
        new = new.drop_duplicates("tick_id")
        ticks = np.empty(len(new), AVERAGE_ITEM)
        ticks["recv"], ticks["tick"], ticks["price"] = _micros(new["received_at"]), new["tick_id"], new["price"].astype("float64")
        stored = self.sizes.get()
        sizes = {int(b): int(n) for b, n in np.frombuffer(stored[0], "<i8").reshape(-1, 2)} if stored else {}

        held: dict[int, np.ndarray] = {}
        fresh: set[int] = set()
        bucket_of = ticks["recv"] // self.bucket_us
        for bucket in np.unique(bucket_of).tolist():
            before = self._load(bucket) if bucket in sizes else np.empty(0, AVERAGE_ITEM)
            own = ticks[bucket_of == bucket]
            own = own[~np.isin(own["tick"], before["tick"])]  # a copy arrives with its tick's own time
            held[bucket] = np.sort(np.concatenate([before, own]), order=["recv", "tick"])
            if len(own):
                fresh.update(own["tick"].tolist())
                sizes[bucket] = len(held[bucket])
                self.buckets.updateValue((bucket,), (held[bucket].tobytes(),))
        if not fresh:
            return
        order = sorted(sizes)
        self.sizes.update((np.array([(b, sizes[b]) for b in order], "<i8").tobytes(),))
        for at in [order.index(b) for b in held]:
            for way in (-1, 1):
                near, reach = at + way, 0
                while 0 <= near < len(order) and reach < self.frame - 1:
                    if order[near] not in held:
                        held[order[near]] = self._load(order[near])
                    reach += sizes[order[near]]
                    near += way

        both = np.concatenate([held[b] for b in sorted(held)])
        average = pd.Series(both["price"]).rolling(self.frame, min_periods=1).mean()
        is_new = pd.Series(np.isin(both["tick"], list(fresh)))
        changed = is_new.rolling(self.frame, min_periods=1).max().to_numpy() > 0  # a frame with a new tick in it
        out = both[changed]
        yield pd.DataFrame({
            "tick_id": out["tick"],
            "stock": [key[0]] * len(out),
            "received_at": pd.to_datetime(out["recv"], unit="us", utc=True),
            "price": pd.Series(out["price"]).astype("Int64"),
            "movingAverage": average[changed].to_numpy(),
        })

    def close(self) -> None:
        pass


def _with_rocksdb(stream: DataFrame) -> DataFrame:
    """``stream``, with the session set to the state store that lists, maps and timers need."""
    spark = stream.sparkSession
    if spark.conf.get(STATE_PROVIDER_CONF, "") != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    return stream


def arrival_moving_average(stream: DataFrame, key: str = "stock", frame: int = 50, bucket: str | int = "1 hour") -> DataFrame:
    """Per key, each distinct tick with the mean of the non-NULL prices among it and the
    ``frame - 1`` ticks of its key that arrived before it, by (received_at, tick_id).

    Re-sent ticks (a tick id already seen) are dropped. A tick that lands after later-arriving
    ticks of its key, however late, is slotted into place, and the ticks whose frames it enters
    are emitted again, so the newest row per tick id is exact. ``bucket`` is the span of arrival
    time that one entry of the state holds; it changes the cost and not the result.
    """
    cols = _with_rocksdb(stream).select("tick_id", "stock", "received_at", "price")
    return cols.groupBy(key).transformWithStateInPandas(
        ArrivalAverage(frame, _timeout_ms(bucket) * 1000), AVERAGE_OUT, "Update", "None"
    )


SESSION_OUT = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("ticks", T.LongType()),
        T.StructField("final", T.BooleanType()),
    ]
)
SESSION_STATE = T.StructType(
    [
        T.StructField("start_us", T.ArrayType(T.LongType())),
        T.StructField("end_us", T.ArrayType(T.LongType())),
        T.StructField("ticks", T.ArrayType(T.LongType())),
    ]
)


def merge_sessions(points: list[tuple[int, int, int]], gap_us: int) -> list[tuple[int, int, int]]:
    """Merge (start, end, count) intervals whose distance is below ``gap_us``."""
    merged: list[list[int]] = []
    for start, end, n in sorted(points):
        if merged and start - merged[-1][1] < gap_us:
            merged[-1][1] = max(merged[-1][1], end)
            merged[-1][2] += n
        else:
            merged.append([start, end, n])
    return [tuple(m) for m in merged]


def activity_sessions(stream: DataFrame, key: str = "stock", gap: str | int = "15 seconds", horizon: str | int | None = "1 day") -> DataFrame:
    """Per key, sessions of distinct ticks by event time: a tick less than ``gap`` after
    the previous one continues its session, a longer silence starts a new one.

    The open sessions live in state. Copies of a tick are in the same file, and a file is
    read by one batch, so they are dropped there. A batch that touches a key emits all its
    open sessions (``final`` false), which replace the key's earlier open sessions; sessions
    ending more than ``horizon`` of event time before the newest tick seen for the key are
    emitted once with ``final`` true and leave the state. A tick that comes later still is
    emitted as a session of its own, to be joined with its neighbours when they are read.
    With ``horizon`` None nothing leaves the state.
    """
    gap_us = _timeout_ms(gap) * 1000
    horizon_us = None if horizon is None else _timeout_ms(horizon) * 1000

    def update(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _concat(chunks)
        if rows.empty:
            return
        starts, ends, counts = (list(x) for x in state.get) if state.exists else ([], [], [])
        ts = _micros(rows.drop_duplicates("tick_id")["timestamp"]).tolist()
        sessions = merge_sessions(list(zip(starts, ends, counts)) + [(t, t, 1) for t in ts], gap_us)
        final, open_ = [], sessions
        if horizon_us is not None:
            cutoff = max(e for _, e, _ in sessions) - horizon_us
            final = [s for s in sessions if s[1] < cutoff]
            open_ = [s for s in sessions if s[1] >= cutoff]
        state.update(([s for s, _, _ in open_], [e for _, e, _ in open_], [n for _, _, n in open_]))
        out = [(s, e, n, True) for s, e, n in final] + [(s, e, n, False) for s, e, n in open_]
        frame = pd.DataFrame(out, columns=["s", "e", "ticks", "final"])
        yield pd.DataFrame(
            {
                "stock": [k[0]] * len(frame),
                "session_start": pd.to_datetime(frame["s"], unit="us", utc=True),
                "session_end": pd.to_datetime(frame["e"], unit="us", utc=True),
                "ticks": frame["ticks"].astype("int64"),
                "final": frame["final"].astype(bool),
            }
        )

    cols = stream.select("tick_id", "stock", "timestamp")
    return cols.groupBy(key).applyInPandasWithState(
        update, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
