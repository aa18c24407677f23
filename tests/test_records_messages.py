"""Binding by name, message payloads, compaction and keyed merges, on rows built here."""

from __future__ import annotations

import os

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import messages as M
from tessera.operators.ticks import TICK_RECORD, bind_ticks
from tessera.plans.message_jobs import payload_tables
from tessera.sinks.topics import publish, topic_stream_writer, topic_writer

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_bind_by_name_ignores_case_and_order_and_widens(spark):
    df = spark.createDataFrame([("a", 5, 1, T0)], "STOCK string, Price bigint, tick_id bigint, timestamp timestamp")
    out = bind_ticks(df)
    assert out.columns == ["tick_id", "timestamp", "stock", "value"]
    assert out.schema["value"].dataType == T.DoubleType()
    assert out.first().value == 5.0


def test_tick_record_has_expected_fields():
    assert [f.name for f in TICK_RECORD.fields] == ["tick_id", "timestamp", "stock", "value"]


def test_json_payload_reads_back_exactly(spark):
    ts = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    df = spark.createDataFrame([(1000000000000001, ts, None), (1000000000000002, ts, 7)], "tick_id bigint, timestamp timestamp, price bigint")
    text = [r[0] for r in df.select(M.json_text("tick_id", "timestamp", "price")).collect()]
    back = spark.createDataFrame([(t,) for t in text], "v string").select(
        F.from_json("v", "tick_id bigint, timestamp timestamp, price bigint").alias("j")).select("j.*")
    assert sorted(back.collect()) == sorted(df.collect())
    assert json.loads(text[0])["price"] is None


def test_compaction_with_tombstones(spark):
    rows = [
        (1, "k1", "a", T0), (2, "k1", None, T0 + dt.timedelta(seconds=1)),
        (3, "k2", "b", T0), (4, "k2", "", T0 + dt.timedelta(seconds=2)), (4, "k2", "", T0 + dt.timedelta(seconds=2)),
        (5, None, "z", T0), (6, "k3", "c", T0), (7, "k3", "d", T0), (8, "k1 ", "e", T0),
    ]
    df = spark.createDataFrame(rows, "msg_id bigint, key string, value string, created_at timestamp")
    got = {r.key: (r.msg_id, r.value) for r in M.compact(df).collect()}
    assert got == {"k2": (4, ""), "k3": (7, "d"), "k1 ": (8, "e")}
    counts = {r.key: (r.records, r.distinct_records, r.tombstones) for r in M.key_counts(df).collect()}
    assert counts["k1"] == (2, 2, 1) and counts["k2"] == (3, 2, 0) and counts[None] == (1, 1, 0)


class Recorder:
    """Stands for a table and its writer, and notes every call."""

    def __init__(self):
        self.calls = []
        self.write = self.writeStream = self

    def __getattr__(self, name):
        return lambda *args, **options: self.calls.append((name, args, options)) or self


KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL", "topic": "t1",
    "kafka.partitioner.class": "org.apache.kafka.clients.producer.RoundRobinPartitioner",
}


def test_topic_writers_hand_every_option_to_the_sink():
    batch = topic_writer(Recorder(), "t1", "broker:9092", "SSL")
    assert batch.calls == [("select", ("key", "value"), {}), ("format", ("kafka",), {}), ("options", (), KAFKA_OPTIONS)]
    stream = topic_stream_writer(Recorder(), "t1", "/checkpoint", "broker:9092", "SSL")
    assert stream.calls == [*batch.calls, ("option", ("checkpointLocation", "/checkpoint"), {}), ("outputMode", ("append",), {})]
    keyed = topic_writer(Recorder(), "t1", "broker:9092", "SSL", round_robin=False)
    assert "kafka.partitioner.class" not in keyed.calls[-1][2]


def test_topic_payload(spark, tmp_path):
    df = spark.createDataFrame([("k", None), (None, "v"), ("k", "ü" * 2000)], "key string, value string")
    path = str(tmp_path / "topic")
    publish(df, "t1", fmt="parquet", path=path)
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted(df.collect(), key=str)


#: Made-up payloads: text, and its kind, seq and amount; None where the text is not one whole object.
PAYLOADS = {
    '{"kind":"order","seq":5,"amount":1.5}': ("order", 5, 1.5),
    ' \n{ "amount" : 7, "other" : [1, {"kind": "inner"}], "seq" : -0, "kind" : "ü" }\t\r': ("ü", 0, 7.0),
    '{"kind":5,"seq":"5","amount":"1.5"}': (None, None, None),
    '{"Kind":"x","seq":1.0,"amount":1e2}': (None, None, 100.0),
    '{"kind":null,"seq":9223372036854775807,"amount":null}': (None, 9223372036854775807, None),
    '{"kind":"","seq":9223372036854775808,"amount":12345678901234567890123}': ("", None, 12345678901234567890123.0),
    '{"seq":1e3,"amount":-2.5e-3}': (None, None, -0.0025),
    '{"kind":true,"amount":false}': (None, None, None),
    "{}": (None, None, None),
    **dict.fromkeys([
        "", " ", "plain text", "5", "null", '"text"', '[{"kind":"x"}]', '{"kind":"x"} x', '{"kind":"x"}{"kind":"y"}', '{"kind":"x"}] [', '{"kind":"x"}} {',
        '{"kind":"x"}, "b"', '{"kind":"x"}, "b": 1', '{"kind":"x"},', '{"kind":"x"', "{'kind':'x'}", '{"seq":01}', '{"seq":NaN}', '{"a":1,}', '{"kind":"x"}\u00a0', '\ufeff{"kind":"x"}',
    ]),
}


def test_payloads_load_or_are_set_aside_as_they_are(spark, tmp_path):
    rows = [(n, None if n % 3 else "k", text) for n, text in enumerate(PAYLOADS)] + [(99, "k", None), (100, "k", '{"kind":"a","kind":"a"}')]
    messages = spark.createDataFrame(rows + rows, "msg_id bigint, key string, value string").selectExpr("*", "timestamp_seconds(msg_id) AS created_at")
    loaded, rejected = payload_tables(spark, messages, str(tmp_path / "out"))
    want = {n: (key, *PAYLOADS[text]) for n, key, text in rows if PAYLOADS.get(text)} | {100: ("k", "a", None, None)}
    found = loaded.collect()
    assert len(found) == len(want) and {r.msg_id: (r.key, r.kind, r.seq, r.amount) for r in found} == want
    assert sorted((r.msg_id, r.key, r.value) for r in rejected.collect()) == sorted(
        ((n, key, text) for n, key, text in rows if text is not None and n not in want), key=lambda r: r[0])
