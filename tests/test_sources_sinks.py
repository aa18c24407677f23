"""Plain CSV scans, header checks, previews and named stream sinks, on files built here."""

from __future__ import annotations

import os

import pytest

from tessera.sinks.topics import preview
from tessera.sources.csv_files import csv_scan
from tessera.streaming import jobs as SJ
from tessera.streaming.runs import run_available


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_scan_infers_or_checks_the_header(spark, tmp_path):
    path = str(tmp_path / "lines.csv")
    _write(path, "name,number\nname1,1\nname2,2\nname3,3\nname4,4")
    inferred = csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["string", "int"]
    assert [tuple(r) for r in inferred.collect()] == [(f"name{i}", i) for i in range(1, 5)]
    declared = csv_scan(spark, path, "name STRING, number INT")
    assert declared.count() == 4
    with pytest.raises(Exception, match="(?i)header|schema"):
        csv_scan(spark, path, "number INT, name STRING").collect()


def test_preview_takes_first_rows_in_order(spark):
    df = spark.range(100).selectExpr("99 - id AS id", "repeat('x', 300) AS long_text")
    rows = preview(df, 20, ["id"]).collect()
    assert [r.id for r in rows] == list(range(20)) and len(rows[0].long_text) == 300


def test_named_memory_sink_over_landed_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "t1.csv"), "tick_id,timestamp,stock,price,received_at\n1,2026-03-02T00:00:00.000001Z,msft,5,2026-03-02T00:00:01.000000Z\n")
    stream = SJ.bound_ticks(SJ.tick_files(spark, landing))
    writer = SJ.named_sink(stream, "bound_ticks_preview", fmt="memory", mode="append", every=None,
                           checkpoint=str(tmp_path / "cp"))
    run_available(spark, writer)
    rows = spark.table("bound_ticks_preview").collect()
    assert [(r.tick_id, r.stock, r.value, r.timestamp.microsecond, r.source_file) for r in rows] == [
        (1, "msft", 5.0, 1, "t1.csv")]
