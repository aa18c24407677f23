"""Numbers of rows against their sorted order."""

from __future__ import annotations

import random

from tessera.operators.numbering import numbered


def test_rows_are_numbered_in_order_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(30)]), n) for n in range(3000)]
    found = numbered(spark.createDataFrame(rows, "a int, b int").repartition(7), ["a", "b"]).orderBy("seq").collect()
    assert [r.seq for r in found] == list(range(3000))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_an_empty_table_has_no_numbers(spark):
    assert numbered(spark.createDataFrame([], "a int"), ["a"]).count() == 0
