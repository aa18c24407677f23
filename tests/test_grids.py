"""Grid flattening and per-grid summaries on small grids built here, plus laws checked
against a brute-force flattening in Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import grids as G
from tessera.operators.blobs import find_blobs, grid_blobs

WHEN = dt.datetime(2026, 3, 2, 12, 0, 0)
COLS = list("ABCDE")
POSITIVE = {
    "1": {"C": 0.2, "E": 0.1},
    "3": {"B": 0.1, "D": 0.1},
    "5": {"C": 0.3, "E": 0.4},
    "7": {"A": 0.2, "C": 0.2},
    "9": {"D": 0.2},
    "10": {"B": 0.05, "D": 0.06},
}


def sample_grid():
    rows = [str(i) for i in range(1, 11)]
    value = [[POSITIVE.get(r, {}).get(c, 0.0) for c in COLS] for r in rows]
    return (1, 1, "sample", rows, COLS, value, WHEN)


def grids_df(spark, rows):
    return spark.createDataFrame(rows, G.GRID_SCHEMA)


def one(y, x, v, id_=7):
    return (id_, 1, "g", y, x, v, WHEN)


def test_sample_grid_flattens_to_fifty_cells(spark):
    cells = G.grid_to_cells(grids_df(spark, [sample_grid()]))
    assert cells.count() == 50
    assert cells.columns == ["id", "rev", "name", "yAxis", "xAxis", "value", "updated_at"]
    positive = G.filter_above(cells).collect()
    assert len(positive) == 11
    assert math.isclose(sum(r.value for r in positive), 1.91)
    assert {(r.yAxis, r.xAxis) for r in positive} == {(y, x) for y, d in POSITIVE.items() for x in d}
    assert G.count_cells(grids_df(spark, [sample_grid()])).first()["count"] == 50


def test_sample_grid_totals(spark):
    row = G.grid_totals(grids_df(spark, [sample_grid(), sample_grid()])).collect()
    assert len(row) == 1
    assert (row[0].cells, row[0].positive_cells) == (50, 11)
    assert math.isclose(row[0].total, 1.91)


@pytest.mark.parametrize(
    "y,x,v,expected",
    [
        (["r"], ["A"], [[1.0, 2.0]], [("r", "A", 1.0)]),
        (["r", "s"], ["A"], [[1.0]], [("r", "A", 1.0)]),
        (["r"], ["A"], None, []),
        (["r"], ["A"], [], []),
        (["r"], None, [[1.0]], []),
        (["r"], [], [[1.0]], []),
        (["r"], ["A"], [[None]], [("r", "A", None)]),
        (["r"], ["A"], [None], [("r", "A", None)]),
        (None, ["A"], [[1.0]], [(None, "A", 1.0)]),
        ([None], [None], [[1.0]], [(None, None, 1.0)]),
        (["r"], ["A", "A"], [[1.0, 2.0]], [("r", "A", 1.0), ("r", "A", 2.0)]),
    ],
)
def test_edge_shapes(spark, y, x, v, expected):
    cells = G.grid_to_cells(grids_df(spark, [one(y, x, v)]))
    assert sorted(((r.yAxis, r.xAxis, r.value) for r in cells.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("y,x,v", [(["r"], ["A", "B"], [[1.0]]), (["r"], ["A"], [[1.0], [2.0]])])
def test_shape_errors_fail(spark, y, x, v):
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX|index"):
        G.grid_to_cells(grids_df(spark, [one(y, x, v)])).collect()
    with pytest.raises(Exception):
        G.count_cells(grids_df(spark, [one(y, x, v)])).collect()


def test_nan_passes_positive_filter(spark):
    cells = G.filter_above(G.grid_to_cells(grids_df(spark, [one(["r"], ["A", "B", "C"], [[float("nan"), -1.0, 0.0]])])))
    got = cells.collect()
    assert len(got) == 1 and math.isnan(got[0].value)


def test_shape_audit_statuses(spark):
    rows = [
        one(["r"], ["A"], [[1.0]], 1),
        one(["r", "s"], ["A"], [[1.0]], 2),
        one(["r"], ["A"], [[1.0, 2.0]], 3),
        one(["r"], ["A", "B"], [[1.0]], 4),
        one(["r"], [], [[1.0]], 5),
        one(None, ["A"], [[1.0], None], 6),
    ]
    got = {r.id: (r.status, r.rows_n, r.cols_n, r.labels_n) for r in G.shape_audit(grids_df(spark, rows)).collect()}
    assert got == {
        1: ("ok", 1, 1, 1),
        2: ("trimmed", 1, 1, 2),
        3: ("trimmed", 1, 1, 1),
        4: ("error", 1, 2, 1),
        5: ("empty", 1, 0, 1),
        6: ("ok", 2, 1, None),
    }


def _brute_cells(grid):
    _, _, _, y, x, v, _ = grid
    out = []
    for i, row in enumerate(v or []):
        for j, label in enumerate(x or []):
            out.append((i, j, None if y is None else y[i], label, None if row is None else row[j]))
    return out


def test_peaks_row_and_column_totals_match_brute_force(spark):
    grid = one(["a", "b", "c"], ["X", "Y"], [[1.0, 5.0, 9.0], None, [5.0, float("nan"), 3.0]], 3)
    df = grids_df(spark, [grid, grid])
    cells = [c for c in _brute_cells(grid) if c[4] is not None and not math.isnan(c[4])]
    best = max(cells, key=lambda c: (c[4], -c[0], -c[1]))
    peak = G.grid_peaks(df).collect()
    assert len(peak) == 1
    assert (peak[0].row_index, peak[0].col_index, peak[0].yAxis, peak[0].xAxis, peak[0].value) == (
        best[0], best[1], best[2], best[3], best[4])
    rows = {r.row_index: (r.yAxis, r.total) for r in G.grid_row_totals(df).collect()}
    assert rows == {0: ("a", 6.0), 1: ("b", None), 2: ("c", 5.0)}
    cols = {r.col_index: (r.xAxis, r.total) for r in G.grid_column_totals(df).collect()}
    assert cols == {0: ("X", 6.0), 1: ("Y", 5.0)}


def test_transpose_law(spark):
    grid = one(["a", "b", "c"], ["X", "Y"], [[1.0, 2.0, 7.0], [3.0, 4.0], None], 4)
    df = grids_df(spark, [grid])
    t = G.transpose(df)
    swapped = {(r.xAxis, r.yAxis, r.value) for r in G.grid_to_cells(df).collect()}
    again = {(r.yAxis, r.xAxis, r.value) for r in G.grid_to_cells(t).collect()}
    assert swapped == again
    twice = G.transpose(t).first()
    assert twice.yAxis == ["a", "b", "c"] and twice.xAxis == ["X", "Y"]
    assert twice.value == [[1.0, 2.0], [3.0, 4.0], [None, None]]


def test_zip_and_padded_zip(spark):
    df = G.matrix_rows(grids_df(spark, [one(["r"], ["A", "B"], [[0.0001, None, 3.0]])]))
    z = G.zipped_rows(df).first().zipped
    assert [p[0] for p in z] == ["A", "B"] and float(z[0][1]) == 0.0001 and z[1][1] is None
    p = G.padded_rows(df).first().zipped
    assert [(e.x, e.val) for e in p] == [("A", 0.0001), ("B", None), (None, 3.0)]


def brute_blobs(matrix, ncols):
    cells = {(i, j): v for i, r in enumerate(matrix) if r for j, v in enumerate(r[:ncols])
             if v is not None and not math.isnan(v) and v > 0}
    label = {c: c for c in cells}

    def find(c):
        while label[c] != c:
            c = label[c]
        return c

    for (i, j) in cells:
        for nb in ((i + 1, j), (i, j + 1)):
            if nb in cells:
                label[find(nb)] = find((i, j))
    groups = {}
    for c in sorted(cells):
        groups.setdefault(find(c), []).append(c)
    ordered = sorted(groups.values(), key=lambda g: min(g))
    return [(n + 1, len(g), sum(cells[c] for c in g), min(c[0] for c in g), min(c[1] for c in g))
            for n, g in enumerate(ordered)]


def test_blobs_match_union_find(spark):
    import random

    rnd = random.Random(5)
    grids = []
    for gid in range(30):
        r, c = rnd.randint(1, 9), rnd.randint(1, 7)
        m = [[rnd.choice([0.0, 0.0, 1.5, 2.0, -1.0, None]) for _ in range(c + rnd.randint(0, 1))] for _ in range(r)]
        grids.append((gid, 1, "g", [str(i) for i in range(r)], [str(j) for j in range(c)], m, WHEN))
    got = {}
    for row in grid_blobs(grids_df(spark, grids)).collect():
        got.setdefault(row.id, []).append((row.blob, row.cells, row.total, row.top_row, row.left_col))
    for gid, _, _, _, x, m, _ in grids:
        want = brute_blobs(m, len(x))
        have = sorted(got.get(gid, []))
        assert [(a, b, round(t, 9), d, e) for a, b, t, d, e in have] == [
            (a, b, round(t, 9), d, e) for a, b, t, d, e in want]
    # A U-shape is one blob whose left column is not that of its first cell.
    u = find_blobs([[0.0, 1.0], [0.0, 1.0], [1.0, 1.0]], 2)
    assert u == [{"blob": 1, "cells": 4, "total": 4.0, "top_row": 0, "left_col": 0}]


def test_flattening_plan_has_no_shuffle_or_python(spark):
    cells = G.grid_to_cells(grids_df(spark, [sample_grid()]))
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_on_id_reaches_scan(spark, tmp_path):
    path = str(tmp_path / "g")
    grids_df(spark, [sample_grid()]).write.parquet(path)
    cells = G.grid_to_cells(spark.read.parquet(path)).filter(F.col("id") == 1)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    assert "EqualTo(id,1)" in pushed


def test_registered_functions_in_sql(spark):
    from tessera.functions.registry import register_functions

    register_functions(spark)
    row = spark.sql(
        "SELECT double_int(2147483647) AS d, uppercase('straße') AS u, label_at(array('a','b'), 1) AS l, "
        "zip_labels(array('A','B'), array(1.5D, 2.0D, 3.0D)) AS z, pair_to_struct(array('A', '0.25')) AS p"
    ).first()
    assert row.d == -2 and row.u == "STRASSE" and row.l == "b"
    assert row.z == [["A", "1.5"], ["B", "2.0"]] and (row.p.x, row.p.val) == ("A", 0.25)
    plan = spark.sql("SELECT double_int(CAST(id AS INT)) FROM range(3)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_chain_equals_one_step_flattening(spark):
    from tessera.functions.arrays import pair_to_struct

    df = grids_df(spark, [sample_grid(), one(["r", "s"], ["A", "B"], [[1.0, None], [0.0001, -2.0]], 9)])
    chain = G.explode_array(G.zipped_rows(G.matrix_rows(df)), "zipped", "pair").select(
        "id", "idx", pair_to_struct("pair").alias("c")).select("id", "idx", "c.x", "c.val")
    labels = G.row_labels(G.matrix_rows(df)).select("id", "idx", "yAxis")
    chained = {(r.id, r.yAxis, r.x, r.val) for r in chain.join(labels, ["id", "idx"]).collect()}
    direct = {(r.id, r.yAxis, r.xAxis, r.value) for r in G.grid_to_cells(df).collect()}
    assert chained == direct


def test_revision_changes(spark):
    nan = float("nan")
    rows = [
        (5, 1, "g", ["r", "s"], ["A", "B"], [[1.0, 2.0], [3.0, nan]], WHEN),
        (5, 2, "g", ["r", "s", "t"], ["A", "B"], [[1.0, 9.0], [3.0, nan], [4.0, None]], WHEN),
        (5, 2, "g", ["r", "s", "t"], ["A", "B"], [[1.0, 9.0], [3.0, nan], [4.0, None]], WHEN),
        (5, 4, "g", ["r"], ["A"], [], WHEN),
        (5, 5, "g", ["r"], ["A", "B"], [[1.0]], WHEN),
        (6, 1, "h", ["r"], ["A"], [[1.0]], WHEN),
    ]

    def norm(v):
        return "nan" if v is not None and math.isnan(v) else v

    got = sorted(
        (r.rev, r.prev_rev, r.row_index, r.col_index, r.yAxis, r.xAxis, str(norm(r.old_value)), str(norm(r.new_value)), r.change)
        for r in G.revision_changes(grids_df(spark, rows)).collect()
    )
    want = sorted([
        (2, 1, 0, 1, "r", "B", "2.0", "9.0", "changed"),
        (2, 1, 2, 0, "t", "A", "None", "4.0", "added"),
        (2, 1, 2, 1, "t", "B", "None", "None", "added"),
        (4, 2, 0, 0, "r", "A", "1.0", "None", "removed"),
        (4, 2, 0, 1, "r", "B", "9.0", "None", "removed"),
        (4, 2, 1, 0, "s", "A", "3.0", "None", "removed"),
        (4, 2, 1, 1, "s", "B", "nan", "None", "removed"),
        (4, 2, 2, 0, "t", "A", "4.0", "None", "removed"),
        (4, 2, 2, 1, "t", "B", "None", "None", "removed"),
    ])
    # Revision 5 has a matrix row shorter than its column labels, so it would fail
    # flattening and is not compared.
    assert got == want


def test_a_filter_does_not_hide_a_shape_error(spark):
    rows = [(1, 1, "short labels", ["a"], ["x"], [[5.0], [0.0]], None)]
    cells = G.grid_to_cells(spark.createDataFrame(rows, G.GRID_SCHEMA))
    with pytest.raises(Exception, match="shape error"):
        G.filter_above(cells).collect()
    with pytest.raises(Exception, match="shape error"):
        cells.select("value").collect()
