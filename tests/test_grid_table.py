"""The table of current cells against a hand-written replay of grid revisions.

The grids below are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from tessera.operators.grids import GRID_SCHEMA
from tessera.plans import grid_jobs
from tessera.streaming import jobs as SJ
from tessera.streaming.runs import run_available


def grid(grid_id, rev, matrix, y=("a", "b", "b"), x=("1", None)):
    return (grid_id, rev, f"grid {grid_id}", y and list(y), x and list(x), matrix, None)


REVISIONS = [
    grid(1, 1, [[1.0, 2.0], [3.0, 4.0]]), grid(1, 2, [[0.0, None]]),  # the newer one is smaller
    grid(2, 1, [[1.0, 1.0]]), grid(2, 3, []),  # the newest has no cells
    grid(2, 2, [[5.0, 5.0], [6.0, 6.0]]),
    grid(3, 7, [[float("inf"), -1.0], None]), grid(4, 1, None), grid(5, 1, [[1.0, 2.0]], x=None),
]


def expected(revisions):
    newest = {}
    for r in revisions:
        if r[0] not in newest or r[1] > newest[r[0]][1]:
            newest[r[0]] = r
    return sorted(
        ((i, rev, row, col, name, y[row], label, cells[col] if cells else None)
         for i, rev, name, y, x, matrix, _ in newest.values() for row, cells in enumerate(matrix or []) for col, label in enumerate(x or [])),
        key=lambda c: (c[0], c[2], c[3]))


def cells_of(spark, target):
    return [tuple(r)[:8] for r in SJ.current_grid_cells(spark, target).orderBy("id", "row_index", "col_index").collect()]


class Landing:
    def __init__(self, spark, root):
        self.spark, self.root, self.n = spark, str(root), 0
        os.makedirs(f"{self.root}/landing")

    def merge(self, *files):
        """Land each list of revisions as a file and run the job to its end."""
        for revisions in files:
            self.n += 1
            self.spark.createDataFrame(revisions, GRID_SCHEMA).coalesce(1).write.parquet(f"{self.root}/file{self.n}")
            part = next(f for f in os.listdir(f"{self.root}/file{self.n}") if f.startswith("part-"))
            os.rename(f"{self.root}/file{self.n}/{part}", f"{self.root}/landing/{self.n}.parquet")
            os.utime(f"{self.root}/landing/{self.n}.parquet", ns=(0, self.n * 10**12))
        run_available(self.spark, SJ.maintain_grid_cells(self.spark, f"{self.root}/landing", f"{self.root}/table", f"{self.root}/checkpoint"))


def test_a_shape_error_fails_even_in_a_replaced_revision(spark, tmp_path):
    with pytest.raises(Exception, match="shape error"):
        Landing(spark, tmp_path).merge([grid(1, 1, [[1.0]]), grid(1, 2, [[1.0, 2.0]])])


def test_storing_cells_of_an_empty_table_counts_none(spark, tmp_path):
    spark.createDataFrame([], GRID_SCHEMA).write.parquet(f"{tmp_path}/grids.parquet")
    assert [tuple(r) for r in grid_jobs.store_positive_cells(spark, str(tmp_path)).collect()] == [(0, 0)]


def test_stored_cells_are_the_positive_ones(spark, odd_dir, tmp_path):
    output = str(tmp_path / "cells")
    row = grid_jobs.store_positive_cells(spark, odd_dir, output).first()
    assert row["count"] == grid_jobs.grid_cell_count(spark, odd_dir).first()[0]
    stored, shown = spark.read.parquet(output), grid_jobs.positive_grid_cells(spark, odd_dir)
    assert row["stored"] == stored.count() and stored.exceptAll(shown).isEmpty() and shown.exceptAll(stored).isEmpty()
