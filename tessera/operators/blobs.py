"""Connected regions of positive cells in each grid: the shapes drawn on a board.

Each grid is one row and a board is small, so the search runs inside the row: a
vectorised (Arrow-batched) pandas UDF walks the cells of each matrix in row-major
order and floods each unvisited positive cell's region through edge neighbours. No
cell is exploded, nothing is shuffled but the de-duplication by (id, rev), and no
grid ever meets another.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.grids import flattens, shape_status

BLOB_FIELDS = T.StructType(
    [
        T.StructField("blob", T.IntegerType()),
        T.StructField("cells", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("top_row", T.IntegerType()),
        T.StructField("left_col", T.IntegerType()),
    ]
)


def _is_positive(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v)) and v > 0


def find_blobs(matrix, ncols: int) -> list[dict]:
    """Edge-connected regions of positive cells of ``matrix`` within ``ncols`` columns.

    Regions are numbered from 1 in the row-major order of their first cell. Each
    region reports its size, value total, smallest row and smallest column.
    """
    if matrix is None:
        return []
    rows = [list(r)[:ncols] if r is not None else [] for r in matrix]
    pos = {(i, j): float(v) for i, r in enumerate(rows) for j, v in enumerate(r) if _is_positive(v)}
    seen: set[tuple[int, int]] = set()
    found = []
    for start in sorted(pos):
        if start in seen:
            continue
        seen.add(start)
        stack = [start]
        cells, total, left = 0, 0.0, start[1]
        while stack:
            i, j = stack.pop()
            cells += 1
            total += pos[(i, j)]
            left = min(left, j)
            for nb in ((i - 1, j), (i + 1, j), (i, j - 1), (i, j + 1)):
                if nb in pos and nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        found.append(
            {"blob": len(found) + 1, "cells": cells, "total": total, "top_row": start[0], "left_col": left}
        )
    return found


@F.pandas_udf(T.ArrayType(BLOB_FIELDS))
def _blobs_udf(value: pd.Series, ncols: pd.Series) -> pd.Series:
    return pd.Series([find_blobs(m, int(c)) for m, c in zip(value, ncols)])


def grid_blobs(grids: DataFrame) -> DataFrame:
    """One row per blob of each distinct (id, rev) that flattens: id, rev, blob, cells,
    total, top_row, left_col."""
    usable = grids.select("id", "rev", "yAxis", "xAxis", "value").filter(flattens(shape_status()))
    found = usable.select("id", "rev", F.inline(_blobs_udf("value", F.size("xAxis"))))
    # Copies of a grid row give identical blobs; de-duplicating the small blob rows
    # shuffles far less than de-duplicating whole matrices first.
    return found.select("id", "rev", "blob", "cells", "total", "top_row", "left_col").dropDuplicates(
        ["id", "rev", "blob"]
    )
