"""Operators on labelled grids: matrices held in one row with row and column labels.

A grid row carries ``yAxis ARRAY<STRING>`` (row labels), ``xAxis ARRAY<STRING>``
(column labels) and ``value ARRAY<ARRAY<DOUBLE>>``, whose outer index follows yAxis
and inner index follows xAxis. Flattening yields ``size(value) x size(xAxis)`` cells.

Design:

* Flattening is two generators over native expressions (``posexplode`` of the matrix
  rows, then ``inline`` of a ``transform`` over the column labels). It is one narrow
  stage: no shuffle, no Python, and the matrix is not copied onto every cell row.
* Per-grid summaries (totals, peaks, row and column sums, transposition, shape checks)
  are computed inside the row with higher-order functions, so they never explode the
  matrix or shuffle it. Only the small summary rows are de-duplicated by key.
* Shape errors stay errors in ``grid_cells``: a grid with fewer row labels than matrix
  rows, or a matrix row shorter than xAxis, fails the job with an index error instead of
  returning invented cells. Summaries that must skip such grids check the shape first
  with ``shape_status``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import array_len, label_at, padded_zip, positive, usable, zip_labels

GRID_COLUMNS = ["id", "rev", "name", "yAxis", "xAxis", "value", "updated_at"]

# Shape statuses, in the order they are tested.
STATUS_EMPTY = "empty"
STATUS_ERROR = "error"
STATUS_TRIMMED = "trimmed"
STATUS_OK = "ok"

GRID_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rev", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("yAxis", T.ArrayType(T.StringType())),
        T.StructField("xAxis", T.ArrayType(T.StringType())),
        T.StructField("value", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


# ---------------------------------------------------------------------------
# Shape

SHAPE_ERROR = "grid shape error, index out of range: fewer row labels than matrix rows or a matrix row shorter than xAxis"


def shape_status(y: Column | str = "yAxis", x: Column | str = "xAxis", v: Column | str = "value") -> Column:
    """Whether a grid flattens cleanly ('ok'), drops labels or values ('trimmed'),
    yields nothing ('empty') or would fail ('error').

    NULL yAxis, NULL matrix rows, NULL labels and NULL or NaN cells do not change it.
    """
    y, x, v = (F.col(c) if isinstance(c, str) else c for c in (y, x, v))
    nx = F.size(x)
    rows_short = F.exists(v, lambda r: r.isNotNull() & (F.size(r) < nx))
    rows_long = F.exists(v, lambda r: r.isNotNull() & (F.size(r) > nx))
    return (
        F.when(v.isNull() | (F.size(v) == 0) | x.isNull() | (nx == 0), F.lit(STATUS_EMPTY))
        .when((y.isNotNull() & (F.size(y) < F.size(v))) | rows_short, F.lit(STATUS_ERROR))
        .when((y.isNotNull() & (F.size(y) > F.size(v))) | rows_long, F.lit(STATUS_TRIMMED))
        .otherwise(F.lit(STATUS_OK))
    )


def flattens(status: Column) -> Column:
    """True when a grid gives at least one cell and no shape error."""
    return status.isin(STATUS_OK, STATUS_TRIMMED)


def shape_audit(grids: DataFrame) -> DataFrame:
    """One row per distinct (id, rev) with matrix rows, columns, labels and shape status."""
    audited = grids.select(
        "id",
        "rev",
        array_len("value").alias("rows_n"),
        array_len("xAxis").alias("cols_n"),
        array_len("yAxis").alias("labels_n"),
        shape_status().alias("status"),
    )
    # Copies of a grid row give identical summary rows, so a hash distinct suffices.
    return audited.distinct()


# ---------------------------------------------------------------------------
# Flattening


def explode_indexed(df: DataFrame, array_col: str = "value", index_col: str = "idx", item_col: str = "value2") -> DataFrame:
    """One row per array element with its 0-based position, keeping every input column.

    NULL or empty arrays give no rows; a NULL element gives a NULL item.
    """
    return df.select("*", F.posexplode(array_col).alias(index_col, item_col))


def explode_array(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """One row per array element, keeping every input column; structs can then be lifted
    to columns with ``item_col + ".*"``."""
    return df.select("*", F.explode(array_col).alias(item_col))


def matrix_rows(grids: DataFrame) -> DataFrame:
    """One row per matrix row: all grid columns, ``idx`` and the row itself as ``value2``."""
    return explode_indexed(grids, "value", "idx", "value2")


def row_labels(rows: DataFrame) -> DataFrame:
    """Matrix rows with their row label picked from yAxis by 0-based position."""
    return rows.select("id", "rev", "idx", label_at("yAxis", "idx").alias("yAxis"), "value2")


def zipped_rows(rows: DataFrame) -> DataFrame:
    """Matrix rows with each column label paired with the row's value as text."""
    return rows.select("id", "rev", "idx", zip_labels("xAxis", "value2").alias("zipped"))


def padded_rows(rows: DataFrame) -> DataFrame:
    """Matrix rows with labels and values paired by position, the shorter padded with NULL."""
    return rows.select("id", "rev", "idx", padded_zip("xAxis", "value2").alias("zipped"))


def _checked_matrix(y_col: str, x_col: str, value_col: str) -> Column:
    """The matrix of a grid; evaluating it fails when a row or column label has no place in it."""
    wrong = shape_status(y_col, x_col, value_col) == STATUS_ERROR
    return F.when(wrong, F.raise_error(F.lit(SHAPE_ERROR))).otherwise(F.col(value_col))


def grid_to_cells(
    grids: DataFrame,
    y_col: str = "yAxis",
    x_col: str = "xAxis",
    value_col: str = "value",
) -> DataFrame:
    """Flatten every grid into one row per cell: row label, column label, value.

    The other grid columns are carried in their original order, with the three grid
    columns replaced in place by the cell's row label, column label and value. A grid with
    a shape error fails: its shape is checked where the matrix is taken apart, so a filter
    on the cells or an unused column cannot skip the check.
    """
    carried = [c for c in grids.columns if c not in (y_col, x_col, value_col)]
    rows = grids.select(
        *carried,
        F.col(y_col).alias("_y"),
        F.col(x_col).alias("_x"),
        F.posexplode(_checked_matrix(y_col, x_col, value_col)).alias("_i", "_row"),
    )
    row = F.col("_row")
    labelled = rows.select(
        *carried,
        label_at("_y", "_i").alias("_ylabel"),
        F.inline(
            F.transform("_x", lambda x, j: F.struct(x.alias("_xlabel"), row[j].alias("_cell")))
        ),
    )
    out = []
    for c in grids.columns:
        if c == y_col:
            out.append(F.col("_ylabel").alias(y_col))
        elif c == x_col:
            out.append(F.col("_xlabel").alias(x_col))
        elif c == value_col:
            out.append(F.col("_cell").alias(value_col))
        else:
            out.append(F.col(c))
    return labelled.select(*out)


def filter_above(df: DataFrame, column: str = "value", threshold: float = 0.0) -> DataFrame:
    """Rows whose column is strictly above the threshold. NULL fails the test; NaN,
    which Spark orders above every number, passes it."""
    return df.filter(F.col(column) > F.lit(threshold))


def count_cells(grids: DataFrame) -> DataFrame:
    """Number of cells flattening would give, computed without flattening.

    Each grid contributes ``size(value) x size(xAxis)``; a grid whose shape would make
    flattening fail still fails, because its row label and cell lookups are evaluated.
    """
    status = shape_status()
    per_row = (
        F.when(status == STATUS_ERROR, F.raise_error(F.lit(SHAPE_ERROR)))
        .otherwise(F.coalesce(F.size("value"), F.lit(0)).cast("long") * F.coalesce(F.size("xAxis"), F.lit(0)).cast("long"))
    )
    return grids.select(F.when(status == STATUS_EMPTY, F.lit(0).cast("long")).otherwise(per_row).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("count")
    )


# ---------------------------------------------------------------------------
# Per-grid summaries, computed inside the row


def _trimmed_rows(c: Column) -> Column:
    """The matrix rows cut to the column labels (NULL rows stay NULL)."""
    return F.transform("value", lambda r: F.slice(r, 1, c))


def _sum_or_null(arr: Column) -> Column:
    """Sum of an array of doubles, NULL for an empty array."""
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v))


def grid_totals(grids: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per distinct (id, rev): cells it flattens to, positive cells and their total.

    Grids with a shape error are left out; empty grids give 0 cells.
    """
    status = shape_status()
    nx = F.size("xAxis")
    positives = F.flatten(
        F.transform(
            _trimmed_rows(nx),
            lambda r: F.coalesce(F.filter(r, lambda v: positive(v, threshold)), F.array().cast("array<double>")),
        )
    )
    summary = grids.filter(status != STATUS_ERROR).select(
        "id",
        "rev",
        F.when(status == STATUS_EMPTY, F.lit(0).cast("long"))
        .otherwise(F.size("value").cast("long") * nx.cast("long"))
        .alias("cells"),
        F.when(status == STATUS_EMPTY, F.array().cast("array<double>")).otherwise(positives).alias("_pos"),
    )
    return summary.select(
        "id",
        "rev",
        "cells",
        F.size("_pos").cast("long").alias("positive_cells"),
        _sum_or_null(F.col("_pos")).alias("total"),
    ).dropDuplicates(["id", "rev"])


def grid_peaks(grids: DataFrame) -> DataFrame:
    """Per distinct (id, rev): the greatest non-NULL, non-NaN cell with its position
    and labels. Ties go to the smallest row, then the smallest column."""
    nx = F.size("xAxis")
    # Candidates ordered so that array_max picks the greatest value, then the
    # smallest row index, then the smallest column index.
    candidates = F.flatten(
        F.transform(
            _trimmed_rows(nx),
            lambda r, i: F.coalesce(
                F.filter(
                    F.transform(r, lambda v, j: F.struct(v.alias("v"), (-i).alias("ni"), (-j).alias("nj"))),
                    lambda s: usable(s["v"]),
                ),
                F.array().cast("array<struct<v:double,ni:int,nj:int>>"),
            ),
        )
    )
    best = grids.filter(flattens(shape_status())).select(
        "id", "rev", "yAxis", "xAxis", F.array_max(candidates).alias("_best")
    )
    best = best.filter(F.col("_best").isNotNull())
    row_index = (-F.col("_best.ni")).alias("row_index")
    col_index = (-F.col("_best.nj")).alias("col_index")
    return best.select(
        "id",
        "rev",
        row_index,
        col_index,
        F.col("yAxis")[-F.col("_best.ni")].alias("yAxis"),
        F.col("xAxis")[-F.col("_best.nj")].alias("xAxis"),
        F.col("_best.v").alias("value"),
    ).distinct()


def grid_row_totals(grids: DataFrame) -> DataFrame:
    """Per distinct (id, rev) and matrix row: the row label and the sum of its usable
    values within the column labels (NULL if none)."""
    nx = F.size("xAxis")
    rows = grids.filter(flattens(shape_status())).select(
        "id", "rev", "yAxis", F.posexplode(_trimmed_rows(nx)).alias("row_index", "_r")
    )
    usable_vals = F.coalesce(F.filter("_r", usable), F.array().cast("array<double>"))
    return rows.select(
        "id",
        "rev",
        "row_index",
        F.col("yAxis")[F.col("row_index")].alias("yAxis"),
        _sum_or_null(usable_vals).alias("total"),
    ).distinct()


def grid_column_totals(grids: DataFrame) -> DataFrame:
    """Per distinct (id, rev) and labelled column: the sum of its usable values over
    all matrix rows (NULL if none)."""
    nx = F.size("xAxis")

    def column_values(j: Column) -> Column:
        return F.filter(F.transform("value", lambda r: r[j]), usable)

    cols = grids.filter(flattens(shape_status())).select(
        "id",
        "rev",
        F.posexplode(
            F.transform(
                "xAxis",
                lambda x, j: F.struct(x.alias("xAxis"), _sum_or_null(column_values(j)).alias("total")),
            )
        ).alias("col_index", "_c"),
    )
    return cols.select("id", "rev", "col_index", "_c.xAxis", "_c.total").distinct()


def transpose(grids: DataFrame) -> DataFrame:
    """Swap the axes of every grid that flattens: the old xAxis becomes the row labels,
    the first r old row labels become the column labels and value[j][i] = old value[i][j].

    Grids that give no cells or would fail give no rows. Transposing twice gives the
    grid trimmed to its labelled part.
    """
    r = F.size("value")
    c = F.size("xAxis")
    new_x = F.when(F.col("yAxis").isNull(), F.array_repeat(F.lit(None).cast("string"), r)).otherwise(
        F.slice("yAxis", 1, r)
    )
    new_value = F.transform(
        F.sequence(F.lit(0), c - 1),
        lambda j: F.transform(F.col("value"), lambda row: row[j]),
    )
    return grids.filter(flattens(shape_status())).select(
        "id",
        "rev",
        "name",
        F.col("xAxis").alias("yAxis"),
        new_x.alias("xAxis"),
        new_value.alias("value"),
        "updated_at",
    )


def indexed_cells(grids: DataFrame) -> DataFrame:
    """The cells of ``grid_to_cells`` with their positions in the matrix, which tell apart cells
    with equal labels: id, rev, row_index, col_index, name, yAxis, xAxis, value, updated_at."""
    rows = grids.select(
        "id", "rev", "name", "updated_at", F.col("yAxis").alias("_y"), F.col("xAxis").alias("_x"),
        F.posexplode(_checked_matrix("yAxis", "xAxis", "value")).alias("row_index", "_row"))
    row = F.col("_row")
    cells = rows.select(
        "id", "rev", "row_index", "name", label_at("_y", "row_index").alias("yAxis"), "updated_at",
        F.inline(F.transform("_x", lambda x, j: F.struct(j.alias("col_index"), x.alias("xAxis"), row[j].alias("value")))))
    return cells.select("id", "rev", "row_index", "col_index", "name", "yAxis", "xAxis", "value", "updated_at")


def newest_checked(grids: DataFrame) -> DataFrame:
    """The row with the highest rev of each id, copies collapsed. A shape error in any row fails,
    also in one that a newer revision replaces."""
    right = F.when(shape_status() == STATUS_ERROR, F.raise_error(F.lit(SHAPE_ERROR)).cast("int")).otherwise(F.lit(0))
    row = F.struct(*[F.col(c) for c in grids.columns])
    # ranks are compared for every row, so every shape is checked
    return grids.groupBy("id").agg(F.max_by(row, F.struct("rev", right.alias("right"))).alias("_row")).select("_row.*")


def cells_or_mark(grids: DataFrame) -> DataFrame:
    """The indexed cells of ``grids``, and for a grid without cells one row without positions."""
    nothing = lambda kind: F.lit(None).cast(kind)
    marks = grids.where(shape_status() == STATUS_EMPTY).select(
        "id", "rev", nothing("int").alias("row_index"), nothing("int").alias("col_index"), "name", nothing("string").alias("yAxis"),
        nothing("string").alias("xAxis"), nothing("double").alias("value"), "updated_at")
    return indexed_cells(grids).unionByName(marks)


def _changed_cells() -> Column:
    """The cells in which a grid differs from the one in its column ``old``."""
    length = lambda array: F.coalesce(F.size(array), F.lit(0))
    upto = lambda array: F.sequence(F.lit(0), F.greatest(length(array), length(f"old.{array}"), F.lit(1)) - 1)

    def cell(i: Column, j: Column) -> Column:
        inside = lambda prefix: (i < length(f"{prefix}value")) & (j < length(f"{prefix}xAxis"))
        now, before = inside(""), inside("old.")
        value = lambda prefix: F.when(inside(prefix), F.get(F.get(F.col(f"{prefix}value"), i), j))
        label = lambda axis, at: F.when(now, F.get(F.col(axis), at)).otherwise(F.get(F.col(f"old.{axis}"), at))
        change = (
            F.when(now & ~before, "added").when(before & ~now, "removed")
            .when(now & ~value("").eqNullSafe(value("old.")), "changed")
        )
        return F.struct(
            i.alias("row_index"), j.alias("col_index"), label("yAxis", i).alias("yAxis"), label("xAxis", j).alias("xAxis"),
            value("old.").alias("old_value"), value("").alias("new_value"), change.alias("change"))

    row = lambda i: F.filter(F.transform(upto("xAxis"), lambda j: cell(i, j)), lambda c: c["change"].isNotNull())
    return F.flatten(F.transform(upto("value"), row))


def revision_changes(grids: DataFrame) -> DataFrame:
    """For each grid revision after the first of its id, the cells that differ from the
    nearest earlier revision at the same (row index, column index): changed values
    (NULL and NaN compared as values), cells added, and cells removed.

    A revision with no cells counts (its predecessor's cells show as removed); revisions
    whose shape would fail flattening are left out. Grids are shuffled once, by id; each meets
    its predecessor there as a whole, and only the cells that differ become rows.
    """
    revs = grids.select("id", "rev", "yAxis", "xAxis", "value").filter(shape_status() != F.lit(STATUS_ERROR))
    order = Window.partitionBy("id").orderBy("rev")
    old = F.lag(F.struct("rev", "yAxis", "xAxis", "value")).over(order)
    pairs = revs.repartition("id").distinct().withColumn("old", old).filter(F.col("old").isNotNull())
    return pairs.select("id", "rev", F.col("old.rev").alias("prev_rev"), F.inline(_changed_cells()))
