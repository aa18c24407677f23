"""Array column functions used on labelled grids.

All of them are native Catalyst expressions (higher-order functions over arrays), so
they run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_column


def label_at(labels, idx) -> Column:
    """The label at a 0-based position held in another column.

    NULL labels give NULL. A position at or beyond the array's end fails the job with
    an index error (ANSI mode), as a shape error should, rather than inventing a label.
    """
    return as_column(labels)[as_column(idx)]


def zip_labels(labels, values) -> Column:
    """Pair each label with the value at the same position, as two-element text arrays.

    The result has ``size(labels)`` elements; element j is ``[labels[j], text(values[j])]``.
    Values past the last label are dropped. A value array shorter than the labels fails
    with an index error. NULL labels give NULL, NULL values give NULL text per element.
    The text of a double is Spark's canonical spelling, which reads back exactly.
    """
    vals = as_column(values)
    return F.transform(
        as_column(labels),
        lambda x, j: F.array(x, vals[j].cast("string")),
    )


def padded_zip(labels, values, label_field: str = "x", value_field: str = "val") -> Column:
    """Pair labels and values position by position, padding the shorter side with NULL.

    Never fails on length: the result has ``max(size(labels), size(values))`` elements.
    NULL on either side gives NULL.
    """
    zipped = F.arrays_zip(as_column(labels).alias(label_field), as_column(values).alias(value_field))
    return zipped


def pair_to_struct(pair, label_field: str = "x", value_field: str = "val") -> Column:
    """Turn a ``[label, value-text]`` pair back into ``struct<x: STRING, val: DOUBLE>``."""
    p = as_column(pair)
    return F.struct(p[0].alias(label_field), p[1].cast("double").alias(value_field))


def array_len(arr) -> Column:
    """``size`` that gives NULL for a NULL array, whatever the legacy size setting."""
    c = as_column(arr)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(c))


def usable(v: Column) -> Column:
    """True for a cell value that is neither NULL nor NaN."""
    return v.isNotNull() & ~F.isnan(v)


def positive(v: Column, threshold: float = 0.0) -> Column:
    """True for a cell value above ``threshold`` that is not NaN."""
    return (v > F.lit(threshold)) & ~F.isnan(v)
