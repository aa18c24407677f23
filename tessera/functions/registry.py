"""The column functions registered by name, for SQL text and ``call_function``.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), so Spark inlines
their bodies into the calling plan: they run in whole-stage generated code, with no
Python and no boxing, unlike opaque user-defined functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name, parameters, return type and body of each registered function.
FUNCTIONS = [
    ("double_int", "n INT", "INT", "shiftleft(n, 1)"),
    ("uppercase", "s STRING", "STRING", "upper(s)"),
    # the same two under the names that jobs over uploaded lines call
    ("columnDoubleUdf", "n INT", "INT", "shiftleft(n, 1)"),
    ("columnUppercase", "s STRING", "STRING", "upper(s)"),
    ("label_at", "labels ARRAY<STRING>, i INT", "STRING", "labels[i]"),
    (
        "zip_labels",
        "labels ARRAY<STRING>, vals ARRAY<DOUBLE>",
        "ARRAY<ARRAY<STRING>>",
        "transform(labels, (x, j) -> array(x, CAST(vals[j] AS STRING)))",
    ),
    (
        "pair_to_struct",
        "pair ARRAY<STRING>",
        "STRUCT<x: STRING, val: DOUBLE>",
        "named_struct('x', pair[0], 'val', CAST(pair[1] AS DOUBLE))",
    ),
]


def register_functions(spark: SparkSession) -> list[str]:
    """Register every function for this session; returns their names."""
    for name, params, returns, body in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return [f[0] for f in FUNCTIONS]
