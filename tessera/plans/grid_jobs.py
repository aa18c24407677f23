"""Jobs over ``grids``: labelled matrices (heat-map boards) with revisions.

Flattening is one narrow stage (two generators over native expressions); per-grid
summaries are computed inside the grid row and only small summary rows are shuffled.
Jobs over "the newest revision of every grid" first fold the table by id with ``max_by``,
which reads the table once and sends at most one row per grid and task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import pair_to_struct, positive
from tessera.operators import grids as G
from tessera.operators.blobs import grid_blobs as _grid_blobs
from tessera.session import fresh_dir
from tessera.sinks.keyed_table import merge_by_key
from tessera.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]
# The grid columns that flattening reads.
CELL_COLUMNS = ["yAxis", "xAxis", "value"]


def _grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grids")


def newest_revisions(grids: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The row with the highest rev of each id, copies collapsed, without writing.

    Only ``columns`` (all by default) are carried through the fold, so the scan reads no
    others."""
    if columns:
        grids = grids.select(*dict.fromkeys(["id", "rev", *columns]))
    row = F.struct(*[F.col(c) for c in grids.columns])
    return grids.groupBy("id").agg(F.max_by(row, F.col("rev")).alias("_row")).select("_row.*")


# SQL over the same tables that states each job's result (DuckDB dialect, 1-based lists).

GRID_CELLS_SQL = """
WITH r AS (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids),
     c AS (SELECT *, unnest(generate_series(1, len(xAxis))) AS j FROM r)
SELECT id, rev, name, yAxis[i] AS yAxis, xAxis[j] AS xAxis, value[i][j] AS value, updated_at
FROM c
"""

POSITIVE_GRID_CELLS_SQL = f"SELECT * FROM ({GRID_CELLS_SQL}) WHERE value > 0"

GRID_CELL_COUNT_SQL = """
SELECT CAST(coalesce(sum(coalesce(len(value), 0) * coalesce(len(xAxis), 0)), 0) AS BIGINT) AS count
FROM grids
"""

GRID_MATRIX_ROWS_SQL = """
SELECT id, rev, name, yAxis, xAxis, value, updated_at, CAST(i - 1 AS INTEGER) AS idx, value[i] AS value2
FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids)
"""

GRID_ROW_LABELS_SQL = """
SELECT id, rev, CAST(i - 1 AS INTEGER) AS idx, yAxis[i] AS yAxis, value[i] AS value2
FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids)
"""

GRID_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT id, rev FROM grids),
     cells AS (SELECT DISTINCT ON (id, rev, i, j) id, rev, i, j, value[i][j] AS v
               FROM (SELECT *, unnest(generate_series(1, len(xAxis))) AS j
                     FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids)))
SELECT d.id, d.rev,
       CAST(count(c.i) AS BIGINT) AS cells,
       CAST(count(c.i) FILTER (WHERE c.v > 0 AND NOT isnan(c.v)) AS BIGINT) AS positive_cells,
       sum(c.v) FILTER (WHERE c.v > 0 AND NOT isnan(c.v)) AS total
FROM d LEFT JOIN cells c ON c.id = d.id AND c.rev = d.rev
GROUP BY d.id, d.rev
"""

_DISTINCT_CELLS_SQL = """
SELECT DISTINCT ON (id, rev, i, j) id, rev, i, j, yAxis[i] AS ylabel, xAxis[j] AS xlabel, value[i][j] AS v
FROM (SELECT *, unnest(generate_series(1, len(xAxis))) AS j
      FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids))
"""

GRID_PEAK_CELLS_SQL = f"""
WITH c AS ({_DISTINCT_CELLS_SQL}),
     u AS (SELECT * FROM c WHERE v IS NOT NULL AND NOT isnan(v))
SELECT id, rev, CAST(i - 1 AS INTEGER) AS row_index, CAST(j - 1 AS INTEGER) AS col_index,
       ylabel AS yAxis, xlabel AS xAxis, v AS value
FROM (SELECT *, row_number() OVER (PARTITION BY id, rev ORDER BY v DESC, i, j) AS rn FROM u)
WHERE rn = 1
"""

GRID_ROW_TOTALS_SQL = f"""
WITH c AS ({_DISTINCT_CELLS_SQL})
SELECT id, rev, CAST(i - 1 AS INTEGER) AS row_index, any_value(ylabel) AS yAxis,
       sum(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS total
FROM c GROUP BY id, rev, i
"""

GRID_COLUMN_TOTALS_SQL = f"""
WITH c AS ({_DISTINCT_CELLS_SQL})
SELECT id, rev, CAST(j - 1 AS INTEGER) AS col_index, any_value(xlabel) AS xAxis,
       sum(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS total
FROM c GROUP BY id, rev, j
"""

_LATEST_SQL = """
SELECT DISTINCT ON (id) * FROM grids ORDER BY id, rev DESC
"""

LATEST_GRID_VERSIONS_SQL = _LATEST_SQL

LABEL_TOTALS_ACROSS_GRIDS_SQL = f"""
WITH l AS ({_LATEST_SQL}),
     r AS (SELECT *, unnest(generate_series(1, len(value))) AS i FROM l),
     c AS (SELECT id, xAxis[j] AS x, value[i][j] AS v
           FROM (SELECT *, unnest(generate_series(1, len(xAxis))) AS j FROM r))
SELECT x AS xAxis, CAST(count(DISTINCT id) AS BIGINT) AS grids, CAST(count(*) AS BIGINT) AS positive_cells,
       sum(v) AS total
FROM c WHERE v > 0 AND NOT isnan(v) AND x IS NOT NULL
GROUP BY x
"""


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid row flattened to one row per cell, other grid columns carried."""
    return G.grid_to_cells(_grids(spark, data_dir))


def positive_grid_cells(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """The cells above ``threshold`` (NaN included), as the grid job shows them."""
    return G.filter_above(grid_cells(spark, data_dir), "value", threshold)


def grid_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of cells flattening gives, counted from array sizes without flattening."""
    return G.count_cells(_grids(spark, data_dir))


def grid_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matrix row with its 0-based position, all grid columns kept."""
    return G.matrix_rows(_grids(spark, data_dir))


def grid_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix row with its row label picked by position."""
    return G.row_labels(G.matrix_rows(_grids(spark, data_dir)))


def zip_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix row as column label / value text pairs."""
    return G.zipped_rows(G.matrix_rows(_grids(spark, data_dir)))


def padded_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix row as label/value structs, the shorter side padded with NULL."""
    return G.padded_rows(G.matrix_rows(_grids(spark, data_dir)))


LABEL_VALUE_ROWS_SQL = """
SELECT id, rev, CAST(i - 1 AS INTEGER) AS idx, xAxis[j] AS x, value[i][j] AS val
FROM (SELECT *, unnest(generate_series(1, len(xAxis))) AS j FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM grids))
"""


def label_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label / value text pairs of every matrix row as rows, with the value read as a number
    again: the form for tools that take labelled numbers and no matrices."""
    pairs = G.explode_array(zip_label_values(spark, data_dir), "zipped", "pair")
    return pairs.select("id", "rev", "idx", pair_to_struct("pair").alias("cell")).select("id", "rev", "idx", "cell.*")


def grid_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision: matrix rows, columns, row labels and shape status."""
    return G.shape_audit(_grids(spark, data_dir))


def latest_grid_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all grid rows into a table keyed by id, a row replacing only a lower rev."""
    target = target or fresh_dir(spark, "latest-grid-versions")
    return merge_by_key(spark, target, _grids(spark, data_dir), key=["id"], order=["rev"])


def grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision: cells, positive cells and their total."""
    return G.grid_totals(_grids(spark, data_dir))


def grid_peak_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision: the largest cell with its position and labels."""
    return G.grid_peaks(_grids(spark, data_dir))


def grid_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision and matrix row: the row label and the sum of its cells."""
    return G.grid_row_totals(_grids(spark, data_dir))


def grid_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision and column label: the sum of its cells."""
    return G.grid_column_totals(_grids(spark, data_dir))


def transpose_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid that gives cells with its axes swapped."""
    return G.transpose(_grids(spark, data_dir))


def label_totals_across_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cells per column label across the newest revision of all grids."""
    cells = G.grid_to_cells(newest_revisions(_grids(spark, data_dir), CELL_COLUMNS))
    kept = cells.filter(positive(F.col("value")) & F.col("xAxis").isNotNull())
    # One row per (label, grid) first, so the distinct grid count needs no row expansion.
    per_grid = kept.groupBy("xAxis", "id").agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_t"))
    return per_grid.groupBy("xAxis").agg(
        F.count(F.lit(1)).alias("grids"),
        F.sum("_n").alias("positive_cells"),
        F.sum("_t").alias("total"),
    )


def grid_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-connected regions of positive cells in each grid revision."""
    return _grid_blobs(_grids(spark, data_dir))


def approx_cell_value_quantiles(
    spark: SparkSession, data_dir: str, quantiles: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of positive cells of the newest revisions.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the answer
    needs one tiny shuffle however many cells there are; its rank error is at most
    ``n / accuracy``.
    """
    qs = quantiles or QUANTILES
    cells = G.grid_to_cells(newest_revisions(_grids(spark, data_dir), CELL_COLUMNS)).filter(positive(F.col("value")))
    est = cells.agg(F.percentile_approx("value", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))


def store_positive_cells(spark: SparkSession, data_dir: str, output: str | None = None, threshold: float = 0.0) -> DataFrame:
    """The whole grid job in one pass: the cells above ``threshold`` are written to ``output`` (a new
    folder), and all cells are counted on their way there. Returns one row, ``count`` of all cells
    and ``stored`` ones."""
    output = output or f"{fresh_dir(spark, 'positive-cells')}/cells"
    seen = Observation()
    cells = grid_cells(spark, data_dir).observe(seen, F.count(F.lit(1)).alias("count"))
    G.filter_above(cells, "value", threshold).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).agg(F.count(F.lit(1)).alias("stored")).select(
        F.lit(seen.get.get("count", 0)).cast("long").alias("count"), "stored")


STORE_POSITIVE_CELLS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS count, CAST(count(*) FILTER (WHERE value > 0) AS BIGINT) AS stored FROM ({GRID_CELLS_SQL})
"""

#: The cells that the stream over all revisions leaves.
CURRENT_GRID_CELLS_SQL = f"""
WITH r AS (SELECT *, unnest(generate_series(1, len(value))) AS i FROM ({_LATEST_SQL})),
     c AS (SELECT *, unnest(generate_series(1, len(xAxis))) AS j FROM r)
SELECT id, rev, CAST(i - 1 AS INTEGER) AS row_index, CAST(j - 1 AS INTEGER) AS col_index, name,
       yAxis[i] AS yAxis, xAxis[j] AS xAxis, value[i][j] AS value, updated_at
FROM c
"""


def publish_positive_cells(
    spark: SparkSession,
    data_dir: str,
    topic: str = "grid-cells",
    bootstrap_servers: str = "localhost:9092",
    fmt: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Publish the positive cells of each grid's newest revision as messages keyed by
    the grid id; the value is JSON of rev, row label, column label and cell value (NULL
    labels as null, doubles in a spelling that reads back exactly). Returns the records
    handed to the topic writer; with ``fmt="kafka"`` they go to the broker."""
    from tessera.operators.messages import json_text, kv_messages
    from tessera.sinks.topics import publish

    cells = G.filter_above(G.grid_to_cells(newest_revisions(_grids(spark, data_dir), CELL_COLUMNS)), "value", 0.0)
    messages = kv_messages(cells, "id", json_text("rev", "yAxis", "xAxis", "value"))
    if fmt == "kafka":
        publish(messages, topic, bootstrap_servers)
        return messages
    path = path or fresh_dir(spark, f"topic-{topic}")
    publish(messages, topic, bootstrap_servers, fmt=fmt, path=path)
    return spark.read.format(fmt).load(path)


GRID_REVISION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (id, rev) id, rev, yAxis, xAxis, value FROM grids),
     p AS (SELECT id, rev, lag(rev) OVER (PARTITION BY id ORDER BY rev) AS prev_rev FROM d),
     c AS (SELECT id, rev, i - 1 AS row_index, j - 1 AS col_index, yAxis[i] AS y, xAxis[j] AS x, value[i][j] AS v
           FROM (SELECT *, unnest(generate_series(1, len(xAxis))) AS j
                 FROM (SELECT *, unnest(generate_series(1, len(value))) AS i FROM d))),
     cur AS (SELECT c.*, p.prev_rev FROM c JOIN p USING (id, rev) WHERE p.prev_rev IS NOT NULL),
     old AS (SELECT c.*, p.rev AS next_rev FROM c JOIN p ON c.id = p.id AND c.rev = p.prev_rev)
SELECT coalesce(cur.id, old.id) AS id, coalesce(cur.rev, old.next_rev) AS rev, coalesce(cur.prev_rev, old.rev) AS prev_rev,
       CAST(coalesce(cur.row_index, old.row_index) AS INTEGER) AS row_index,
       CAST(coalesce(cur.col_index, old.col_index) AS INTEGER) AS col_index,
       CASE WHEN cur.id IS NULL THEN old.y ELSE cur.y END AS yAxis,
       CASE WHEN cur.id IS NULL THEN old.x ELSE cur.x END AS xAxis,
       old.v AS old_value, cur.v AS new_value,
       CASE WHEN old.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN old
  ON cur.id = old.id AND cur.rev = old.next_rev AND cur.row_index = old.row_index AND cur.col_index = old.col_index
WHERE cur.id IS NULL OR old.id IS NULL OR cur.v IS DISTINCT FROM old.v
"""


def grid_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid revision after the first, the cells that changed, appeared or disappeared
    against the grid's previous revision."""
    return G.revision_changes(_grids(spark, data_dir))
