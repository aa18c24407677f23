"""CSV readers: upload folders with one header per file, plain scans, streams and
partitioned folders.

Uploaded files are the unit of schema inference: each file may carry its own header
order, header case and extra columns. ``read_upload_lines`` reads the data lines of all
files with Spark's splittable CSV reader (which drops the first line of every file) as
text fields, and reads each file's header from the first line of its first split. Lines
meet their file's header in a join on the file's path, which adaptive execution turns into
a broadcast when the headers are small and splits when one file holds most lines. Binding
to types happens in ``tessera.operators.lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_schema(width: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(width))


def _fields(line: Column, width: int) -> Column:
    """A CSV line as an array of ``width`` text fields; an empty field is NULL."""
    parsed = F.from_csv(line, _text_schema(width), {"mode": "PERMISSIVE"})
    return F.array(*[F.nullif(parsed[f"c{i}"], F.lit("")) for i in range(width)])


def upload_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_path``, ``source_file`` (its name) and
    ``header_line``, its first line.

    Only rows of each file's first split are considered, and within it the first row read.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value"),
    )
    first = text.filter(F.col("_start") == 0)
    return first.groupBy("file_path", "source_file").agg(F.min_by("value", "_seq").alias("header_line"))


def read_upload_lines(
    spark: SparkSession, path: str, headers_table: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The uploaded CSV files under ``path`` as (headers, lines).

    ``headers``: one row per file with ``file_path``, ``source_file`` (its name) and ``header``
    (column names as written). ``lines``: one row per data line with the same columns and
    ``fields``, the line's text fields aligned with the header (empty fields are NULL;
    blank lines are skipped). Files are split like any CSV input, so one very large
    file is read by many tasks.

    With ``headers_table`` (a new folder) the per-file header lines are written there
    once and read back, so later uses do not scan the files for them again.
    """
    raw = upload_headers(spark, path)
    if headers_table:
        raw.write.mode("errorifexists").parquet(headers_table)
        raw = spark.read.parquet(headers_table)
    width = int(raw.agg(F.max(F.size(F.split("header_line", ",", -1)))).first()[0] or 1)
    headers = raw.select(
        "file_path",
        "source_file",
        F.slice(_fields(F.col("header_line"), width), 1, F.size(F.split("header_line", ",", -1))).alias("header"),
    )
    data = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .schema(_text_schema(width))
        .csv(path)
    )
    fields = F.array(*[F.nullif(F.col(f"c{i}"), F.lit("")) for i in range(width)])
    lines = data.select(F.col("_metadata.file_path").alias("file_path"), fields.alias("fields"))
    return headers, lines.join(headers, "file_path")


def column_index(header: Column, name: str) -> Column:
    """1-based position of column ``name`` in a header, ignoring case; 0 if absent."""
    return F.array_position(F.transform(header, lambda h: F.lower(h)), F.lit(name.lower())).cast("int")


def field(row: Column, header: Column, name: str) -> Column:
    """The text of column ``name`` (matched ignoring case) in a parsed row, NULL if absent."""
    pos = column_index(header, name)
    return F.when(pos > 0, F.get(row, pos - 1))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header. Without a schema the column types are inferred (one extra
    pass); with one, the header is checked against it by name instead of trusted."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def csv_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = 1,
    file_column: str | None = "source_file",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the CSV files landing under ``path``, with a declared schema.

    Each header is checked against the schema by name (``enforceSchema=false``), files
    are taken oldest first, ``max_files_per_trigger`` per micro-batch, and the name of
    the file a row came from is added as ``file_column``.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.options(**(options or {})).csv(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> None:
    """Write ``df`` as folders ``column=value``. Rows are first brought together by value, so
    there are few files; Spark splits values that are too large for one task."""
    df.hint("rebalance", F.col(column)).write.partitionBy(column).format(fmt).mode("errorifexists").save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with a declared schema, so partition values keep the
    declared type: a STRING partition column keeps "007" as "007". The session's
    partition type inference setting is left alone."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
