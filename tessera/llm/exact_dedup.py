"""Exact duplicates by content sort.

Texts are put in order of their normalised bytes: sampled splitters deal them over range
partitions, each partition is sorted externally, and equal texts then lie next to each other,
where whole texts are compared. Of each run of equal texts one row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import stored
from tessera.sources.tables import read_table

#: White space that does not count when texts are compared: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A text counts as frequent when its copies make up more than one of so many rows; there are
#: never more frequent texts than this, however large the table, so their list can be broadcast.
FREQUENT_SHARE = 10_000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the row that stays for its text.

    Texts are equal when they are identical after white space is deleted; a null text is an
    empty one. Of equal texts the longest original stays, then the smallest id. Returns the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Repeated
    ids each give a row. Other columns are ignored; an empty table gives no rows.

    Copies of frequent texts are first cut into slices by id, so that no range partition has to
    hold a whole group; the winners of the slices are then compared once more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.translate(text, WHITE_SPACE, "").alias("norm"),
                       F.length(text).alias("chars")).withColumn("h", F.xxhash64("norm"))

    slice_rows = docs.count() / FREQUENT_SHARE
    frequent = (
        rows.groupBy("h").count().where(F.col("count") > slice_rows)
        .select("h", F.ceil(F.col("count") / slice_rows).alias("slices"))
    )
    sliced = rows.join(F.broadcast(frequent), "h", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("id"), F.col("slices")), F.lit(0)))

    # the head of the text leads the order; its hash parts texts that begin alike
    place = [F.substring("norm", 1, 16).alias("head"), "h", "slice"]
    ordered = sliced.select("id", "norm", "chars", *place).repartitionByRange("head", "h", "slice")
    equal = Window.partitionBy("head", "h", "slice", "norm")
    best_first = equal.orderBy(F.desc("chars"), "id")
    runs = stored(ordered.select(
        "id", "slice", F.sha2(F.col("norm"), 256).alias("text_sha256"),
        F.first(F.struct((-F.col("chars")).alias("shorter"), "id")).over(best_first).alias("best"),
        F.row_number().over(best_first).alias("place"),
        F.count("*").over(equal).alias("n"),
    ), "copies")

    # runs of one text in several slices: at most FREQUENT_SHARE texts have any slice but the first
    split = runs.where("slice > 0").select("text_sha256").distinct()
    merged = (
        runs.where("place = 1").join(F.broadcast(split), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(F.min("best").alias("all_best"), F.sum("n").alias("all_n"))
    )
    keep = F.coalesce("all_best.id", "best.id")
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"),
        ((F.col("place") == 1) & (F.col("id") == keep)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, all columns as they are."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


#: The same result as one statement, for small tables.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM d WINDOW w AS (PARTITION BY norm ORDER BY length(t) DESC, doc_id)
"""
