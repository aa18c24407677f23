"""A training order that mixes sources to target weights which change over time.

Every source has a share of all words and a schedule: its weight runs on a straight line over the
course of training. Integrating the line gives the words the source should have delivered at any
time; inverting it gives each document the time at which its source's demand reaches it.
Sorted by that time, the documents follow all schedules at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import block_of, running_total, stored
from tessera.sources.tables import read_table

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (1.0, 2.0, 3.0)
#: For each of the weights, the factors it has at the start and at the end of training.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: No document is taken more often than this.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS,
                   repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, size): ``source_size``, ``target`` and its ramp.

    Sources share the sum of all sizes by weight. A target above ``repeats`` times its source is
    cut to that, and the others share the rest. Sources are ordered by name, null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("place"))
    sources = totals.withColumn("place", place).select(
        "source", "source_size", pick(weights).alias("weight"), (F.col("source_size") * repeats).alias("most"),
        pick([a for a, _ in ramps]).alias("start"), pick([b for _, b in ramps]).alias("end"))
    # in order of most / weight, the first sources reach their limit; from some source on, none does,
    # and these share what is left by weight
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sources.withColumns({"level": left / sharing, "n": F.row_number().over(order)})
        .withColumn("free", F.col("level") * F.col("weight") <= F.col("most"))
        .withColumn("common", F.min_by(F.when(F.col("free"), F.col("level")), F.when(F.col("free"), F.col("n"))).over(everything))
        .select("source", "source_size", "start", "end",
                F.when(F.col("free"), F.col("common") * F.col("weight")).otherwise(F.col("most").cast("double")).alias("target"))
    )


def mixed_order(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS,
                repeats: int = MOST_REPEATS) -> DataFrame:
    """Narrow rows (id, source, size, anything else) with their part in the mix.

    Adds ``source_size``, ``target``, ``taken`` (the words of all its reads) and ``positions``, the times from 0 to 1 at which the document is read as a whole. A source's
    documents come in a random order that is the same in every run, and again from the start
    when its target is larger than the source. The last pass ends before the first document that
    would exceed the target; of those it leaves out, the one whose size comes nearest to the
    words still missing is read as the last. Null sources are a source of their own; null and empty texts have size 0 and are read once,
    at the start of their turn, if their source is read at all.
    """
    rows = stored(sizes.withColumns({
        "_queue": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_block": block_of("id")}), "sizes")
    targets = source_targets(rows, weights, ramps, repeats).withColumn(
        "_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    order = [F.xxhash64(F.lit("order"), "id"), "id"]
    placed = stored(running_total(rows, "size", "_block", order, ["_queue"]).join(targets, "_queue"), "queues")

    passes = F.array(*[F.lit(n) for n in range(repeats)])
    begins = lambda n: n * F.col("source_size") + F.col("before")
    fits = F.filter(passes, lambda n: (begins(n) < F.col("target")) & (begins(n) + F.col("size") <= F.round("target")))
    # after what fits of a source, the best document to end with
    ends = F.aggregate(fits, F.lit(0).cast("long"), lambda end, n: F.greatest(end, begins(n) + F.col("size")))
    # a row per source, written so that Spark knows how few there are and need not shuffle the others
    gaps = stored(placed.groupBy("_queue").agg(F.max(ends).alias("_end")), "ends")
    placed = placed.join(gaps, "_queue")
    missing = F.col("target") - F.col("_end")
    nearest = F.struct(F.abs(F.col("size") - missing).alias("off"), F.xxhash64(F.lit("order"), "id"), "id")
    lasts = stored(placed.where((F.size(fits) < repeats) & (F.abs(F.col("size") - missing) < missing)).groupBy("_queue").agg(F.min(nearest)["id"].alias("_last")), "lasts")
    placed = placed.join(lasts, "_queue", "left")
    read = F.concat(F.transform(fits, begins), F.when(F.col("id") == F.col("_last"), F.array("_end")).otherwise(F.array().cast("array<long>")))
    # demand up to time t, as a share of the target, is (2at + (b - a)t^2) / (a + b); solved for t
    a, b = F.col("start"), F.col("end")
    share = lambda start: start / F.col("target")
    time = lambda n: F.coalesce((a + b) * share(n) / F.nullif(a + F.sqrt(a * a + (b * b - a * a) * share(n)), F.lit(0.0)), F.lit(0.0))
    return placed.withColumns({"taken": F.size(read) * F.col("size"), "positions": F.transform(read, time)}).drop(
        "_queue", "_block", "before", "start", "end", "_end", "_last")


def words_in(text: str) -> Column:
    """The number of words of a text column, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order: each row as often as the mix reads it, columns unchanged.

    Documents that the mix does not reach are left out; that is how a source loses weight.
    Ids must be unique.
    """
    sizes = docs.select(F.col("doc_id").alias("id"), "source", words_in("text").alias("size"))
    reads = mixed_order(sizes, **options).select(F.col("id").alias("doc_id"), F.explode("positions").alias("_position"))
    return docs.join(reads, "doc_id").repartitionByRange("_position").sortWithinPartitions("_position", "doc_id").select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share in the mix, in training order; documents that are not read come last."""
    sizes = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "source", words_in("text").alias("size"))
    first = F.coalesce(F.array_min("positions"), F.lit(2.0))
    return (
        mixed_order(sizes).withColumn("_first", first).repartitionByRange("_first", "id").sortWithinPartitions("_first", "id")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "positions")
    )
