"""From raw documents to training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes each result as
Parquet in the shared work folder and gives it to the next stage. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.learning import labelled_sample
from tessera.llm.line_dedup import without_repeats
from tessera.llm.mixing import mixed_documents
from tessera.llm.ngram_join import one_of_each_group
from tessera.llm.packing import packed_texts
from tessera.llm.steps import stored, written_order
from tessera.llm.toxicity import ToxicityModel
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier, trained on the labelled ones, does not find toxic."""
    model = ToxicityModel(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic"))
    scored = model.with_scores(docs, name="_toxicity")
    return scored.where(~model.rejected("_toxicity", "lang")).drop("_toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; those with nothing left go."""
    rest = without_repeats(docs)
    return rest.where("removed is null or trim(text) != ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of equal length.

    Each source's documents stay in the order ``docs`` was written, and the sources take turns as their shares change along it.
    """
    return packed_texts(docs.withColumn("order", written_order()), order="order")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences from the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
