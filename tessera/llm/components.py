"""Connected components of a graph of links that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the nodes of a component share a root.

    Every round joins each node to its smallest neighbour and goes on with what is left of the
    links. Nodes must be numbered as if at random, like hashes: then about half of them go in each
    round, whatever the shape of the graph.
    """
    edges = stored(links.where("a != b").distinct(), "edges")
    labels = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node")), "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("parent")).where("parent < child"), "parents")
        up = lambda rows, column: rows.join(parents, F.col(column) == F.col("child"), "left").withColumn(
            column, F.coalesce("parent", column)).drop("child", "parent")
        labels = stored(up(labels, "root"), "labels")
        edges = stored(up(up(edges, "a"), "b").where("a != b").distinct(), "edges")
    return labels
