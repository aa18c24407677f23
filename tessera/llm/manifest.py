"""A Merkle manifest of a dataset: one root hash for all records, and a proof for each.

Records are leaves in the order of their ids, a tree for each group, and the roots of the groups are
the leaves of one more tree. A tree is built in aligned blocks of leaves: a block keeps each level
as one string of hexadecimal digests of equal width, cuts it into runs of eight for the parents,
and leaves one digest, a leaf of the next round. So a task holds a block and never a whole tree,
and the number of rounds grows with the logarithm of the rows.

A proof is the list of what stands left and right of a record's digest in its run, level by level.
With it, anyone who has the record can fold it up to the root without any other record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import running_total, stored
from tessera.sources.tables import read_table

#: Children of a node, as a power of two, and levels of a block: 8 ** 4 leaves.
SHIFT, LEVELS = 3, 4
#: Characters of a digest.
WIDTH = 64

_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column | str) -> Column:
    """The leaf of a record: every value with its length in bytes, a null as ``-``."""

    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, values))


def folded(leaf: Column, path: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _numbered(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, by ``order`` and then by ``node``, from 0."""
    ranges = leaves.repartitionByRange("tree", order, "node").withColumns({"part": F.spark_partition_id(), "one": F.lit(1)})
    return running_total(stored(ranges, "leaves"), "one", "part", [order, "node"], ["tree"], "place").drop("part", "one")


def _blocks(nodes: DataFrame, heights: DataFrame, done: int) -> DataFrame:
    """The nodes (tree, place, node, row) in blocks, with the strings of digests of the block's ``levels``.

    ``top`` is the digest that is left of the block, after it ``rises`` by so many levels; ``done``
    levels lie below it. A tree that ends within the block has no level after its root.
    """
    rises = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - done))
    block = nodes.groupBy("tree", F.shiftright("place", SHIFT * LEVELS).alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("nodes"))
    # digests are ASCII, so their bytes are cut in place of characters, which Spark would count from the start
    parents = lambda level: F.array_join(F.transform(
        F.sequence(F.lit(0), F.expr(f"(octet_length({level}) - 1) div {WIDTH << SHIFT}")),
        lambda run: F.sha2(F.substring(F.col(level), run * (WIDTH << SHIFT) + 1, F.lit(WIDTH << SHIFT)), 256)), "").cast("binary")
    rows = block.join(heights, "tree").withColumn("level0", F.array_join("nodes.node", "").cast("binary"))
    for n in range(LEVELS):
        rows = rows.withColumn(f"level{n + 1}", F.when(rises > n, parents(f"level{n}")))
    levels = [f"level{n}" for n in range(LEVELS + 1)]
    return rows.select("tree", "block", "nodes", F.array(*levels[:-1]).alias("levels"), rises.alias("rises"),
                       F.coalesce(*reversed(levels)).cast("string").alias("top"))


def _beside(place: Column) -> Column:
    """What stands left and right of a node in its run, on each level of its block."""
    inside = place.bitwiseAND((1 << SHIFT * LEVELS) - 1).cast("int")

    def flanks(n: int) -> Column:
        at, level = F.shiftright(inside, SHIFT * n), F.col("levels")[n]
        run, before = F.shiftright(at, SHIFT) * (WIDTH << SHIFT), at.bitwiseAND((1 << SHIFT) - 1) * WIDTH
        return F.struct(F.substring(level, run + 1, before).cast("string").alias("left"),
                        F.substring(level, run + before + WIDTH + 1, (WIDTH << SHIFT) - WIDTH - before).cast("string").alias("right"))

    return F.slice(F.array(*map(flanks, range(LEVELS))), F.lit(1), F.col("rises"))


def grown(leaves: DataFrame, order: str) -> list[DataFrame]:
    """A tree for each ``tree`` of ``leaves``, which have a digest ``node``, the column ``order`` and in
    ``row`` any value that comes along. Equal rows are leaves of their own; ``tree`` must not be null.

    Returns the blocks of every round, the leaves' own first. The last has one block for each tree,
    with its root in ``top``.
    """
    nodes = _numbered(leaves, order)
    sizes = nodes.groupBy("tree").agg((F.max("place") + 1).alias("size"))
    # n leaves have as many levels above them as n - 1 has digits to the base of a run's length
    digits = F.length(F.conv((F.col("size") - 1).cast("string"), 10, 1 << SHIFT))
    heights = stored(sizes.select("tree", F.when(F.col("size") == 1, 0).otherwise(digits).alias("height")), "heights")
    highest = heights.agg(F.max("height")).first()[0] or 0

    rounds = [stored(_blocks(nodes, heights, 0), "blocks")]
    while len(rounds) * LEVELS < highest:
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("node"), F.lit(0).alias("row"))
        rounds.append(stored(_blocks(tops, heights, len(rounds) * LEVELS), "blocks"))
    return rounds


def proofs(rounds: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """(tree, node, row, root, path) for each leaf of the trees that ``grown`` returned.

    ``path`` leads from the leaf to the root. ``above`` (tree, root, path) continues it where the
    trees are leaves of another one.
    """
    tops = rounds[-1].select("tree", "block", F.col("top").alias("root"), F.array().cast(_PATH).alias("path"))
    down = tops if above is None else tops.select("tree", "block").join(above, "tree")
    for blocks in reversed(rounds):
        nodes = F.transform("nodes", lambda x: F.struct(x["place"].alias("place"), x["node"].alias("node"), x["row"].alias("row"), _beside(x["place"]).alias("own")))
        down = blocks.join(down, ["tree", "block"]).select("tree", "root", "path", F.inline(nodes)).select(
            "tree", F.col("place").alias("block"), "node", "row", "root", F.concat("own", "path").alias("path"))
    return down.drop("block")


def manifest(records: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", extra: Column | None = None) -> DataFrame:
    """The manifest of ``records``: a row for each, with its proof.

    ``leaf`` is a record's digest (see ``record_digest``). Within a group, leaves follow one another
    by id, then by digest; null is a group of its own and comes first, the others by their bytes.
    Returns the id, ``leaf``, ``subroot`` (of the group), ``root`` (of the dataset), ``path`` (the
    proof, for ``folded``) and ``extra``, a value that comes along. Repeated rows are leaves of their
    own, other columns are ignored, and an empty table gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    row = F.struct(F.col(id_col).alias("id"), (F.lit(0) if extra is None else extra).alias("extra"))
    # written first, so that texts are hashed once and not again to find the splitters of the order
    leaves = stored(records.select(group.alias("tree"), F.col(id_col).alias("id"), leaf.alias("node"), row.alias("row")), "records")
    groups = grown(leaves, "id")
    whole = grown(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"), F.col("tree").alias("row")), "id")
    above = proofs(whole).select(F.col("row").alias("tree"), F.struct(F.col("node").alias("subroot"), "root").alias("root"), "path")
    return proofs(groups, above).select(F.col("row.id").alias(id_col), F.col("node").alias("leaf"), "root.subroot", "root.root", "path", "row.extra")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices a change in a third of them.

    In the documents whose id has a checksum divisible by three, the text's capital letters A-Z are
    made small before the record is folded up to the root again.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    record = lambda text: record_digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, record(small))
    found = manifest(read_table(spark, data_dir, "documents"), record("text"), extra=changed)
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        folded(F.coalesce("extra", "leaf"), "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
