"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough must share one of the first n-grams of each in any common order,
and with the rarest first, few others share them (prefix filter). Candidates must also be of
similar size, have enough left after the shared n-gram, and differ in few bits of a parity sketch,
which never differs in more places than the sets do. Pairs that pass are compared on the
whole texts.

Large groups are not compared pair by pair. All documents that share an n-gram are first compared
with the one that has the most common n-grams, usually the original of many copies. Only documents
that this has not joined to the same group are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.steps import stored
from tessera.llm.words import WHITE_SPACE, byte_values, mixed, word_hashes
from tessera.sources.tables import read_table

#: Words of an n-gram, and the least similarity of a link in percent.
WORDS, PERCENT = 5, 75
#: Documents with a common n-gram are compared in blocks of so many.
BLOCK = 500

_VALUES = byte_values(WHITE_SPACE)
_FACTORS = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_COUNTERS = 1 << 20
_SLICES = 16
_BITS = 1024
_SIZE = (1 << 24) - 1


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of the word n-grams of a text; with fewer words, of all together."""
    words = word_hashes(text, _VALUES)
    n = min(len(words), WORDS)
    if not n:
        return words
    count = len(words) - n + 1
    return np.unique(mixed(sum(words[i: i + count] * _FACTORS[i] for i in range(n)) + np.uint64(n)))


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _small(counts: np.ndarray) -> np.ndarray:
    """The same numbers, none below 0, in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _slice_of(counts: bytes) -> np.ndarray:
    """A slice of the counters from its bytes; their number tells how many each counter has."""
    return np.frombuffer(counts, f"u{len(counts) * _SLICES // _COUNTERS}")


def hashed_counts(rows: DataFrame, hashes) -> np.ndarray:
    """How many of the 64-bit hashes fall on each of a fixed number of counters.

    ``hashes`` makes them from a pandas frame of ``rows``. Every task adds up its own; the sums
    have the same size however many rows there are. Counters travel in as few bytes as they need.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for found in hashes(batch):
                total += np.bincount(found >> np.uint64(44), minlength=_COUNTERS)
        yield pd.DataFrame({"slice": range(_SLICES), "counts": [_small(x).tobytes() for x in total.reshape(_SLICES, -1)]})

    def add(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, counts in zip(batch["slice"], batch["counts"], strict=True):
                sums[n] = sums.get(n, 0) + _slice_of(counts).astype(np.int64)
        yield pd.DataFrame({"slice": list(sums), "counts": [_small(x).tobytes() for x in sums.values()]})

    schema = "slice int, counts binary"
    parts = rows.mapInPandas(count, schema).repartition(_SLICES, "slice").mapInPandas(add, schema).collect()
    slices = {n: _slice_of(counts) for n, counts in parts}
    return np.concatenate([slices.get(n, np.zeros(_COUNTERS // _SLICES, np.uint8)) for n in range(_SLICES)])


def _texts_in_parts(texts: pd.Series, size: int = 200) -> Iterable[np.ndarray]:
    for at in range(0, len(texts), size):
        yield np.concatenate([shingles(t) for t in texts[at: at + size]] or [np.zeros(0, np.uint64)])


def signatures(texts: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Per text (doc, text): the size ``n`` and id of its set, a sketch, and its rarest n-grams.

    A task gives the n-grams of a set once, however many copies it sees. ``place`` says how common
    the n-grams of the set are, then its size.
    """
    def sign(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        common_by_counter = np.log2(frequency.astype(np.int64) + 1)
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                found = shingles(text)
                n = len(found)
                if not n:
                    rows.append((doc, 0, None, None, None, None))
                    continue
                common = common_by_counter[found >> np.uint64(44)]
                key = int(mixed(np.array([mixed(found * _FACTORS[0]).sum() + np.uint64(n)])).view(np.int64)[0])
                if key in seen:
                    rows.append((doc, n, key, None, None, None))
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                rarest = np.lexsort((found, common))[: n + (-PERCENT * n // 100) + 1]
                bits = np.packbits(np.bincount((found & np.uint64(_BITS - 1)).astype(int), minlength=_BITS).astype(np.uint8) & 1)
                place = int(common.mean() * 256) << 24 | min(n, _SIZE)
                rows.append((doc, n, key, place, bits.view(np.int64), found[rarest].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "n", "set", "place", "sketch", "rarest"]).astype({"set": "Int64", "place": "Int64"})

    doc = texts.schema["doc"].dataType.simpleString()
    return texts.mapInPandas(sign, f"doc {doc}, n long, set long, place long, sketch array<long>, rarest array<long>")


def _with_centres(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
    """Rows sorted by n-gram and place, each with the first row of its n-gram as its centre.

    N-grams of a single set are dropped. The first n-gram of a partition and its last may go on in
    another one, so their centres are given too, with themselves as centre. ``alone`` marks n-grams
    that certainly have no third set: comparing with the centre is all they need.
    """
    centre: tuple | None = None
    ends: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        gram, key = batch["gram"].to_numpy(), batch["set"].to_numpy()
        starts = np.append(True, gram[1:] != gram[:-1])
        if centre is not None and gram[0] == centre[0]:
            starts[0] = False
        first = np.maximum.accumulate(np.where(starts, np.arange(len(gram)), -1))
        columns = {}
        for n, name in enumerate(("set", "place", "rest"), 1):
            values = batch[name].to_numpy()
            columns[f"centre_{name}"] = np.where(first >= 0, values[first], centre[n] if centre is not None else 0)
        others, group = key != columns["centre_set"], np.cumsum(starts)
        alone = (np.bincount(group, others)[group] == 1) & (group > 1) & (group < group[-1])
        rows = batch.assign(**columns, alone=alone)
        if centre is None:
            ends.append(rows[:1].assign(alone=False))
        last = rows.iloc[-1]
        centre = (last["gram"], last["centre_set"], last["centre_place"], last["centre_rest"])
        yield rows[others]
    if centre is not None:
        end = dict(zip(("gram", "set", "place", "rest"), centre, strict=True))
        yield pd.concat([*ends, pd.DataFrame([end | {f"centre_{k}": v for k, v in end.items() if k != "gram"} | {"alone": False}])])


def _may_link(n: Column, other: Column, rest: Column, other_rest: Column) -> Column:
    """Length and position filter: enough n-grams of both can be common."""
    return (100 * F.least(n, other) >= PERCENT * F.greatest(n, other)) & (
        (100 + PERCENT) * F.least(rest, other_rest) >= PERCENT * (n + other))


def _block_pairs(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
    """Pairs of different groups that pass all filters, from rows sorted by n-gram and pair of blocks."""
    waiting: list[pd.DataFrame] = []
    keys = ["gram", "low", "high"]

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        grams = rows[keys].to_numpy()
        edges = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]).any(1)))
        n, rest, group, own = (rows[c].to_numpy() for c in ("n", "rest", "root", "set"))
        block, low, high = (rows[c].to_numpy() for c in ("block", "low", "high"))
        sketch = np.stack(rows["sketch"]).view(np.uint64)
        found = []
        for a, b in zip(edges, np.append(edges[1:], len(rows)), strict=True):
            for i in range(a, b - 1):
                j = np.arange(i + 1, b)
                j = j[(group[j] != group[i]) & ((low[i] == high[i]) | (block[j] != block[i]))]
                both = n[i] + n[j]
                j = j[(100 * np.minimum(n[i], n[j]) >= PERCENT * np.maximum(n[i], n[j]))
                      & ((100 + PERCENT) * np.minimum(rest[i], rest[j]) >= PERCENT * both)]
                if len(j):
                    j = j[(100 + PERCENT) * np.bitwise_count(sketch[i] ^ sketch[j]).sum(1, dtype=np.int64) <= (100 - PERCENT) * (n[i] + n[j])]
                    found.append(np.column_stack([np.full(len(j), own[i]), own[j]]))
        both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(np.unique(np.sort(both, 1), axis=0), columns=["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if not last.all() or (waiting and (waiting[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            waiting.append(batch[~last])
            yield pairs(pd.concat(waiting))
            waiting = []
        waiting.append(batch[last])
    if waiting:
        yield pairs(pd.concat(waiting))


@lru_cache(maxsize=64)
def _recent_shingles(text: str) -> np.ndarray:
    return shingles(text)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose texts, those of ``doc_a`` and ``doc_b``, are similar.

    Texts are shuffled once for both sides, and only those that a pair may need: many others fall
    through a filter over hashed ids that has the same size for any number of pairs.
    """
    pairs = stored(pairs, "pairs")
    docs = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc"))
    present = hashed_counts(docs.select(F.xxhash64("doc").alias("h")), lambda rows: [rows["h"].to_numpy().view(np.uint64)]) > 0

    @F.pandas_udf("boolean")
    def may_be_needed(h: pd.Series) -> pd.Series:
        return pd.Series(present[h.to_numpy().view(np.uint64) >> np.uint64(44)])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([are_similar(_recent_shingles(x), shingles(y)) for x, y in zip(a, b, strict=True)], dtype=bool)

    needed = texts.where(may_be_needed(F.xxhash64("doc")))
    of = lambda side: needed.select(F.col("doc").alias(f"doc_{side}"), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "doc_a").join(of("b"), "doc_b").where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its group of near duplicates.

    Texts are compared by their sets of 5-word n-grams, lower-cased in A-Z; with fewer words, all
    words are the one n-gram. Documents are linked when their sets have a Jaccard similarity of at
    least 75%. Returns the id, ``n_shingles``, and ``component_id``, the smallest id that links
    lead to, its own included. Null and empty texts are linked with nothing. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequency = hashed_counts(texts, lambda rows: _texts_in_parts(rows["text"]))
    signed = stored(signatures(texts, frequency), "signatures")
    sets = stored(signed.where("n > 0").groupBy("set").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch", ignorenulls=True).alias("sketch")), "sets")

    grams = signed.where("rarest is not null").select("set", "place", "n", F.posexplode("rarest").alias("at", "gram")).select(
        "gram", F.col("place"), "set", (F.col("n") - F.col("at")).alias("rest"))
    order = [F.col("gram"), F.desc("place"), F.col("set")]
    centred = "gram long, place long, set long, rest long, centre_set long, centre_place long, centre_rest long, alone boolean"
    sharing = stored(grams.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_with_centres, centred), "sharing")
    # centres of n-grams that go on from one partition to the next meet here, a few for each partition
    open_ends = sharing.where("set = centre_set").select("gram", "place", "set", "rest").distinct()
    centres = open_ends.groupBy("gram").agg(F.max(F.struct("place", "set", "rest")).alias("c"))
    across = open_ends.join(centres, "gram").where("set != c.set").select(
        "gram", "place", "set", "rest", F.col("c.set").alias("centre_set"), F.col("c.place").alias("centre_place"), F.col("c.rest").alias("centre_rest"), F.lit(False).alias("alone"))
    shared = sharing.where("set != centre_set").unionByName(across)
    size = lambda place: F.col(place).bitwiseAND(_SIZE)

    near = shared.where(_may_link(size("place"), size("centre_place"), F.col("rest"), F.col("centre_rest"))).select(
        F.col("centre_set").alias("a"), F.col("set").alias("b")).distinct()
    of = lambda side, *columns: sets.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    near = near.join(of("a", "doc", "n", "sketch"), "a").join(of("b", "doc", "n", "sketch"), "b").where((100 + PERCENT) * differing <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b")))
    links = stored(verified(near.select("a", "b", "doc_a", "doc_b"), texts), "links")
    groups = connected(links)

    more = shared.where("not alone")
    members = more.select("gram", "set", "rest").union(more.select("gram", "centre_set", "centre_rest")).groupBy("gram", "set").agg(F.max("rest").alias("rest"))
    members = stored(members.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set")), "members")
    parted = members.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size")).where("least != most and size > 2")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    blocked = (
        members.join(parted.select("gram", blocks.alias("blocks")), "gram").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        .withColumn("pair", F.explode(others)).join(sets.select("set", "n", "sketch"), "set")
        .select("gram", "pair.low", "pair.high", "block", "set", "root", "rest", "n", "sketch")
    )
    apart = blocked.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high").mapInPandas(_block_pairs, "a long, b long").distinct()
    # links found now are followed between the groups known so far, not from the start again
    to_root = lambda pairs, side: pairs.join(groups, F.col(side) == F.col("node"), "left").withColumn(side, F.coalesce("root", side)).drop("node", "root")
    merged = connected(to_root(to_root(verified(apart.join(of("a", "doc"), "a").join(of("b", "doc"), "b"), texts), "a"), "b"))
    moved = merged.select(F.col("node").alias("root"), F.col("root").alias("moved"))
    groups = groups.join(moved, "root", "left").select("node", F.coalesce("moved", "root").alias("root")).union(merged).distinct()

    rows = signed.select("doc", "n", "set").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc").alias("component_id"))
    return rows.join(least, "root", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates, all columns as they are."""
    kept = near_duplicates(docs, id_col, text_col).where(F.col("component_id") == F.col(id_col)).select(id_col)
    return docs.join(kept, id_col, "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
