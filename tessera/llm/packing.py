"""Packing documents into sequences of equal length with the same mix of sources all along.

Each source is a queue. In every round, which is one sequence long, a source is credited with its
share of the tokens, and sends the documents that its credit covers; what it cannot use yet stays
to its credit (deficit round-robin). A source's credit grows evenly, so the round that sends a
document follows from the tokens queued before it, and every task can compute it on its own: the
credits carry over from sequence to sequence and from partition to partition. The documents in
order of their rounds are then cut at the ends of the sequences, so only the last one is padded.

Documents that come in a training order queue up in it, and the order also sets the credits: it is
cut into stretches of one or more rounds, and in each of these a source is credited with an equal part
of the tokens that it has in the stretch. So sources come and go as the order has it, and evenly.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tessera.llm.steps import BLOCKS, block_of, running_total, stored
from tessera.llm.token_counts import _byte_letters
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: The shares of the sources are taken from a training order in so many stretches at most, a sequence long at least.
STRETCHES = 1024
#: A worker forgets the words it has seen when it knows so many.
MOST_WORDS = 500_000
#: Python, but not the tokenizers library, takes these for white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Marks the end of a piece; no word that is cut here holds it.
_END = "\x1f"
#: Words of ASCII and Latin letters with accents, which lower case leaves in their normal form.
_PLAIN = regex.compile("[!-~\u00a1-\u024f]+").fullmatch


class Encoder:
    """Token ids of whole texts as 16-bit numbers, for vocabularies that cut at white space.

    Words of plain letters and signs take a short way: they are made small, cut into pieces, and each
    piece is merged on its own, with a mark for its end. ``exceptions`` are the pieces that the
    vocabulary lists as one token but that its merges don't lead to. Other words go to the library.
    """

    def __init__(self, vocabulary: str, exceptions: frozenset[str] = frozenset()):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words: dict[str, bytes] = {}
        self.exceptions = exceptions
        settings = json.loads(vocabulary)
        self.pieces = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        ending, special = settings["model"]["end_of_word_suffix"], {t["content"] for t in settings["added_tokens"]}
        letters, ranks = _byte_letters(), {}
        for token, n in settings["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix(ending)
                ranks[bytes(letters[c] for c in body) + (_END.encode() if body != token else b"")] = n
        self.merged = tiktoken.Encoding("pieces", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("H", x.ids).tobytes() for x in found]

    def _new_word(self, word: str) -> bytes:
        if _PLAIN(word) and "<|" not in word:
            pieces = self.pieces(word.lower())
            if self.exceptions.isdisjoint(pieces):
                return array("H", self.merged(_END.join(pieces) + _END)).tobytes()
        return self._encoded([word])[0]

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        """Words are encoded once; equal words have equal ids wherever they stand."""
        texts = list(texts)
        split = [None if any(c in t for c in _SEPARATORS) else t.split() for t in texts]
        if len(self.words) > MOST_WORDS:  # common words come first, so the later half goes
            self.words = dict(islice(self.words.items(), MOST_WORDS // 2))
        for word in set().union(*filter(None, split)).difference(self.words):
            self.words[word] = self._new_word(word)
        known = self.words.__getitem__
        return [self._encoded([t])[0] if words is None else b"".join(map(known, words))
                for t, words in zip(texts, split, strict=True)]


def unmerged_pieces(vocabulary: str) -> frozenset[str]:
    """The whole pieces of a vocabulary that the library encodes as several tokens."""
    from tokenizers import Tokenizer

    model = json.loads(vocabulary)["model"]
    ending, letters = model["end_of_word_suffix"], _byte_letters()
    whole = [(bytes(letters[c] for c in token.removesuffix(ending)).decode(errors="ignore"), n) for token, n in model["vocab"].items() if token.endswith(ending)]
    library, unmerged = Tokenizer.from_str(vocabulary), set()
    for at in range(0, len(whole), 1000):  # what the library returns is large
        part = whole[at: at + 1000]
        found = library.encode_batch_fast([piece for piece, _ in part], add_special_tokens=False)
        unmerged.update(piece for (piece, n), x in zip(part, found, strict=True) if x.ids != [n])
    return frozenset(unmerged)


@lru_cache(maxsize=2)
def worker_encoder(vocabulary: str, exceptions: frozenset[str]) -> Encoder:
    """One encoder for all tasks of a worker, so that it keeps the words it knows."""
    return Encoder(vocabulary, exceptions)


def tokenised(docs: DataFrame, vocabulary: str, end_id: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (binary, 16 bits a token) and ``n_tokens`` in place of the text.

    ``end_id`` follows every document, so a null or empty text is one token. ``vocabulary`` is a
    file of the ``tokenizers`` library that drops white space and has at most 65,536 ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    end, exceptions = np.array([end_id], "<u2").tobytes(), unmerged_pieces(content)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = worker_encoder(content, exceptions)
        return pd.Series([ids + end for at in range(0, len(texts), 500) for ids in encoder(texts[at: at + 500])])

    return (
        docs.withColumn("ids", encode(F.coalesce(F.col(text_col), F.lit("")))).drop(text_col)
        .withColumn("n_tokens", F.expr("octet_length(ids) div 2"))
    )


def _queue() -> Column:
    """The queue of a document's source; null has its own."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue")


def _in_turns(documents: DataFrame, tokens: int, proportions: Mapping[str | None, float] | None) -> DataFrame:
    """(row, n_tokens, position) with the sources in their proportions along the positions."""
    queued = documents.select("row", "doc_id", "n_tokens", _queue(), block_of("doc_id").alias("block"))
    weight = F.col("size").cast("double")
    if proportions:
        named = [F.lit(x) for name, part in proportions.items() for x in ("" if name is None else f"={name}", float(part))]
        weight = F.coalesce(F.create_map(*named)[F.col("queue")], F.lit(float(min(proportions.values()))))
    weights = stored(queued.groupBy("queue").agg(F.sum("n_tokens").alias("size")).withColumn("weight", weight), "queues")
    everything = weights.agg(F.sum("weight")).first()[0] or 1.0
    shares = weights.select("queue", "size", (F.col("weight") / everything).alias("share"))
    rounds = shares.agg(F.max(F.ceil(F.col("size") / (F.col("share") * tokens)))).first()[0] or 1
    credited = running_total(queued, "n_tokens", "block", [F.xxhash64(F.lit("queue"), "doc_id"), "doc_id", "row"], ["queue"], "ahead")
    turns = stored(credited.join(shares.drop("size"), "queue").select(
        "row", "n_tokens", "queue", "ahead",
        F.ceil((F.col("ahead") + F.col("n_tokens")) / (F.col("share") * tokens)).alias("round")), "rounds")
    part = F.floor(F.col("round") * BLOCKS / (rounds + 1))
    return running_total(turns.withColumn("part", part), "n_tokens", "part", ["round", "queue", "ahead"], name="position")


def _in_ordered_turns(documents: DataFrame, tokens: int, order: str) -> DataFrame:
    """(row, n_tokens, position) with queues in the order of a column, and credits that follow the sources along it."""
    ranges = documents.select("row", "n_tokens", _queue(), F.col(order).alias("at")).repartitionByRange("at")
    ranges = stored(ranges.withColumn("part", F.spark_partition_id()), "order")
    listed = stored(running_total(ranges, "n_tokens", "part", ["at", "row"], name="begin").drop("part", "at"), "listed")
    rounds = max(1, math.ceil((listed.agg(F.sum("n_tokens")).first()[0] or 0) / (tokens * STRETCHES)))

    size, end = F.lit(rounds * tokens), F.col("begin") + F.col("n_tokens")
    last = F.floor((end - 1) / size)
    # a document that goes on in the next stretch brings its source credit in both, and is sent in the later one
    parts = listed.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("begin") / size), last))).withColumn(
        "part", F.least(end, (F.col("stretch") + 1) * size) - F.greatest("begin", F.col("stretch") * size))
    own = Window.partitionBy("stretch", "queue")
    needed = F.sum("part").over(own.orderBy("begin", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = parts.withColumns({"needed": needed, "credit": F.sum("part").over(own)}).where(F.col("stretch") == last).select(
        "row", "n_tokens", "queue", "begin", "stretch", F.expr(f"(needed * {rounds} + credit - 1) div credit").alias("round"))
    return running_total(stored(turns, "rounds"), "n_tokens", "stretch", ["round", "queue", "begin", "row"], name="position")


def packed(documents: DataFrame, tokens: int = SEQUENCE_TOKENS, order: str | None = None,
           proportions: Mapping[str | None, float] | None = None) -> DataFrame:
    """The pieces of tokenised documents (doc_id, source, ids, n_tokens) in their sequences.

    A row per piece: ``doc_id``, ``source``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and its ``ids``.
    Every token is in exactly one piece. Each source's documents follow each other by the column
    ``order``, and the sources take turns with the shares that they have along it.
    Without one, each source fills its part of every sequence, and its documents queue up in a random
    order that is the same in every run; null is a source of its own. ``proportions`` are the parts
    by source, in any unit; a source it does not name gets the smallest of them. The others go on
    in their proportions when a source has run out. Without it, all sources last to the end.
    Repeated rows are packed one by one.
    """
    columns = ["doc_id", "source", "ids", "n_tokens", *([order] if order else [])]
    documents = stored(documents.select(*columns, F.monotonically_increasing_id().alias("row")), "tokens")
    placed = _in_ordered_turns(documents, tokens, order) if order else _in_turns(documents, tokens, proportions)

    size, begin = F.lit(tokens), F.col("position")
    last = F.floor((begin + F.col("n_tokens") - 1) / size)
    pieces = placed.select("row", "position", F.explode(F.sequence(F.floor(begin / size), last)).alias("sequence_id"))
    start = F.greatest(F.lit(0), F.col("sequence_id") * size - begin)
    end = F.least(F.col("n_tokens"), (F.col("sequence_id") + 1) * size - begin)
    return (
        documents.join(pieces, "row").withColumns({"start": start, "length": end - start})
        .select("doc_id", "source", "start", "length", F.col("n_tokens").alias("doc_tokens"), "sequence_id",
                (begin + F.col("start") - F.col("sequence_id") * size).alias("offset"),
                F.col("ids").substr((F.col("start") * 2 + 1).cast("int"), (F.col("length") * 2).cast("int")).alias("ids"))
    )


@F.pandas_udf(ArrayType(IntegerType()))
def token_ids(ids: pd.Series) -> pd.Series:
    """The ids of a piece as numbers."""
    return ids.map(lambda x: np.frombuffer(x, "<u2").astype(np.int32))


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """A checksum of a piece's ids as little-endian 32-bit numbers."""
    return ids.map(lambda x: crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes())).astype("int64")


def packed_texts(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, order: str | None = None) -> DataFrame:
    """The pieces of ``docs`` (doc_id, source, text, ``order``) with their token ids, 16 bits each.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names by default.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    columns = ["doc_id", "source", "text", *([order] if order else [])]
    return packed(tokenised(docs.select(*columns), vocabulary, end_id), order=order)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return packed_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
