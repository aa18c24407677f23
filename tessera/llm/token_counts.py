"""Token counts by byte-pair merging, without making any tokens.

A piece of text starts as single bytes. A heap gives the adjacent pair whose merge was learned
first, a linked list closes the gap that each merge leaves, and the count is the number of bytes
less the number of merges. Pieces repeat, so each worker remembers the counts of pieces it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: How byte-level vocabularies cut text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker forgets the pieces it has seen when it knows so many.
MOST_PIECES = 500_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for
    themselves, the others take the letters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Merges:
    """The learned merges of a byte-level vocabulary file, and its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        letters = _byte_letters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in vocabulary["model"]["merges"]]
        self.ranks = {tuple(bytes(letters[c] for c in side) for side in pair): n for n, pair in enumerate(pairs)}
        self.special = sorted((t["content"] for t in vocabulary["added_tokens"]), key=len, reverse=True)
        self.name = f"{len(pairs)}-{zlib.crc32(repr((pairs, self.special)).encode())}"

    def count(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks, end, left = self.ranks, len(parts), len(parts)
        heap = [(rank, i) for i in range(end - 1) if (rank := ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j == end or ranks.get((parts[i], parts[j])) != rank:
                continue  # one side has merged with another neighbour meanwhile
            parts[i], parts[j] = parts[i] + parts[j], None
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return left


class _Pieces(dict):
    """Counts of pieces; one not seen yet is merged."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        if len(self) >= MOST_PIECES:
            self.clear()
        n = self[piece] = self.merges.count(piece.encode())
        return n


class _Spaced(dict):
    """Counts of texts that stand after a space; one not seen yet is cut into pieces."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, text: str) -> int:
        if len(self) >= MOST_PIECES:
            self.clear()
        n = self[text] = sum(map(self.pieces.__getitem__, PIECES.findall(" " + text)))
        return n


class TokenCounter:
    """Counts the tokens of whole texts."""

    def __init__(self, merges: Merges):
        self.pieces = _Pieces(merges)
        self.spaced = _Spaced(self.pieces)
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def __call__(self, text: str) -> int:
        """Special tokens spelled out in the text are one token each."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(map(self._count, self.special.split(text)))
        return self._count(text)

    def _count(self, text: str) -> int:
        if "  " in text:  # a run of spaces is cut before its last one, so the text is cut as a whole
            return sum(map(self.pieces.__getitem__, PIECES.findall(text)))
        first, *rest = text.split(" ")  # else no piece goes on past a space
        return sum(map(self.pieces.__getitem__, PIECES.findall(first))) + sum(map(self.spaced.__getitem__, rest))


_counters: dict[str, TokenCounter] = {}


def worker_counter(merges: Merges) -> TokenCounter:
    """One counter for all tasks of a worker, so that it keeps the pieces it knows."""
    if merges.name not in _counters:
        _counters[merges.name] = TokenCounter(merges)
    return _counters[merges.name]


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is a byte-level file of the ``tokenizers`` library on the driver's disk. No
    begin or end tokens are counted. All other columns stay; a column called ``name`` is replaced.
    """
    merges = Merges(vocabulary)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(worker_counter(merges)).astype("int64")

    return docs.withColumn(name, count(F.coalesce(F.col(text_col), F.lit(""))))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names by default.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, vocabulary).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
