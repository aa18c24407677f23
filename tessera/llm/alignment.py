"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover its bytes. The ones of a token-byte incidence
matrix say which bytes a token covers; the product of one tokenizer's matrix with the other's
transpose links the tokens that overlap. Where tokens of both end at the same byte, a group of
tokens ends, and the product of the group incidences links all tokens that share a group.

Texts are aligned in chunks of a few megabytes. A chunk is one row of a table: it lists every pair
of ids linked in it once, with the documents that hold it, so that counting pairs over the corpus
shuffles a row per chunk and pair, and neither a frequent pair nor a long text meets in one task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import stored
from tessera.llm.token_counts import PIECES, _byte_letters
from tessera.sources.tables import read_table

#: A chunk takes texts until it has so many bytes.
CHUNK_BYTES = 1 << 20
#: Entries of a product that are held at once.
ENTRIES = 1 << 19
#: A linked pair and a document of its chunk share 64 bits: 20 for each id, 23 for the document.
_ID, _DOC = 20, 23


class Incidence(NamedTuple):
    """A sparse matrix of ones by rows: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(lengths: np.ndarray) -> Incidence:
    """Rows that cover so many columns each, one row after the other."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return Incidence(starts, np.arange(starts[-1], dtype=np.int32))


def owners(lengths: np.ndarray) -> Incidence:
    """The transpose of ``spans``: for each column, the row that covers it."""
    return Incidence(np.arange(int(np.sum(lengths)) + 1, dtype=np.int32), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths))


def product(a: Incidence, b: Incidence) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (rows, columns, values) of ``a @ b``, row by row, in blocks of whole rows.

    A row of the product is the sum of the rows of ``b`` that the row of ``a`` names. Equal columns
    must follow one another among them, as they do where both matrices run along a text.
    """
    widths = np.diff(b.starts)
    before = np.concatenate(([0], np.cumsum(widths[a.columns])))[a.starts]  # entries before each row
    low = 0
    while low < len(a.starts) - 1:
        high = max(low + 1, int(np.searchsorted(before, before[low] + ENTRIES, "right")) - 1)
        named = a.columns[a.starts[low]: a.starts[high]]
        n = widths[named]
        rows = np.repeat(np.repeat(np.arange(low, high), np.diff(a.starts[low: high + 1])), n)
        columns = b.columns[np.arange(len(rows)) + np.repeat(b.starts[named] - (np.cumsum(n) - n), n)]
        if len(rows):
            first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))))
            yield rows[first], columns[first], np.diff(np.append(first, len(rows)))
        low = high


class Tokenizers:
    """Both tokenizers with the bytes of their tokens.

    ``a`` is a byte-level file of the ``tokenizers`` library whose ids follow the order of its merges,
    ``b`` a model of ``sentencepiece`` that puts a space before each text.
    """

    def __init__(self, a: bytes, b: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        letters = _byte_letters()
        vocabulary = json.loads(a)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        # ids as text with what follows them: "," inside a group, then "|" after its last id of a, ";" after its last of b
        self.names = np.array([f"{n}{sign}" for size, signs in ((len(self.a_lengths), ",|"), (len(pieces), ",;")) for sign in signs for n in range(size)], object)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none for an empty text or one that a tokenizer changes."""
        spaced = f" {text}".encode()
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        same = text and b"".join(map(self.b_bytes.__getitem__, b)) == spaced == self.a.decode_bytes(a)
        return np.array(a if same else [], np.int32), np.array(b if same else [], np.int32)


@lru_cache(maxsize=1)
def worker_tokenizers(a: bytes, b: bytes) -> Tokenizers:
    """Tokenizers for all tasks of a worker."""
    return Tokenizers(a, b)


def aligned(ids: list[tuple[np.ndarray, np.ndarray]], tokenizers: Tokenizers) -> dict:
    """The figures of each text and the linked pairs of all of them."""
    n_a, n_b = (np.array([len(pair[side]) for pair in ids]) for side in (0, 1))
    a, b = (np.concatenate([pair[side] for pair in ids]).astype(np.int64) for side in (0, 1))
    length_a, length_b = tokenizers.a_lengths[a], tokenizers.b_lengths[b]
    doc_a, doc_b = np.repeat(np.arange(len(ids)), n_a), np.repeat(np.arange(len(ids)), n_b)

    ends_a, ends_b = np.cumsum(length_a), np.cumsum(length_b)
    shared = np.zeros(int(length_a.sum()) + 1, np.int8)
    shared[ends_a] += 1
    shared[ends_b] += 1
    shared = np.flatnonzero(shared == 2)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)

    n_links, found = np.zeros(len(ids), np.int64), []
    for rows, columns, _ in product(spans(length_a), owners(length_b)):
        n_links += np.bincount(doc_a[rows], minlength=len(ids))
        found.append(a[rows] << _ID + _DOC | b[columns] << _DOC | doc_a[rows])
    held, times = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
    pairs, documents = np.unique(held >> _DOC, return_counts=True)

    n_shared = np.zeros(len(ids), np.int64)
    size_b = np.bincount(group_b, minlength=len(shared))
    for rows, _, _ in product(Incidence(np.arange(len(a) + 1), group_a), spans(size_b)):
        n_shared += np.bincount(doc_a[rows], minlength=len(ids))

    # the ids of a group's tokens in order, those of a before those of b
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
    size_a = np.bincount(group_a, minlength=len(shared))
    at_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
    names = np.empty(len(a) + len(b), object)
    names[at_a] = tokenizers.names[a + last(group_a) * len(tokenizers.a_lengths)]
    names[at_b] = tokenizers.names[b + last(group_b) * len(tokenizers.b_lengths) + 2 * len(tokenizers.a_lengths)]
    ends = np.cumsum(n_a + n_b)
    digest = lambda low, high: sha256("".join(names[low:high])[:-1].encode()).hexdigest() if high > low else ""
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc_a[last(group_a)], minlength=len(ids)), "n_links": n_links,
        "n_shared": n_shared, "groups_sha256": [digest(*cut) for cut in zip(ends - n_a - n_b, ends)],
        "pairs": pairs, "documents": documents,
        "holders": np.column_stack((held & (1 << _DOC) - 1, times)).astype("<u4").tobytes(),
    }


def alignment_chunks(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of ``docs`` aligned chunk by chunk, written to the shared work folder.

    A row per chunk: its number, for each of its documents the id and figures, and for each pair of
    ids linked in it the pair, the number of documents that hold it, and which they are.
    """
    with open(a_file, "rb") as file:
        a = file.read()
    with open(b_file, "rb") as file:
        b = file.read()

    def align(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        tokenizers, part, chunk = worker_tokenizers(a, b), TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def chunk_row() -> pd.DataFrame:
            row = {"chunk": part << 32 | chunk, "ids": ids} | aligned(tokens, tokenizers)
            return pd.DataFrame({name: [value] for name, value in row.items()})

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids.append(doc)
                tokens.append(tokenizers(text))
                size += len(text.encode()) + 64
                if size >= CHUNK_BYTES:
                    yield chunk_row()
                    ids, tokens, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield chunk_row()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    figures = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, n_shared array<long>, groups_sha256 array<string>"
    return stored(rows.mapInPandas(align, f"chunk long, ids array<{rows.schema['id'].dataType.simpleString()}>, {figures}, "
                                          "pairs array<long>, documents array<long>, holders binary"), "alignment")


def _pairs_of(chunks: DataFrame) -> DataFrame:
    return chunks.select("chunk", F.inline(F.arrays_zip("pairs", "documents"))).withColumnRenamed("pairs", "pair")


def linked_tokens(chunks: DataFrame) -> DataFrame:
    """What each token of the first tokenizer becomes in the second: every pair of ids that is linked
    anywhere (``pair``, ``a``, ``b``), the number of ``documents`` that hold it, and whether it is a
    ``best`` one of ``a``; ties are all best."""
    counts = stored(_pairs_of(chunks).groupBy("pair").agg(F.sum("documents").alias("documents")).withColumns(
        {"a": F.shiftright("pair", _ID), "b": F.col("pair").bitwiseAND((1 << _ID) - 1)}), "linked-tokens")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def aligned_documents(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in each text of ``docs``.

    Per row: the id, tokens of both (``n_a``, ``n_b``), groups between common token ends, links
    (``n_links``: overlapping tokens), those whose pair of ids is the most widespread one of its
    first id (``n_best``), the documents that hold the pair summed over all links (``count_sum``), a
    checksum of the groups, and ``n_shared``, the pairs of tokens that share a group.

    A text that is null or empty, or that a tokenizer changes, has no tokens and only zeros. Repeated
    rows are documents of their own; other columns are ignored; an empty table gives no rows.
    """
    chunks = alignment_chunks(docs, a_file, b_file, id_col, text_col)
    rated = _pairs_of(chunks).select(F.col("chunk").alias("of"), "pair").join(linked_tokens(chunks).select("pair", "documents", "best"), "pair")
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def summed(chunk: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        row, pairs = chunk.iloc[0], pairs.sort_values("pair")
        doc, times = np.frombuffer(row["holders"], "<u4").reshape(-1, 2).astype(np.int64).T
        count, best = (np.repeat(pairs[name].to_numpy(np.int64), row["documents"]) for name in ("documents", "best"))
        out = {name: row[name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_shared")}
        for name, value in (("n_best", best), ("count_sum", count)):
            out[name] = np.zeros(len(row["ids"]), np.int64)
            np.add.at(out[name], doc, times * value)
        return pd.DataFrame({id_col: row["ids"], **out})[[id_col, *figures, "groups_sha256", "n_shared"]]

    id_type = docs.schema[id_col].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in figures)
    return chunks.select("chunk", "ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_shared", "documents", "holders").groupBy(
        "chunk").cogroup(rated.groupBy("of")).applyInPandas(summed, f"`{id_col}` {id_type}, {longs}, groups_sha256 string, n_shared long")


def document_alignment(spark: SparkSession, data_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Every document with the way its byte-level tokens and its sentence pieces meet.

    The files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names by default.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    return aligned_documents(read_table(spark, data_dir, "documents"), a_file or os.path.join(folder, "byte_bpe_50k.json"),
                             b_file or os.path.join(folder, "piece_bpe_32k.model"))
