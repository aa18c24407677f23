"""Alignment of two tokenizers against token-by-token loops over their own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made-up texts with odd characters, strings of special tokens and runs of white space.
TEXTS = [
    None, "", " ", "one", "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.",
    "tabs\tand\n\nlines  and   spaces ", "<|endoftext|> is plain text, <s> too", "Straße, naïve café, 東京タワー, Привет", "🙂🙃 ok ▁ ok",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaa 12345678901234567890", "don't we'll I'M", "\x00\x1c odd   \u0085 　 x", "½ ﬁ Å", "==== ---- ....",
]


def by_brute_force(rows: list[tuple]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {letter: byte for letter, byte in alignment._byte_letters().items()}
    found, holders = {}, defaultdict(set)
    for n, (doc_id, text) in enumerate(rows):
        ids_a = a.encode(f" {text or ''}", add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found[n] = (doc_id, [], [], [], [])
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, end in zip(ids, side) if low < end <= high] for ids, side in ((ids_a, ends[0]), (ids_b, ends[1]))]
                  for low, high in zip([0, *cuts], cuts)]
        links = [(ids_a[i], ids_b[j]) for i in range(len(ids_a)) for j in range(len(ids_b))
                 if max(ends[0][i] - len(bytes_a[i]), ends[1][j] - len(bytes_b[j])) < min(ends[0][i], ends[1][j])]
        for pair in links:
            holders[pair].add(n)
        found[n] = (doc_id, ids_a, ids_b, groups, links)
    count = {pair: len(docs) for pair, docs in holders.items()}
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    text_of = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return {n: (doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links),
                sha256(text_of(groups).encode()).hexdigest() if groups else "", sum(len(x) * len(y) for x, y in groups))
            for n, (doc_id, a, b, groups, links) in found.items()}


@pytest.mark.parametrize("chunk_bytes,entries", [(1 << 22, 1 << 22), (200, 30)])
def test_alignment_equals_brute_force(spark, monkeypatch, chunk_bytes, entries):
    rng = random.Random(8)
    words = " ".join(t for t in TEXTS if t).split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.choice([3, 40, 400]))) for _ in range(12)]
    rows = list(enumerate(texts)) + [(4, texts[4])]  # a repeated row
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(alignment, "ENTRIES", entries)
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in rows], "doc_id long, text string, pair string, chunk long").repartition(3)
    found = [tuple(r) for r in alignment.aligned_documents(docs, *FILES).collect()]
    assert sorted(found) == sorted(by_brute_force(rows).values())


def test_products_equal_dense_ones(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(alignment, "ENTRIES", 7)
    cut = lambda: np.diff(np.unique(np.concatenate(([0, 60], rng.integers(1, 60, 20)))))
    a, b = cut(), cut()
    dense = np.repeat(np.eye(len(a), dtype=int), a, 1) @ np.repeat(np.eye(len(b), dtype=int), b, 1).T
    found = np.zeros_like(dense)
    for rows, columns, values in alignment.product(alignment.spans(a), alignment.owners(b)):
        found[rows, columns] += values
    assert (found == dense).all()


def test_linked_tokens_name_the_same_word(spark):
    docs = spark.createDataFrame([(n, "the house") for n in range(5)] + [(9, "the")], "doc_id long, text string")
    links = alignment.linked_tokens(alignment.alignment_chunks(docs, *FILES)).collect()
    assert sorted(r.documents for r in links) == [5, 6] and all(r.best for r in links)


def test_alignment_of_an_empty_table(spark):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id string, text string"), *FILES).count() == 0
