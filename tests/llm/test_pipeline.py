"""The stages from raw documents to training sequences, one by one and together, on made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Labelled documents of which some hold an insult, two near copies, a passage in two others, and odd rows."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng, rows, labels = random.Random(4), [], []
    for n in range(400):
        words = sentence(rng, rng.randint(30, 120)).split()
        if n % 2:
            words[rng.randrange(len(words))] = "zzorp"
        rows.append((n, " ".join(words), "ab"[n % 3 == 0], "xy"[n % 4 == 0]))
        labels.append((n, 1, n % 2))
    passage, copy = sentence(rng, 70), sentence(rng, 200)
    rows += [(500, sentence(rng, 40) + " " + passage, "a", "x"), (501, passage + " " + sentence(rng, 40), "a", "x"),
             (502, copy, "a", "x"), (503, " ".join(copy.split()[i] if i % 45 else "other" for i in range(200)), "a", "y"), (504, None, None, None), (505, "", "a", "x")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_does_its_part(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert clean.columns == docs.columns and ids(clean) == ids(docs) - set(range(1, 400, 2))
    rest = corpus_pipeline.drop_repeated_passages(spark, docs, corpus)
    texts = {r.doc_id: r.text for r in rest.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert rest.columns == docs.columns and texts[501].split() == before[501].split()[70:]
    assert {n: t for n, t in texts.items() if n != 501} == {n: t for n, t in before.items() if n != 501}
    single = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert single.columns == docs.columns and ids(single) == ids(docs) - {503}
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(docs) and mixed.count() > 100


def test_all_stages_together_end_in_sequences(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    assert not set(pieces.doc_id) & set(range(1, 400, 2)) and 503 not in set(pieces.doc_id)
    full = pieces.groupby("sequence_id").length.sum()
    assert (full[:-1] == 4096).all() and pieces.ids.map(len).sum() == 2 * pieces.length.sum()
    assert (np.frombuffer(b"".join(pieces.ids), "<u2") == 2).sum() >= pieces.doc_id.nunique()


def test_an_empty_corpus_gives_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
