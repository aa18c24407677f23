"""Tokens, classifiers, vectors, mixes, shards and packed sequences, on small rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing, neighbours, packing, quality, sharding, token_counts, toxicity

DOCS = "doc_id long, text string, source string, size long, target string"
TEXTS = [None, "", " ", "a  b   c", "one\n\n two\tthree ", "Don't <|endoftext|> we'll", "été 12345 ¿qué? 😀 ß", "x\x1cy \x1c z", "!!! ... " * 5,
         "it was long " * 3000, "　wide　space"]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def documents(n: int = 300) -> list[tuple]:
    rng = random.Random(1)
    rows = [(i, t, None, 1, None) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, " ".join("ab" * rng.randint(1, 3) for _ in range(rng.randint(1, 400))), rng.choice(["hot", "hot", "b", "c"]), 1, "x") for i in range(n)]
    return rows


def test_token_counts_equal_the_library(spark, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    found = token_counts.with_token_counts(spark.createDataFrame(documents(20), DOCS), path).collect()
    assert [r.n_tokens for r in found] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in found]


def test_packed_pieces_hold_every_token_once(spark, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/word_bpe_49k.json"
    library, rows = Tokenizer.from_file(path), documents()
    tokenised = packing.tokenised(spark.createDataFrame(rows, DOCS).drop("target"), path, end_id=2)
    pieces = packing.packed(tokenised, tokens=256).withColumn("ids", packing.token_ids("ids")).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(texts[p.doc_id]) and p.length == len(p.ids)
        texts[p.doc_id] += p.ids
    assert dict(texts) == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(sequences[p.sequence_id])
        sequences[p.sequence_id] += p.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert {len(s) for n, s in sequences.items() if n < len(sequences) - 1} == {256}


def test_sources_keep_their_share_along_the_sequences(spark):
    rows = [(n, "big" if n % 4 else "small", bytes(2 * 50), 50) for n in range(4000)]
    pieces = packing.packed(spark.createDataFrame(rows, "doc_id long, source string, ids binary, n_tokens long"), tokens=1000).toPandas()
    small = pieces[pieces.source == "small"].groupby("sequence_id").length.sum()
    assert len(small) == 200 and small.between(150, 350).all()


def test_sources_fill_their_target_proportions(spark):
    """The source with the larger part runs out first; the rest then shares the sequences."""
    rows = [(n, ("a", "b", None)[n % 3], bytes(2 * 50), 50) for n in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, ids binary, n_tokens long")
    pieces = packing.packed(table, tokens=1000, proportions={"a": 6, "b": 3, None: 1}).toPandas()
    share = pieces.assign(source=pieces.source.fillna("none")).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0) / 1000
    assert len(pieces) >= 6000 and pieces.length.sum() == 300_000
    assert (share[5:155] - pd.Series({"a": 0.6, "b": 0.3, "none": 0.1})).abs().max().max() <= 0.11
    assert (share[180:220]["b"] - 0.75).abs().max() <= 0.11 and (share[250:]["none"] == 1).all()


def test_short_way_gives_the_ids_of_the_library(vocabularies):
    from tokenizers import Tokenizer

    with open(f"{vocabularies}/word_bpe_49k.json", encoding="utf-8") as file:
        content = file.read()
    exceptions, library, rng = packing.unmerged_pieces(content), Tokenizer.from_str(content), random.Random(6)
    words = [*exceptions, *(f"({x}," for x in exceptions), "<|endoftext|>", "a<|startoftext|>b", "Ünïcode", "İĲŉ", "ﬁ", "e\u0301", "\x7f", "don't", "x" * 3000]
    words += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCéüñßÆ'-.,01", k=rng.randint(1, 14))) for _ in range(20_000)]
    found = packing.Encoder(content, exceptions)(words)
    assert exceptions and [np.frombuffer(x, "<u2").tolist() for x in found] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_packing_keeps_the_training_order(spark, vocabularies, tmp_path):
    """One source fades out, and documents come again in a second pass."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    reads = [n for _ in range(2) for n in range(1500)]
    rows = [(at, n, "early" if at % 3000 < 1000 else "late", "word " * (n % 40)) for at, n in enumerate(reads)]
    mix = spark.createDataFrame(rows, "at long, doc_id long, source string, text string").repartitionByRange(7, "at").sortWithinPartitions("at")
    mix.drop("at").write.parquet(f"{tmp_path}/mix")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mix"), "").where("start = 0").orderBy("sequence_id", "offset").collect()
    assert [(p.doc_id, p.source) for p in pieces] == [(n, source) for _, n, source, _ in rows]


@pytest.mark.parametrize("stretches", [3, 1000])
def test_sources_take_turns_along_the_training_order(spark, monkeypatch, stretches):
    """The same as crediting the sources and emptying their queues round by round."""
    monkeypatch.setattr(packing, "STRETCHES", stretches)
    rng, size = random.Random(7), 500
    rows = [(n, rng.choice(["early", None, "b"] if n < 300 else ["late", "late", "b"]), rng.choice([1, 20, 70, 150])) for n in range(600)]
    rows[200] = (200, "b", 9000)
    table = spark.createDataFrame([(n, source, bytes(2 * k), k, n) for n, source, k in rows], "doc_id long, source string, ids binary, n_tokens long, at long")
    pieces = packing.packed(table.repartition(5), tokens=size, order="at").where("start = 0").orderBy("sequence_id", "offset").collect()

    tokens = [source for _, source, k in rows for _ in range(k)]
    rounds = -(-len(tokens) // (size * stretches))
    queues, credit, sent = defaultdict(deque), Counter(), []
    for n, source, k in rows:
        queues[source].append((n, k))
    for at in range(0, len(tokens), rounds * size):
        shares = Counter(tokens[at: at + rounds * size])
        for _ in range(rounds):
            for source in sorted(queues, key=lambda name: name or ""):
                credit[source] += Fraction(shares[source], rounds)
                while queues[source] and queues[source][0][1] <= credit[source]:
                    n, k = queues[source].popleft()
                    credit[source] -= k
                    sent.append(n)
    assert [p.doc_id for p in pieces] == sent and len(sent) == 600


def test_pipeline_ends_in_token_ids(spark, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    library, texts = Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json"), ["one two three", "It was long " * 2000, ""]
    spark.createDataFrame([(n, "a", t) for n, t in enumerate(texts)], "doc_id long, source string, text string").coalesce(1).write.parquet(f"{tmp_path}/mix")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mix"), "").orderBy("sequence_id", "offset").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u2").tolist()
    assert ids == [i for t in texts for i in [*library.encode(t, add_special_tokens=False).ids, 2]]


def test_vectors_found_are_the_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:1000] = vectors[100]  # a third of all vectors are equal
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0] * 3)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), -score.round(9)))[:5]))
        assert list(own.sort_values("rank").score.round(9)) == sorted(score[own.vec_id].round(9), reverse=True)
    assert set(found.query_id) == set(range(0, 3000, 50)) and hits >= 0.9 * len(found) == 0.9 * 300
    assert found[found.query_id == 500].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_queries_of_a_stretch_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES", 500)
    queries = spark.range(6000).select(F.col("id").alias("point"), F.lit(0).alias("curve"), (F.col("id") % 3).alias("stretch"))
    asked, blocks = neighbours.asked_stretches(queries, last=9, reach=1)
    sizes = asked.groupBy("stretch", "block").count().toPandas()
    assert blocks == 13 and sizes["count"].max() < 2 * 500 and sizes["count"].sum() == 2000 * (2 + 3 + 3)


def test_blocks_of_queries_find_the_same_neighbours(spark, monkeypatch):
    rows = [(n, v.tolist()) for n, v in enumerate(np.random.default_rng(2).normal(size=(2500, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lambda: neighbours.nearest(table, F.col("id") % 50 == 0, curves=2).orderBy("query_id", "rank").collect()
    whole = found()
    monkeypatch.setattr(neighbours, "QUERIES", 10)
    assert found() == whole and len(whole) == 250


def test_mix_meets_its_targets(spark):
    sizes = spark.createDataFrame(documents(600), DOCS).select(F.col("doc_id").alias("id"), "source", mixing.words_in("text").alias("size"))
    mixed = mixing.mixed_order(sizes).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(mixed) == 611 and abs(by_source.target.sum() - mixed["size"].sum()) < 1
    assert (mixed.taken == mixed["size"] * mixed.positions.map(len)).all() and (mixed.taken <= 3 * mixed["size"]).all()
    largest = mixed.groupby("source", dropna=False)["size"].max()  # one source is a single long text and a few words
    assert ((by_source.target - by_source.taken).abs() <= np.where(largest > 5000, largest / 2, 2)).all()
    free = by_source[by_source.target < 3 * by_source["size"]]
    level = free.target / pd.Series({"b": 1.0, "c": 2.0, "hot": 3.0}).reindex(free.index)
    assert level.dropna().std() < 1e-6
    assert mixed.positions.explode().dropna().between(0, 1).all()
    assert mixing.mixed_order(sizes).toPandas().sort_values("id").taken.tolist() == mixed.sort_values("id").taken.tolist()


def test_the_mix_delivers_the_words_it_reports(spark):
    docs = spark.createDataFrame(documents(400), DOCS)
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.words_in("text").alias("size"))
    taken = {r.id: r.taken for r in mixing.mixed_order(sizes).collect() if r.taken}
    read = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.words_in("text")).alias("n")).where("n > 0").collect()
    assert {r.doc_id: r.n for r in read} == taken


def test_rising_sources_come_late(spark):
    sizes = spark.createDataFrame([(n, "ab"[n % 2], 10) for n in range(4000)], "id long, source string, size long")
    mixed = mixing.mixed_order(sizes, weights=(1, 1), ramps=((2.0, 0.0), (0.0, 2.0))).toPandas()
    first = mixed.assign(at=mixed.positions.str[0]).groupby("source")["at"].apply(lambda x: (x < 0.5).mean())
    assert abs(first["a"] - 0.75) < 0.02 and abs(first["b"] - 0.25) < 0.02


def test_shards_move_only_to_the_new_one(spark):
    keys = spark.range(20000).withColumns({"old": sharding.shard_of("id", [1.0] * 7), "new": sharding.shard_of("id", [1.0] * 8), "uneven": sharding.shard_of("id", [1.0, 3.0])}).toPandas()
    assert set(keys.new[keys.new != keys.old]) == {7} and 0.1 < (keys.new == 7).mean() < 0.15
    assert abs((keys.uneven == 1).mean() - 0.75) < 0.02
    rows = spark.createDataFrame([*documents(50), documents(50)[0]], DOCS)
    placed = sharding.numbered_shards(rows, "doc_id", [1.0] * 3).toPandas()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard")) and len(placed) == 62


def labelled(bad_word: bool, n: int = 400) -> pd.DataFrame:
    """Invented texts; half of them have one of two marker words, or repeat a few words."""
    rng, rows = random.Random(3), []
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
    common = [word() for _ in range(200)]
    for n_row in range(n):
        text, label = [rng.choice(common) for _ in range(rng.randint(20, 300))], n_row % 2
        if bad_word and label:
            text[rng.randrange(len(text))] = rng.choice(["Grumblo,", "zzorp"])
        elif not bad_word and not label:
            text = text[:4] * 40
        rows.append((" ".join(text), "ab"[n_row % 3 == 0], label))
    return pd.DataFrame(rows, columns=["text", "lang", "label"])


@pytest.mark.parametrize("bad_word", [True, False])
def test_classifiers_tell_held_out_texts_apart(spark, bad_word):
    rows = labelled(bad_word, 800)
    learn, held_out = rows[:600].reset_index(drop=True), rows[600:]
    docs = spark.createDataFrame(pd.concat([held_out, pd.DataFrame({"text": [None, "", "x" * 300000], "lang": None, "label": 0})]), "text string, lang string, label int")
    if bad_word:
        scored = toxicity.ToxicityModel(learn).with_scores(docs, name="score").toPandas()
    else:
        scored = quality.with_quality(docs, quality.trained_quality(learn), name="score").toPandas()
    assert scored.score.between(0, 1).all() and len(scored) == 203
    assert ((scored.score >= 0.7) == (scored.label == 1))[:200].mean() >= 0.95


def test_quality_depends_on_no_other_text():
    rng = random.Random(5)
    network = quality.trained_quality(labelled(False, 200))
    texts = ["", "x", *["".join(rng.choices("abc déf, 12", k=rng.choice([5, 250, 256, 257, 511, 900, 20_000]))) for _ in range(150)]]
    alone = np.array([network.scores([t])[0] for t in texts])
    order = rng.sample(range(len(texts)), len(texts))
    assert np.allclose(network.scores(texts), alone, atol=1e-5)
    assert np.allclose(network.scores([texts[i] for i in order]), alone[order], atol=1e-5)

    def by_loops(text: str) -> float:
        data, width = [*text.encode()], quality._WIDTH
        blocks = [range(at, at + quality._BLOCK) for at in range(0, max(1, len(data)), quality._BLOCK)]
        byte = lambda i: data[i] if i < len(data) else quality._FILLER
        best = [np.max([np.concatenate([network.bytes[byte(i + n)] for n in range(width)]) @ network.filters for i in block], axis=0) for block in blocks]
        filled = [np.mean([i < len(data) for i in block]) for block in blocks]
        pairs = [(i, min(i + 1, len(blocks) - 1)) for i in range(len(blocks))]
        units = [np.maximum(np.append(np.maximum(best[i], best[j]), (filled[i] + (filled[j] if j > i else 0)) / 2) @ network.units + network.unit_bias, 0) for i, j in pairs]
        return 1 / (1 + np.exp(-(np.max(units, axis=0) @ network.weights + network.offset[0])))

    short = [i for i, t in enumerate(texts) if len(t) < 1000][:25]
    assert np.allclose([by_loops(texts[i]) for i in short], alone[short], atol=1e-4)


def test_classifiers_without_labels_score_all_alike(spark):
    nothing = pd.DataFrame({"text": [], "lang": [], "label": []})
    texts = ["some text", ""]
    assert len(set(toxicity.ToxicityModel(nothing).network.scores(texts))) == 1
    assert set(quality.trained_quality(nothing).scores(texts)) == {0.5}


def test_empty_tables(spark, vocabularies):
    none = spark.createDataFrame([], DOCS)
    assert packing.packed_texts(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert sharding.numbered_shards(none, "doc_id", [1.0, 1.0]).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("id") % 50 == 0).count() == 0


def test_checksum_is_that_of_32_bit_ids(spark):
    rows = spark.createDataFrame([(np.array([1, 40000], "<u2").tobytes(),)], "ids binary")
    assert rows.select(packing.ids_crc32("ids")).first()[0] == zlib.crc32(np.array([1, 40000], "<u4").tobytes())
