"""Exact copies, near duplicates and repeated passages against brute force, on small rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, line_dedup, ngram_join
from tessera.llm.components import connected
from tests.sql_check import duck, rows_of_spark

DOCS = "doc_id long, text string, h string, n long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    return [(900, None, None, None), (901, "", "x", 1), (902, " \n\t ", None, 2), (903, "one", "y", None), (904, "One ", "y", 3)]


def near_copies(seed: int) -> list[tuple]:
    """Groups of texts with a few changed words, some beyond the limit."""
    rng, rows = random.Random(seed), odd_rows()
    for group in range(12):
        base = words(rng, rng.choice([4, 12, 60, 150]))
        for copy in range(rng.choice([1, 2, 8, 30])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 20))):
                text[rng.randrange(len(text))] = "".join(words(rng, 1))
            rows.append((group * 40 + copy, " ".join(text), "same", 1))
    rng.shuffle(rows)
    return rows


def groups_by_brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("seed,block", [(1, 500), (2, 7)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = near_copies(seed)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)
    assert len(found) == len(rows)


def test_links_are_followed_only_once(spark, monkeypatch):
    """The links found last join groups that are known by then; earlier ones are not followed again."""
    followed = []

    def recorded(links):
        followed.append({tuple(sorted(r)) for r in links.where("a != b").collect()})
        return connected(links)

    monkeypatch.setattr(ngram_join, "connected", recorded)
    rows = near_copies(2)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)
    first, last = followed
    assert first and not first & last


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = near_copies(3)
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "h", "n"]
    assert {r.doc_id for r in kept.collect()} == {group for _, group in groups_by_brute_force(rows).values()}


def test_counters_take_few_bytes_and_lose_no_count(spark):
    """Many rows on one counter, few on others, and none in most slices."""
    hashes = [5 << 44] * 70_000 + [6 << 44] * 3 + [(1 << 63) + 1] * 300
    rows = spark.createDataFrame([(h - (1 << 64) if h >> 63 else h,) for h in hashes], "h long").repartition(3)
    counts = ngram_join.hashed_counts(rows, lambda batch: [batch["h"].to_numpy().view("u8")])
    assert {int(n): int(counts[n]) for n in counts.nonzero()[0]} == {5: 70_000, 6: 3, 1 << 19: 300}
    assert len(counts) == 1 << 20 and counts.itemsize == 4


def test_components_of_a_chain_and_a_star(spark):
    numbers = random.Random(4).sample(range(10**9), 300)
    links = [(numbers[i], numbers[i + 1]) for i in range(150)] + [(numbers[200], numbers[i]) for i in range(201, 300)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[n] for n in numbers[:151]}) == 1 and len({found[n] for n in numbers[200:]}) == 1
    assert found[numbers[0]] != found[numbers[200]]


def test_exact_copies_equal_sql(spark, odd_dir):
    con = duck(odd_dir)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    found = rows_of_spark(exact_dedup.document_copies(spark, odd_dir))
    assert found == rows_of_spark(spark.createDataFrame(con.sql(exact_dedup.DOCUMENT_COPIES_SQL).df()))


def test_exact_copies_of_a_frequent_text(spark):
    rows = [*odd_rows(), *[(n, "a b" if n % 7 else "a  b", "z", n) for n in range(200, 0, -1)], (3, "a b", None, None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    copies = [r for r in found if r.doc_id <= 200]
    assert len(found) == len(rows) and {(r.keep_id, r.group_size) for r in copies} == {(7, 201)}
    assert [r.doc_id for r in copies if r.kept] == [7]
    assert {r.keep_id for r in found if r.doc_id in (900, 901, 902)} == {902}  # the longest of the empty ones


def passage(rng: random.Random, lines: int, length: int) -> list[str]:
    return [" ".join(words(rng, length)) for _ in range(lines)]


def test_later_passages_go_and_the_first_stays(spark):
    rng = random.Random(5)
    own = lambda: passage(rng, 2, 20)
    shared, long_line, short = passage(rng, 9, 7), passage(rng, 1, 60), passage(rng, 2, 10)
    rows = [
        (1, "\n".join(own() + shared + own())), (2, "\n".join(own() + shared + ["", *own()])),
        (3, "\n".join(own() + long_line)), (4, "\n".join(long_line + own() + long_line)),
        (5, "\n".join(own() + short)), (6, "\n".join(short + own())), (7, None), (8, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("a column of this name"))
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    lines = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    assert [found[n] for n in (1, 3, 5, 6, 7, 8)] == [dict(rows)[n] for n in (1, 3, 5, 6, 7, 8)]
    assert found[2].split("\n") == lines[2][:2] + lines[2][11:]
    assert found[4].split("\n") == lines[4][1:3]


def test_copies_of_documents_leave_every_line_once(spark):
    rng = random.Random(6)
    texts = ["\n".join(passage(rng, rng.randint(5, 12), rng.randint(10, 30))) for _ in range(6)]  # 50 words at least
    rows = [(n, texts[n % 6] + ("\n" + texts[(n + 1) % 6] if n % 4 == 0 else "")) for n in range(30)]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [line for r in found for line in r.text.split("\n") if line]
    assert sorted(left) == sorted({line for t in texts for line in t.split("\n")})


def left_by_brute_force(texts: list[str], least: int) -> list[list[str]]:
    first, left = {}, []
    for n, text in enumerate(texts):
        own, gone = text.split(), set()
        for at in range(len(own) - least + 1):
            doc, begin = first.setdefault(tuple(own[at: at + least]), (n, at))
            if doc != n or at >= begin + least:
                gone.update(range(at, at + least))
        left.append([w for i, w in enumerate(own) if i not in gone])
    return left


@pytest.mark.parametrize(("least", "part_rows"), [(7, 1000), (50, 1000), (7, 2)])
def test_passages_inside_lines_equal_brute_force(spark, monkeypatch, least, part_rows):
    """Passages begin and end mid-line, are just long enough, and share a part with an unrelated text.

    With parts of two rows, nearly every repeated stretch counts as a frequent one.
    """
    monkeypatch.setattr(line_dedup, "PART_ROWS", part_rows)
    rng = random.Random(least)
    own = lambda: words(rng, rng.randint(0, 30))
    shared = [words(rng, least + n % 3) for n in range(20)]
    parts = [s[: least - 1] for s in shared] + shared + [rng.choice(shared) + own() + rng.choice(shared) for _ in range(20)]
    parts += [["over", "and"] * 60, ["same"] * 130, shared[0] * 4]
    texts = ["".join(w + rng.choice(["  ", " ", " ", "\n"]) for w in own() + part + own()) for part in parts]
    found = line_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least_words=least)
    assert [r.text.split() for r in found.orderBy("doc_id").collect()] == left_by_brute_force(texts, least)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert line_dedup.without_repeats(none).count() == 0
