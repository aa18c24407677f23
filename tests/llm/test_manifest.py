"""The Merkle manifest against a plain loop over all leaves."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1: run + 8])))
        nodes, at = [h(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(groups[lang], key=lambda r: (r[0], leaf(r))) for lang in order}
    below = {lang: climb([leaf(r) for r in tree]) for lang, tree in trees.items()}
    root, above = climb([below[lang][0] for lang in order])
    found = []
    for lang, up in zip(order, above):
        subroot, paths = below[lang]
        for row, path in zip(trees[lang], paths):
            changed = row if crc32(str(row[0]).encode()) % 3 or row[4] is None else (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            node = leaf(changed)
            for left, right in path + up:
                node = h(left, node, right)
            found.append((row[0], leaf(row), subroot, root, h(*(x for side in path + up for x in side)), node, node == root))
    return found


def documents(sizes: dict) -> list[tuple]:
    """Made-up documents with nulls, empty texts and other scripts; one row is repeated."""
    rng, rows = random.Random(2), []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Ünder ÄB", "Plain Text", "small", "東京 X"])
            rows.append((len(rows) * 7 % 10007 - 50, rng.choice([None, "", "web"]), lang, rng.choice([None, 3]), text))
    rows.append(rows[0])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("levels,sizes", [
    (4, {None: 1, "": 8, "de": 9, "fr": 70, "日": 600}), (1, {"de": 600, "en": 1, None: 64, "Z": 65}), (2, {"en": 513}), (1, {f"l{n}": 1 for n in range(70)})])
def test_manifest_equals_a_plain_loop(spark, tmp_path, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = documents(sizes)
    spark.createDataFrame(rows, COLUMNS).withColumns({"root": F.lit("a column of this name"), "tree": F.lit(1)}).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(by_brute_force(rows))


def test_manifest_of_an_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], COLUMNS), manifest.record_digest("text")).count() == 0
