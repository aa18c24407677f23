"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, weight long, cell string"


def made_up_vectors(seed: int, groups: int = 60, dimensions: int = 32) -> list[tuple]:
    """Groups of noisy copies, some just at the limit, equal vectors, and odd rows."""
    rng, rows = np.random.default_rng(seed), []
    for group in range(groups):
        base = rng.normal(size=dimensions)
        for copy in range(rng.choice([1, 2, 5, 40])):
            vector = base + rng.normal(size=dimensions) * rng.choice([0, 0.1, 0.25])
            rows.append((len(rows) * 3 + 1, (vector * rng.choice([1e-3, 1, 50])).astype(np.float32).tolist(), [0, 1, None][group % 7 % 3]))
    same = rows[5][1]
    odd = [None, [], [0.0] * dimensions, [None, *same[1:]], [float("nan"), *same[1:]], [float("inf"), *same[1:]], same[:-1]]
    rows += [(90_000 + n, vector, 0) for n, vector in enumerate(odd + [same] * 20)]
    rows.append(rows[7])  # a repeated row
    return [(*row, 3, "x") for row in rows]


def by_brute_force(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    length = len(rows[0][1])
    usable = {r[0]: (r[2], np.array(r[1], float)) for r in rows
              if r[1] and r[2] is not None and len(r[1]) == length and None not in r[1] and np.isfinite(np.array(r[1], float)).all() and any(r[1])}
    ids = sorted(usable)
    unit = np.stack([usable[i][1] / np.linalg.norm(usable[i][1]) for i in ids])
    label = np.array([usable[i][0] for i in ids])
    linked = (unit @ unit.T >= least) & (label[:, None] == label) & ~np.eye(len(ids), dtype=bool)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(linked, group, len(ids)).min(1))
    found = {i: (int(n), ids[g]) for i, n, g in zip(ids, linked.sum(1), group)}
    return {r[0]: found.get(r[0], (0, r[0])) for r in rows}


@pytest.mark.parametrize("seed,block", [(1, 2048), (2, 16)])
def test_groups_equal_brute_force_where_all_cells_are_visited(spark, monkeypatch, seed, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = made_up_vectors(seed)
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), recall=1.0, codewords=4).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == by_brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_few_visits_find_most_links_and_no_wrong_one(spark):
    rows = made_up_vectors(3, groups=300)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), codewords=12).collect()}
    right = by_brute_force(rows, 0.93)
    assert all(found[i][0] <= n for i, (n, _) in right.items())
    assert sum(n for n, _ in found.values()) >= 0.95 * sum(n for n, _ in right.values())


def test_the_index_compares_a_small_part_of_the_table():
    rng = np.random.default_rng(4)
    unit = vector_dedup._units(list(rng.normal(size=(4000, 64))))
    index = vector_dedup.MultiIndex(unit, 16, 0.93, 0.98)
    detours = index.detours(unit)
    rows, cells = index.visits(detours)
    living = np.bincount(index.homes(detours), minlength=256)
    assert living[cells].sum() < 0.05 * len(unit) ** 2
    near = vector_dedup._units(list(unit + 0.04 * rng.normal(size=unit.shape)))
    there = index.detours(near)
    meet = np.minimum(index.detour_to(detours, index.homes(there)), index.detour_to(there, index.homes(detours))) <= index.reach
    assert meet.mean() > 0.97  # either of a pair may visit the other


def test_an_empty_table_has_no_groups(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
