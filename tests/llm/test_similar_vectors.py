"""Groups of similar vectors against a comparison of all pairs. The vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np

from transitlake.llm import similar_vectors
from transitlake.llm.similar_vectors import group_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def plain_groups(rows):
    """Links and smallest reachable id of each row, by comparing all pairs."""
    usable = {i: np.array(r[1], np.float64) for i, r in enumerate(rows) if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    alike = lambda i, j: i != j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    links = {i: [j for j in unit if i in unit and alike(i, j)] for i in range(len(rows))}
    out = []
    for i, row in enumerate(rows):
        seen, stack = {i}, [i]
        while stack:
            new = set(links[stack.pop()]) - seen
            seen |= new
            stack += new
        named = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((row[0], len(links[i]), min(named, default=None)))
    return sorted(out, key=str)


def made_up():
    rng, rows = np.random.default_rng(3), []
    for group, size in enumerate([1] * 60 + [2] * 20 + [5, 9, 150]):
        centre = rng.standard_normal(16)
        for _ in range(size):
            noise = rng.standard_normal(16) * rng.choice([0.05, 0.1, 0.15])
            rows.append([len(rows) + 10, (centre + noise).astype(np.float32).tolist(), group % 3, "x"])
    rows += [[9000 + i, rows[-1][1], rows[-1][2], None] for i in range(40)]  # copies
    one = rows[0][1]
    rows += [[1, one, None, None], [2, None, 1, None], [3, [0.0] * 16, 1, None], [4, [math.nan, 1.0], 1, None], [5, [None, 1.0], 1, None], [6, [], 1, None]]
    rows += [[7, [math.inf, 1.0], 1, None], [None, one, 0, None], [8, [1e30, 1e30], 1, None], [9, [1e-30, 1e-30], 1, None], [9, [1e-30, 1e-30], 1, None]]
    rows += [[None, [5.0, 1.0, 1.0], 1, None], [None, [5.0, 1.0, 1.0], 1, None]]
    return [tuple(r) for r in rows]


def found(spark, rows):
    got = group_similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["vec_id", "n_links", "component_id"]
    return sorted(map(tuple, got.collect()), key=str)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    assert found(spark, made_up()) == plain_groups(made_up())


def test_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 32)
    assert found(spark, made_up()) == plain_groups(made_up())


def test_no_vectors(spark):
    assert found(spark, []) == []
