"""Groups of near copies against comparing every text with every other."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from transitlake.llm.components import connected_components
from transitlake.llm.near_duplicates import estimate, group_near_duplicates, shingle_set, sketch
from transitlake.llm.words import UPPER


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, UPPER.lower())))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(docs, percent):
    sets = {i: plain_set(t) for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets.items())


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_comparing_everything(spark, percent):
    draw = random.Random(percent)
    docs, line = [], " ".join(f"common{i}" for i in range(12))
    for n in [3, 5, 6, 8, 10, 12, 20, 40, 120, 400]:
        words = [f"w{draw.randrange(10**6)}" for _ in range(n)]
        docs += [edited(draw, words, draw.randrange(1 + n // 25)) for _ in range(12)]
        docs += [" ".join(words + [f"e{i}" for i in range(k)]) for k in range(3)]
        docs += [f"{line} {edited(draw, words, n // 2)}" for _ in range(3)]
    base = [f"b{i}" for i in range(200)]
    docs += [edited(draw, base, draw.randrange(8)) for _ in range(150)]  # many that are barely alike or not
    docs += ["", None, " \n", "one", "ONE", "É a", "é a"]
    rows = [(i * 7919 % 100003, t) for i, t in enumerate(docs)]
    found = group_near_duplicates(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int"), percent)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, percent)


def test_odd_rows(spark):
    text = "a b c d e f g h i j k l m"
    rows = [(None, text), (5, text), (5, text), (3, text), (9, None), (9, None)]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found) == [(-1, -1), (3, 3), (5, 3), (5, 3), (9, 9), (9, 9)]
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimates_are_near_the_truth():
    draw = np.random.default_rng(1)
    for share in (0.0, 0.3, 0.85):
        common, own = int(2000 * share), 2000 - int(2000 * share)
        errors = []
        for _ in range(60):
            made = draw.integers(0, 2**64, common + own, np.uint64)
            a, b = np.sort(made[: common + own // 2]), np.sort(np.append(made[:common], made[common + own // 2 :]))
            errors.append(estimate(sketch(a).tobytes(), sketch(b).tobytes()) - common / len(made))
        assert abs(np.mean(errors)) < 0.02


def test_shingles_are_told_apart():
    assert len(shingle_set("a b c d e f")) == 2
    assert len(shingle_set("a b a b a b a b a b")) == 2
    assert (shingle_set("x\ty\nZ") == shingle_set("x y z")).all()


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, 499), (499, 700), (900, 900)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), **dict.fromkeys((499, 500, 700), 499)}
