"""Winnowing and the comparison with the next text against plain Python."""

from __future__ import annotations

import random

from transitlake.llm.fingerprints import GRAM, WINDOW, as_text, compare_with_next, gram_hashes, likeness, winnow


def plain_winnow(text):
    import numpy as np

    points = np.array([ord(c) for c in text], np.uint32)
    hashes = gram_hashes(points, min(GRAM, len(points))).tolist() if text else []
    window = min(WINDOW, len(hashes))
    kept = {min(range(i, i + window), key=lambda j: (hashes[j], -j)) for i in range(len(hashes) - window + 1)} if hashes else set()
    return [(hashes[i], i) for i in sorted(kept)]


def test_keeps_the_rightmost_minimum_of_each_window():
    draw = random.Random(1)
    for length in [0, 1, 7, 8, 9, 30, 31, 32, 400]:
        for letters in ("a", "ab", "abcdé𝄞"):
            text = "".join(draw.choice(letters) for _ in range(length))
            assert [*zip(*(x.tolist() for x in winnow(text)), strict=True)] == plain_winnow(text)


def test_equal_grams_have_equal_hashes_wherever_they_stand():
    import numpy as np

    points = np.array([5, 6, 7, 8, 9, 10, 5, 6, 7, 8, 9, 10], np.uint32)
    for k in range(1, 7):
        hashes = gram_hashes(points, k)
        assert hashes[0] == hashes[6]
        assert len(set(hashes[:6].tolist())) == 6


def test_shared_passages_share_a_hash():
    draw = random.Random(2)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = text(GRAM + WINDOW - 1)
        assert set(winnow(text(90) + passage + text(50))[0].tolist()) & set(winnow(text(33) + passage)[0].tolist())


def check(spark, docs):
    found = compare_with_next(spark.createDataFrame(docs, "doc_id long, text string, part string")).collect()
    ordered = sorted(((i, t or "") for i, t, _ in docs), key=lambda d: (d[0] is None, -(d[0] or 0), d[1]))
    expected = []
    for at, (doc_id, text) in enumerate(ordered):
        following, half = ordered[(at + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        a, b, c = winnow(text), winnow(edited), winnow(following)
        expected.append((doc_id, len(text), edited, as_text(*a), as_text(*b), likeness(a[0], b[0]), likeness(a[0], c[0])))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_each_text_meets_the_next_one(spark):
    draw = random.Random(3)
    docs = [(i * 7 % 301, "".join(draw.choice("abc dé") for _ in range(draw.randrange(200))), "x") for i in range(300)]
    check(spark, docs + [(1000, None, None), (1001, "", None), (-5, "x", None)])
    check(spark, [(1, "only one", None)])
    check(spark, [(1, "b", None), (1, "a" * 50, None), (None, "c" * 9, None), (2, "d", None), (2, "d", None)])


def test_empty_table(spark):
    assert compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
