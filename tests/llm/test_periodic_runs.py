"""Periodic runs against a plain search over all periods. The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from transitlake.llm.periodic_runs import add_periodic_runs, find_runs
from transitlake.llm.queries import repetition_report


def plain_runs(words):
    """Every maximal stretch by its smallest period, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    """Words with nested and neighbouring repetitions."""
    words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        at, size = rng.randint(0, len(words)), rng.randint(1, 5)
        words[at:at] = words[at : at + size] * rng.randint(2, 9)
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up(rng)
        found = find_runs(np.array([ord(w) for w in words], np.int64))
        assert list(map(tuple, found.tolist())) == plain_runs(words), words


def test_documents_are_told_apart_and_collapsed(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up(rng)) for _ in range(200)]
    texts += [None, "", " \t\n", "no no no no no no", "no no no no no", "no no no no no no no", "a b " * 3000, "a b " * 3000, "x"]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, other long")
    found = {r["doc_id"]: r for r in add_periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = [(0, len(words), 2)] if len(words) == 6000 else plain_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == plain_collapse(words, runs)
        assert (found[i]["n_words"], found[i]["other"]) == (len(words), i)


def test_a_long_text_takes_seconds():
    pattern = np.tile(np.arange(3), 100_000)
    assert find_runs(pattern).tolist() == [[0, 300_000, 3]]
    noise = np.random.default_rng(1).integers(0, 50, 300_000)
    assert all(n >= max(6, 4 * q) for _, n, q in find_runs(noise).tolist())


def test_report_names_the_strongest_run(spark):
    text = "a a a a a a x b c b c b c b c b c y d d d d d d"
    found = repetition_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (found[0]["n_runs"], found[0]["start"], found[0]["length"], found[0]["period"], found[0]["exponent_milli"]) == (3, 0, 6, 1, 6000)
    assert (found[1]["n_runs"], found[1]["start"], found[1]["exponent_milli"]) == (0, None, None)
