"""Leaked benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

from transitlake.llm.decontamination import find_contamination
from transitlake.llm.words import UPPER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(str.maketrans(UPPER, UPPER.lower())))


def plain_search(text, items, span=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(span, len(own))
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def compare(spark, docs, items):
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["items"]) for r in found.collect())
    assert got == sorted((i or -1, *plain_search(t, items)) for i, t, _ in docs)


def test_matches_a_plain_search(spark):
    draw = random.Random(5)
    text = lambda words, n: " ".join(draw.choice(words) for _ in range(n))
    few, many = ["a", "B", "é"], [f"w{i}" for i in range(300)]
    items = [(i, text(many, n)) for i, n in enumerate([40, 12, 10, 7, 3, 1])]
    items += [(10, text(few, 14)), (11, "a a a a a a a a a a a"), (12, ""), (13, None), (None, text(many, 15)), (14, items[0][1])]
    docs = [(i, text(few, draw.randrange(60)), "x") for i in range(40)]
    for i in range(40, 80):
        passage = (draw.choice(items)[1] or "").split()
        cut = draw.randrange(len(passage) + 1)
        docs.append((i, f"{text(many, 20)}. {' '.join(passage[cut // 3 :])} {text(many, draw.randrange(20))}", None))
    docs += [(90, None, None), (91, "", None), (92, " ,.", None), (None, items[0][1].upper(), None), (93, items[1][1] * 2, None), docs[50], docs[50]]
    compare(spark, docs, items)


def test_empty_tables(spark):
    compare(spark, [(1, "one two three", None)], [])
    compare(spark, [], [(1, "one two three")])
