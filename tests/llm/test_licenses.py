"""License names and notices against a plain search for the phrases."""

from __future__ import annotations

import random

from tests.llm.test_decontamination import plain_words
from transitlake.llm.licenses import PHRASES, license_templates, license_texts, scan_licenses

FILLER = ["mit", "license", "general", "public", "apache", "the", "GNU", "x"]


def plain_places(text):
    words = plain_words(text)
    return sorted(
        (at, label) for label, phrase in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
    )


def test_names_match_a_plain_search(spark):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice(FILLER) for _ in range(draw.randrange(80))), "x") for i in range(120)]
    docs += [(200, None, None), (201, "", None), (202, "MIT", None), (None, "The MIT License. MIT, license!", None), docs[0], docs[0]]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string, notices string"), license_templates(spark)).collect()
    got = sorted((r["doc_id"] or -1, r["n_words"], sorted((n["first_word"], n["label"]) for n in r["notices"] if n["exact"])) for r in found)
    assert got == sorted((i or -1, len(plain_words(t)), plain_places(t)) for i, t, _ in docs)


def test_changed_notice_is_found_and_loose_words_are_not(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining one copy of this software"
    docs = [(1, f"a b c {notice} d"), (2, "permission was granted to copy software free to any person")]
    found = {r["doc_id"]: r["notices"] for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), license_templates(spark)).collect()}
    assert [(n["label"], n["first_word"], n["last_word"]) for n in found[1]] == [("mit", 3, 19)]
    assert found[2] == []


def test_full_texts_and_excerpts_are_found(spark):
    texts = [(label, text) for label, text in license_texts()]
    bodies = [(label, text.split("\n\n", 1)[1]) for label, text in texts if label in ("mit", "bsd", "isc", "zlib", "boost", "unlicense")]
    expected = dict(enumerate(label for label, _ in [*texts, *bodies]))
    docs = [(i, f"Some code. {text} More code.") for i, (_, text) in enumerate([*texts, *bodies])]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), license_templates(spark)).collect()
    labels = {r["doc_id"]: {n["label"] for n in r["notices"] if not n["exact"]} - {"reserved"} for r in found}
    assert labels == {i: {label} for i, label in expected.items()}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string"), license_templates(spark)).count() == 0
