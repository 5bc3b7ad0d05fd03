"""Held-out accuracy of the language and toxicity models on built texts; the insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from transitlake.llm import language, toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "ich"], "cc": ["eau", "oi", "que", "re"], "dd": ["zz", "wy", "ko", "ja"]}


def sentence(draw, lang, words):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(2, 5))) for _ in range(words))


def test_codewords_lie_apart():
    for n in (1, 2, 3, 4, 7, 12, 40):
        code = language.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert len(code) == n and min(apart, default=1) >= (1 if n == 2 else code.shape[1] // 4)


def test_languages_of_unseen_texts(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, lang, draw.randrange(3, 30)), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), k=600))]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, sentence(draw, "aa", 5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    unseen = [(i, lang) for i, _, lang in rows[:600] if i % 3 == 0]
    assert np.mean([found[i]["lang_pred"] == lang for i, lang in unseen]) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.identify(docs, language.train(docs.limit(0))).select("lang_pred").distinct().collect()
    assert [r["lang_pred"] for r in nothing] == ["und"]


def test_toxic_sentences_are_found_from_document_labels(spark):
    draw = random.Random(7)
    insults = ["gribblewort", "snarfing", "snarfed", "snarfer"]
    docs, labels = [], []
    for i in range(900):
        parts = [sentence(draw, draw.choice(list(SYLLABLES)), 8).capitalize() for _ in range(6)]
        if toxic := i % 5 == 0:
            parts[draw.randrange(6)] += f", you {draw.choice(insults).upper()}"
        docs.append((i, ". ".join(parts) + ".", None))
        labels.append((i, int(toxic)))
    docs += [(1000, None, None), (1001, "", None), (1002, "İstanbul. You gribblewort!", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (1000, 1), (5000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(table, marks.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    unseen = [(i, toxic) for i, toxic in labels if i % 3 == 0]
    assert np.mean([(found[i]["score"] >= 0.5) == toxic for i, toxic in unseen]) > 0.98
    for i, text, _ in docs[:900:15]:
        assert [s for s in found[i]["offending"] if "you " in text[s["start"] : s["end"]]]
    assert found[1000]["score"] == found[1001]["score"] < 0.5
    assert [docs[-1][1][s["start"] : s["end"]] for s in found[1002]["offending"]] == [" You gribblewort"]
    blank = toxicity.train(table, marks.limit(0))
    assert toxicity.score_toxicity(table, blank).where("score >= 0.5").count() == 0


def test_copies_of_a_text_teach_a_language_once(spark):
    draw = random.Random(9)
    rows = [(sentence(draw, "aa", 9), "aa")] * 500 + [(sentence(draw, lang, 9), lang) for lang in ("aa", "bb") for _ in range(40)]
    learned = []
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(language, "fit", lambda vectors, names: learned.extend(names))
        language.train(spark.createDataFrame(rows, "text string, lang string"), rows=60)
        language.train(spark.createDataFrame(rows[:520], "text string, lang string"), rows=60)
    assert sorted(learned[:60]) == ["aa"] * 30 + ["bb"] * 30 and learned[60:] == ["aa"] * 21
