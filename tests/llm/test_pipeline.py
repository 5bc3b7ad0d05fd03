"""The corpus pipeline on a small built corpus; insults and addresses are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_only(spark, tmp_path):
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n)) + "."
    passage = text(30)
    docs = [(i, text(60), "en", "a", 0) for i in range(200)]
    docs += [(i, f"{text(30)} You gribblewort. {text(20)}", "en", "a", 0) for i in range(200, 260)]
    docs += [(300, docs[7][1] + " more", "en", "b", 0), (301, docs[7][1], None, None, None)]
    docs += [docs[7], (None, docs[9][1], "en", "a", 0), (None, docs[9][1] + " more", "en", "a", 0)]
    docs += [(302, f"{text(10)} {passage} {text(10)}", "en", "a", 0), (303, f"{text(9)} mail a.b@example.org", "en", "a", 0)]
    docs += [(304, None, None, None, None), (None, "no id", None, None, None), (305, "", "en", "a", 0)]
    save = lambda rows, kind, name: spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / f"{name}.parquet"))
    save(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, 0, int(i >= 200)) for i in range(250)], "doc_id long, quality int, toxic int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r["doc_id"] for r in result]
    assert sorted(k for k in kept if k is not None) == [*range(200), 303, 304, 305]
    assert kept.count(None) == 1
    assert all(r["round_trip"] and r["parity"] for r in result)


def test_stages_take_an_empty_table(spark, tmp_path):
    kinds = {"documents": "doc_id long, text string, n_chars long", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}
    for name, kind in kinds.items():
        spark.createDataFrame([], kind).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_that_the_operators_use_keep_their_values(spark, tmp_path):
    own = {"score": 5, "text_key": 6, "row": 7, "rest": 8, "leaked": 9, "redacted": 10, "part": 11, "doc": 12}
    rows = [(i, f"one text of number w{i} mail a{i}@example.org", *own.values()) for i in range(30)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} int" for c in own)]))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "other words")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", *own]
    found = docs.collect()
    assert len(found) == 30 and all(r[c] == v for r in found for c, v in own.items())
    assert {r["text"] for r in found} == {f"one text of number w{i} mail [EMAIL]" for i in range(30)}
