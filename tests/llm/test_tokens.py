"""Token ids against the libraries that define them, and the store's round trip."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm.sentencepiece_tokens import PieceTokenizer, decode_documents, encode_documents
from transitlake.llm.token_store import byte_encoder, checksums, read_store, write_store

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PARTS = ["the", "Übung", " ", " ", " ", "\n", "\t", "  ", "▁", "'s", "don't", "123", "é", "…", "𝄞", " ", "ab", ".", "<|endoftext|>", "<s>", "\x00", "漢字"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(25))) for _ in range(1500)]
    return ["", " ", "  ", " a", "a ", "a \u00a0 \u00a0 b", "a" * 3000, *made]


def test_pieces_equal_sentencepiece(texts):
    data = (FOLDER / "piece_bpe_32k.model").read_bytes()
    ours, original = PieceTokenizer(data), SentencePieceProcessor(model_proto=data)
    ids = ours.encode(texts)
    assert [i.tolist() for i in ids] == original.encode(texts)
    assert ours.decode(ids) == original.decode([i.tolist() for i in ids])


def test_words_add_up_to_the_whole_text(texts):
    definition = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")
    whole = Tokenizer.from_str(definition)
    texts = [*texts, "a <|endoftext|> b", " <|endoftext|>"]
    for names_are_text in (False, True):
        whole.encode_special_tokens = names_are_text
        ids = [np.frombuffer(i, "<u2").tolist() for i in byte_encoder(definition, names_are_text).encode(texts)]
        assert ids == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_documents_encode_and_decode(spark, texts):
    data = (FOLDER / "piece_bpe_32k.model").read_bytes()
    plain = [t for t in texts if "▁" not in t][:200]
    docs = spark.createDataFrame([*enumerate(plain), (None, None), (0, plain[0])], "doc_id long, text string")
    encoded = encode_documents(docs, data)
    rows = encoded.collect()
    assert all(r["round_trip"] and r["parity"] for r in rows)
    assert [r["text"] for r in decode_documents(encoded, data).collect()] == [r["text"] or "" for r in docs.collect()]
    assert encode_documents(docs.limit(0), data).count() == 0


def test_store_gives_back_every_document(spark, texts, tmp_path):
    definition = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")
    rows = [(i * 7919 % 10007, t, "x") for i, t in enumerate(texts)] + [(-1, None, None), (None, "no id", None), (-1, "again", None)]
    write_store(spark.createDataFrame(rows, "doc_id long, text string, ids string"), str(tmp_path / "store"), definition, end_id=2)
    whole = Tokenizer.from_str(definition)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = read_store(spark, str(tmp_path / "store"))
    assert sorted(map(tuple, checksums(stored).collect()), key=lambda r: r[1]) == expected
    some = [rows[5][0], rows[900][0]]
    few = checksums(read_store(spark, str(tmp_path / "store"), some)).collect()
    assert sorted(map(tuple, few)) == sorted(e for e in expected if e[0] in some)


def test_empty_store(spark, tmp_path):
    definition = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")
    write_store(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "store"), definition, end_id=2)
    assert read_store(spark, str(tmp_path / "store")).count() == 0
