"""Aligned tokens against the tokenizers' own libraries and a plain comparison of byte ranges. The texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm import tokenizer_alignment
from transitlake.llm.perfect_hash import PerfectHash, block_of, build_block
from transitlake.llm.tokenizer_alignment import align_tokenizers, byte_level_tokens

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PARTS = ["the ", "alignment ", "Übung ", "  ", "\n", "▁", "<0x0A>", "<|endoftext|>", "</s>", "12345", "é", "𝄞", "漢字", ".", "ing ", "\x00", "unbelievable"]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def ranges(tokens):
    """Id, start and end byte of each token."""
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(texts, definition, model):
    """All results by comparing every two tokens of a text."""
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    meaning = byte_level_tokens(definition)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = [(i, meaning[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        same = text and b"".join(d for _, d in a) == b"".join(d for _, d in b) == f" {text}".encode()
        a, b = (ranges(a), ranges(b)) if same else ([], [])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        listed = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            listed.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found.append((len(a), len(b), len(cuts), links, ";".join(listed)))
    counts = Counter(link for f in found for link in f[3])
    top = {}
    for (_, j), n in counts.items():
        top[j] = max(top.get(j, 0), n)
    return [(a, b, g, len(ls), sum(counts[x] == top[x[1]] for x in ls), sum(counts[x] for x in ls), t) for a, b, g, ls, t in found]


@pytest.fixture(scope="module")
def tokenizers():
    return (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()


def made_up():
    draw = random.Random(8)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(12))) for _ in range(300)]
    return [None, "", " ", " a", *texts, texts[5], texts[5], "word " * 2000]


def compared(spark, tokenizers):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    rows = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in align_tokenizers(spark, docs, *tokenizers).collect()}
    expected = plain_alignment(texts, *tokenizers)
    assert sum(e[0] > 0 for e in expected) > 100
    assert [rows[i] for i in range(len(texts))] == expected


def test_alignment_equals_a_plain_comparison(spark, tokenizers):
    compared(spark, tokenizers)


def test_parts_and_blocks_change_nothing(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_PAIRS", 20)
    monkeypatch.setattr(tokenizer_alignment, "TABLE_PAIRS", 100)
    monkeypatch.setattr(tokenizer_alignment, "TOKENS_AT_ONCE", 50)
    compared(spark, tokenizers)


def test_no_documents(spark, tokenizers):
    assert align_tokenizers(spark, spark.createDataFrame([], "doc_id long, text string"), *tokenizers).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 50_000))
    blocks = block_of(keys, 7)
    built = {b: build_block(keys[blocks == b]) for b in (1, 2, 5)}
    number = PerfectHash(list(built), 7, [b[0] for b in built.values()], [b[1] for b in built.values()])
    given = np.isin(blocks, list(built))
    ordered = np.concatenate([b[2] for b in built.values()])
    found = number(keys[given])
    assert sorted(found.tolist()) == list(range(given.sum()))
    assert (ordered[found] == keys[given].astype(np.uint64)).all()
    assert (number(keys[~given]) == -1).all()
