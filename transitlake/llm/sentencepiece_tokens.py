"""Encode and decode texts as a SentencePiece model does, with the tokenizers library.

The model's protobuf is read into its parts: the normaliser, the marker that stands for a
space, the pieces with their scores, and the byte pieces for unknown characters. From these
an equal fast tokenizer is built. Each text's ids can be checked against SentencePiece.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers

from transitlake.llm.rows import add_text_columns, in_slices
from transitlake.llm.word_encoder import WordEncoder

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Every pair of pieces that makes another piece, the best result first."""
    pairs = [
        (-scores[number], number, i, piece[:i], piece[i:])
        for piece, number in pieces.items()
        for i in range(1, len(piece))
        if piece[:i] in pieces and piece[i:] in pieces
    ]
    return [(a, b) for *_, a, b in sorted(pairs)]


class PieceTokenizer:
    """A tokenizer that equals the SentencePiece model in `data`, the bytes of its file."""

    def __init__(self, data: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(data)
        pieces, trained, cleaned = list(spec.pieces), spec.trainer_spec, spec.normalizer_spec
        numbers = {p.piece: i for i, p in enumerate(pieces)}
        self.unknown = trained.unk_id
        if trained.model_type == UNIGRAM:
            model = models.Unigram([(p.piece, p.score) for p in pieces], self.unknown, trained.byte_fallback)
        elif trained.model_type == BPE:
            usual = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
            merges = _merges(usual, [p.score for p in pieces])
            model = models.BPE(numbers, merges, unk_token=pieces[self.unknown].piece, fuse_unk=True, byte_fallback=trained.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(cleaned.precompiled_charsmap)] if cleaned.precompiled_charsmap else []
        if cleaned.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        marked = [normalizers.Replace(" ", SPACE)]
        opening = [normalizers.Prepend(SPACE)] if cleaned.add_dummy_prefix else []
        self.whole, self.words = Tokenizer(model), Tokenizer(model)
        self.whole.normalizer = normalizers.Sequence([*steps, *opening, *marked])
        self.words.normalizer = normalizers.Sequence(marked)
        own = [p.piece for p in pieces if p.type == USER_DEFINED]
        self.whole.add_tokens(own)
        inner = any(SPACE in p.piece.lstrip(SPACE) for p in pieces)  # a piece that reaches over a gap between words
        self.dtype = "<u2" if len(pieces) <= 2**16 else "<u4"
        self.encoder = WordEncoder(self.words, self.whole, SPACE, self.dtype, cleaned.add_dummy_prefix, not (steps or own or inner))

        self.opened = cleaned.add_dummy_prefix
        self.bytes = [self._meaning(p) for p in pieces]

    @staticmethod
    def _meaning(piece) -> bytes:
        """What a piece stands for in a text: a byte piece such as <0x0A> is that byte."""
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        shown = {CONTROL: "", UNKNOWN: " \u2047 "}.get(piece.type, piece.piece.replace(SPACE, " "))
        return shown.encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.frombuffer(ids, self.dtype) for ids in self.encoder.encode(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids; control pieces give nothing, broken characters U+FFFD."""
        texts = (b"".join(map(self.bytes.__getitem__, i.tolist())).decode(errors="replace") for i in ids)
        return [t[1:] if self.opened and t[:1] == " " else t for t in texts]


@lru_cache(maxsize=2)
def piece_tokenizer(data: bytes) -> PieceTokenizer:
    """One tokenizer per model and worker process."""
    return PieceTokenizer(data)


@lru_cache(maxsize=2)
def _original(data: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=data)


def encode_documents(docs: DataFrame, model: bytes, verify: bool = True) -> DataFrame:
    """`docs` with `ids`, `round_trip` and `parity`, from each whole `text`.

    `round_trip` tells whether decoding gives the text back. `parity` tells whether
    SentencePiece itself gives the same ids; where it does not, `ids` holds SentencePiece's.
    Without `verify`, `parity` is NULL and the ids are the fast tokenizer's. A NULL or empty
    text has no ids. Columns of these names are replaced.
    """

    def encode(texts):
        tokenizer = piece_tokenizer(model)
        ids = tokenizer.encode(texts)
        parity = [None] * len(texts)
        if verify:
            expected = [_original(model).encode_as_numpy(t) for t in texts]
            parity = [np.array_equal(a, b) for a, b in zip(ids, expected, strict=True)]
            ids = [a if same else b.astype(tokenizer.dtype) for a, b, same in zip(ids, expected, parity, strict=True)]
        same = [a == b for a, b in zip(tokenizer.decode(ids), texts, strict=True)]
        ends = np.cumsum([0, *map(len, ids)])
        joined = np.concatenate([np.zeros(0, tokenizer.dtype), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined)), same, parity

    return add_text_columns(docs, "ids array<int>, round_trip boolean, parity boolean", encode)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` with `text` made from its `ids`; NULL ids give a NULL text."""
    kept = encoded.drop("text")
    names = [*kept.columns, "text"]

    def decode(batches):
        for batch in in_slices(batches):
            ids = batch.column("ids").to_pylist()
            texts = piece_tokenizer(model).decode([np.array(i or [], np.int64) for i in ids])
            column = pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=names)

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("text", StringType())]))
