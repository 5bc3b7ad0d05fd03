"""Align the tokens of two tokenizers and count how often each two of their tokens meet.

A text is cut twice, into byte-level BPE tokens and into SentencePiece pieces. Two tokens are
linked where their bytes overlap, and wherever both cut at the same byte a group ends.

How often a pair of token ids is linked in the whole corpus is counted in a vector without keys:
1. all texts are encoded once and stored as ids;
2. the distinct pairs are gathered and numbered without gaps by a perfect hash, built in blocks;
3. each task counts in a vector with one place for each number, and the vectors are summed in two
   steps. A vector is as long as there are pairs, so tasks are few enough to fill theirs;
4. the stored texts are aligned again and each link looks its count up, where the pair's own ids,
   kept beside the count, confirm that it is the pair meant.

Both vocabularies are fixed, so the pairs hardly grow with the corpus. A worker holds up to
TABLE_PAIRS of them; if there are more, the texts are gone through once for each such part.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.perfect_hash import PerfectHash, block_of, build_block
from transitlake.llm.rows import bounded, in_slices
from transitlake.llm.sentencepiece_tokens import piece_tokenizer
from transitlake.llm.token_store import byte_encoder
from transitlake.plans.workspace import new_folder

#: Pairs whose counts are sent to every worker at a time (about 30 bytes each).
TABLE_PAIRS = 2_000_000

#: Pairs in a block of the perfect hash, about.
BLOCK_PAIRS = 16_384

#: Tokens that are aligned at a time; each takes about 100 bytes meanwhile.
TOKENS_AT_ONCE = 1_000_000

#: A task that counts meets so many tokens for each place of its vector, as far as there are so many.
TOKENS_PER_PLACE = 8

#: Vectors of one block that are summed in the first step.
SUMMED = 32


def byte_level_tokens(definition: str) -> list[bytes]:
    """What each id of a byte-level BPE tokenizer stands for, from the tokenizer's JSON."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that are written as themselves
    other = [b for b in range(256) if b not in plain]
    meaning = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    read = json.loads(definition)
    tokens = {i: bytes(map(meaning.__getitem__, t)) for t, i in read["model"]["vocab"].items() if set(t) <= meaning.keys()}
    tokens |= {t["id"]: t["content"].encode() for t in read["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@dataclass
class Alignment:
    """Tokens of some texts, cut by two tokenizers into links and groups.

    `cuts` says where each text's links start, with the end of the last one.
    """

    pairs: np.ndarray  # of each link: the first id times 2**32, plus the second
    groups_before: np.ndarray  # how many groups ended before each link, with their number at the end
    cuts: np.ndarray
    both: np.ndarray  # whether both tokens of a link end with it
    first_ends: np.ndarray  # whether the first token does
    second_ends: np.ndarray


def align(first: list[np.ndarray], second: list[np.ndarray], first_sizes: np.ndarray, second_sizes: np.ndarray) -> Alignment:
    """Align the ids of each text under both tokenizers; `sizes` are the bytes of each id."""
    a, b = np.concatenate(first).astype(np.int64), np.concatenate(second).astype(np.int64)
    a_ends, b_ends = np.cumsum(first_sizes[a]), np.cumsum(second_sizes[b])
    marks = np.zeros((a_ends[-1] if len(a) else 0) + 1, np.uint8)
    marks[a_ends] |= 1
    marks[b_ends] |= 2
    ends = np.flatnonzero(marks)
    kind = marks[ends]
    first_ends, second_ends, both = (kind & 1) > 0, (kind & 2) > 0, kind == 3
    pairs = (a[np.cumsum(first_ends) - first_ends] << 32) | b[np.cumsum(second_ends) - second_ends]
    text_ends = np.append(0, a_ends)[np.cumsum([len(x) for x in first])]
    cuts = np.append(0, np.searchsorted(ends, text_ends, "right"))
    return Alignment(pairs, np.append(0, np.cumsum(both)), cuts, both, first_ends, second_ends)


class GroupWriter:
    """Writes groups as text: `a1,a2|b1;a3|b2,b3`."""

    def __init__(self, first: int, second: int):
        """Takes the number of ids of both tokenizers."""
        self.start = 2 * first
        shown = [f"{i}{end}" for i in range(first) for end in ",|"] + [f"{i}{end}" for i in range(second) for end in ",;"]
        self.shown = np.array(shown, object)

    def __call__(self, found: Alignment) -> list[str]:
        """One text for each text that was aligned; "" without tokens."""
        a = 2 * (found.pairs[found.first_ends] >> 32) + found.both[found.first_ends]
        b = 2 * (found.pairs[found.second_ends] & 0xFFFFFFFF) + found.both[found.second_ends] + self.start
        before = found.groups_before[:-1]
        a_group, b_group = before[found.first_ends], before[found.second_ends]
        count = found.groups_before[-1]
        codes = np.zeros(len(a) + len(b), np.int64)  # of each group, first all of one side, then all of the other
        codes[np.arange(len(a)) + np.append(0, np.cumsum(np.bincount(b_group, minlength=count)))[a_group]] = a
        codes[np.arange(len(b)) + np.cumsum(np.bincount(a_group, minlength=count))[b_group]] = b
        tokens = np.append(0, np.cumsum(found.first_ends.astype(np.int64) + found.second_ends))[found.cuts].tolist()
        shown = self.shown[codes].tolist()
        return ["".join(shown[i:j])[:-1] for i, j in zip(tokens, tokens[1:], strict=False)]


def _lookup(tokens: list[bytes]) -> np.ndarray:
    """The tokens in an array, from which many are taken at once."""
    table = np.empty(len(tokens), object)
    table[:] = tokens
    return table


def _encoded(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """`doc_id` and the ids of each text, with a space before it, as bytes `first` and `second`.

    Both are empty if the tokens of either tokenizer do not give the text back.
    """
    first_bytes = _lookup(byte_level_tokens(definition))

    def encode(batches):
        second_bytes = _lookup(piece_tokenizer(model).bytes)
        for batch in in_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            one, other = byte_encoder(definition, names_are_text=True), piece_tokenizer(model)
            firsts, seconds = one.encode([f" {t}" if t else "" for t in texts]), other.encode(texts)
            for i, text in enumerate(texts):
                whole, ids = f" {text}".encode("utf-8", "surrogatepass"), np.frombuffer(firsts[i], one.dtype)
                same = text and b"".join(first_bytes[ids].tolist()) == whole
                if not same or b"".join(second_bytes[seconds[i]].tolist()) != whole:
                    firsts[i], seconds[i] = b"", np.zeros(0, other.dtype)
            made = [pa.array(firsts, pa.binary()), pa.array([s.tobytes() for s in seconds], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], names=["doc_id", "first", "second"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, first binary, second binary")


class _Aligner:
    """Aligns stored ids; small enough to be sent with each task."""

    def __init__(self, definition: str, model: bytes):
        second = piece_tokenizer(model)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (byte_level_tokens(definition), second.bytes)]
        self.types = [byte_encoder(definition, names_are_text=True).dtype, second.dtype]

    def __call__(self, batches):
        """Rows of each batch, some at a time, with their alignment."""
        for batch in in_slices(batches):
            ids = [[np.frombuffer(v, t) for v in batch.column(c).to_pylist()] for c, t in zip(("first", "second"), self.types, strict=True)]
            for start, end in bounded([len(a) + len(b) for a, b in zip(*ids, strict=True)], TOKENS_AT_ONCE):
                yield batch.slice(start, end - start), align(ids[0][start:end], ids[1][start:end], *self.sizes)


def _distinct_pairs(encoded: DataFrame, aligner: _Aligner) -> DataFrame:
    """Every `pair` of linked ids once."""

    def gather(batches):
        known = np.zeros(0, np.int64)
        for _, found in aligner(batches):
            known = np.union1d(known, found.pairs)
            if len(known) > TABLE_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(known)], names=["pair"])
                known = known[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known)], names=["pair"])

    return encoded.mapInArrow(gather, "pair long").distinct()


def _hashed(pairs: DataFrame, blocks: int) -> DataFrame:
    """One row per block of the perfect hash: `block`, `sizes` of its rounds, `settled` places and `pairs` in order."""

    def place(batches):
        for batch in batches:
            own = pa.array(block_of(batch.column("pair").to_numpy(), blocks))
            yield pa.RecordBatch.from_arrays([own, batch.column("pair")], names=["block", "pair"])

    def build(table: pa.Table) -> pa.Table:
        sizes, settled, ordered = build_block(table["pair"].to_numpy())
        row = {"block": table["block"][0].as_py(), "sizes": sizes, "settled": np.packbits(settled).tobytes(), "pairs": ordered.tobytes()}
        return pa.Table.from_pylist([row], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("sizes", pa.list_(pa.int64())), ("settled", pa.binary()), ("pairs", pa.binary())])
    placed = pairs.mapInArrow(place, "block long, pair long")
    return placed.groupBy("block").applyInArrow(build, "block long, sizes array<long>, settled binary, pairs binary")


def _perfect_hash(rows: list, blocks: int) -> PerfectHash:
    settled = [np.unpackbits(np.frombuffer(r["settled"], np.uint8), count=sum(r["sizes"])).astype(bool) for r in rows]
    # Rounds that a block lacks have no places, so the blocks' places follow one another.
    return PerfectHash([r["block"] for r in rows], blocks, [r["sizes"] for r in rows], settled)


def _summed(vectors: DataFrame, *keys: str) -> DataFrame:
    """`keys` and the sum of all `counts` vectors with the same keys."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, np.int64) for v in table["counts"].to_pylist())
        return table.select(list(keys)).slice(0, 1).append_column("counts", pa.array([total.tobytes()], pa.binary()))

    return vectors.groupBy(*keys).applyInArrow(add, ", ".join(f"{k} long" for k in keys) + ", counts binary")


def _counted(encoded: DataFrame, aligner: _Aligner, rows: list, blocks: int) -> DataFrame:
    """`block` and its `counts`, one for each of its pairs, for the blocks in `rows`."""
    ends = np.cumsum([len(r["pairs"]) // 8 for r in rows]).tolist()
    sent = encoded.sparkSession.sparkContext.broadcast((rows, ends))

    def count(batches):
        rows, ends = sent.value
        number, total = _perfect_hash(rows, blocks), np.zeros(ends[-1], np.int64)
        given = np.isin(np.arange(blocks), [r["block"] for r in rows])
        for _, found in aligner(batches):
            pairs, times = np.unique(found.pairs, return_counts=True)
            own = given[block_of(pairs, blocks)]
            total[number(pairs[own])] += times[own]
        lane = TaskContext.get().partitionId() // SUMMED
        for row, start, end in zip(rows, [0, *ends], ends, strict=False):
            if total[start:end].any():
                columns = [pa.array([row["block"]]), pa.array([lane]), pa.array([total[start:end].tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "lane", "counts"])

    vectors = encoded.mapInArrow(count, "block long, lane long, counts binary")
    return _summed(_summed(vectors, "block", "lane").drop("lane"), "block")


def _with_best(table: DataFrame) -> DataFrame:
    """`block`, `sizes`, `settled`, `pairs`, `counts` and `best`: one byte per pair, 1 if no pair of its second id counts more."""

    def unpack(batches):
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                second = np.frombuffer(pairs, np.int64) & 0xFFFFFFFF
                yield pa.RecordBatch.from_arrays([pa.array(second), pa.array(np.frombuffer(counts, np.int64))], names=["second", "n"])

    # One row per id of the second tokenizer: as few as its vocabulary has.
    tops = {r["second"]: r["top"] for r in table.mapInArrow(unpack, "second long, n long").groupBy("second").agg(F.max("n").alias("top")).collect()}
    highest = np.zeros(max(tops, default=0) + 1, np.int64)
    highest[list(tops)] = list(tops.values())

    def mark(batches):
        for batch in batches:
            lists = zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist(), strict=True)
            best = [(np.frombuffer(c, np.int64) == highest[np.frombuffer(p, np.int64) & 0xFFFFFFFF]).tobytes() for p, c in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], names=[*batch.schema.names, "best"])

    return table.mapInArrow(mark, "block long, sizes array<long>, settled binary, pairs binary, counts binary, best binary")


def _looked_up(encoded: DataFrame, aligner: _Aligner, rows: list, blocks: int, last: bool) -> DataFrame:
    """`encoded` with the links of the blocks in `rows` added to `n_best` and `count_sum`; at last, with all results instead of the ids."""
    sent = encoded.sparkSession.sparkContext.broadcast(rows)

    def look_up(batches):
        rows = sent.value
        number = _perfect_hash(rows, blocks)
        known, counts, best = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("pairs", np.int64), ("counts", np.int64), ("best", bool)))
        write = GroupWriter(*map(len, aligner.sizes)) if last else None
        for batch, found in aligner(batches):
            at = number(found.pairs)
            at[at >= 0] = np.where(known[at[at >= 0]] == found.pairs[at >= 0], at[at >= 0], -1)
            places = lambda values: np.append(0, np.cumsum(np.where(at >= 0, values[at], 0)))[found.cuts]
            sums = [pa.array(batch.column(c).to_numpy() + np.diff(places(v))) for c, v in (("n_best", best), ("count_sum", counts))]
            if not last:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "first", "second")), *sums], names=names)
                continue
            tokens = [pa.array(np.diff(np.append(0, np.cumsum(e))[found.cuts])) for e in (found.first_ends, found.second_ends)]
            counted = [*tokens, pa.array(np.diff(found.groups_before[found.cuts])), pa.array(np.diff(found.cuts))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counted, *sums, pa.array(write(found), pa.string())], names=names)

    columns = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string" if last else "first binary, second binary, n_best long, count_sum long"
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    return encoded.mapInArrow(look_up, f"doc_id long, {columns}")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def align_tokenizers(spark: SparkSession, docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align every whole `text` of `docs` under a byte-level BPE tokenizer (a) and a SentencePiece model (b).

    `definition` is the first tokenizer's JSON, `model` the second's file; both see the text after
    a space, and names of special tokens in a text are ordinary text. Returns for each row its
    `doc_id`, `n_a` and `n_b` tokens, `n_groups`, `n_links`, `n_best` (links whose pair is linked
    as often in all texts as any with the same b), `count_sum` (over links, how often their pair is
    linked in all texts) and `groups`, such as `a1,a2|b1;a3|b2,b3`. Texts that are NULL or empty,
    or that either tokenizer does not give back, have zeros and no groups. Repeated rows each count.
    A text's tokens have to fit into one worker. Other columns are ignored.
    """
    folder, aligner = new_folder(spark, "aligned"), _Aligner(definition, model)
    encoded = _stored(_encoded(docs, definition, model), f"{folder}/ids")
    pairs = _stored(_distinct_pairs(encoded, aligner), f"{folder}/pairs")
    total, tokens = pairs.count(), encoded.agg(F.sum(F.length("first") + F.length("second"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_PAIRS))
    hashed = _stored(_hashed(pairs, blocks), f"{folder}/hashed")
    steps = range(0, blocks, max(1, TABLE_PAIRS // BLOCK_PAIRS))
    part = lambda table, start: table.where(F.col("block").between(start, start + steps.step - 1)).orderBy("block").collect()
    tasks = max(1, tokens // 2 // max(1, TOKENS_PER_PLACE * min(total, TABLE_PAIRS)))
    for start in steps:
        rows = part(hashed, start)
        counts = _counted(encoded.coalesce(tasks), aligner, rows, blocks) if rows else spark.createDataFrame([], "block long, counts binary")
        counts.write.mode("append").parquet(f"{folder}/counts")
    table = _stored(_with_best(hashed.join(spark.read.parquet(f"{folder}/counts"), "block")), f"{folder}/table")
    result = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for start in steps:
        last = start == steps[-1]
        result = _looked_up(result, aligner, part(table, start), blocks, last)
        if not last:
            result = _stored(result, f"{folder}/after-{start}")
    return result
