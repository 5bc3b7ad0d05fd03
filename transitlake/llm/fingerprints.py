"""Fingerprint texts by winnowing, and compare each text with the next one in a given order.

A text's fingerprint is the smallest hash of its character k-grams in each sliding window,
with its position. Of equal hashes the rightmost counts. Two texts that share a passage of
`GRAM + WINDOW - 1` characters or more share at least one hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.rows import in_slices

#: Characters in a k-gram. A shorter text is one k-gram.
GRAM = 8

#: K-grams in a window.
WINDOW = 24

#: Ranges of ids are neighbours of each other in so many parts per shuffle partition.
PARTS = 4

_BASE = 0x01000193


def gram_hashes(points: np.ndarray, k: int) -> np.ndarray:
    """A 32-bit rolling polynomial hash of each run of `k` code points."""
    count, rolled, width = len(points) - k + 1, points.astype(np.uint32), 1
    out, taken = np.zeros(count, np.uint32), 0
    while k:  # add the runs of 1, 2, 4... points that make up k
        if k & 1:
            out = out * np.uint32(pow(_BASE, width, 2**32)) + rolled[taken : taken + count]
            taken += width
        k >>= 1
        if k:
            rolled = rolled[:-width] * np.uint32(pow(_BASE, width, 2**32)) + rolled[width:]
            width *= 2
    out ^= out >> 16
    out *= np.uint32(0x85EBCA6B)
    return out ^ (out >> 13)


def winnow(text: str, k: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions that winnowing keeps, in order; an empty text has none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = gram_hashes(points, min(k, len(points)))
    # The low half falls with the position, so the smallest number is the rightmost of the smallest hashes.
    marked = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(2**32 - 1, 2**32 - 1 - len(hashes), -1, dtype=np.uint64)
    reach, width = marked, 1
    window = min(window, len(marked))
    while width < window:
        step = min(width, window - width)
        reach = np.minimum(reach[:-step], reach[step:])
        width += step
    kept = reach[np.append(True, reach[1:] != reach[:-1])]
    return (kept >> np.uint64(32)).astype(np.uint32), (2**32 - 1 - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two fingerprints' distinct hashes, 0 to 1; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as hexadecimal text: hash and distance from the last position, 4 bytes each."""
    pairs = np.empty((len(hashes), 2), ">u4")
    pairs[:, 0] = hashes
    pairs[:, 1] = np.diff(positions, prepend=0)
    return pairs.tobytes().hex()


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ranges of ids, each followed by the document that comes next.

    Order is by descending doc_id and then text; after the last document comes the first.
    Returns `part`, `doc_id`, `text` and `borrowed`, true for the following document: within
    a part in order, each row's successor is the next row. Each text moves once, and one text
    per part is copied.
    """
    edges = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    edges = F.array(*(F.lit(int(e)) for e in sorted(set(edges)))) if edges else F.array().cast("array<bigint>")
    part = F.coalesce(-F.size(F.filter(edges, lambda e: e <= F.col("doc_id"))), F.lit(1))  # ids fall, parts rise
    dealt = docs.select(part.alias("part"), "doc_id", "text")
    # The first id of each part: one row per part, so few.
    firsts = sorted((r["part"], r["top"]) for r in dealt.groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    if not firsts:
        return dealt.withColumn("borrowed", F.lit(False))
    lent = [(firsts[i - 1][0], part, top) for i, (part, top) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(lent, "lent_to int, head_part int, head_id long")
    copied = dealt.join(F.broadcast(heads), (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head_id")))
    copied = copied.groupBy(F.col("lent_to").alias("part"), "doc_id").agg(F.min("text").alias("text"))
    return dealt.withColumn("borrowed", F.lit(False)).unionByName(copied.withColumn("borrowed", F.lit(True)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its second half taken from the next one.

    The last floor(n/2) characters give way to the first as many (or all) of the next
    document's text, in descending order of doc_id; after the last document comes the first.
    Takes `doc_id` and `text`; other columns are ignored. Returns `doc_id`, `n_chars`,
    `edited`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next`. A NULL text
    counts as empty. Rows with the same doc_id follow each other by their text; a NULL doc_id
    comes last. A single document follows itself.
    """
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = with_next_text(docs, spread * PARTS)
    dealt = dealt.repartition(spread, "part").sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"), "text")
    return dealt.mapInArrow(_compare_rows, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare_rows(batches):
    import pyarrow as pa

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None  # the row before, whose next text is the row at hand
    for batch in in_slices(batches):
        out = []
        for part, doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text", "borrowed")), strict=True):
            own = winnow(text)
            if held is not None:
                last_id, last_text, last = held
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                changed = winnow(edited)
                out.append((last_id, len(last_text), edited, as_text(*last), as_text(*changed), likeness(last[0], changed[0]), likeness(last[0], own[0])))
            held = None if borrowed else (doc_id, text, own)
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
