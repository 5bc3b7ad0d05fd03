"""Word and word k-gram expressions that run inside Spark, without Python workers.

A word hash stands for a word from here on: 64 bits, the same on every machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Everything that is neither a digit, a lower-case ASCII letter nor beyond ASCII.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Columns that tell rows apart: rows may repeat a doc_id with another text.
DOCUMENT_KEY = ["doc_id", "text_key"]


def words_of(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; a NULL text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, WORD_BREAKS), "")


def with_word_hashes(docs: DataFrame, *kept: str) -> DataFrame:
    """`kept` columns and `word_hashes`, one hash per word of `text`, in order."""
    hashed = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    return docs.select(*kept, hashed.alias("word_hashes"))


def keyed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and a hash of the text, which together identify a distinct row."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def kgram_hashes(hashes: Column, k: int) -> Column:
    """One hash per run of `k` consecutive words, in order; empty if there are fewer words."""
    rolled = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, k))))
    return F.slice(rolled, 1, F.greatest(F.size(hashes) - (k - 1), F.lit(0)))


def join_documents(left: DataFrame, right: DataFrame) -> DataFrame:
    """`left` with the columns of `right` for the same document, NULL ids included."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in DOCUMENT_KEY})
    same = F.lit(True)
    for c in DOCUMENT_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(renamed, same, "left").drop(*(f"_{c}" for c in DOCUMENT_KEY))
