"""Store token ids compactly, with every document readable by itself.

Short texts compress badly alone, so all share one zstandard dictionary, trained on the id
arrays of a sample. Each document is still a compressed frame of its own. A store is a
folder of Parquet files whose rows are blocks: frames one after another, an index of where
each starts, and the hash of the dictionary that they need.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders

from transitlake.llm.rows import add_text_columns, in_slices
from transitlake.llm.word_encoder import WordEncoder

#: About so many texts train the dictionary, chosen by a hash.
DICTIONARY_TEXTS = 2000

DICTIONARY_BYTES = 64 * 1024

#: A block ends once its frames take so many bytes.
BLOCK_BYTES = 1 << 20

BLOCKS = """shard int, first_start long, n_ids long, first_doc long, last_doc long, doc_ids array<long>, counts array<int>,
 offsets array<int>, width int, dictionary_hash string, payload binary"""


@lru_cache(maxsize=2)
def byte_encoder(definition: str, names_are_text: bool = False) -> WordEncoder:
    """An encoder for a byte-level BPE tokenizer without further steps, one per worker process.

    The name of a special token in a text is that token, or ordinary text if `names_are_text`.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = names_are_text
    read = json.loads(definition)
    simple = read["normalizer"] is None and read["pre_tokenizer"]["type"] == "ByteLevel" and not read["pre_tokenizer"]["add_prefix_space"]
    # A token may start or end inside a character; that part, shown as U+FFFD, is not looked for.
    crossing = [decoders.ByteLevel().decode([t]).strip("\ufffd") for t in tokenizer.get_vocab() if "Ġ" in t.lstrip("Ġ")]
    crossing += [t.content for t in tokenizer.get_added_tokens_decoder().values() if not (t.special and names_are_text)]
    dtype = "<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4"
    return WordEncoder(tokenizer, tokenizer, "Ġ", dtype, splittable=simple, punctuated=True, crossing=crossing)


def train_dictionary(docs: DataFrame, definition: str, texts: int = DICTIONARY_TEXTS) -> bytes:
    """A dictionary from about `texts` whole documents; empty if they are too few or too short."""
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(2**30)) / 2**30 < min(1.0, texts / max(total, 1)))
    encoded = add_text_columns(chosen.select("text"), "ids binary", lambda t: [byte_encoder(definition).encode(t)])
    samples = sorted(bytes(r["ids"]) for r in encoded.select("ids").limit(2 * texts).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_store(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode each whole `text`, add `end_id`, and write all in ascending order of doc_id.

    A NULL text counts as empty. A NULL doc_id comes first; rows with the same doc_id all
    stay. `definition` is the tokenizer's JSON.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, definition)
    name = hashlib.sha256(dictionary).hexdigest()
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def blocks(batches):
        encoder = byte_encoder(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        shard, start, size, frames = TaskContext.get().partitionId(), 0, 0, []

        def block():
            ids, counts, packed = map(list, zip(*frames, strict=True))
            offsets = np.cumsum([0, *map(len, packed)]).tolist()
            row = [shard, start, sum(counts), ids[0], ids[-1], ids, counts, offsets, len(end), name, b"".join(packed)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in in_slices(batches):
            encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                frames.append((doc_id, len(own) // len(end) + 1, packer.compress(own + end)))
                size += len(frames[-1][2])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, size, frames = start + sum(f[1] for f in frames), 0, []
        if frames:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(name, dictionary)], "hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")


def read_store(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_ids` and `ids`, as bytes of `width` each.

    With `doc_ids`, a few ids to look up, only blocks that may hold them are read, and only
    their frames are decompressed.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    dictionaries = {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    # One row per file, so few: how many ids come before it. Files hold ranges of doc_id in order.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    bases = dict(zip((r["shard"] for r in sizes), before, strict=False))
    if doc_ids is not None:
        blocks = blocks.where(F.exists(F.array(*map(F.lit, doc_ids)), lambda d: F.col("first_doc").isNull() | d.between(F.col("first_doc"), F.col("last_doc"))))
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches):
        unpackers = {h: zstandard.ZstdDecompressor(dict_data=_dictionary(d)) for h, d in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                unpack, payload, offsets = unpackers[row["dictionary_hash"]].decompress, row["payload"], row["offsets"]
                starts = np.cumsum([bases[row["shard"]] + row["first_start"], *row["counts"]]).tolist()
                found = [
                    (doc_id, starts[i], row["counts"][i], row["width"], unpack(payload[offsets[i] : offsets[i + 1]]))
                    for i, doc_id in enumerate(row["doc_ids"])
                    if wanted is None or doc_id in wanted
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "start", "n_ids", "width", "ids"), f, strict=True)) for f in found], schema=schema)

    kind = "doc_id long, start long, n_ids long, width int, ids binary"
    schema = to_arrow_schema(StructType.fromDDL(kind))
    return blocks.mapInArrow(documents, kind)


def checksums(stored: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_ids` and the CRC-32 of the ids as little-endian 32-bit integers."""

    def sums(batches):
        for batch in batches:
            ids = zip(batch.column("ids").to_pylist(), batch.column("width").to_pylist(), strict=True)
            crcs = [zlib.crc32(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()) for data, width in ids]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_ids")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(crcs, pa.int64())], names=["doc_id", "start", "n_ids", "ids_crc32"])

    return stored.mapInArrow(sums, "doc_id long, start long, n_ids long, ids_crc32 long")
