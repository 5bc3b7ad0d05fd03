"""Group vectors that point almost the same way, by random hyperplanes and exact cosines.

Each of several tables cuts the space by hyperplanes of its own. A vector's sides make up its
cell in that table, and only vectors of one cell are compared. The number of hyperplanes follows
the number of vectors, so that cells stay small, and the number of tables follows from it: at the
threshold itself, two vectors share no cell once in MISSED times, and more alike ones less often.

Equal vectors are one class with a count, so copies cost nothing. A cell with many different
vectors is cut into blocks, and each two of its blocks are compared by one matrix product in a
task of their own. No pair leaves a task: what leaves is a count for each vector, and one link
from each vector to the first of those that it is connected with there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from transitlake.llm.components import connected_components
from transitlake.llm.hashing import mixed
from transitlake.llm.rows import in_slices

#: Two vectors just at the threshold share no cell once in so many times.
MISSED = 100_000

#: Vectors of one cell that are compared with so many others in one step.
BLOCK = 1024

_SEED = 20240229


def table_sizes(largest: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for `largest` comparable vectors."""
    bits = min(62, max(8, math.ceil(math.log2(max(largest, 1))) + 2))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 / MISSED) / math.log1p(-together)))


def directions(vectors: list) -> np.ndarray:
    """Vectors of one length each as rows of length one, in double precision."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(rows: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One 64-bit cell number per row and table; numbers of different tables differ."""
    planes = np.random.default_rng([_SEED, rows.shape[1]]).standard_normal((rows.shape[1], tables * bits))
    sides = (rows @ planes > 0).reshape(len(rows), tables, bits)
    numbers = (sides * (np.uint64(1) << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    return mixed(mixed(numbers) + np.arange(1, tables + 1, dtype=np.uint64))


def _classes(vectors: DataFrame) -> DataFrame:
    """`vectors` with `key`, which equal vectors of one label share; NULL if it links with nothing."""
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    text = F.to_json(F.struct(F.col("label").cast("string").alias("label"), F.transform(v, lambda x: x.cast("string")).alias("v")))
    return vectors.withColumn("key", F.when(usable & F.col("label").isNotNull(), F.md5(text)))


def _with_cells(classes: DataFrame, bits: int, tables: int) -> DataFrame:
    """`classes` with `cells`, one per table; labels and vector lengths have cells of their own."""

    def place(batches):
        for batch in in_slices(batches):
            vectors = batch.column("embedding").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            out = np.zeros((len(vectors), tables), np.uint64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                out[at] = cells(directions([vectors[i] for i in at]), bits, tables)
            kinds = mixed(batch.column("kind").to_numpy(zero_copy_only=False).view(np.uint64) + sizes.astype(np.uint64))
            out = mixed(out ^ kinds[:, None]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(out), pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    return classes.mapInArrow(place, StructType([*classes.schema, StructField("cells", ArrayType(LongType()))]))


def _in_blocks(placed: DataFrame) -> DataFrame:
    """`key`, `cell`, `block`, and the two blocks `low` and `high` to compare; cells of one class go."""
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = placed.join(sizes, "cell").withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select("key", "cell", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def _heads(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` numbers, the smallest that it is connected with over the pairs (a, b)."""
    head = np.arange(size)
    while True:
        new = head.copy()
        np.minimum.at(new, a, head[b])
        np.minimum.at(new, b, head[a])
        new = new[new]
        if np.array_equal(new, head):
            return head
        head = new


def _compared(block: np.ndarray, copies: np.ndarray, rows: np.ndarray, numbers: np.ndarray, cell: int, threshold: float):
    """For the members of two blocks of a cell: how many vectors each links with first here, and its head.

    `numbers` are the members' cells in all tables. A pair counts in the first cell that it shares.
    """
    first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    a, b = np.nonzero(rows[first] @ rows[second].T >= threshold)
    a, b = first[a], second[b]
    if block.min() == block.max():
        a, b = a[a < b], b[a < b]
    table = int(np.flatnonzero(numbers[0] == cell)[0])
    new = np.ones(len(a), bool)
    for earlier in range(table):
        new &= numbers[a, earlier] != numbers[b, earlier]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    return links.astype(np.int64), _heads(len(rows), a, b)


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """`key`, `links` and `head` from every cell in which the vector links with others.

    Rows come ordered, so that the members of two blocks follow one another.
    """

    def compare(batches):
        rest = None
        for batch in _and_end(batches):
            if batch is not None:
                rest = batch if rest is None else pa.concat_batches([rest, batch])
                columns = [rest.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "low", "high")]
                change = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
                ready, waiting = (rest.slice(0, change[-1]), rest.slice(change[-1])) if len(change) else (None, rest)
                edges = [0, *change.tolist()]
            else:
                ready, waiting = rest, None
                edges = [0, rest.num_rows] if rest is not None else []
            rest = waiting
            if ready is None or not ready.num_rows:
                continue
            keys, vectors = ready.column("key"), ready.column("embedding").to_pylist()
            block, copies, cell = (ready.column(c).to_numpy(zero_copy_only=False) for c in ("block", "copies", "cell"))
            who, links, heads = [], [], []
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a < 2:
                    continue
                numbers = np.array(ready.column("cells").slice(a, b - a).to_pylist())
                own, head = _compared(block[a:b], copies[a:b], directions(vectors[a:b]), numbers, cell[a], threshold)
                linked = np.flatnonzero(own)
                who.append(linked + a)
                links.append(own[linked])
                heads.append(head[linked] + a)
            if who:
                who, heads = pa.array(np.concatenate(who)), pa.array(np.concatenate(heads))
                yield pa.RecordBatch.from_arrays([keys.take(who), pa.array(np.concatenate(links)), keys.take(heads)], names=["key", "links", "head"])

    own = ["cell", "low", "high"]
    return members.repartition(*own).sortWithinPartitions(*own).mapInArrow(compare, "key string, links long, head string")


def _and_end(batches):
    """The batches and then None."""
    yield from batches
    yield None


def group_similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is `threshold` or more.

    Takes `vec_id`, `embedding` (an array of numbers) and `label`; other columns are ignored.
    Returns one row per row: `vec_id`, `n_links` (other rows linked directly) and `component_id`,
    the smallest vec_id that can be reached over links, itself included. Vectors that are NULL,
    empty or zero or hold NULL or non-finite numbers, and those without a label, link with
    nothing. Vectors of different lengths are not compared. Repeated rows link with each other. A
    row without vec_id counts as a link but names no component; if no linked row has one,
    `component_id` is NULL.
    """
    rows = _classes(vectors.select("vec_id", "embedding", "label"))
    classes = (
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.first("embedding").alias("embedding"), F.first(F.xxhash64("label")).alias("kind"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .checkpoint()
    )
    largest = classes.groupBy("kind").count().agg(F.max("count")).first()[0] or 1
    classes = _with_cells(classes, *table_sizes(largest, threshold)).checkpoint()
    members = _in_blocks(classes.select("key", F.explode("cells").alias("cell")))
    found = _links(members.join(classes.select("key", "embedding", "copies", "cells"), "key"), threshold).checkpoint()
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("head").alias("b")))
    placed = classes.select("key", "copies", "least").join(groups.withColumnRenamed("id", "key"), "key", "left")
    placed = placed.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id").checkpoint()
    result = rows.select("vec_id", "key").join(placed, "key", "left")
    alone = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), alone.alias("component_id"))
