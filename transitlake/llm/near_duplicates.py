"""Group near-duplicate texts by HyperMinHash sketches and exact confirmation.

A text stands for its set of distinct word shingles. Its hashes are dealt to buckets, and
each bucket keeps its smallest hash in short form: the count of leading zeros and the bits
after the first one. Bands of such registers propose candidates, an estimate of the likeness
from all registers drops hopeless ones, and the full shingle sets confirm the rest.

Only groups are asked for, not all pairs, so work within a band follows its members:
1. texts with equal sets are one class, and one of them goes on;
2. each member of a band is compared with the band's first member;
3. what is in one group by then needs no further comparison, nor does what a bound rules
   out: shingles that only one text has can't be shared;
4. each member that is left is compared with the band's most typical text, its pivot, the one
   with the smallest part of shingles of its own, which joins most copies of one original;
5. two members that are still apart can be alike only if they differ from their pivot in many
   of the same shingles, so those pairs are found by a join on the differences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.hashing import mixed, span_hashes
from transitlake.llm.rows import add_text_columns, in_slices

#: Words in a shingle; a text with fewer words is one shingle.
SHINGLE = 5

#: Registers of a sketch, and how they make up the bands. Texts at a likeness of 0.85 share
#: no band once in two million times, at 0.8 once in twenty thousand.
BUCKETS, BANDS, ROWS = 128, 25, 5

MANTISSA_BITS = 10

#: A candidate goes on unless its estimate is this many standard errors below the threshold.
SLACK = 4.5

#: So many ids of texts to compare are sent to every executor at most (16 bytes each).
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20240229)
_PLACES = _random.integers(0, 2**64, SHINGLE, np.uint64) | np.uint64(1)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PROBES = np.array([_random.permutation(BUCKETS) for _ in range(BUCKETS)])


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; A-Z count as a-z.

    Words lie between ASCII white space. A text without words has no shingles.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    space = _SPACES[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = span_hashes(data, starts, ends)
    count = max(len(words) - SHINGLE + 1, 1)
    total = np.zeros(count, np.uint64)
    for i, place in enumerate(_PLACES[: len(words)]):
        total += words[i : i + count] * place
    return np.unique(mixed(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket for a set that is not empty.

    An empty bucket borrows from the first filled one in an order of its own, so that
    registers agree as often as sets are alike for small sets too.
    """
    buckets = (shingles >> np.uint64(57)).astype(np.int64)
    filled, first = np.unique(buckets, return_index=True)  # sorted, so the first is the smallest
    rest = (shingles[first] >> np.uint64(8)) & np.uint64(2**49 - 1)
    length = np.frexp(rest.astype(np.float64))[1]  # exact for 49 bits
    shift = np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[filled] = (49 - length) << MANTISSA_BITS | (rest >> shift).astype(np.int64) & (2**MANTISSA_BITS - 1)
    if len(filled) < BUCKETS:
        has = np.zeros(BUCKETS, bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        lender = _PROBES[empty, has[_PROBES[empty]].argmax(axis=1)]
        registers[empty] = registers[lender]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for different bands."""
    rows = registers[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys


def estimate(a: bytes, b: bytes) -> float:
    """Likeness of two sets from their registers, without the matches that chance brings."""
    share = np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16))
    chance = 2.0 ** -(MANTISSA_BITS + 1)  # two smallest hashes mostly differ by few leading zeros
    return max(0.0, (share - chance) / (1 - chance))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' shared part is at least so many percent of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def with_sketches(docs: DataFrame) -> DataFrame:
    """`docs` with `n_shingles`, `set_key`, `registers` and `bands`; the last three are NULL for empty sets."""

    def sketches(texts):
        sets = [shingle_set(t) for t in texts]
        made = [sketch(s) if len(s) else None for s in sets]
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = [None if m is None else band_keys(m).view(np.int64) for m in made]
        return [len(s) for s in sets], keys, [None if m is None else m.tobytes() for m in made], bands

    return add_text_columns(docs, "n_shingles long, set_key binary, registers binary, bands array<long>", sketches)


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`id` and `text` of the documents in `ids`; the other texts stay where they are."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "id", "left_semi").select("id", "text").distinct()


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those `pairs` (a, b) of `classes` whose full sets are alike."""
    own = classes.select("id", "n_shingles", "registers")
    both = pairs.join(own.toDF("a", "size_a", "registers_a"), "a").join(own.toDF("b", "size_b", "registers_b"), "b")
    both = both.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))

    def hopeful(batches):
        level = percent / 100
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("registers_a", "registers_b", "size_a", "size_b")), strict=True)
            error = lambda n, m: (level * (1 - level) * (1 / BUCKETS + 1 / min(n, m))) ** 0.5
            keep = [estimate(x, y) >= level - SLACK * error(n, m) for x, y, n, m in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    candidates = both.mapInArrow(hopeful, "a long, b long").checkpoint()
    texts = _texts(docs, candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()).checkpoint()
    sides = candidates.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def alike(batches):
        last, own_set = None, None
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
                if x != last:
                    last, own_set = x, shingle_set(x)
                keep.append(similar(own_set, shingle_set(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sides.mapInArrow(alike, "a long, b long")


def _still_open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """`members` with their `component`, of those bands that reach into more than one."""
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return grouped.join(apart.select("band"), "band")


def _can_link(shared, n, m, percent: int):
    """Whether sets of sizes n and m that share at most `shared` shingles can be alike."""
    return shared * (100 + percent) >= percent * (n + m)


def _linkable(members: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those `members` that can be alike to any other of their band, with `size` and `shared`.

    `shared` counts the shingles that another member has too.
    """

    def shingles(texts):
        return [[shingle_set(t).view(np.int64) for t in texts]]

    listed = add_text_columns(_texts(docs, members.select("id").distinct()), "shingles array<long>", shingles)
    owners = listed.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    alone = owners.where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    sizes = classes.select("id", F.col("n_shingles").alias("size")).join(alone, "id", "left")
    sizes = sizes.select("id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))
    sized = members.select("band", "id").join(sizes, "id")
    least = sized.groupBy("band").agg(F.min("size").alias("least"))
    return sized.join(least, "band").where(_can_link(F.col("shared"), F.col("size"), F.col("least"), percent)).drop("least")


def _differences(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """How each member of a band differs from the band's pivot: `pivot`, `id`, `limit`, `excess` and `differing`.

    `differing` lists the shingles that one of the two has and the other has not. Two members
    of one pivot are alike if 2 * (100 + percent) times the count of differing shingles that
    they share is no less than the sum of their `excess`. A member is like the pivot if its
    `excess` is no more than `limit`; no `excess` is below -`limit`.
    """
    typical = members.groupBy("band").agg(F.max(F.struct((F.col("shared") / F.col("size")).alias("part"), "id")).alias("typical"))
    beside = members.join(typical, "band").select(F.col("typical.id").alias("pivot"), "id").distinct().checkpoint()
    texts = _texts(docs, beside.select("id").distinct()).checkpoint()
    sides = beside.where("pivot != id").join(texts.toDF("pivot", "pivot_text"), "pivot").join(texts, "id")

    def differ(batches):
        last, pivot = None, None
        for batch in in_slices(batches):
            limits, excesses, differing = [], [], []
            for x, y in zip(batch.column("pivot_text").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if x != last:
                    last, pivot = x, shingle_set(x)
                own = shingle_set(y)
                differing.append(np.setxor1d(pivot, own, assume_unique=True).view(np.int64))
                limits.append((100 - percent) * len(pivot))
                excesses.append((100 + percent) * len(differing[-1]) - (100 - percent) * len(own))
            made = [pa.array(limits, pa.int64()), pa.array(excesses, pa.int64()), pa.array(differing, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("id"), *made], names=["pivot", "id", "limit", "excess", "differing"])

    return sides.mapInArrow(differ, "pivot long, id long, limit long, excess long, differing array<long>")


def _across(differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one pivot that are in different components and can be alike.

    One of the two, a, is outside the pivot's component, so it is not like the pivot. Then the
    sum of both `excess` is positive, and the two share differing shingles. With each member's
    differing shingles in one order, the rarest first, the first one that they share has
    enough others behind it on both sides. So only the front part of each order is joined.
    """
    component = lambda name, of: groups.select(F.col("id").alias(of), F.col("component").alias(name))
    placed = differences.join(component("component", "id"), "id", "left").join(component("home", "pivot"), "pivot", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id")).withColumn("home", F.coalesce("home", "pivot"))
    placed = placed.withColumn("outside", F.col("component") != F.col("home"))
    unfinished = placed.where("outside").select("pivot").distinct()
    listed = placed.join(unfinished, "pivot", "left_semi").withColumn("shingle", F.explode("differing")).drop("differing", "home").checkpoint()
    # Where all holders are in one component, nothing is left to find; such shingles may have very many.
    held = listed.groupBy("pivot", "shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    holders = held.where("low < high").drop("low", "high")
    last_first = Window.partitionBy("pivot", "id").orderBy(F.desc("holders"), "shingle")
    ranked = listed.join(holders, ["pivot", "shingle"]).withColumn("weight", 2 * (100 + percent) * F.row_number().over(last_first))
    ranked = ranked.where("weight >= excess - limit").drop("holders").checkpoint()
    a = ranked.where("outside").select("pivot", "shingle", *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "excess", "weight")))
    b = ranked.where("weight > excess + limit").drop("limit")
    enough = F.least("weight", "weight_a") >= F.col("excess") + F.col("excess_a")
    once = ~F.col("outside") | (F.col("id_a") < F.col("id"))
    pairs = a.join(b, ["pivot", "shingle"]).where((F.col("component") != F.col("component_a")) & enough & once)
    return pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Put documents in groups that are linked by likeness of `percent` or more.

    Takes `doc_id`, which identifies a text, and `text`; other columns are ignored. Returns
    `doc_id`, `n_shingles` and `component_id`, the smallest doc_id that can be reached over
    links. A NULL or empty text is linked with nothing, so its group is itself; a row without
    doc_id is in no group (NULL). Repeated rows are each returned, in the same group.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketched = with_sketches(docs).drop("text").checkpoint()
    known = sketched.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    heads = known.groupBy("set_key").agg(F.min("id").alias("head"))
    classes = (
        known.groupBy("set_key")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "registers", "bands")))
        .where(F.col("n_shingles") * (100 - percent) >= percent)  # smaller sets are alike only if equal
        .drop("set_key")
        .checkpoint()
    )
    members = classes.select("id", F.explode_outer("bands").alias("band"))
    firsts = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = members.join(firsts, "band").select("band", "id", "first").checkpoint()
    starred = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(starred, classes, docs, percent).checkpoint()
    left = _still_open(members, connected_components(links)).checkpoint()
    left = _linkable(left, classes, docs, percent).checkpoint()
    left = _still_open(left, connected_components(links)).checkpoint()
    differences = _differences(left, docs, percent).checkpoint()
    like_pivot = differences.where("excess <= limit").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    links = links.unionByName(like_pivot).checkpoint()
    across = _across(differences, connected_components(links), percent)
    links = links.unionByName(_confirmed(across, classes, docs, percent)).checkpoint()
    groups = connected_components(links)
    placed = sketched.select("id", "n_shingles", "set_key").join(heads, "set_key", "left")
    placed = placed.join(groups.toDF("head", "component"), "head", "left")
    return placed.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "head", "id")).alias("component_id"),
    )
