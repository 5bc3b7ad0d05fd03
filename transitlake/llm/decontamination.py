"""Find passages of benchmark items inside documents by winnowed word fingerprints.

Every window of `span` consecutive benchmark words is looked for. From each window of a
text, winnowing keeps the smallest hash of its word k-grams. Equal windows have equal
smallest hashes, so joining the kept hashes of both sides finds every shared span of
`span` words. Each match is then extended to the whole window, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import DOCUMENT_KEY, join_documents, keyed, kgram_hashes, with_word_hashes, words_of

#: Consecutive words that make a leak. An item with fewer words is one shorter window.
SPAN = 10

#: Words in a fingerprint's k-gram; shorter windows use their own length.
GRAM = 5

#: So many benchmark windows (about 200 bytes each) are sent to every executor at most.
#: A larger benchmark is joined by a shuffle instead, with the same result.
BROADCAST_WINDOWS = 500_000


def _with_minimums(df: DataFrame, span: int) -> DataFrame:
    """Add `minimums`: per window of `span` words, the smallest hash of its k-grams."""
    k = min(GRAM, span)
    width = span - k + 1
    df = df.withColumn("grams", kgram_hashes(F.col("word_hashes"), k))
    if width == 1:
        return df.withColumnRenamed("grams", "minimums")
    grams = F.col("grams")
    smallest = F.transform(grams, lambda _, i: F.array_min(F.slice(grams, i + 1, width)))
    whole = F.slice(smallest, 1, F.greatest(F.size(grams) - (width - 1), F.lit(0)))
    return df.withColumn("minimums", whole).drop("grams")


def _kept(minimums: Column, width: int) -> Column:
    """Where a minimum starts to hold, as (window, fingerprint).

    Neighbouring windows mostly share their minimum and need one entry. A run is cut
    every `width` windows, so that an entry stands for `width` windows at most.
    """
    marked = F.transform(
        minimums,
        lambda m, i: F.when(
            (i % width == 0) | (m != F.get(minimums, i - 1)), F.struct(i.alias("window"), m.alias("fingerprint"))
        ),
    )
    return F.filter(marked, lambda x: x.isNotNull())


def benchmark_windows(benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """`item_id`, `length` and `window` (word hashes) of every window of every item."""
    items = with_word_hashes(benchmark, "item_id").where(F.size("word_hashes") > 0)
    length = F.least(F.size("word_hashes"), F.lit(span))
    starts = F.sequence(F.lit(1), F.size("word_hashes") - length + 1)
    return (
        items.select("item_id", "word_hashes", length.alias("length"), F.explode(starts).alias("start"))
        .select("item_id", "length", F.slice("word_hashes", F.col("start"), F.col("length")).alias("window_words"))
        .distinct()
    )


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark window.

    `docs` comes from `keyed`, `windows` from `benchmark_windows`. Returns the document
    key, `start` (word position from 0), `length` and `window_id`.
    """
    sought = windows.select("length", "window_words").distinct().checkpoint()
    lengths = sorted(r["length"] for r in sought.select("length").distinct().collect())  # SPAN values at most
    few = sought.count() <= BROADCAST_WINDOWS
    hashed = with_word_hashes(docs, *DOCUMENT_KEY)
    found = None
    # explode_outer: for explode, Spark would filter on the arrays' sizes before they are
    # built, and so build them twice. The join drops the rows of texts without windows.
    for length in lengths:
        width = length - min(GRAM, length) + 1
        marks = (
            _with_minimums(hashed, length)
            .withColumn("marks", _kept(F.col("minimums"), width))
            .select(*DOCUMENT_KEY, "word_hashes", F.explode_outer("marks").alias("mark"))
            .select(
                *DOCUMENT_KEY,
                F.col("mark.window").alias("first"),
                F.col("mark.fingerprint").alias("fingerprint"),
                F.slice("word_hashes", F.col("mark.window") + 1, length + width - 1).alias("around"),
            )
        )
        own = sought.where(F.col("length") == length).withColumnRenamed("window_words", "word_hashes")
        own = _with_minimums(own, length).select(
            F.element_at("minimums", 1).alias("fingerprint"),
            F.col("word_hashes").alias("window_words"),
            F.xxhash64("word_hashes").alias("window_id"),
        )
        extended = F.filter(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda o: F.slice(F.col("around"), o + 1, length) == F.col("window_words"),
        )
        hits = (
            marks.join(F.broadcast(own) if few else own, "fingerprint")
            .select(*DOCUMENT_KEY, "first", "window_id", F.explode(extended).alias("shift"))
            .select(*DOCUMENT_KEY, (F.col("first") + F.col("shift")).alias("start"), F.lit(length).alias("length"), "window_id")
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.select(*DOCUMENT_KEY, F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("window_id")).limit(0)
    return found


def _covered(places: Column) -> Column:
    """Words inside any of the (start, end) places."""
    return F.aggregate(
        F.array_sort(places),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda seen, p: F.struct(
            (seen["words"] + F.greatest(F.lit(0), p["end"] - F.greatest(seen["end"], p["start"]))).alias("words"),
            F.greatest(seen["end"], p["end"]).alias("end"),
        ),
        lambda seen: seen["words"],
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """Per row of `docs`: words, words inside leaked passages, and the leaked items.

    Takes `doc_id` and `text`, and `item_id` and `text`; other columns are ignored.
    Returns `doc_id`, `text_key`, `n_words`, `n_hit` and `items` (sorted as text). A NULL
    or empty text has no words. An item without words is found nowhere; an item without an
    id marks words but is not listed. Repeated rows are each reported. With no benchmark
    items, or no documents, nothing is contaminated.
    """
    docs = keyed(docs)
    windows = benchmark_windows(benchmark, span)
    found = find_windows(docs, windows).checkpoint()
    place = F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    hit = found.groupBy(*DOCUMENT_KEY).agg(_covered(F.collect_set(place)).alias("n_hit"))
    owners = windows.where(F.col("item_id").isNotNull()).select(F.xxhash64("window_words").alias("window_id"), "item_id").distinct()
    leaked = found.select(*DOCUMENT_KEY, "window_id").distinct().join(owners, "window_id")
    items = leaked.groupBy(*DOCUMENT_KEY).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counted = docs.select(*DOCUMENT_KEY, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = join_documents(counted, join_documents(hit, items))
    return joined.select(
        *DOCUMENT_KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
