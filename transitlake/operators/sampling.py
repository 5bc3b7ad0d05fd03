"""Repeatable samples and ordered previews.

A row's place in a sample depends only on a seed and the row's values (a 64-bit hash),
never on partitioning or cluster size, so the same input and seed give the same rows.
Taking the first n is a top-k: each task keeps its n best rows and only those reach the
final merge, so no task or driver ever holds more than n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^53: hash values are mapped to [0, 1) through their low 53 bits.
_UNIT = float(1 << 53)


def row_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of the seed and the row's values."""
    cols = list(df.columns if cols is None else cols)
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def unit_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    """The row hash mapped to a uniform value in [0, 1)."""
    return row_hash(df, seed, cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def _total_order(df: DataFrame, first: Column) -> list[Column]:
    return [first, *[F.col(c).asc_nulls_first() for c in df.columns]]


def sample_rows(df: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """min(n, rows) rows chosen by the smallest seeded row hashes, ties broken by the values."""
    h = "__sample_hash"
    ranked = df.withColumn(h, row_hash(df, seed))
    return ranked.orderBy(*_total_order(df, F.col(h))).limit(n).drop(h)


def sample_fraction(df: DataFrame, fraction: float = 0.001, cap: int = 100, seed: int = 42) -> DataFrame:
    """Rows kept with probability `fraction` by their seeded hash; at most `cap`, those with the smallest hashes."""
    u = "__sample_u"
    kept = df.withColumn(u, unit_hash(df, seed)).where(F.col(u) < F.lit(fraction))
    return kept.orderBy(*_total_order(df, F.col(u))).limit(cap).drop(u)


def ordered_rows(df: DataFrame, by: Sequence[str], n: int | None = None, rank: str | None = None) -> DataFrame:
    """Rows sorted ascending by `by`, NULLs first, optionally the first n and a 1-based rank.

    With n the plan is a top-k, not a full sort. A rank needs n: it is numbered by one
    window over the n kept rows, which would otherwise be the whole table in one task.
    """
    if rank is not None and n is None:
        raise ValueError("a rank needs n; rank a whole table with a sort and its partition order instead")
    order = [F.col(c).asc_nulls_first() for c in by]
    out = df.orderBy(*order)
    if n is not None:
        out = out.limit(n)
    if rank is not None:
        w = Window.orderBy(*order)
        out = out.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)
    return out
