"""Deterministic keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """A 60-bit key from the MD5 of the values written as a JSON array of text.

    The JSON array keeps NULL apart from the text 'null' and keeps part boundaries,
    so ('a', NULL) and (NULL, 'a') get different keys. Sixty bits keep the chance of
    a collision below one in a million up to about a million distinct values per
    dimension. The key is never NULL.
    """
    parts = F.array(*[_as_column(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(F.to_json(parts)), 1, 15), 16, 10).cast("long")


def natural_key(*cols: str | Column) -> Column:
    """`surrogate_key` of the parts, or NULL when any part is NULL.

    Facts use this form: a stop with an unknown station has no station key.
    """
    present = None
    for c in cols:
        test = _as_column(c).isNotNull()
        present = test if present is None else (present & test)
    return F.when(present, surrogate_key(*cols))


def date_key(date: str | Column) -> Column:
    """The date as the integer yyyyMMdd, NULL for NULL."""
    d = _as_column(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
