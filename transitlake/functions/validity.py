"""Format and presence tests used by the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STRICT_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_iso_date(text: str | Column) -> Column:
    """True for `yyyy-MM-dd` text naming a real Gregorian date; NULL input gives false."""
    t = F.col(text) if isinstance(text, str) else text
    shaped = F.coalesce(t.rlike(ISO_DATE_SHAPE), F.lit(False))
    return shaped & F.coalesce(F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit(False))


def is_clock_time(text: str | Column) -> Column:
    """True for `HH:mm:ss` text within one day; NULL input gives false."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(STRICT_CLOCK), F.lit(False))


def is_present(c: str | Column, is_text: bool = True) -> Column:
    """Not NULL and, for text, not exactly empty (no trimming)."""
    col = F.col(c) if isinstance(c, str) else c
    present = col.isNotNull()
    if is_text:
        present = present & (col != "")
    return F.coalesce(present, F.lit(False))
