"""Scheduled times: anchoring to the business date, time of day and half-hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock time with a one- or two-digit hour 0-23 and two-digit minutes and seconds.
LENIENT_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _seconds_of_day(text: Column, blank_is_midnight: bool = True) -> Column:
    parts = F.split(text, ":")
    seconds = (
        parts.getItem(0).cast("int") * 3600
        + parts.getItem(1).cast("int") * 60
        + parts.getItem(2).cast("int")
    )
    parsed = F.when(text.rlike(LENIENT_CLOCK), seconds)
    if not blank_is_midnight:
        return parsed
    return F.when(text.isNull() | (F.trim(text) == ""), F.lit(0)).otherwise(parsed)


def anchor_time(date: str | Column, time: str | Column, blank_is_midnight: bool = True) -> Column:
    """Business date at the given time of day, as TIMESTAMP_NTZ in whole seconds.

    A valid `H:mm:ss` or `HH:mm:ss` time keeps the business date even after midnight,
    so a trip running past midnight shows times going backwards. A NULL or blank time
    means midnight (pass `blank_is_midnight=False` to get NULL instead). Any other
    text, or a NULL date, gives NULL.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    secs = _seconds_of_day(t, blank_is_midnight)
    # Midnight of the business date plus whole seconds: one integer add per row, where
    # building the timestamp from its fields goes through decimal seconds and is ~7x slower.
    return F.timestamp_add("SECOND", secs, d.cast("timestamp_ntz"))


def time_of_day(ts: str | Column) -> Column:
    """`HH:mm:ss` of a timestamp, NULL for NULL.

    Built from the clock fields rather than `date_format`, which is zone sensitive.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.when(
        t.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)),
    )


def time_bucket(ts: str | Column, minutes: int = 30) -> Column:
    """Minutes since midnight floored to a multiple of `minutes`, as bigint."""
    t = F.col(ts) if isinstance(ts, str) else ts
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    return ((minute_of_day / minutes).cast("long") * minutes).cast("long")


def bucket_label(bucket: str | Column, minutes: int = 30) -> Column:
    """Readable interval of a bucket: 480 gives `08:00 - 08:29`."""
    b = (F.col(bucket) if isinstance(bucket, str) else bucket).cast("long")
    end = b + (minutes - 1)
    return F.format_string(
        "%02d:%02d - %02d:%02d",
        (b / 60).cast("long"),
        b % 60,
        (end / 60).cast("long"),
        end % 60,
    )
