"""Column expressions: keys, times, labels and validity tests.

Each function returns a `Column`, so it stays inside Spark's generated code.
"""

from transitlake.functions.keys import date_key, natural_key, surrogate_key
from transitlake.functions.labels import decode_direction, deviation_flag
from transitlake.functions.times import (
    anchor_time,
    bucket_label,
    time_bucket,
    time_of_day,
)
from transitlake.functions.validity import is_iso_date, is_clock_time, is_present

__all__ = [
    "anchor_time",
    "bucket_label",
    "date_key",
    "decode_direction",
    "deviation_flag",
    "is_clock_time",
    "is_iso_date",
    "is_present",
    "natural_key",
    "surrogate_key",
    "time_bucket",
    "time_of_day",
]
