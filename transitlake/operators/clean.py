"""Clean layer: raw stop events to typed, gap-filled stop events.

Every step keeps the row count. Only the gap fill, which looks back along each trip, shuffles
rows; all other steps are projections fused into one generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.times import anchor_time, time_bucket, time_of_day
from transitlake.operators.trip_order import with_earlier_values
from transitlake.schema import ARRIVAL, CLEAN_COLUMNS, DEPARTURE, MEASURES, TRIP

# Lines whose missing group is the line itself.
GROUP_RULES = {"Stony Point": "Stony Point"}


def null_negatives(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Negative counts become NULL; zero and NULL stay. Absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in present})


def anchor_times(
    df: DataFrame,
    date_col: str = "Business_Date",
    time_cols: Sequence[str] = (ARRIVAL, DEPARTURE),
    blank_is_midnight: bool = True,
) -> DataFrame:
    """Replace each scheduled time text with the business date at that time (TIMESTAMP_NTZ)."""
    return df.withColumns(
        {c: anchor_time(date_col, c, blank_is_midnight) for c in time_cols}
    )


def add_time_of_day(df: DataFrame) -> DataFrame:
    """Add `Arrival_Time` and `Departure_Time` as `HH:mm:ss` text."""
    return df.withColumns(
        {"Arrival_Time": time_of_day(ARRIVAL), "Departure_Time": time_of_day(DEPARTURE)}
    )


def add_time_buckets(df: DataFrame, minutes: int = 30) -> DataFrame:
    """Add `Arrival_Time_Bucket` and `Departure_Time_Bucket`: minutes since midnight, floored."""
    return df.withColumns(
        {
            "Arrival_Time_Bucket": time_bucket(ARRIVAL, minutes),
            "Departure_Time_Bucket": time_bucket(DEPARTURE, minutes),
        }
    )


def fill_from_column(df: DataFrame, target: str = "Group", source: str = "Line_Name") -> DataFrame:
    """A NULL target takes the source value; empty text is left alone."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def add_date_parts(df: DataFrame, col: str = "Business_Date") -> DataFrame:
    """Add `year`, `month` and `day` of the business date."""
    d = F.col(col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def _fill_gaps(df: DataFrame, cols: Iterable[str], by: Sequence[str], known: bool) -> DataFrame:
    earlier = {f"_earlier_{c}": c for c in cols if c in df.columns}
    filled = with_earlier_values(df, earlier, known, by)
    return filled.withColumns({c: F.coalesce(c, new) for new, c in earlier.items()}).drop(*earlier)


def fill_previous(df: DataFrame, cols: Iterable[str] = MEASURES, by: Sequence[str] = TRIP) -> DataFrame:
    """A NULL measure takes the previous stop's value as it was before filling (one step only).

    So `5, NULL, NULL` becomes `5, 5, NULL`.
    """
    return _fill_gaps(df, cols, by, known=False)


def fill_forward(df: DataFrame, cols: Iterable[str] = MEASURES, by: Sequence[str] = TRIP) -> DataFrame:
    """A NULL measure takes the last non-NULL earlier value of its trip; runs fill throughout."""
    return _fill_gaps(df, cols, by, known=True)


def fill_first_stop(df: DataFrame, first: int = 1) -> DataFrame:
    """At the first stop, NULL boardings take alightings and NULL departure load takes arrival load."""
    at_first = F.col("Stop_Sequence_Number") == first
    fills = {
        "Passenger_Boardings": "Passenger_Alightings",
        "Passenger_Departure_Load": "Passenger_Arrival_Load",
    }
    return df.withColumns(
        {
            target: F.when(at_first, F.coalesce(F.col(target), F.col(source))).otherwise(F.col(target))
            for target, source in fills.items()
            if target in df.columns and source in df.columns
        }
    )


def fill_by_rule(
    df: DataFrame,
    target: str = "Group",
    key: str = "Line_Name",
    rules: dict[str, str] | None = None,
) -> DataFrame:
    """A NULL target takes a constant for the named keys, compared exactly."""
    rules = GROUP_RULES if rules is None else rules
    value = None
    for k, v in rules.items():
        value = F.when(F.col(key) == k, F.lit(v)) if value is None else value.when(F.col(key) == k, F.lit(v))
    if value is None:
        return df
    return df.withColumn(target, F.coalesce(F.col(target), value))


def build_clean(raw: DataFrame, fill: str = "previous") -> DataFrame:
    """Clean raw stop events into the 28-column clean layer, one row per raw row.

    Steps, in order: negatives to NULL, times anchored to the business date, time of
    day, half-hour buckets, group from line name, date parts, gap fill within each trip
    (`fill='previous'` fills one step, `fill='forward'` carries the last value), first-stop
    repair and the named-line group rule. Extra raw columns pass through after the 28.
    """
    if fill not in ("previous", "forward"):
        raise ValueError(f"fill must be 'previous' or 'forward', not {fill!r}")
    gap_fill = fill_previous if fill == "previous" else fill_forward
    out = (
        raw.transform(null_negatives)
        .transform(anchor_times)
        .transform(add_time_of_day)
        .transform(add_time_buckets)
        .transform(fill_from_column)
        .transform(add_date_parts)
        .transform(gap_fill)
        .transform(fill_first_stop)
        .transform(fill_by_rule)
    )
    extras = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extras)
