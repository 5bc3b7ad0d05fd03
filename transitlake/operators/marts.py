"""Analytical marts over the star schema: station peaks, network trend, high-load incidents.

Each mart aggregates the fact by its keys first (partial aggregation on the map side,
so a station holding a large share of all stops costs no more than any other), and only
then attaches names through key-unique dimension lookups, which are a few rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.labels import deviation_flag
from transitlake.operators.star import key_lookup

# Peak departure windows in minutes since midnight, start inclusive and end exclusive.
AM_PEAK = (420, 540)
PM_PEAK = (960, 1080)
NORMAL_WEEKDAY = "Normal Weekday"


def _clock(minutes: int) -> str:
    return f"{minutes // 60:02d}:{minutes % 60:02d}"


def qualifying_dates(star: dict[str, DataFrame], day_type: str = NORMAL_WEEKDAY) -> DataFrame:
    """Date keys where at least one clean row carries the day type."""
    return star["dim_date"].where(F.col("Day_Type") == day_type).select("Date_Key").distinct()


def station_daily_peaks(
    star: dict[str, DataFrame],
    am: tuple[int, int] = AM_PEAK,
    pm: tuple[int, int] = PM_PEAK,
    day_type: str = NORMAL_WEEKDAY,
) -> DataFrame:
    """Per station and qualifying date, boardings and alightings summed in the two peaks.

    Both sums use the departure bucket. A sum over a window with no value is NULL, so a
    station-date without peak service does not pull the station's average down.
    """
    bucket = F.col("Departure_Time_Bucket_Key")
    in_am = bucket.between(am[0], am[1] - 1)
    in_pm = bucket.between(pm[0], pm[1] - 1)
    rows = (
        star["fact_train"]
        .where(F.col("Station_Key").isNotNull() & F.col("Date_Key").isNotNull() & bucket.isNotNull())
        .join(qualifying_dates(star, day_type), "Date_Key", "left_semi")
    )
    daily = rows.groupBy("Station_Key", "Date_Key").agg(
        F.sum(F.when(in_am, F.col("Passenger_Boardings"))).alias("AM_Boardings"),
        F.sum(F.when(in_am, F.col("Passenger_Alightings"))).alias("AM_Alightings"),
        F.sum(F.when(in_pm, F.col("Passenger_Boardings"))).alias("PM_Boardings"),
        F.sum(F.when(in_pm, F.col("Passenger_Alightings"))).alias("PM_Alightings"),
    )
    stations = key_lookup(star["dim_station"], "Station_Key", "Station_Name")
    dates = key_lookup(star["dim_date"], "Date_Key", "Business_Date")
    return daily.join(stations, "Station_Key").join(dates, "Date_Key").select(
        "Station_Key",
        "Station_Name",
        "Business_Date",
        "AM_Boardings",
        "AM_Alightings",
        "PM_Boardings",
        "PM_Alightings",
    )


PEAK_MEASURES = ["AM_Boardings", "AM_Alightings", "PM_Boardings", "PM_Alightings"]


def station_peaks(
    star: dict[str, DataFrame],
    am: tuple[int, int] = AM_PEAK,
    pm: tuple[int, int] = PM_PEAK,
    day_type: str = NORMAL_WEEKDAY,
) -> DataFrame:
    """Per station, average and total daily peak boardings and alightings with window labels.

    Averages are over the dates where the daily value is not NULL, rounded half away from
    zero to one decimal; stations with no peak value get 0.
    """
    return summarise_peaks(station_daily_peaks(star, am, pm, day_type), am, pm)


def summarise_peaks(daily: DataFrame, am: tuple[int, int] = AM_PEAK, pm: tuple[int, int] = PM_PEAK) -> DataFrame:
    """`station_peaks` from the daily sums of `station_daily_peaks`."""
    aggs = [F.round(F.coalesce(F.avg(c), F.lit(0.0)), 1).alias(f"Avg_{c}") for c in PEAK_MEASURES]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"Total_{c}") for c in PEAK_MEASURES]
    return daily.groupBy("Station_Key", "Station_Name").agg(*aggs).withColumns(
        {
            "AM_Peak_From_Time": F.lit(_clock(am[0])),
            "AM_Peak_To_Time": F.lit(_clock(am[1])),
            "PM_Peak_From_Time": F.lit(_clock(pm[0])),
            "PM_Peak_To_Time": F.lit(_clock(pm[1])),
        }
    )


def daily_totals(star: dict[str, DataFrame]) -> DataFrame:
    """Network boardings and alightings per business date; an all-NULL day stays NULL."""
    totals = (
        star["fact_train"]
        .where(F.col("Date_Key").isNotNull())
        .groupBy("Date_Key")
        .agg(
            F.sum("Passenger_Boardings").alias("Total_Boardings"),
            F.sum("Passenger_Alightings").alias("Total_Alightings"),
        )
    )
    dates = key_lookup(star["dim_date"], "Date_Key", "Business_Date")
    return totals.join(dates, "Date_Key").select("Business_Date", "Total_Boardings", "Total_Alightings")


def rolling_mean(daily: DataFrame, cols: list[str], rows: int = 7, reset: str | None = "month") -> DataFrame:
    """Add `Rolling{rows}_<name>`: mean of this row and up to rows-1 earlier ones.

    `reset='month'` groups rows by month number alone, so every January continues the
    previous January; `'year_month'` restarts each calendar month; None never restarts.
    The mean ignores NULLs and is rounded half away from zero to a whole number.
    The input holds one row per date, so even the unpartitioned form is small.
    """
    d = F.col("Business_Date")
    if reset == "month":
        w = Window.partitionBy(F.month(d))
    elif reset == "year_month":
        w = Window.partitionBy(F.year(d), F.month(d))
    elif reset is None:
        w = Window.partitionBy(F.lit(0))
    else:
        raise ValueError(f"reset must be 'month', 'year_month' or None, not {reset!r}")
    w = w.orderBy(d).rowsBetween(-(rows - 1), 0)
    return daily.withColumns(
        {
            f"Rolling{rows}_{c.removeprefix('Total_')}": F.round(F.avg(c).over(w)).cast("long")
            for c in cols
        }
    )


def network_trend(
    star: dict[str, DataFrame], rows: int = 7, threshold: float = 0.2, reset: str | None = "month"
) -> DataFrame:
    """Daily totals, rolling means and deviation flags for boardings and alightings."""
    return trend_of(daily_totals(star), rows, threshold, reset)


def trend_of(daily: DataFrame, rows: int = 7, threshold: float = 0.2, reset: str | None = "month") -> DataFrame:
    """`network_trend` from the totals of each date."""
    rolled = rolling_mean(daily, ["Total_Boardings", "Total_Alightings"], rows, reset)
    return rolled.select(
        "Business_Date",
        "Total_Boardings",
        "Total_Alightings",
        f"Rolling{rows}_Boardings",
        f"Rolling{rows}_Alightings",
        deviation_flag("Total_Boardings", f"Rolling{rows}_Boardings", threshold).alias("Boardings_Flag"),
        deviation_flag("Total_Alightings", f"Rolling{rows}_Alightings", threshold).alias("Alightings_Flag"),
    )


def above_share_of_max(df: DataFrame, col: str, share: tuple[int, int] = (3, 4)) -> DataFrame:
    """Rows whose value is strictly above share * max(value) over the whole input.

    The maximum is a scalar subquery, computed once and inlined as a constant, so there is
    no join. `share` is a fraction (numerator, denominator) compared in exact integers.
    """
    top = df.select(F.max(col).cast("long").alias("m")).scalar()
    return df.where(F.col(col).cast("long") * share[1] > top * share[0])


def load_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Per date, station and departure load, `Stops` with that load.

    Its `Date_Key` and `Station_Key` are NULL for loads that count only towards the network's maximum.
    """
    known = F.col("Date_Key").isNotNull() & F.col("Station_Key").isNotNull()
    keys = [F.when(known, F.col(k)).alias(k) for k in ("Date_Key", "Station_Key")]
    loads = star["fact_train"].where(F.col("Passenger_Departure_Load").isNotNull()).select(*keys, "Passenger_Departure_Load")
    return loads.groupBy(*loads.columns).agg(F.count(F.lit(1)).alias("Stops"))


def high_load_incidents(star: dict[str, DataFrame], share: tuple[int, int] = (3, 4)) -> DataFrame:
    """Per date and station, stops whose departure load is above 75% of the network maximum.

    Ordered by date, then incident count descending, then station name.
    """
    return incidents_of(load_counts(star), star, share)


def incidents_of(loads: DataFrame, star: dict[str, DataFrame], share: tuple[int, int] = (3, 4)) -> DataFrame:
    """`high_load_incidents` from counted loads; the maximum and the counts share one aggregation of the fact."""
    incidents = above_share_of_max(loads, "Passenger_Departure_Load", share).where("Date_Key IS NOT NULL")
    counts = incidents.groupBy("Date_Key", "Station_Key").agg(
        F.sum("Stops").alias("Incident_Count"),
        F.max("Passenger_Departure_Load").alias("Max_Departure_Load"),
    )
    stations = key_lookup(star["dim_station"], "Station_Key", "Station_Name")
    dates = key_lookup(star["dim_date"], "Date_Key", "Business_Date")
    return (
        counts.join(stations, "Station_Key")
        .join(dates, "Date_Key")
        .select("Business_Date", "Station_Key", "Station_Name", "Incident_Count", "Max_Departure_Load")
        .orderBy(F.col("Business_Date").asc(), F.col("Incident_Count").desc(), F.col("Station_Name").asc())
    )


def build_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts as lazy plans over one star schema."""
    return {
        "station_peaks": station_peaks(star),
        "network_trend": network_trend(star),
        "high_load_incidents": high_load_incidents(star),
    }
