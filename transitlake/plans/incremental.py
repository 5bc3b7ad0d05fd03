"""Refresh all layers from delivered files, business date by business date.

New deliveries touch a few dates. Only these dates of the current stop events, the clean layer
and the fact are rebuilt. Dimensions and marts span all dates, so each date also keeps a summary
of what it adds to them: its distinct dimension rows, its peak sums, its totals and its counted
loads. Putting the summaries together is little work next to reading the layers again. They are
stored by month, since those of a single date are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.keys import date_key
from transitlake.operators import marts, star
from transitlake.operators.clean import build_clean
from transitlake.operators.delivery_reports import stop_versions
from transitlake.plans.layers import CLEAN_TABLE
from transitlake.schema import DIMENSION_ATTRIBUTES, DIMENSION_ORDER, FACT, RAW_COLUMNS
from transitlake.sources.delivery_tables import CURRENT, RECORDS, land_new_lines, merge_into_current
from transitlake.sources.versions import TableStore, Update

SUMMARIES = "date_summaries"
HISTORY = "stop_event_history"

#: The clean columns that a dimension is made of.
_SOURCES = {
    name: [*DIMENSION_ORDER[name], *DIMENSION_ATTRIBUTES.get(name, [])] for name in DIMENSION_ORDER if name != "dim_time_bucket"
} | {"dim_time_bucket": ["Arrival_Time_Bucket", "Departure_Time_Bucket"]}

_DIMENSIONS = {
    "dim_date": star.dim_date,
    "dim_time_bucket": star.dim_time_bucket,
    "dim_train": star.dim_train,
    "dim_station": star.dim_station,
    "dim_line": star.dim_line,
    "dim_direction": star.dim_direction,
    "dim_mode": star.dim_mode,
}


def _summaries(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """What each date adds to the dimensions and marts: its rows, told apart by `Summary`."""
    dated = lambda df: df.withColumn("Business_Date", F.to_date(F.col("Date_Key").cast("string"), "yyyyMMdd")).drop("Date_Key")
    of_dates = {"fact_train": fact} | {name: _DIMENSIONS[name](clean) for name in ("dim_date", "dim_station")}
    parts = {name: clean.select(*{"Business_Date": None} | dict.fromkeys(columns)).distinct() for name, columns in _SOURCES.items()}
    parts |= {
        "peaks": marts.station_daily_peaks(of_dates),
        "totals": marts.daily_totals(of_dates),
        "loads": dated(marts.load_counts(of_dates)),
    }
    named = [df.withColumn("Summary", F.lit(name)) for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def _month() -> Column:
    return F.year("Business_Date") * 100 + F.month("Business_Date")


def rebuild_dates(change: Update, dates: DataFrame) -> None:
    """Bring the clean layer, the star and the marts up to date after the current events of `dates` changed."""
    only = lambda name: change.read(name).join(dates, "Business_Date", "left_semi")
    change.replace_parts(CLEAN_TABLE, build_clean(only(CURRENT).select(*RAW_COLUMNS)), dates)
    clean = only(CLEAN_TABLE)
    keys = dates.select(date_key("Business_Date").alias("Date_Key"))
    change.replace_parts(FACT, star.fact_train(clean), keys)
    summaries = _summaries(clean, change.read(FACT).join(keys, "Date_Key", "left_semi")).withColumn("Summary_Month", _month())
    months = dates.select(_month().alias("Summary_Month")).distinct()
    if change.has(SUMMARIES):
        month = change.read(SUMMARIES).join(months, "Summary_Month", "left_semi")
        summaries = summaries.unionByName(month.join(dates, "Business_Date", "left_anti"))
    change.replace_parts(SUMMARIES, summaries, months)

    summaries = change.read(SUMMARIES)
    summary = lambda name: summaries.where(F.col("Summary") == name)
    for name, build in _DIMENSIONS.items():
        change.replace(name, build(summary(name)), sort=DIMENSION_ORDER[name])
    stored = {name: change.read(name) for name in _DIMENSIONS}
    peaks = summary("peaks").select("Station_Key", "Station_Name", "Business_Date", *marts.PEAK_MEASURES)
    change.replace("station_peaks", marts.summarise_peaks(peaks))
    totals = summary("totals").select("Business_Date", "Total_Boardings", "Total_Alightings")
    change.replace("network_trend", marts.trend_of(totals))
    loads = summary("loads").select(date_key("Business_Date").alias("Date_Key"), "Station_Key", "Passenger_Departure_Load", "Stops")
    change.replace("high_load_incidents", marts.incidents_of(loads, stored))


def refresh_from_deliveries(store: TableStore, lines: DataFrame, files: DataFrame) -> None:
    """Land what is new in `lines` and refresh every table of `store` that follows from it.

    The result is that of a full build over all deliveries so far, whatever their grouping into
    runs. Deliveries that were landed before change nothing.
    """
    with store.update() as change:
        records = land_new_lines(change, lines, files)
        if records is not None:
            rebuild_dates(change, merge_into_current(change, records, files))


def add_to_history(store: TableStore, lines: DataFrame, files: DataFrame) -> None:
    """Land what is new in `lines` and bring the history of the business dates that it touches up to date.

    Lines and history are published together, so a run that stops half way leaves no version out
    and the next one repeats none.
    """
    with store.update() as change:
        records = land_new_lines(change, lines, files)
        if records is not None:
            dates = records.where("Corrupt_Record IS NULL AND Business_Date IS NOT NULL").select("Business_Date").distinct().checkpoint()
            touched = change.read(RECORDS).join(F.broadcast(dates), "Business_Date", "left_semi")
            change.replace_parts(HISTORY, stop_versions(touched, files), dates)
