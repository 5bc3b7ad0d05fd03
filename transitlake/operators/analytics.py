"""Ridership analytics over the clean layer: rankings, heat maps, monthly line totals, track links.

Every query aggregates by its own key with Spark's partial aggregation, so a station that
holds a large share of all stops is combined on the map side before any shuffle. The
approximate queries use Spark's mergeable sketches (HyperLogLog++ and quantile
summaries), which also combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.schema import TRIP


def busiest_stations(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n stations with most boardings, ranked from 1; ties by name in code-point order.

    A station whose boardings are all NULL has total 0. The ranking is a top-k: each task
    keeps its best n and only those reach the final merge.
    """
    totals = (
        clean.where(F.col("Station_Name").isNotNull())
        .groupBy("Station_Name")
        .agg(F.coalesce(F.sum("Passenger_Boardings"), F.lit(0)).cast("long").alias("Total_Boardings"))
    )
    top = totals.orderBy(F.col("Total_Boardings").desc(), F.col("Station_Name").asc()).limit(n)
    w = Window.orderBy(F.col("Total_Boardings").desc(), F.col("Station_Name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("Rank"), "Station_Name", "Total_Boardings")


def station_bucket_profile(clean: DataFrame) -> DataFrame:
    """Per station and half-hour departure bucket: stops, boardings, alightings and the largest departure load."""
    rows = clean.where(F.col("Station_Name").isNotNull() & F.col("Departure_Time_Bucket").isNotNull())
    return rows.groupBy("Station_Name", "Departure_Time_Bucket").agg(
        F.count(F.lit(1)).alias("Stop_Events"),
        F.coalesce(F.sum("Passenger_Boardings"), F.lit(0)).cast("long").alias("Total_Boardings"),
        F.coalesce(F.sum("Passenger_Alightings"), F.lit(0)).cast("long").alias("Total_Alightings"),
        F.max("Passenger_Departure_Load").alias("Max_Departure_Load"),
    )


def monthly_line_totals(clean: DataFrame) -> DataFrame:
    """Per calendar month and line: distinct trips run, boardings and alightings."""
    rows = clean.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("Line_Name").isNotNull())
    trip_known = F.col("Business_Date").isNotNull() & F.col("Train_Number").isNotNull() & F.col("Mode").isNotNull()
    trip = F.when(trip_known, F.struct(*TRIP))
    return rows.groupBy("year", "month", "Line_Name").agg(
        F.count_distinct(trip).cast("long").alias("Trips"),
        F.coalesce(F.sum("Passenger_Boardings"), F.lit(0)).cast("long").alias("Total_Boardings"),
        F.coalesce(F.sum("Passenger_Alightings"), F.lit(0)).cast("long").alias("Total_Alightings"),
    )


def station_adjacency(raw: DataFrame) -> DataFrame:
    """Track links between a trip's stop at sequence s and its stop at s + 1, with how many trip stops used each.

    Stops are first made distinct per (trip, sequence number, station); the link is an
    equi-join of those stops on trip and consecutive sequence number, so a gap in the
    numbering breaks the link.
    """
    key = [*TRIP, "Stop_Sequence_Number", "Station_Name"]
    present = None
    for c in key:
        t = F.col(c).isNotNull()
        present = t if present is None else present & t
    stops = raw.where(present).select(*key).distinct()
    here = stops.select(*TRIP, F.col("Stop_Sequence_Number").alias("s"), F.col("Station_Name").alias("From_Station"))
    after = stops.select(
        *TRIP, (F.col("Stop_Sequence_Number") - 1).alias("s"), F.col("Station_Name").alias("To_Station")
    )
    links = here.join(after, [*TRIP, "s"])
    return links.groupBy("From_Station", "To_Station").agg(F.count(F.lit(1)).alias("Traversals"))


def approx_distinct_trains(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (train number, mode) pairs per business date, by HyperLogLog++."""
    rows = raw.where(F.col("Business_Date").isNotNull() & F.col("Train_Number").isNotNull() & F.col("Mode").isNotNull())
    return rows.groupBy("Business_Date").agg(
        F.approx_count_distinct(F.struct("Train_Number", "Mode"), rsd).cast("double").alias("Approx_Trains")
    )


def approx_load_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure load per station.

    Each returned value is one of the station's loads, with rank error at most 1/accuracy.
    """
    rows = clean.where(F.col("Station_Name").isNotNull() & F.col("Passenger_Departure_Load").isNotNull())
    q = rows.groupBy("Station_Name").agg(
        F.percentile_approx("Passenger_Departure_Load", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "Station_Name",
        F.col("q")[0].cast("double").alias("P50"),
        F.col("q")[1].cast("double").alias("P90"),
        F.col("q")[2].cast("double").alias("P99"),
    )
