"""Forecast daily boardings per station from the timetable and the counts of earlier dates.

The model says how many passengers board at one stop event. It starts from the network's mean and
multiplies it by factors: how busy the hour and direction are in the whole network, how busy the
station is, and how far the station's own directions and hours differ from that. Each factor is
fitted to what the ones before it leave over. A few passengers that behave as expected are added to
each, so that rare combinations stay near their station's mean. The day's stop events then add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Boardings above this are counting errors; nothing is learned from them.
PLAUSIBLE = 5000

#: What the factors are fitted to, in this order.
LEVELS = [["hour", "direction", "weekend"], ["station"], ["station", "direction"], ["station", "direction", "hour"], ["station", "direction", "hour", "weekend"]]

#: Passengers that are added to each factor's count and expectation.
PRIOR = 10.0

#: Few trains are very full, so most days lie below the mean. This much of it is nearest to them.
TYPICAL = 0.9


def _fitted(cells: DataFrame) -> DataFrame:
    """`cell` and the `rate` of boardings at one of its stop events, from its `events` and `boardings` in training."""
    total = Window.partitionBy(F.lit(0))  # cells are as few as a network's stations, hours and directions
    mean = F.sum("boardings").over(total) / F.nullif(F.sum("events").over(total), F.lit(0))
    cells = cells.withColumn("rate", F.coalesce(mean, F.lit(0.0)))
    for level in LEVELS:
        group = Window.partitionBy(*(F.col(f"cell.{c}") for c in level))
        factor = (F.sum("boardings").over(group) + PRIOR) / (F.sum(F.col("events") * F.col("rate")).over(group) + PRIOR)
        cells = cells.withColumn("rate", F.col("rate") * factor)
    return cells.select("cell", "rate")


def forecast_station_boardings(clean: DataFrame, days: int = 28) -> DataFrame:
    """Actual and predicted boardings per station and date for the last `days` days.

    The model is fitted to earlier dates. Of the last days it sees the timetable only: stations,
    directions and departures. `Baseline` is the station's mean in training, or that of all stations
    if it has none there. Rows without a station or date are left out.
    """
    cell = F.struct(
        F.col("Station_Name").alias("station"),
        F.col("Direction").alias("direction"),
        F.floor(F.col("Departure_Time_Bucket") / 60).alias("hour"),
        (F.dayofweek("Business_Date").isin(1, 7)).alias("weekend"),
    )
    counted = clean.where("Station_Name IS NOT NULL AND Business_Date IS NOT NULL").groupBy("Station_Name", "Business_Date", cell.alias("cell"))
    daily = counted.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("Passenger_Boardings").alias("total"),
        F.coalesce(F.sum(F.when(F.col("Passenger_Boardings") <= PLAUSIBLE, F.col("Passenger_Boardings"))), F.lit(0)).alias("plausible"),
    ).checkpoint()  # the cleaning runs once
    start = F.date_sub(daily.where("total IS NOT NULL").select(F.max("Business_Date")).scalar(), days - 1)
    daily = daily.withColumn("training", F.col("Business_Date") < start)

    learned = lambda c: F.sum(F.when(F.col("training"), F.col(c)).otherwise(0))
    rates = _fitted(daily.groupBy("cell").agg(learned("events").alias("events"), learned("plausible").alias("boardings")))
    totals = daily.groupBy("Station_Name", "Business_Date", "training").agg(F.sum("total").alias("total")).where("total IS NOT NULL")
    trained = totals.where("training")
    means = trained.groupBy("Station_Name").agg(F.avg("total").alias("mean"))
    predicted = daily.where("NOT training").join(rates, "cell").groupBy("Station_Name", "Business_Date")
    predicted = predicted.agg((TYPICAL * F.sum(F.col("events") * F.col("rate"))).alias("Predicted"))
    tested = totals.where("NOT training").join(means, "Station_Name", "left").join(predicted, ["Station_Name", "Business_Date"])
    baseline = F.coalesce(F.col("mean"), trained.select(F.avg("total")).scalar())
    return tested.select("Station_Name", "Business_Date", F.col("total").alias("Actual"), baseline.alias("Baseline"), "Predicted")
