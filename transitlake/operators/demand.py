"""Transport output and demand: how far passengers travel, how full trips are, and how demand differs by weekday and year.

Each function takes the clean layer. Rows without a value in what a result is grouped by are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.quality import valid_time
from transitlake.operators.trips import complete
from transitlake.schema import TRIP

METRES_PER_KM = 1000


def passenger_kilometres(clean: DataFrame) -> DataFrame:
    """`Train_Km`, `Passenger_Km` and `Average_Load` of each line and month.

    A leg runs from a stop of a trip to the next one present, and carries the first stop's
    departure load on its line. Rows of one stop count once, with their greatest values.
    """
    values = ["Line_Name", "Station_Chainage", "Passenger_Departure_Load"]
    stops = complete(clean, "Stop_Sequence_Number").groupBy(*TRIP, "Stop_Sequence_Number").agg(*(F.max(c).alias(c) for c in values))
    following = F.lead("Station_Chainage").over(Window.partitionBy(*TRIP).orderBy("Stop_Sequence_Number"))
    legs = stops.withColumn("km", F.abs(following - F.col("Station_Chainage")) / METRES_PER_KM)
    legs = legs.dropna(subset=["km", "Line_Name", "Passenger_Departure_Load"])
    output = legs.groupBy(F.year("Business_Date").alias("year"), F.month("Business_Date").alias("month"), "Line_Name").agg(
        F.sum("km").alias("Train_Km"), F.sum(F.col("km") * F.col("Passenger_Departure_Load")).alias("Passenger_Km")
    )
    return output.withColumn("Average_Load", F.when(F.col("Train_Km") > 0, F.col("Passenger_Km") / F.col("Train_Km")))


def line_load_profile(clean: DataFrame) -> DataFrame:
    """Average departure load at each stop number of a line and direction; the greatest ones are marked `Is_Busiest`."""
    route = ["Line_Name", "Direction"]
    stops = clean.dropna(subset=[*route, "Stop_Sequence_Number"]).groupBy(*route, "Stop_Sequence_Number")
    loads = stops.agg(F.count(F.lit(1)).alias("Stop_Events"), F.avg("Passenger_Departure_Load").alias("Average_Load"))
    greatest = F.max("Average_Load").over(Window.partitionBy(*route))
    return loads.withColumn("Is_Busiest", F.coalesce(F.col("Average_Load") == greatest, F.lit(False)))


def trip_load_factor(clean: DataFrame) -> DataFrame:
    """The greatest departure load of each trip, and the first stop that has it."""
    load, stop, name = (F.col(c) for c in ("Passenger_Departure_Load", "Stop_Sequence_Number", "Station_Name"))
    ranked = F.struct((-load.cast("long")).alias("rank"), stop.isNull().alias("unnumbered"), stop, name.isNull().alias("unnamed"), name)
    peaks = complete(clean).groupBy(*TRIP).agg(F.max(load).alias("Peak_Departure_Load"), F.min(F.when(load.isNotNull(), ranked)).alias("first"))
    return peaks.select(*TRIP, "Peak_Departure_Load", "first.Stop_Sequence_Number", "first.Station_Name")


def station_weekday_profile(clean: DataFrame) -> DataFrame:
    """Average daily boardings and alightings of each station by the weekday of the business date itself."""
    daily = clean.dropna(subset=["Station_Name", "Business_Date"]).groupBy("Station_Name", "Business_Date")
    daily = daily.agg(F.sum("Passenger_Boardings").alias("on"), F.sum("Passenger_Alightings").alias("off"))
    return daily.groupBy("Station_Name", F.date_format("Business_Date", "EEEE").alias("Day_of_Week")).agg(
        F.count(F.lit(1)).alias("Dates"), F.avg("on").alias("Average_Boardings"), F.avg("off").alias("Average_Alightings")
    )


def station_year_over_year(clean: DataFrame) -> DataFrame:
    """Monthly boardings of each station, and their change against the same month a year earlier."""
    months = clean.dropna(subset=["Station_Name", "Business_Date"]).groupBy(
        "Station_Name", F.year("Business_Date").alias("year"), F.month("Business_Date").alias("month")
    )
    months = months.agg(F.coalesce(F.sum("Passenger_Boardings"), F.lit(0)).alias("Boardings"))
    last = F.lag(F.struct("year", "Boardings")).over(Window.partitionBy("Station_Name", "month").orderBy("year"))
    found = months.withColumn("last", last)
    found = found.withColumn("Previous_Boardings", F.when(F.col("last.year") == F.col("year") - 1, F.col("last.Boardings"))).drop("last")
    found = found.withColumn("Change", F.col("Boardings") - F.col("Previous_Boardings"))
    return found.withColumn("Change_Share", F.when(F.col("Previous_Boardings") != 0, F.col("Change") / F.col("Previous_Boardings")))


def missing_train_estimates(clean: DataFrame) -> DataFrame:
    """Trains that are missing on a date though they ran on the alike dates next to it, and the passengers they would have had.

    Dates are alike if they share the weekday and the day type that most of their rows carry.
    What is expected is the mean of the two neighbouring dates. Of repeated rows of one stop, the
    greatest count is taken.
    """
    counts = ["Passenger_Boardings", "Passenger_Alightings"]
    known = complete(clean)
    stops = known.groupBy(*TRIP, "Stop_Sequence_Number").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts))
    totals = stops.groupBy(*TRIP).agg(*(F.sum(c).alias(c) for c in counts))

    types = known.groupBy("Business_Date", "Day_Type").agg((-F.count(F.lit(1))).alias("rank"))
    usual = F.min(F.when(F.col("Day_Type").isNotNull(), F.struct("rank", "Day_Type")))["Day_Type"]
    alike = Window.partitionBy("weekday", "type").orderBy("Business_Date")
    dates = types.groupBy("Business_Date").agg(usual.alias("type")).withColumn("weekday", F.weekday("Business_Date"))
    dates = dates.withColumns({"place": F.row_number().over(alike), "gap": F.lead("Business_Date").over(alike)})

    train = Window.partitionBy("Train_Number", "Mode", "weekday", "type").orderBy("place")
    ran = totals.join(dates, "Business_Date").withColumn("later", F.lead(F.struct("place", "Business_Date", *counts)).over(train))
    expected = [((F.col(c) + F.col(f"later.{c}")) / 2).alias(c.replace("Passenger", "Expected")) for c in counts]
    return ran.where(F.col("later.place") == F.col("place") + 2).select(
        F.col("gap").alias("Business_Date"),
        "Train_Number",
        "Mode",
        F.col("Business_Date").alias("Earlier_Date"),
        F.col("later.Business_Date").alias("Later_Date"),
        *expected,
    )


def manual_count_comparison(observations: DataFrame, stops: DataFrame, clean: DataFrame) -> DataFrame:
    """Manual and exported counts side by side, for each station and half hour that both have.

    A manual count belongs to the station that the register `stops` names for its stop. Names are
    compared without letter case and surrounding spaces. Negative counts are ignored.
    """

    def averages(rows: DataFrame, station: str, bucket, count: str, side: str) -> DataFrame:
        mean = lambda c: F.avg(F.when(F.col(f"Passenger_{c}") >= 0, F.col(f"Passenger_{c}"))).alias(f"{side}_Avg_{c}")
        keys = [F.lower(F.trim(station)).alias("Station"), bucket.cast("long").alias("Time_Bucket")]
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), mean("Boardings"), mean("Alightings"))

    named = observations.where(valid_time()).drop("Stop_Name").join(stops.select("Stop_ID", "Stop_Name"), "Stop_ID")
    half_hour = F.substring("Time", 1, 2).cast("int") * 60 + F.when(F.substring("Time", 4, 2) >= "30", 30).otherwise(0)
    manual = averages(named, "Stop_Name", half_hour, "Manual_Counts", "Manual")
    exported = clean.dropna(subset=["Station_Name", "Departure_Time_Bucket"])
    exported = averages(exported, "Station_Name", F.col("Departure_Time_Bucket"), "Export_Stops", "Export")
    columns = [f"{side}_Avg_{c}" for c in ("Boardings", "Alightings") for side in ("Manual", "Export")]
    return manual.join(exported, ["Station", "Time_Bucket"]).select("Station", "Time_Bucket", "Manual_Counts", "Export_Stops", *columns)
