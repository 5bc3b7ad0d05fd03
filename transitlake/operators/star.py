"""Star schema: seven dimensions and the stop-event fact, all derived from the clean layer.

Dimensions hold every distinct attribute tuple they observe, so a station with several
chainages has several rows under one key. Keys are pure functions of the natural key
(`surrogate_key`), so the fact computes its keys in a projection instead of joining
the dimensions: no shuffle, and no row is ever multiplied by repeated dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.keys import date_key, natural_key, surrogate_key
from transitlake.functions.labels import decode_direction
from transitlake.functions.times import bucket_label
from transitlake.schema import ARRIVAL, DEPARTURE, DIMENSION_ATTRIBUTES, MEASURES


def dim_date(clean: DataFrame) -> DataFrame:
    """`Date_Key` (yyyyMMdd) and each distinct calendar tuple observed, NULL date included."""
    cols = ["Business_Date", *DIMENSION_ATTRIBUTES["dim_date"]]
    return clean.select(*cols).distinct().select(date_key("Business_Date").alias("Date_Key"), *cols)


def bucket_values(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL buckets among arrival and departure buckets, in one scan."""
    b = F.explode(F.array("Arrival_Time_Bucket", "Departure_Time_Bucket")).alias("Time_Bucket")
    return clean.select(b).where(F.col("Time_Bucket").isNotNull()).distinct()


def dim_time_bucket(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per observed half-hour bucket with its `HH:mm - HH:mm` label."""
    return bucket_values(clean).select(
        F.col("Time_Bucket").cast("int").alias("Time_Bucket_Key"),
        F.col("Time_Bucket").cast("long").alias("Time_Bucket"),
        bucket_label("Time_Bucket", minutes).alias("Time_Range_Description"),
    )


def _keyed_dimension(clean: DataFrame, key: str, key_cols: list[str], attrs: list[str]) -> DataFrame:
    cols = key_cols + [c for c in attrs if c not in key_cols]
    return clean.select(*cols).distinct().select(surrogate_key(*key_cols).alias(key), *cols)


def dim_train(clean: DataFrame) -> DataFrame:
    """Distinct train attribute tuples; `Train_Key` depends on (Train_Number, Mode) only."""
    return _keyed_dimension(clean, "Train_Key", ["Train_Number", "Mode"], DIMENSION_ATTRIBUTES["dim_train"])


def dim_station(clean: DataFrame) -> DataFrame:
    """Distinct station position tuples; `Station_Key` depends on the name only."""
    return _keyed_dimension(clean, "Station_Key", ["Station_Name"], DIMENSION_ATTRIBUTES["dim_station"])


def dim_line(clean: DataFrame) -> DataFrame:
    """Distinct (line, group) pairs; `Line_Key` depends on the line name only."""
    return _keyed_dimension(clean, "Line_Key", ["Line_Name"], DIMENSION_ATTRIBUTES["dim_line"])


def dim_direction(clean: DataFrame) -> DataFrame:
    """Each observed direction code with its key and fixed description."""
    return (
        clean.select("Direction")
        .distinct()
        .select(
            surrogate_key("Direction").alias("Direction_Key"),
            "Direction",
            decode_direction("Direction").alias("Direction_Description"),
        )
    )


def dim_mode(clean: DataFrame) -> DataFrame:
    """Each observed mode with its key."""
    return clean.select("Mode").distinct().select(surrogate_key("Mode").alias("Mode_Key"), "Mode")


def fact_train(clean: DataFrame) -> DataFrame:
    """One row per clean stop event with its eight foreign keys, times and measures.

    A key is NULL when any part of its natural key is NULL, so such a stop joins to no
    dimension row. `Fact_ID` hashes (Date_Key, Train_Key, Station_Key,
    Stop_Sequence_Number), NULL parts included.
    """
    keyed = clean.select(
        date_key("Business_Date").alias("Date_Key"),
        natural_key("Train_Number", "Mode").alias("Train_Key"),
        natural_key("Station_Name").alias("Station_Key"),
        natural_key("Line_Name").alias("Line_Key"),
        natural_key("Direction").alias("Direction_Key"),
        natural_key("Mode").alias("Mode_Key"),
        "Stop_Sequence_Number",
        ARRIVAL,
        DEPARTURE,
        F.col("Arrival_Time_Bucket").cast("int").alias("Arrival_Time_Bucket_Key"),
        F.col("Departure_Time_Bucket").cast("int").alias("Departure_Time_Bucket_Key"),
        *MEASURES,
    )
    fact_id = surrogate_key("Date_Key", "Train_Key", "Station_Key", "Stop_Sequence_Number")
    return keyed.select(fact_id.alias("Fact_ID"), *keyed.columns)


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions and the fact as lazy plans over one clean layer."""
    return {
        "dim_date": dim_date(clean),
        "dim_time_bucket": dim_time_bucket(clean),
        "dim_train": dim_train(clean),
        "dim_station": dim_station(clean),
        "dim_line": dim_line(clean),
        "dim_direction": dim_direction(clean),
        "dim_mode": dim_mode(clean),
        "fact_train": fact_train(clean),
    }


def key_lookup(dim: DataFrame, key: str, *values: str) -> DataFrame:
    """A key-unique projection of a dimension: its key and the natural values behind it.

    Joining through this projection never multiplies fact rows, whatever other
    attributes vary within the dimension.
    """
    return dim.select(key, *values).where(F.col(key).isNotNull()).distinct()


def denormalize(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with train number, station name and business date joined back.

    Only facts whose three keys are all present; the lookups are key-unique and tiny,
    so Spark broadcasts them at run time and the fact is never shuffled.
    """
    fact = star["fact_train"].where(
        F.col("Train_Key").isNotNull() & F.col("Station_Key").isNotNull() & F.col("Date_Key").isNotNull()
    )
    trains = key_lookup(star["dim_train"], "Train_Key", "Train_Number")
    stations = key_lookup(star["dim_station"], "Station_Key", "Station_Name")
    dates = key_lookup(star["dim_date"], "Date_Key", "Business_Date")
    return (
        fact.join(trains, "Train_Key")
        .join(stations, "Station_Key")
        .join(dates, "Date_Key")
        .select("Business_Date", "Train_Number", "Station_Name", "Passenger_Boardings", "Passenger_Alightings")
    )


def orphan_keys(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Distinct foreign-key values of the fact missing from the dimension, NULL included.

    A NULL fact key counts as one value that the dimension never holds.
    """
    used = fact.select(F.col(fk).alias(pk)).distinct()
    known = dim.select(pk).where(F.col(pk).isNotNull()).distinct()
    return used.join(known, on=pk, how="left_anti").select(F.col(pk).alias(fk))
