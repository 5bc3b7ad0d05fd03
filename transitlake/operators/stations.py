"""One list of stations out of names that exports, manual counts and the stop register spell in their own ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def station_form(name: str | Column) -> Column:
    """A name without letter case, surrounding spaces and a final word 'station'; equal for all spellings of one station."""
    return F.regexp_replace(F.trim(F.lower(name)), r"(^| +)station\z", "")


def station_names(events: DataFrame, observations: DataFrame, stops: DataFrame) -> DataFrame:
    """Every spelling with its `Station`, counted by where it occurs; names with an empty form are left out.

    Rows are counted per name and position first, so no station gathers its rows in one task.
    """
    rows = F.count(F.lit(1))
    position = [F.col("Station_Latitude").alias("Latitude"), F.col("Station_Longitude").alias("Longitude")]
    exported = events.groupBy(F.col("Station_Name").alias("Spelling"), *position).agg(rows.alias("Export_Rows"))
    counted = observations.groupBy(F.col("Stop_Name").alias("Spelling")).agg(rows.alias("Manual_Rows"))
    registered = stops.select(F.col("Stop_Name").alias("Spelling"), "Stop_ID")
    names = exported.unionByName(counted, allowMissingColumns=True).unionByName(registered, allowMissingColumns=True)
    return names.withColumn("Station", station_form("Spelling")).where("Station != ''")


def station_master(names: DataFrame) -> DataFrame:
    """One row per station: its register ids, spellings, row counts and most frequent exported position.

    Takes `station_names`. Of equally frequent positions, the one with the smaller latitude, then longitude, is taken.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    found = names.groupBy("Station").agg(
        F.min("Stop_ID").alias("Stop_ID"),
        F.count_distinct("Stop_ID").alias("Stop_IDs"),
        F.array_sort(F.collect_set("Spelling")).alias("Spellings"),
        total("Export_Rows"),
        total("Manual_Rows"),
    )
    positions = names.dropna(subset=["Export_Rows", "Latitude", "Longitude"]).groupBy("Station", "Latitude", "Longitude")
    positions = positions.agg((-F.sum("Export_Rows")).alias("rank")).groupBy("Station")
    usual = positions.agg(F.min(F.struct("rank", "Latitude", "Longitude")).alias("usual"))
    return found.join(usual, "Station", "left").select(*found.columns, "usual.Latitude", "usual.Longitude")
