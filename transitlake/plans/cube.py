"""Questions in SQL to the star tables of a store, by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlake.schema import DIMENSIONS, FACT
from transitlake.sources.versions import TableStore

#: Totals for every combination of station, line, direction and half hour; NULL means all.
#: The fact is summed by its keys first, so the sixteen groupings see few rows.
RIDERSHIP_CUBE = """
WITH summed AS (
  SELECT Station_Key, Line_Key, Direction_Key, Departure_Time_Bucket_Key AS Time_Bucket,
         count(*) AS Stops, sum(Passenger_Boardings) AS Boardings, sum(Passenger_Alightings) AS Alightings
  FROM fact_train
  WHERE Station_Key IS NOT NULL AND Line_Key IS NOT NULL AND Direction_Key IS NOT NULL AND Departure_Time_Bucket_Key IS NOT NULL
  GROUP BY ALL
)
SELECT Station_Name, Line_Name, Direction, Time_Bucket,
       sum(Stops) AS Stop_Events, coalesce(sum(Boardings), 0) AS Total_Boardings, coalesce(sum(Alightings), 0) AS Total_Alightings
FROM summed
JOIN (SELECT DISTINCT Station_Key, Station_Name FROM dim_station) USING (Station_Key)
JOIN (SELECT DISTINCT Line_Key, Line_Name FROM dim_line) USING (Line_Key)
JOIN (SELECT DISTINCT Direction_Key, Direction FROM dim_direction) USING (Direction_Key)
GROUP BY CUBE (Station_Name, Line_Name, Direction, Time_Bucket)
"""


def ridership_cube(store: TableStore) -> DataFrame:
    """Stop events, boardings and alightings for any combination of station, line, direction and departure half hour.

    Makes the store's star tables available to SQL by name.
    """
    store.register_views([*DIMENSIONS, FACT])
    return store.spark.sql(RIDERSHIP_CUBE)
