"""Column contracts shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a raw stop-event export, in export order, with their declared types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("Business_Date", T.DateType()),
        T.StructField("Day_of_Week", T.StringType()),
        T.StructField("Day_Type", T.StringType()),
        T.StructField("Mode", T.StringType()),
        T.StructField("Train_Number", T.StringType()),
        T.StructField("Line_Name", T.StringType()),
        T.StructField("Group", T.StringType()),
        T.StructField("Direction", T.StringType()),
        T.StructField("Origin_Station", T.StringType()),
        T.StructField("Destination_Station", T.StringType()),
        T.StructField("Station_Name", T.StringType()),
        T.StructField("Station_Latitude", T.DoubleType()),
        T.StructField("Station_Longitude", T.DoubleType()),
        T.StructField("Station_Chainage", T.DoubleType()),
        T.StructField("Stop_Sequence_Number", T.IntegerType()),
        T.StructField("Arrival_Time_Scheduled", T.StringType()),
        T.StructField("Departure_Time_Scheduled", T.StringType()),
        T.StructField("Passenger_Boardings", T.IntegerType()),
        T.StructField("Passenger_Alightings", T.IntegerType()),
        T.StructField("Passenger_Arrival_Load", T.IntegerType()),
        T.StructField("Passenger_Departure_Load", T.IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Passenger counts: boardings and alightings are flows, the two loads are levels.
MEASURES = [
    "Passenger_Boardings",
    "Passenger_Alightings",
    "Passenger_Arrival_Load",
    "Passenger_Departure_Load",
]

# A trip is one train number of one mode on one business date.
TRIP = ["Business_Date", "Train_Number", "Mode"]

ARRIVAL = "Arrival_Time_Scheduled"
DEPARTURE = "Departure_Time_Scheduled"
TIME_COLUMNS = [ARRIVAL, DEPARTURE]

# Columns of the clean layer, in stored order.
CLEAN_COLUMNS = RAW_COLUMNS[:15] + [
    ARRIVAL,
    DEPARTURE,
    "Arrival_Time",
    "Departure_Time",
    "Arrival_Time_Bucket",
    "Departure_Time_Bucket",
    "year",
    "month",
    "day",
] + MEASURES

# Categorical columns profiled by their distinct values.
CATEGORY_COLUMNS = ["Day_of_Week", "Day_Type", "Mode", "Line_Name", "Group", "Direction"]

# Numeric columns whose ranges the raw profile reports.
RANGE_COLUMNS = MEASURES + [
    "Station_Latitude",
    "Station_Longitude",
    "Station_Chainage",
    "Stop_Sequence_Number",
]

# Names of the stored star tables.
DIMENSIONS = [
    "dim_date",
    "dim_time_bucket",
    "dim_train",
    "dim_station",
    "dim_line",
    "dim_direction",
    "dim_mode",
]
# Natural keys of the dimensions, by which the stored tables are sorted.
DIMENSION_ORDER = {
    "dim_date": ["Business_Date"],
    "dim_time_bucket": ["Time_Bucket"],
    "dim_train": ["Train_Number", "Mode"],
    "dim_station": ["Station_Name"],
    "dim_line": ["Line_Name"],
    "dim_direction": ["Direction"],
    "dim_mode": ["Mode"],
}
#: What the dimensions that can hold several rows for one natural key say of it.
DIMENSION_ATTRIBUTES = {
    "dim_date": ["Day_of_Week", "Day_Type", "year", "month", "day"],
    "dim_train": ["Line_Name", "Group", "Direction", "Origin_Station", "Destination_Station"],
    "dim_station": ["Station_Latitude", "Station_Longitude", "Station_Chainage"],
    "dim_line": ["Group"],
}
FACT = "fact_train"
MARTS = ["station_peaks", "network_trend", "high_load_incidents"]

# Stop key of a delivered record: one stop of one trip.
STOP_KEY = ["Business_Date", "Train_Number", "Mode", "Stop_Sequence_Number", "Station_Name"]
