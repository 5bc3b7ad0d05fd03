"""Independent DuckDB SQL stating what each query returns, used to test the Spark plans.

Each constant is plain SQL over the delivered tables registered as views under their
table names. The clean layer is written once as a chain of common table expressions
and shared by the queries built on it.
"""

# Clean layer: negatives to NULL, anchored times, buckets, group fill, date parts,
# one-step gap fill in trip order, first-stop repair and the named-line group rule.
_CLEAN_STEPS = """
neg AS (
  SELECT * REPLACE (
    CASE WHEN Passenger_Boardings >= 0 THEN Passenger_Boardings END AS Passenger_Boardings,
    CASE WHEN Passenger_Alightings >= 0 THEN Passenger_Alightings END AS Passenger_Alightings,
    CASE WHEN Passenger_Arrival_Load >= 0 THEN Passenger_Arrival_Load END AS Passenger_Arrival_Load,
    CASE WHEN Passenger_Departure_Load >= 0 THEN Passenger_Departure_Load END AS Passenger_Departure_Load)
  FROM stop_events
),
secs AS (
  SELECT *,
    CASE WHEN Arrival_Time_Scheduled IS NULL OR trim(Arrival_Time_Scheduled) = '' THEN 0
         WHEN regexp_full_match(Arrival_Time_Scheduled, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(Arrival_Time_Scheduled, ':', 1) AS INT) * 3600
            + CAST(split_part(Arrival_Time_Scheduled, ':', 2) AS INT) * 60
            + CAST(split_part(Arrival_Time_Scheduled, ':', 3) AS INT) END AS arr_s,
    CASE WHEN Departure_Time_Scheduled IS NULL OR trim(Departure_Time_Scheduled) = '' THEN 0
         WHEN regexp_full_match(Departure_Time_Scheduled, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(Departure_Time_Scheduled, ':', 1) AS INT) * 3600
            + CAST(split_part(Departure_Time_Scheduled, ':', 2) AS INT) * 60
            + CAST(split_part(Departure_Time_Scheduled, ':', 3) AS INT) END AS dep_s
  FROM neg
),
anchored AS (
  SELECT * EXCLUDE (arr_s, dep_s) REPLACE (
    CASE WHEN Business_Date IS NOT NULL AND arr_s IS NOT NULL
         THEN CAST(Business_Date AS TIMESTAMP) + to_seconds(arr_s) END AS Arrival_Time_Scheduled,
    CASE WHEN Business_Date IS NOT NULL AND dep_s IS NOT NULL
         THEN CAST(Business_Date AS TIMESTAMP) + to_seconds(dep_s) END AS Departure_Time_Scheduled)
  FROM secs
),
derived AS (
  SELECT * REPLACE (coalesce("Group", Line_Name) AS "Group"),
    strftime(Arrival_Time_Scheduled, '%H:%M:%S') AS Arrival_Time,
    strftime(Departure_Time_Scheduled, '%H:%M:%S') AS Departure_Time,
    CAST((hour(Arrival_Time_Scheduled) * 60 + minute(Arrival_Time_Scheduled)) // 30 * 30 AS BIGINT) AS Arrival_Time_Bucket,
    CAST((hour(Departure_Time_Scheduled) * 60 + minute(Departure_Time_Scheduled)) // 30 * 30 AS BIGINT) AS Departure_Time_Bucket,
    CAST(year(Business_Date) AS INT) AS year,
    CAST(month(Business_Date) AS INT) AS month,
    CAST(day(Business_Date) AS INT) AS day
  FROM anchored
),
filled AS (
  SELECT * REPLACE (
    coalesce(Passenger_Boardings, lag(Passenger_Boardings) OVER w) AS Passenger_Boardings,
    coalesce(Passenger_Alightings, lag(Passenger_Alightings) OVER w) AS Passenger_Alightings,
    coalesce(Passenger_Arrival_Load, lag(Passenger_Arrival_Load) OVER w) AS Passenger_Arrival_Load,
    coalesce(Passenger_Departure_Load, lag(Passenger_Departure_Load) OVER w) AS Passenger_Departure_Load)
  FROM derived
  WINDOW w AS (PARTITION BY Business_Date, Train_Number, Mode
               ORDER BY Stop_Sequence_Number ASC NULLS FIRST, Departure_Time_Scheduled ASC NULLS FIRST,
                        Station_Name ASC NULLS FIRST, Passenger_Boardings ASC NULLS FIRST,
                        Passenger_Alightings ASC NULLS FIRST, Passenger_Arrival_Load ASC NULLS FIRST,
                        Passenger_Departure_Load ASC NULLS FIRST)
),
repaired AS (
  SELECT * REPLACE (
    CASE WHEN Stop_Sequence_Number = 1 THEN coalesce(Passenger_Boardings, Passenger_Alightings)
         ELSE Passenger_Boardings END AS Passenger_Boardings,
    CASE WHEN Stop_Sequence_Number = 1 THEN coalesce(Passenger_Departure_Load, Passenger_Arrival_Load)
         ELSE Passenger_Departure_Load END AS Passenger_Departure_Load,
    coalesce("Group", CASE WHEN Line_Name = 'Stony Point' THEN 'Stony Point' END) AS "Group")
  FROM filled
),
clean AS (
  SELECT Business_Date, Day_of_Week, Day_Type, Mode, Train_Number, Line_Name, "Group", Direction,
         Origin_Station, Destination_Station, Station_Name, Station_Latitude, Station_Longitude,
         Station_Chainage, Stop_Sequence_Number, Arrival_Time_Scheduled, Departure_Time_Scheduled,
         Arrival_Time, Departure_Time, Arrival_Time_Bucket, Departure_Time_Bucket, year, month, day,
         Passenger_Boardings, Passenger_Alightings, Passenger_Arrival_Load, Passenger_Departure_Load
  FROM repaired
)"""

# The same clean layer with the documented gap fill: last non-NULL earlier value in the trip.
_CLEAN_FORWARD_STEPS = _CLEAN_STEPS.replace(
    "lag(Passenger_Boardings) OVER w", "last(Passenger_Boardings IGNORE NULLS) OVER wf"
).replace(
    "lag(Passenger_Alightings) OVER w", "last(Passenger_Alightings IGNORE NULLS) OVER wf"
).replace(
    "lag(Passenger_Arrival_Load) OVER w", "last(Passenger_Arrival_Load IGNORE NULLS) OVER wf"
).replace(
    "lag(Passenger_Departure_Load) OVER w", "last(Passenger_Departure_Load IGNORE NULLS) OVER wf"
).replace(
    "                        Passenger_Departure_Load ASC NULLS FIRST)\n),",
    "                        Passenger_Departure_Load ASC NULLS FIRST),\n"
    "         wf AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)\n),",
)


def _key(*parts: str) -> str:
    """The 60-bit MD5 key of parts written as a JSON array of text."""
    items = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"CAST('0x' || substr(md5(CAST(to_json([{items}]) AS VARCHAR)), 1, 15) AS BIGINT)"


def _natural_key(*parts: str) -> str:
    present = " AND ".join(f"{p} IS NOT NULL" for p in parts)
    return f"CASE WHEN {present} THEN {_key(*parts)} END"


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT)"


# Star schema built on the clean layer.
_STAR_STEPS = f"""
dim_date AS (
  SELECT {_date_key('Business_Date')} AS Date_Key, * FROM (
    SELECT DISTINCT Business_Date, Day_of_Week, Day_Type, year, month, day FROM clean)
),
dim_time_bucket AS (
  SELECT CAST(b AS INT) AS Time_Bucket_Key, CAST(b AS BIGINT) AS Time_Bucket,
         format('{{:02d}}:{{:02d}} - {{:02d}}:{{:02d}}', b // 60, b % 60, (b + 29) // 60, (b + 29) % 60) AS Time_Range_Description
  FROM (SELECT Arrival_Time_Bucket AS b FROM clean UNION SELECT Departure_Time_Bucket FROM clean)
  WHERE b IS NOT NULL
),
dim_train AS (
  SELECT {_key('Train_Number', 'Mode')} AS Train_Key, * FROM (
    SELECT DISTINCT Train_Number, Mode, Line_Name, "Group", Direction, Origin_Station, Destination_Station FROM clean)
),
dim_station AS (
  SELECT {_key('Station_Name')} AS Station_Key, * FROM (
    SELECT DISTINCT Station_Name, Station_Latitude, Station_Longitude, Station_Chainage FROM clean)
),
dim_line AS (
  SELECT {_key('Line_Name')} AS Line_Key, * FROM (SELECT DISTINCT Line_Name, "Group" FROM clean)
),
dim_direction AS (
  SELECT {_key('Direction')} AS Direction_Key, Direction,
         CASE WHEN Direction = 'U' THEN 'Travelling towards Flinders Street Station'
              WHEN Direction = 'D' THEN 'Travelling away from Flinders Street Station'
              ELSE 'Unknown Direction' END AS Direction_Description
  FROM (SELECT DISTINCT Direction FROM clean)
),
dim_mode AS (
  SELECT {_key('Mode')} AS Mode_Key, Mode FROM (SELECT DISTINCT Mode FROM clean)
),
fact_keys AS (
  SELECT {_date_key('Business_Date')} AS Date_Key,
         {_natural_key('Train_Number', 'Mode')} AS Train_Key,
         {_natural_key('Station_Name')} AS Station_Key,
         {_natural_key('Line_Name')} AS Line_Key,
         {_natural_key('Direction')} AS Direction_Key,
         {_natural_key('Mode')} AS Mode_Key,
         Stop_Sequence_Number, Arrival_Time_Scheduled, Departure_Time_Scheduled,
         CAST(Arrival_Time_Bucket AS INT) AS Arrival_Time_Bucket_Key,
         CAST(Departure_Time_Bucket AS INT) AS Departure_Time_Bucket_Key,
         Passenger_Boardings, Passenger_Alightings, Passenger_Arrival_Load, Passenger_Departure_Load
  FROM clean
),
fact_train AS (
  SELECT {_key('Date_Key', 'Train_Key', 'Station_Key', 'Stop_Sequence_Number')} AS Fact_ID, * FROM fact_keys
)"""

CLEAN_STOP_EVENTS_SQL = f"WITH {_CLEAN_STEPS}\nSELECT * FROM clean"

CLEAN_STOP_EVENTS_FORWARD_FILL_SQL = f"""WITH {_CLEAN_FORWARD_STEPS}
SELECT Business_Date, Train_Number, Mode, Station_Name, Stop_Sequence_Number, Departure_Time_Scheduled,
       Departure_Time_Bucket, "Group", Passenger_Boardings, Passenger_Alightings, Passenger_Arrival_Load,
       Passenger_Departure_Load
FROM clean"""


def over_star(select: str) -> str:
    """A query over the clean layer and star tables built from `stop_events`."""
    return f"WITH {_CLEAN_STEPS},{_STAR_STEPS}\n{select}"


DIM_DATE_SQL = over_star("SELECT * FROM dim_date")
DIM_TIME_BUCKET_SQL = over_star("SELECT * FROM dim_time_bucket")
DIM_TRAIN_SQL = over_star("SELECT * FROM dim_train")
DIM_STATION_SQL = over_star("SELECT * FROM dim_station")
DIM_LINE_SQL = over_star("SELECT * FROM dim_line")
DIM_DIRECTION_SQL = over_star("SELECT * FROM dim_direction")
DIM_MODE_SQL = over_star("SELECT * FROM dim_mode")
FACT_TRAIN_SQL = over_star("SELECT * FROM fact_train")

_STATION_NAMES = "(SELECT DISTINCT Station_Key, Station_Name FROM dim_station)"
_DATE_NAMES = "(SELECT DISTINCT Date_Key, Business_Date FROM dim_date WHERE Date_Key IS NOT NULL)"

_DAILY_PEAKS = f"""
daily_peaks AS (
  SELECT f.Station_Key, s.Station_Name, d.Business_Date,
    CAST(sum(CASE WHEN Departure_Time_Bucket_Key BETWEEN 420 AND 510 THEN Passenger_Boardings END) AS BIGINT) AS AM_Boardings,
    CAST(sum(CASE WHEN Departure_Time_Bucket_Key BETWEEN 420 AND 510 THEN Passenger_Alightings END) AS BIGINT) AS AM_Alightings,
    CAST(sum(CASE WHEN Departure_Time_Bucket_Key BETWEEN 960 AND 1050 THEN Passenger_Boardings END) AS BIGINT) AS PM_Boardings,
    CAST(sum(CASE WHEN Departure_Time_Bucket_Key BETWEEN 960 AND 1050 THEN Passenger_Alightings END) AS BIGINT) AS PM_Alightings
  FROM fact_train f
  JOIN {_STATION_NAMES} s ON f.Station_Key = s.Station_Key
  JOIN {_DATE_NAMES} d ON f.Date_Key = d.Date_Key
  WHERE f.Departure_Time_Bucket_Key IS NOT NULL
    AND f.Date_Key IN (SELECT Date_Key FROM dim_date WHERE Day_Type = 'Normal Weekday')
  GROUP BY f.Station_Key, s.Station_Name, d.Business_Date
)"""

def _over_daily_peaks(select: str) -> str:
    return f"WITH {_CLEAN_STEPS},{_STAR_STEPS},{_DAILY_PEAKS}\n{select}"


STATION_DAILY_PEAKS_SQL = _over_daily_peaks("SELECT * FROM daily_peaks")

STATION_PEAKS_SQL = _over_daily_peaks("""
SELECT Station_Key, Station_Name,
  round(coalesce(avg(AM_Boardings), 0), 1) AS Avg_AM_Boardings,
  round(coalesce(avg(AM_Alightings), 0), 1) AS Avg_AM_Alightings,
  round(coalesce(avg(PM_Boardings), 0), 1) AS Avg_PM_Boardings,
  round(coalesce(avg(PM_Alightings), 0), 1) AS Avg_PM_Alightings,
  CAST(coalesce(sum(AM_Boardings), 0) AS BIGINT) AS Total_AM_Boardings,
  CAST(coalesce(sum(AM_Alightings), 0) AS BIGINT) AS Total_AM_Alightings,
  CAST(coalesce(sum(PM_Boardings), 0) AS BIGINT) AS Total_PM_Boardings,
  CAST(coalesce(sum(PM_Alightings), 0) AS BIGINT) AS Total_PM_Alightings,
  '07:00' AS AM_Peak_From_Time, '09:00' AS AM_Peak_To_Time,
  '16:00' AS PM_Peak_From_Time, '18:00' AS PM_Peak_To_Time
FROM daily_peaks GROUP BY Station_Key, Station_Name""")

_DAILY_TOTALS = f"""
daily AS (
  SELECT d.Business_Date,
         CAST(sum(Passenger_Boardings) AS BIGINT) AS Total_Boardings,
         CAST(sum(Passenger_Alightings) AS BIGINT) AS Total_Alightings
  FROM fact_train f JOIN {_DATE_NAMES} d ON f.Date_Key = d.Date_Key
  GROUP BY d.Business_Date
)"""

DAILY_TOTALS_SQL = f"WITH {_CLEAN_STEPS},{_STAR_STEPS},{_DAILY_TOTALS}\nSELECT * FROM daily"

NETWORK_TREND_SQL = f"""WITH {_CLEAN_STEPS},{_STAR_STEPS},{_DAILY_TOTALS},
rolled AS (
  SELECT *,
    CAST(round(avg(Total_Boardings) OVER w) AS BIGINT) AS Rolling7_Boardings,
    CAST(round(avg(Total_Alightings) OVER w) AS BIGINT) AS Rolling7_Alightings
  FROM daily
  WINDOW w AS (PARTITION BY month(Business_Date) ORDER BY Business_Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT Business_Date, Total_Boardings, Total_Alightings, Rolling7_Boardings, Rolling7_Alightings,
  CASE WHEN Rolling7_Boardings <> 0 AND abs(Total_Boardings - Rolling7_Boardings) / Rolling7_Boardings >= 0.2
       THEN 'Deviation' ELSE 'Normal' END AS Boardings_Flag,
  CASE WHEN Rolling7_Alightings <> 0 AND abs(Total_Alightings - Rolling7_Alightings) / Rolling7_Alightings >= 0.2
       THEN 'Deviation' ELSE 'Normal' END AS Alightings_Flag
FROM rolled"""

HIGH_LOAD_INCIDENTS_SQL = over_star(f"""
SELECT d.Business_Date, f.Station_Key, s.Station_Name,
       CAST(count(*) AS BIGINT) AS Incident_Count, max(Passenger_Departure_Load) AS Max_Departure_Load
FROM fact_train f
JOIN {_STATION_NAMES} s ON f.Station_Key = s.Station_Key
JOIN {_DATE_NAMES} d ON f.Date_Key = d.Date_Key
WHERE CAST(Passenger_Departure_Load AS BIGINT) * 4 > 3 * (SELECT max(Passenger_Departure_Load) FROM fact_train)
GROUP BY d.Business_Date, f.Station_Key, s.Station_Name""")
