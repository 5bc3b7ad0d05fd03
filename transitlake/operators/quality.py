"""Data-quality rules over raw stop events, the clean layer, the star schema and manual counts.

A rule is a named boolean `Column`: the same expression drives a count (`count_if`) and
a drill-down (`where`). Counts over one table come from one fused aggregation; rules
that need a grouping (functional dependencies, duplicates, per-trip coverage) group
once on their own key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.validity import is_clock_time, is_iso_date, is_present
from transitlake.operators.trip_order import PLACE, with_earlier_values
from transitlake.schema import ARRIVAL, MEASURES, RAW_COLUMNS, TRIP

# Expected position box of the network, degrees; the edges are inside.
LATITUDE_BOUNDS = (-39.0, -33.0)
LONGITUDE_BOUNDS = (140.0, 150.0)


def out_of_bounds(lat: tuple[float, float] = LATITUDE_BOUNDS, lon: tuple[float, float] = LONGITUDE_BOUNDS) -> Column:
    """A present coordinate outside the box; edges are inside and NULL is not out of bounds."""
    outside_lat = F.coalesce(~F.col("Station_Latitude").between(*lat), F.lit(False))
    outside_lon = F.coalesce(~F.col("Station_Longitude").between(*lon), F.lit(False))
    return outside_lat | outside_lon

# Plausible passenger counts, inclusive.
PLAUSIBLE_RANGE = (0, 5000)

# Direction values a manual count may carry, compared exactly.
ALLOWED_DIRECTIONS = ["City (Up)", "City (Down)", "City Bound", "Outbound"]

# Required fields of a manual count, and which of them are text.
REQUIRED_FIELDS = ["Stop_ID", "Stop_Name", "Date", "Time", "Line"]


def _count_long(test: Column) -> Column:
    return F.count_if(test).cast("long")


# English day names in the order of Spark's dayofweek (1 = Sunday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(date: str = "Business_Date") -> Column:
    """English day name of a date, independent of the session locale."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(F.col(date)))


def weekday_mismatch(date: str = "Business_Date", name: str = "Day_of_Week") -> Column:
    """True when the day name differs, case-sensitively, from the date's English day name; NULLs give false."""
    return F.coalesce(F.col(name) != day_name(date), F.lit(False))


def weekday_mismatch_dates(raw: DataFrame) -> DataFrame:
    """Per business date and wrong day name: the expected name and how many rows carry the wrong one."""
    rows = raw.where(F.col("Business_Date").isNotNull() & F.col("Day_of_Week").isNotNull() & weekday_mismatch())
    counts = rows.groupBy("Business_Date", "Day_of_Week").agg(F.count(F.lit(1)).alias("Rows"))
    return counts.select("Business_Date", "Day_of_Week", day_name().alias("Expected"), "Rows")


def out_of_bounds_stations(raw: DataFrame) -> DataFrame:
    """Station position tuples outside the expected box, with their row counts."""
    return (
        raw.where(out_of_bounds())
        .groupBy("Station_Name", "Station_Latitude", "Station_Longitude")
        .agg(F.count(F.lit(1)).alias("Rows"))
    )


def negative_rows(raw: DataFrame) -> DataFrame:
    """Counts of rows with negative boardings, negative alightings, or either; NULL is not negative."""
    b = F.coalesce(F.col("Passenger_Boardings") < 0, F.lit(False))
    a = F.coalesce(F.col("Passenger_Alightings") < 0, F.lit(False))
    return raw.agg(
        _count_long(b).alias("Negative_Boardings"),
        _count_long(a).alias("Negative_Alightings"),
        _count_long(a | b).alias("Negative_Rows"),
    )


def range_check(raw: DataFrame, cols: Sequence[str] = MEASURES, lo: int = 0, hi: int = 5000) -> DataFrame:
    """Per column: values below, within (inclusive) and above the plausible range, and NULLs."""
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [
            _count_long(v < lo).alias(f"{c}|Below"),
            _count_long(v.between(lo, hi)).alias(f"{c}|Within"),
            _count_long(v > hi).alias(f"{c}|Above"),
            _count_long(v.isNull()).alias(f"{c}|Nulls"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("Column_Name"),
                *[F.col(f"`{c}|{k}`").alias(k) for k in ("Below", "Within", "Above", "Nulls")],
            )
            for c in cols
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def bucket_check(clean: DataFrame, cols: Sequence[str] = ("Arrival_Time_Bucket", "Departure_Time_Bucket"), minutes: int = 30) -> DataFrame:
    """Per bucket column: non-NULL values, and those outside 0-1440 or off the grid."""
    aggs = []
    for c in cols:
        v = F.col(c)
        bad = ~v.between(0, 1440) | (v % minutes != 0)
        aggs += [_count_long(v.isNotNull()).alias(f"{c}|Checked"), _count_long(v.isNotNull() & bad).alias(f"{c}|Invalid")]
    wide = clean.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("Column_Name"), F.col(f"`{c}|Checked`").alias("Checked"), F.col(f"`{c}|Invalid`").alias("Invalid"))
            for c in cols
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def sigma_outliers(raw: DataFrame, col: str = "Passenger_Boardings", k: float = 3.0) -> DataFrame:
    """Per distinct value: its row count and whether it lies more than k sample deviations from the mean.

    Mean and deviation are one scalar subquery over all values, computed once and used as
    a constant; with fewer than two values the deviation is NULL and nothing is an outlier.
    """
    values = raw.where(F.col(col).isNotNull())
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("Rows"))
    stats = values.select(F.struct(F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))).scalar()
    outlier = F.coalesce(F.abs(F.col(col) - stats.getField("m")) > F.lit(k) * stats.getField("s"), F.lit(False))
    return counts.select(col, F.col("Rows").cast("long"), outlier.alias("Is_Outlier"))


def reconcile(before: DataFrame, after: DataFrame, required: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Whether a step kept the row count and the required columns: one row of counts and missing names."""
    missing = ",".join(c for c in required if c not in after.columns)
    rows_before = before.select(F.count(F.lit(1))).scalar()
    rows_after = after.select(F.count(F.lit(1))).scalar()
    return before.sparkSession.range(1).select(
        rows_before.cast("long").alias("Rows_Before"),
        rows_after.cast("long").alias("Rows_After"),
        (rows_before == rows_after).alias("Same_Row_Count"),
        F.lit(missing).alias("Missing_Columns"),
    )


def time_regressions(clean: DataFrame, ts: str = ARRIVAL, by: Sequence[str] = TRIP) -> DataFrame:
    """Rows whose time is strictly earlier than the previous row's in trip order."""
    columns = dict.fromkeys(c for c in [*by, *PLACE, *MEASURES, ts] if c in clean.columns)
    prev = with_earlier_values(clean.select(*columns), {"Previous_Arrival": ts}, by=by, ties=(ts,))
    return prev.where(F.col(ts) < F.col("Previous_Arrival")).select(
        "Business_Date", "Train_Number", "Mode", "Stop_Sequence_Number", "Station_Name", ts, "Previous_Arrival"
    )


def station_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Station names carrying more than one coordinate pair or chainage."""
    coords = F.when(
        F.col("Station_Latitude").isNotNull() & F.col("Station_Longitude").isNotNull(),
        F.struct("Station_Latitude", "Station_Longitude"),
    )
    per_name = raw.where(F.col("Station_Name").isNotNull()).groupBy("Station_Name").agg(
        F.count_distinct(coords).alias("Coordinate_Variants"),
        F.count_distinct("Station_Chainage").alias("Chainage_Variants"),
    )
    return per_name.where((F.col("Coordinate_Variants") > 1) | (F.col("Chainage_Variants") > 1))


def count_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct row of `cols` (NULLs equal) with its number of `Copies`.

    Rows are dealt out before they are counted. Most differ, so counting where they are read would
    hold nearly every row of a file in memory and save nothing. Copies of a row meet in one task,
    where they take the room of one.
    """
    return df.select(*cols).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("Copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole rows that occur more than once (NULLs equal), with their number of copies."""
    return count_copies(df, df.columns).where(F.col("Copies") > 1)


def trip_completeness(raw: DataFrame, by: Sequence[str] = TRIP) -> DataFrame:
    """Per trip: rows, distinct stops, first and last sequence numbers, first-stop presence, gaps and repeats.

    Both steps aggregate on the map side before they shuffle: copies of a whole row are
    counted where they are read, and each trip's summary combines per-partition parts,
    so a trip holding a large share of the rows never reaches one task as raw rows.
    """
    present = None
    for c in by:
        t = F.col(c).isNotNull()
        present = t if present is None else present & t
    trips = raw.where(present)
    copies = trips.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_trip = copies.groupBy(*by).agg(
        F.sum("n").cast("long").alias("Stop_Rows"),
        F.count_distinct("Stop_Sequence_Number").cast("long").alias("Distinct_Stops"),
        F.min("Stop_Sequence_Number").alias("Min_Seq"),
        F.max("Stop_Sequence_Number").alias("Max_Seq"),
        F.count(F.lit(1)).cast("long").alias("_distinct_rows"),
    )
    return per_trip.select(
        *by,
        "Stop_Rows",
        "Distinct_Stops",
        "Min_Seq",
        "Max_Seq",
        F.coalesce(F.col("Min_Seq") == 1, F.lit(False)).alias("Has_First_Stop"),
        F.coalesce(F.col("Max_Seq") - F.col("Min_Seq") + 1 - F.col("Distinct_Stops"), F.lit(0)).cast("long").alias("Gap_Count"),
        (F.col("Stop_Rows") - F.col("_distinct_rows")).alias("Repeated_Rows"),
    )


# Manual counts ------------------------------------------------------------------------


def valid_date(col: str = "Date") -> Column:
    """A real calendar date written exactly as yyyy-MM-dd."""
    return is_iso_date(col)


def valid_time(col: str = "Time") -> Column:
    """A clock time written exactly as HH:mm:ss within one day."""
    return is_clock_time(col)


def allowed_direction(col: str = "Direction", values: Sequence[str] = ALLOWED_DIRECTIONS) -> Column:
    """Direction exactly one of the allowed values; NULL is not allowed."""
    return F.coalesce(F.col(col).isin(*values), F.lit(False))


def line_matches_group(line: str = "Line", group: str = "Group") -> Column:
    """Line and group both present and exactly equal."""
    return F.coalesce(F.col(line) == F.col(group), F.lit(False))


def flow_window(direction: str, start: str, end: str) -> Column:
    """Counts in one direction whose time text lies in [start, end], compared by code point."""
    return F.coalesce((F.col("Direction") == direction) & F.col("Time").between(start, end), F.lit(False))


def more_than(a: str, b: str) -> Column:
    """a > b, a NULL on either side giving false."""
    return F.coalesce(F.col(a) > F.col(b), F.lit(False))


MORNING = ("City (Up)", "07:00:00", "09:00:00")
EVENING = ("City (Down)", "17:00:00", "19:00:00")


def morning_flow_rule(obs: DataFrame) -> DataFrame:
    """Of city-bound counts from 07:00:00 to 09:00:00, those with more boardings than alightings."""
    window = flow_window(*MORNING)
    return obs.agg(
        _count_long(window).alias("Window_Rows"),
        _count_long(window & more_than("Passenger_Boardings", "Passenger_Alightings")).alias("Rule_Holds"),
    )


def evening_flow_rule(obs: DataFrame) -> DataFrame:
    """Of outbound counts from 17:00:00 to 19:00:00, those with more alightings than boardings."""
    window = flow_window(*EVENING)
    return obs.agg(
        _count_long(window).alias("Window_Rows"),
        _count_long(window & more_than("Passenger_Alightings", "Passenger_Boardings")).alias("Rule_Holds"),
    )


def _field_present(obs: DataFrame, c: str) -> Column:
    is_text = dict(obs.dtypes)[c] == "string"
    return is_present(c, is_text)


def valid_dates(obs: DataFrame) -> DataFrame:
    """Rows, NULL dates and valid yyyy-MM-dd dates."""
    return obs.agg(
        F.count(F.lit(1)).alias("Rows"),
        _count_long(F.col("Date").isNull()).alias("Null_Dates"),
        _count_long(valid_date()).alias("Valid_Dates"),
    )


def valid_times(obs: DataFrame) -> DataFrame:
    """Rows, NULL times and valid HH:mm:ss times."""
    return obs.agg(
        F.count(F.lit(1)).alias("Rows"),
        _count_long(F.col("Time").isNull()).alias("Null_Times"),
        _count_long(valid_time()).alias("Valid_Times"),
    )


def allowed_directions(obs: DataFrame) -> DataFrame:
    """Rows and rows with an allowed direction."""
    return obs.agg(F.count(F.lit(1)).alias("Rows"), _count_long(allowed_direction()).alias("Allowed"))


def line_group_agreement(obs: DataFrame) -> DataFrame:
    """Rows, rows whose line equals their group, and the share."""
    counts = obs.agg(F.count(F.lit(1)).alias("Rows"), _count_long(line_matches_group()).alias("Matching"))
    return counts.select(
        "Rows", "Matching", F.try_divide(F.col("Matching").cast("double"), F.col("Rows").cast("double")).alias("Agreement_Rate")
    )


def required_completeness(obs: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Per required field: rows where it is present (text not exactly empty), rows, and the share."""
    wide = obs.agg(F.count(F.lit(1)).alias("__rows"), *[_count_long(_field_present(obs, c)).alias(c) for c in fields])
    long = wide.unpivot(["__rows"], list(fields), "Field", "Present")
    return long.select(
        "Field",
        F.col("Present").cast("long"),
        F.col("__rows").cast("long").alias("Rows"),
        F.try_divide(F.col("Present").cast("double"), F.col("__rows").cast("double")).alias("Completeness"),
    )


def complete_record(obs: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Every required field present."""
    test = None
    for c in fields:
        t = _field_present(obs, c)
        test = t if test is None else test & t
    return test


def record_completeness(obs: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows, rows with every required field present, and the share."""
    counts = obs.agg(F.count(F.lit(1)).alias("Rows"), _count_long(complete_record(obs, fields)).alias("Complete_Records"))
    return counts.select(
        "Rows",
        "Complete_Records",
        F.try_divide(F.col("Complete_Records").cast("double"), F.col("Rows").cast("double")).alias("Record_Completeness"),
    )


def observation_rules() -> dict[str, Column]:
    """The named validity rules over manual counts; NULL never passes."""
    return {
        "non_negative_boardings": F.coalesce(F.col("Passenger_Boardings") >= 0, F.lit(False)),
        "non_negative_alightings": F.coalesce(F.col("Passenger_Alightings") >= 0, F.lit(False)),
        "valid_date": valid_date(),
        "valid_time": valid_time(),
        "allowed_direction": allowed_direction(),
    }


def validity_rates(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Per named rule: rows passing, all rows, and the share, from one aggregation."""
    rules = observation_rules() if rules is None else rules
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[_count_long(r).alias(n) for n, r in rules.items()])
    long = wide.unpivot(["__rows"], list(rules), "Rule", "Passing")
    return long.select(
        "Rule",
        F.col("Passing").cast("long"),
        F.col("__rows").cast("long").alias("Rows"),
        F.try_divide(F.col("Passing").cast("double"), F.col("__rows").cast("double")).alias("Rate"),
    )


def dependency_violations(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys (NULL its own group) with more than one distinct non-NULL value: key as text and the count."""
    per_key = df.groupBy(key).agg(F.count_distinct(value).alias("Distinct_Values"))
    return per_key.where(F.col("Distinct_Values") > 1).select(
        F.col(key).cast("string").alias("Key_Value"), F.col("Distinct_Values").cast("long")
    )


def stop_id_name_conflicts(obs: DataFrame) -> DataFrame:
    """Functional-dependency violations both ways: id to name and name to id."""
    return (
        dependency_violations(obs, "Stop_ID", "Stop_Name")
        .select(F.lit("id_to_name").alias("Way"), "Key_Value", "Distinct_Values")
        .unionByName(
            dependency_violations(obs, "Stop_Name", "Stop_ID").select(
                F.lit("name_to_id").alias("Way"), "Key_Value", "Distinct_Values"
            )
        )
    )


def observation_quality_suite(obs: DataFrame, lo: int = PLAUSIBLE_RANGE[0], hi: int = PLAUSIBLE_RANGE[1]) -> DataFrame:
    """Every manual-count rule with its checked and passing rows, in one table.

    All row rules come from one aggregation; the one-name-per-stop rule groups by stop id.
    """
    morning = flow_window(*MORNING)
    evening = flow_window(*EVENING)
    boardings = F.col("Passenger_Boardings")
    checked_passing = {
        "valid_date": (F.lit(True), valid_date()),
        "valid_time": (F.lit(True), valid_time()),
        "allowed_direction": (F.lit(True), allowed_direction()),
        "line_group_agreement": (F.lit(True), line_matches_group()),
        "morning_flow": (morning, morning & more_than("Passenger_Boardings", "Passenger_Alightings")),
        "evening_flow": (evening, evening & more_than("Passenger_Alightings", "Passenger_Boardings")),
        "record_complete": (F.lit(True), complete_record(obs)),
        "boardings_in_range": (boardings.isNotNull(), F.coalesce(boardings.between(lo, hi), F.lit(False))),
    }
    aggs = []
    for name, (checked, passing) in checked_passing.items():
        aggs += [_count_long(checked).alias(f"{name}|c"), _count_long(passing).alias(f"{name}|p")]
    wide = obs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("Rule"), F.col(f"`{n}|c`").alias("Checked"), F.col(f"`{n}|p`").alias("Passing"))
            for n in checked_passing
        ]
    )
    row_rules = wide.select(F.explode(rows).alias("r")).select("r.*")
    per_id = obs.where(F.col("Stop_ID").isNotNull()).groupBy("Stop_ID").agg(F.count_distinct("Stop_Name").alias("names"))
    single = per_id.agg(
        F.lit("stop_id_single_name").alias("Rule"),
        F.count(F.lit(1)).cast("long").alias("Checked"),
        _count_long(F.col("names") <= 1).alias("Passing"),
    )
    return row_rules.unionByName(single)


# Star schema ----------------------------------------------------------------------------


def orphan_count(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Distinct fact values of `fk` absent from the dimension's `pk`, a NULL fact value counting once."""
    used = fact.select(F.col(fk).alias("v")).distinct()
    known = dim.select(F.col(pk).alias("v")).where(F.col("v").isNotNull()).distinct()
    return used.join(known, "v", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("Orphans"))


# Foreign keys of the fact, each with its dimension and that dimension's key column.
FOREIGN_KEYS = [
    ("Date_Key", "dim_date", "Date_Key"),
    ("Train_Key", "dim_train", "Train_Key"),
    ("Station_Key", "dim_station", "Station_Key"),
    ("Line_Key", "dim_line", "Line_Key"),
    ("Direction_Key", "dim_direction", "Direction_Key"),
    ("Mode_Key", "dim_mode", "Mode_Key"),
    ("Arrival_Time_Bucket_Key", "dim_time_bucket", "Time_Bucket_Key"),
    ("Departure_Time_Bucket_Key", "dim_time_bucket", "Time_Bucket_Key"),
]


def integrity_report(star: Mapping[str, DataFrame], keys: Iterable[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Distinct orphan values per foreign key of the fact; zero counts kept, keys absent from the fact skipped.

    The fact is read once: its foreign keys are unpivoted to (Foreign_Key, value) pairs
    and made distinct in one aggregation. Each dimension contributes its key values
    under every foreign key that refers to it, and one anti join on the pair finds the
    orphans. The dimensions are small, so adaptive execution broadcasts that side.
    """
    fact = star["fact_train"]
    keys = [(fk, dim, pk) for fk, dim, pk in keys if fk in fact.columns]
    pairs = F.array(*[F.struct(F.lit(fk).alias("Foreign_Key"), F.col(fk).cast("long").alias("v")) for fk, _, _ in keys])
    used = fact.select(F.explode(pairs).alias("p")).select("p.*").distinct()
    known = None
    for fk, dim, pk in keys:
        part = star[dim].select(F.lit(fk).alias("Foreign_Key"), F.col(pk).cast("long").alias("v"))
        known = part if known is None else known.unionByName(part)
    orphans = (
        used.join(known.where(F.col("v").isNotNull()), ["Foreign_Key", "v"], "left_anti")
        .groupBy("Foreign_Key")
        .agg(F.count(F.lit(1)).cast("long").alias("Orphans"))
    )
    listed = fact.sparkSession.createDataFrame(
        [(i, fk, dim) for i, (fk, dim, _) in enumerate(keys)], "Position int, Foreign_Key string, Dimension string"
    )
    return (
        listed.join(orphans, "Foreign_Key", "left")
        .orderBy("Position")
        .select("Foreign_Key", "Dimension", F.coalesce(F.col("Orphans"), F.lit(0).cast("long")).alias("Orphans"))
    )
