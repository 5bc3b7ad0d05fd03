"""Named queries: each takes a SparkSession and the folder holding the delivered tables.

A query reads the delivered Parquet tables under `root` (`stop_events.parquet` and so
on), runs the operators and returns a lazy DataFrame. Jobs that store tables write
them under the session's shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import analytics, delivery_reports, demand, forecast, profiling, quality, sampling, stations, unique_dimensions
from transitlake.operators import clean as clean_ops
from transitlake.operators import marts as mart_ops
from transitlake.operators import star as star_ops
from transitlake.plans import cube, incremental, layers
from transitlake.plans.workspace import lasting_folder, new_folder
from transitlake.schema import DIMENSION_ATTRIBUTES, DIMENSION_ORDER, DIMENSIONS, FACT, MARTS, MEASURES
from transitlake.sources import csv_files, deliveries
from transitlake.sources.delivery_tables import CURRENT, LANDED, RECORDS, land_new_lines, merge_into_current
from transitlake.sources.tables import read_source, write_table
from transitlake.sources.versions import TableStore

# The delivered tables of one extract.
DELIVERED_TABLES = ("stop_events", "feed_files", "feed_lines", "stop_observations", "stops")


def stop_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw stop-event export."""
    return read_source(spark, root, "stop_events")


def clean_layer(spark: SparkSession, root: str, fill: str = "previous") -> DataFrame:
    """The clean layer as a lazy plan over the raw export."""
    return clean_ops.build_clean(stop_events(spark, root), fill)


def star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables as lazy plans over the raw export."""
    return star_ops.build_star(clean_layer(spark, root))


def job_store(spark: SparkSession, name: str, root: str) -> TableStore:
    """The tables that the job `name` keeps for the source folder `root`, run after run."""
    return TableStore(spark, lasting_folder(spark, name, root))


# Clean layer -----------------------------------------------------------------------


def build_clean_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean layer partitioned by year, month and day, and return it."""
    store = job_store(spark, "clean", root)
    with store.update() as change:
        layers.store_clean(change, stop_events(spark, root))
    return store.read(layers.CLEAN_TABLE)


def build_clean_stop_events_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean layer with the last-value gap fill and return its key columns."""
    store = job_store(spark, "clean-forward", root)
    with store.update() as change:
        layers.store_clean(change, stop_events(spark, root), fill="forward")
    return store.read(layers.CLEAN_TABLE).select(
        "Business_Date",
        "Train_Number",
        "Mode",
        "Station_Name",
        "Stop_Sequence_Number",
        "Departure_Time_Scheduled",
        "Departure_Time_Bucket",
        "Group",
        "Passenger_Boardings",
        "Passenger_Alightings",
        "Passenger_Arrival_Load",
        "Passenger_Departure_Load",
    )


# Star schema -----------------------------------------------------------------------


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_date(clean_layer(spark, root))


def dim_time_bucket(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_time_bucket(clean_layer(spark, root))


def dim_train(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_train(clean_layer(spark, root))


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_station(clean_layer(spark, root))


def dim_line(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_line(clean_layer(spark, root))


def dim_direction(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_direction(clean_layer(spark, root))


def dim_mode(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_mode(clean_layer(spark, root))


def fact_train(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.fact_train(clean_layer(spark, root))


def denormalized_stop_events(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.denormalize(star_schema(spark, root))


def stored_star(spark: SparkSession, root: str, name: str) -> TableStore:
    """Build the star schema anew in the store of the job `name`, over a stored clean layer."""
    store = job_store(spark, name, root)
    with store.update() as change:
        layers.store_star(change, layers.store_clean(change, stop_events(spark, root)))
    return store


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the seven dimensions and the fact; report each stored table's row count."""
    store = stored_star(spark, root, "star")
    return layers.row_counts({name: store.read(name) for name in [*DIMENSIONS, FACT]})


def build_unique_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Store the seven dimensions with one row per key, and return the settled attributes as text."""
    store = job_store(spark, "unique-dimensions", root)
    with store.update() as change:
        clean = layers.store_clean(change, stop_events(spark, root))
        for name, df in (star_ops.build_star(clean) | unique_dimensions.unique_dimensions(clean)).items():
            if name in DIMENSIONS:
                change.replace(name, df, sort=DIMENSION_ORDER[name])
    return unique_dimensions.attribute_list({name: store.read(name) for name in DIMENSION_ATTRIBUTES})


def ridership_cube(spark: SparkSession, root: str) -> DataFrame:
    """Total ridership for any combination of station, line, direction and departure half hour."""
    return cube.ridership_cube(stored_star(spark, root, "cube"))


# Marts -----------------------------------------------------------------------------


def station_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.station_daily_peaks(star_schema(spark, root))


def station_peaks(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.station_peaks(star_schema(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.daily_totals(star_schema(spark, root))


def network_trend(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.network_trend(star_schema(spark, root))


def high_load_incidents(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.high_load_incidents(star_schema(spark, root))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the star schema, build the marts from the stored star, report mart row counts."""
    stored = layers.refresh_layers(spark, stop_events(spark, root), lasting_folder(spark, "marts", root))
    return layers.row_counts({name: stored[name] for name in MARTS})


def refresh_ridership_layers(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh through every layer; report each stored table's row count."""
    return layers.row_counts(layers.refresh_layers(spark, stop_events(spark, root), lasting_folder(spark, "refresh", root)))


# Raw layer profiling and quality -----------------------------------------------------


def _tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}


def profile_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """Save the raw profile report as JSON and return it."""
    report = profiling.profile_raw(stop_events(spark, root))
    path = new_folder(spark, "profile-raw")
    profiling.write_report(report, path)
    return spark.read.schema(report.schema).json(path)


def profile_clean_layer(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_clean(clean_layer(spark, root))


def profile_star_layer(spark: SparkSession, root: str) -> DataFrame:
    return profiling.star_profile(star_schema(spark, root))


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_tables(_tables(spark, root, list(DELIVERED_TABLES)))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_counts(stop_events(spark, root))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_completeness(stop_events(spark, root))


def null_ranking(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_ranking(clean_layer(spark, root))


def rows_with_null_measures(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rows_with_nulls(clean_layer(spark, root)).select(
        "Business_Date", "Train_Number", "Mode", "Stop_Sequence_Number", "Station_Name", *MEASURES
    )


def out_of_bounds_stations(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_bounds_stations(stop_events(spark, root))


def weekday_mismatch_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.weekday_mismatch_dates(stop_events(spark, root))


def negative_measure_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_rows(stop_events(spark, root))


def range_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.range_check(stop_events(spark, root))


def bucket_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.bucket_check(clean_layer(spark, root))


def boardings_sigma_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.sigma_outliers(stop_events(spark, root))


def reconcile_clean_with_raw(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile(stop_events(spark, root), clean_layer(spark, root))


def time_regressions(spark: SparkSession, root: str) -> DataFrame:
    return quality.time_regressions(clean_layer(spark, root))


def station_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_attribute_conflicts(stop_events(spark, root))


def duplicate_stop_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(stop_events(spark, root))


def trip_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_completeness(stop_events(spark, root))


def fill_group_by_rule_raw(spark: SparkSession, root: str) -> DataFrame:
    """The named-line group rule alone on raw rows of that line: rows per (group before, group after)."""
    raw = stop_events(spark, root).where(F.col("Line_Name") == "Stony Point")
    before = raw.select("Line_Name", F.col("Group").alias("Group_Before"), "Group")
    after = clean_ops.fill_by_rule(before)
    return after.groupBy("Line_Name", "Group_Before", F.col("Group").alias("Group_After")).agg(
        F.count(F.lit(1)).alias("Rows")
    )


# Star schema checks ------------------------------------------------------------------


def orphan_station_keys(spark: SparkSession, root: str) -> DataFrame:
    star = star_schema(spark, root)
    return star_ops.orphan_keys(star["fact_train"], star["dim_station"], "Station_Key", "Station_Key")


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_report(star_schema(spark, root))


# Manual counts -----------------------------------------------------------------------


def stop_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "stop_observations")


def valid_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.valid_dates(stop_observations(spark, root))


def valid_times(spark: SparkSession, root: str) -> DataFrame:
    return quality.valid_times(stop_observations(spark, root))


def allowed_directions(spark: SparkSession, root: str) -> DataFrame:
    return quality.allowed_directions(stop_observations(spark, root))


def line_group_agreement(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_group_agreement(stop_observations(spark, root))


def morning_flow_rule(spark: SparkSession, root: str) -> DataFrame:
    return quality.morning_flow_rule(stop_observations(spark, root))


def evening_flow_rule(spark: SparkSession, root: str) -> DataFrame:
    return quality.evening_flow_rule(stop_observations(spark, root))


def required_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_completeness(stop_observations(spark, root))


def record_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_completeness(stop_observations(spark, root))


def validity_rates(spark: SparkSession, root: str) -> DataFrame:
    return quality.validity_rates(stop_observations(spark, root))


def stop_id_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.stop_id_name_conflicts(stop_observations(spark, root))


def observation_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Save the rule results as a JSON report and return them."""
    report = quality.observation_quality_suite(stop_observations(spark, root))
    path = new_folder(spark, "observation-rules")
    profiling.write_report(report, path)
    return spark.read.schema(report.schema).json(path)


# Analytics ---------------------------------------------------------------------------


def busiest_stations_top10(spark: SparkSession, root: str) -> DataFrame:
    return analytics.busiest_stations(clean_layer(spark, root), 10)


def station_bucket_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.station_bucket_profile(clean_layer(spark, root))


def monthly_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_line_totals(clean_layer(spark, root))


def station_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.station_adjacency(stop_events(spark, root))


def approx_distinct_trains_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_trains(stop_events(spark, root))


def approx_departure_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_load_quantiles(clean_layer(spark, root))


def forecast_station_boardings(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_station_boardings(clean_layer(spark, root))


def passenger_kilometres(spark: SparkSession, root: str) -> DataFrame:
    return demand.passenger_kilometres(clean_layer(spark, root))


def line_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return demand.line_load_profile(clean_layer(spark, root))


def trip_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return demand.trip_load_factor(clean_layer(spark, root))


def station_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return demand.station_weekday_profile(clean_layer(spark, root))


def station_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return demand.station_year_over_year(clean_layer(spark, root))


def missing_train_estimates(spark: SparkSession, root: str) -> DataFrame:
    return demand.missing_train_estimates(clean_layer(spark, root))


def manual_count_comparison(spark: SparkSession, root: str) -> DataFrame:
    observations, stops = (read_source(spark, root, name) for name in ("stop_observations", "stops"))
    return demand.manual_count_comparison(observations, stops, clean_layer(spark, root))


def station_master(spark: SparkSession, root: str) -> DataFrame:
    """Store the station list and a table that maps every spelling to its station, and return the list."""
    sources = (read_source(spark, root, name) for name in ("stop_events", "stop_observations", "stops"))
    names = stations.station_names(*sources).checkpoint()
    store = job_store(spark, "stations", root)
    with store.update() as change:
        change.replace("station_spellings", names.select("Spelling", "Station").distinct(), sort=["Spelling"])
        change.replace("stations", stations.station_master(names), sort=["Station"])
    return store.read("stations")


# Samples and previews ----------------------------------------------------------------

SAMPLE_COLUMNS = [
    "Business_Date",
    "Train_Number",
    "Station_Name",
    "Stop_Sequence_Number",
    "Arrival_Time_Scheduled",
    "Passenger_Boardings",
]


def sample_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 50-row sample of raw stop events, exported as headed CSV and as Parquet, read back sorted."""
    order = [F.col("Business_Date").asc_nulls_first(), F.col("Arrival_Time_Scheduled").asc_nulls_first()]
    sample = sampling.sample_rows(stop_events(spark, root), n=50, seed=42).coalesce(1).sortWithinPartitions(*order)
    folder = new_folder(spark, "sample")
    csv_files.write_csv(sample, f"{folder}/csv")
    write_table(sample, f"{folder}/parquet")
    stored = spark.read.parquet(f"{folder}/parquet")
    return stored.orderBy(*order).select(*SAMPLE_COLUMNS)


def sample_fraction_fact(spark: SparkSession, root: str) -> DataFrame:
    fact = star_ops.fact_train(clean_layer(spark, root))
    return sampling.sample_fraction(fact, fraction=0.001, cap=100, seed=42).select(
        "Fact_ID", "Date_Key", "Stop_Sequence_Number", "Passenger_Boardings", "Passenger_Departure_Load"
    )


PREVIEW_ORDER = [
    "Business_Date",
    "Mode",
    "Train_Number",
    "Stop_Sequence_Number",
    "Station_Name",
    "Departure_Time_Scheduled",
    *MEASURES,
]


def ordered_stop_events_preview(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_layer(spark, root).select(*PREVIEW_ORDER)
    return sampling.ordered_rows(clean, PREVIEW_ORDER, n=50, rank="Rank")


# Deliveries --------------------------------------------------------------------------


def feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The delivered files and their lines."""
    return read_source(spark, root, "feed_files"), read_source(spark, root, "feed_lines")


def land_raw_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Land every accepted file as delivered, store its records as the raw table, and return that table."""
    files, lines = feed(spark, root)
    folder = new_folder(spark, "landing")
    deliveries.land_files(lines, files, f"{folder}/files")
    write_table(deliveries.land_records(lines, files), f"{folder}/raw")
    return spark.read.parquet(f"{folder}/raw")


def read_csv_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Type the csv records, write corrupt ones to a quarantine table, and return every typed record."""
    files, lines = feed(spark, root)
    csv = files.where(deliveries.delivery_format() == "csv")
    typed = deliveries.type_records(deliveries.land_records(lines, csv))
    folder = new_folder(spark, "tolerant")
    write_table(typed, f"{folder}/typed")
    stored = spark.read.parquet(f"{folder}/typed")
    write_table(deliveries.quarantine(stored), f"{folder}/quarantine")
    return stored.select(
        "file_id",
        "line_number",
        "Corrupt_Record",
        "Business_Date",
        "Train_Number",
        "Mode",
        "Station_Name",
        "Station_Latitude",
        "Station_Chainage",
        "Stop_Sequence_Number",
        "Arrival_Time_Scheduled",
        *MEASURES,
    )


def current_stop_events_from_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every record that was not delivered before into the stored current table, and return the table."""
    files, lines = feed(spark, root)
    store = job_store(spark, "current", root)
    with store.update() as change:
        records = land_new_lines(change, lines, files)
        if records is not None:
            merge_into_current(change, records, files)
    return deliveries.current_view(store.read(CURRENT))


def refresh_marts_from_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all layers for the business dates of new deliveries, and return each station's peaks."""
    files, lines = feed(spark, root)
    store = job_store(spark, "deliveries", root)
    incremental.refresh_from_deliveries(store, lines, files)
    peaks = [f"{total}_{c}" for total in ("Avg", "Total") for c in mart_ops.PEAK_MEASURES]
    return store.read("station_peaks").select("Station_Name", *peaks)


def landed_store(spark: SparkSession, root: str, name: str) -> TableStore:
    """The store of the job `name` with all delivered lines landed, those from earlier runs as they are."""
    files, lines = feed(spark, root)
    store = job_store(spark, name, root)
    with store.update() as change:
        land_new_lines(change, lines, files)
    return store


def delivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file and business date, how the file changed the published counts."""
    return delivery_reports.delivery_impact(landed_store(spark, root, "impact").read(RECORDS), feed(spark, root)[0])


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file and column, NULLs and new values against all earlier files; also saved as JSON, a document per file."""
    store = landed_store(spark, root, "profile")
    profile = delivery_reports.delivery_profile(store.read(LANDED), feed(spark, root)[0])
    folder = new_folder(spark, "delivery-profiles")
    write_table(profile, f"{folder}/table")
    stored = spark.read.schema(profile.schema).parquet(f"{folder}/table")
    delivery_reports.write_profiles(stored, f"{folder}/documents")
    return stored


def stop_event_history(spark: SparkSession, root: str) -> DataFrame:
    """Add the versions that new deliveries brought to the stored history of all stops, and return the history."""
    files, lines = feed(spark, root)
    store = job_store(spark, "history", root)
    incremental.add_to_history(store, lines, files)
    return store.read(incremental.HISTORY)


def feed_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    files, lines = feed(spark, root)
    return delivery_reports.feed_delivery_latency(deliveries.land_records(lines, files), files)


def declared_rows_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    files, lines = feed(spark, root)
    return deliveries.reconcile_declared(files, deliveries.land_records(lines, files))


def feed_restatements(spark: SparkSession, root: str) -> DataFrame:
    files, lines = feed(spark, root)
    return deliveries.restatements(deliveries.land_records(lines, files), files)
