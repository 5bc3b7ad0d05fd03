"""What each delivered file brought: changes to the published counts, and how its columns differ from earlier files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.schema import MEASURES, RAW_COLUMNS, STOP_KEY
from transitlake.sources.deliveries import ISO_DATE_TEXT, stop_records

#: The order in which files are applied.
DELIVERY = ["delivered_at", "file_id"]


def stop_deliveries(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per stop and file that holds it: the measures it brings, and `before`, those of the file before.

    `before` is NULL for the first file. Of a stop's records in one file, the last line counts.
    Records are dealt out by stop first. Few share a stop and a file, so putting them together where
    they are read would sort whole files in memory and save nothing.
    """
    last = F.max_by(F.struct(*MEASURES), "line_number").alias("now")
    brought = stop_records(records, files).repartition(*STOP_KEY).groupBy(*STOP_KEY, *DELIVERY).agg(last)
    return brought.withColumn("before", F.lag("now").over(Window.partitionBy(*STOP_KEY).orderBy(*DELIVERY)))


def delivery_impact(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and business date, stops added and restated, and the date's boardings before and after the file.

    Takes typed records. A stop is restated if any of its measures changes, NULLs being equal.
    """
    boardings = lambda side: F.coalesce(F.col(f"{side}.Passenger_Boardings"), F.lit(0))
    new = F.col("before").isNull()
    changes = stop_deliveries(records, files).groupBy("file_id", "delivered_at", "Business_Date").agg(
        F.count_if(new).alias("New_Stops"),
        F.count_if(~new & ~F.col("now").eqNullSafe(F.col("before"))).alias("Restated_Stops"),
        F.sum(boardings("now").cast("long") - boardings("before")).alias("change"),
    )
    after = F.sum("change").over(Window.partitionBy("Business_Date").orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, 0))
    summed = changes.withColumn("Boardings_After", after).withColumn("Boardings_Before", F.col("Boardings_After") - F.col("change"))
    return summed.select("file_id", "Business_Date", "New_Stops", "Restated_Stops", "Boardings_Before", "Boardings_After")


def stop_versions(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each stop's measures, numbered from 1, with the time from which and until which it was published.

    Takes typed records. A file that repeats a stop's measures starts no version. `Valid_To` is
    NULL for the last version.
    """
    changed = stop_deliveries(records, files).where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    by_delivery = Window.partitionBy(*STOP_KEY).orderBy(*DELIVERY)
    return changed.select(
        *STOP_KEY,
        F.row_number().over(by_delivery).alias("Version"),
        F.col("delivered_at").alias("Valid_From"),
        F.lead("delivered_at").over(by_delivery).alias("Valid_To"),
        *(F.col(f"now.{c}").alias(c) for c in MEASURES),
        F.col("file_id").alias("Source_File_Id"),
    )


def as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The stops as they were published at a past `moment`, a local time without zone."""
    at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    return versions.where((F.col("Valid_From") <= at) & (F.col("Valid_To").isNull() | (F.col("Valid_To") > at)))


def feed_delivery_latency(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, the business dates that it covers and how many days after them it arrived.

    Takes landed text records; those whose business date is no real date are left out. A file
    without any other keeps its row, with NULL dates.
    """
    day = F.when(F.col("Business_Date").rlike(ISO_DATE_TEXT), F.try_to_date("Business_Date", "yyyy-MM-dd"))
    dated = landed.select("file_id", day.alias("day")).where("day IS NOT NULL").groupBy("file_id")
    dated = dated.agg(F.count("day").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum(F.unix_date("day")).alias("days"))
    arrived = F.to_date("delivered_at")
    return files.join(dated, "file_id", "left").select(
        "file_id",
        F.coalesce("n", F.lit(0)).alias("Dated_Records"),
        F.col("first").alias("First_Business_Date"),
        F.col("last").alias("Last_Business_Date"),
        F.date_diff(arrived, "first").alias("Days_After_First"),
        F.date_diff(arrived, "last").alias("Days_After_Last"),
        ((F.unix_date(arrived) * F.col("n") - F.col("days")) / F.col("n")).alias("Average_Days"),
    )


def delivery_profile(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and stop-event column, NULLs and new values against all earlier files.

    Takes landed text records; malformed ones are left out, and so are files without any other.
    `Earlier_Null_Share` is NULL for the first file.
    """
    numbered = files.select(*DELIVERY, F.dense_rank().over(Window.orderBy(*DELIVERY)).alias("turn"))  # a row per file, so one task will do
    texts = landed.where("NOT malformed").join(numbered, "file_id").select(*DELIVERY, "turn", *RAW_COLUMNS)
    nulls = texts.groupBy(*DELIVERY, "turn").agg(F.count(F.lit(1)).alias("Records"), *(F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS))
    counts = nulls.unpivot([*DELIVERY, "turn", "Records"], RAW_COLUMNS, "Column_Name", "Nulls")
    earlier = Window.partitionBy("Column_Name").orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("Earlier_Null_Share", F.sum("Nulls").over(earlier) / F.sum("Records").over(earlier))
    # Each value belongs to the first file that has it. A file's turn is a plain number, whose least is
    # found by hashing, with room for the distinct values only; that of a struct would sort every value.
    values = texts.unpivot(["turn"], RAW_COLUMNS, "Column_Name", "value").where("value IS NOT NULL")
    first = values.groupBy("Column_Name", "value").agg(F.min("turn").alias("turn"))
    new = first.groupBy("turn", "Column_Name").agg(F.count(F.lit(1)).alias("New_Values"))
    found = counts.join(new, ["turn", "Column_Name"], "left").withColumn("New_Values", F.coalesce("New_Values", F.lit(0)))
    return found.select("file_id", "Column_Name", "Records", "Nulls", "Earlier_Null_Share", "New_Values")


def write_profiles(profile: DataFrame, folder: str) -> None:
    """Save each file's profile as one JSON document, in `<folder>/file_id=<id>/`."""
    columns = F.array_sort(F.collect_list(F.struct("Column_Name", "Nulls", "Earlier_Null_Share", "New_Values"))).alias("columns")
    documents = profile.groupBy("file_id").agg(F.first("Records").alias("records"), columns)
    documents.select("file_id", F.to_json(F.struct("records", "columns")).alias("document")).write.partitionBy("file_id").text(folder)
