"""Structured Streaming over delivered files: landing, running daily totals and the current table.

Delivered lines arrive in an inbox folder as Parquet files with `file_id`, `line_number` and
`line`. Each micro-batch is one update of a table store: it lands the lines that are new, adds
their share to the daily totals and merges them into the current stop-event table, and all of it
is published together.

Exactly once: a line is landed once, however the inbox is cut into micro-batches and however often
a file comes. So a micro-batch that is tried again after a stop either finds nothing published and
does its work, or finds its lines landed and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.sources.deliveries import current_view
from transitlake.sources.delivery_tables import CURRENT, LANDED, land_new_lines, merge_into_current
from transitlake.sources.versions import TableStore

INBOX = "file_id long, line_number int, line string"

#: Records and boardings per business date of each micro-batch; their sums are the running totals.
DAILY = "daily_parts"


def process_batch(store: TableStore, lines: DataFrame, files: DataFrame) -> None:
    """Land delivered `lines` and bring the daily totals and the current table up to date."""
    with store.update() as change:
        records = land_new_lines(change, lines, files)
        if records is None:
            return
        dated = records.where("Corrupt_Record IS NULL AND Business_Date IS NOT NULL")
        boardings = F.coalesce(F.sum("Passenger_Boardings"), F.lit(0)).cast("long")
        change.append(DAILY, dated.groupBy("Business_Date").agg(F.count(F.lit(1)).alias("Records"), boardings.alias("Boardings")))
        merge_into_current(change, records, files)


def start_delivery_stream(
    spark: SparkSession,
    inbox: str,
    read_files: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the delivery stream into the store at `root`.

    `read_files` reads the register of delivered files anew for each micro-batch, so files may be
    registered at any time. With `available_now` the query takes every inbox file present, in
    micro-batches of `files_per_batch`, and stops; without it, it keeps polling the inbox.
    Starting it again with the same checkpoint resumes after the last finished micro-batch.
    """
    stream = spark.readStream.schema(INBOX).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
    writer = stream.writeStream.foreachBatch(lambda lines, _: process_batch(TableStore(lines.sparkSession, root), lines, read_files()))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_table(spark: SparkSession, root: str) -> DataFrame:
    """Every record landed by the stream so far."""
    return TableStore(spark, root).read(LANDED)


def daily_network_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running record counts and boardings per date, late records included."""
    return TableStore(spark, root).read(DAILY).groupBy("Business_Date").agg(
        F.sum("Records").cast("long").alias("Records"),
        F.sum("Boardings").cast("long").alias("Total_Boardings"),
    )


def current_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """The current stop-event table that the stream keeps up to date."""
    return current_view(TableStore(spark, root).read(CURRENT))
