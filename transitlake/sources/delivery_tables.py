"""Tables that delivered files keep up to date, however their lines arrive.

Lines may come file by file, all at once, in pieces of a file, or again. A line is known by its
file and number, and is landed once. What can't be landed yet waits: lines of a file that is not
in the register of files, and lines of a csv file whose first line, the header, is still missing.

All tables change together in one update of the store, so a run that stops half way has changed
nothing, and the next one finds the same lines still to do. An update costs the size of what
arrived and of the business dates that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.sources.deliveries import accepted_files, land_records, merge_current, quarantine, type_records
from transitlake.sources.versions import Update

WAITING = "waiting_lines"
HEADERS = "header_lines"
LANDED = "landed_records"
RECORDS = "typed_records"
QUARANTINE = "quarantined_records"
CURRENT = "current_stop_events"

LINE = ["file_id", "line_number"]


def _new_lines(change: Update, lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """`lines` and those that wait, each once, without those landed before and those of `rejected` files.

    Lines are dealt out before repeats are dropped, since looking for repeats sorts them.
    """
    lines = lines.select(F.col("file_id").cast("long"), F.col("line_number").cast("int"), "line")
    if change.has(WAITING):
        lines = lines.unionByName(change.read(WAITING))
    lines = lines.repartition(*LINE).dropDuplicates(LINE)
    for name in (LANDED, HEADERS):
        if change.has(name):
            lines = lines.join(change.read(name).select(*LINE), LINE, "left_anti")
    return lines.where(~F.col("line").isin("", "\r")).join(rejected, "file_id", "left_anti").checkpoint()


def land_new_lines(change: Update, lines: DataFrame, files: DataFrame) -> DataFrame | None:
    """Land those `lines` that are new, and return their typed records; None if all were landed before.

    `files` is the register as it is now. Lines of files in other formats than csv and json are
    rejected. Corrupt records go to a quarantine table too, with their file and line.
    """
    accepted = accepted_files(files)
    rejected = files.select("file_id").join(accepted.select("file_id"), "file_id", "left_anti")
    new = _new_lines(change, lines, rejected)
    if new.isEmpty() and change.has(LANDED):
        return None
    listed = new.join(accepted.select("file_id", "fmt"), "file_id")
    first = listed.where("fmt = 'csv' AND line_number = 1").drop("fmt")
    headers = first
    if change.has(HEADERS):
        headers = first.unionByName(change.read(HEADERS).join(new.select("file_id").distinct(), "file_id", "left_semi"))
    headed = listed.where("fmt = 'csv'").join(headers.select("file_id"), "file_id", "left_semi")
    ready = listed.where("fmt = 'json'").unionByName(headed).drop("fmt")
    waiting = new.join(ready.select(*LINE), LINE, "left_anti")
    landed = land_records(ready, files, headers)
    change.replace(WAITING, waiting)
    change.append(HEADERS, first)
    records = change.append(RECORDS, type_records(change.append(LANDED, landed)))
    change.append(QUARANTINE, quarantine(records))
    return records


def merge_into_current(change: Update, records: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert typed records into the current table, and return the business dates that they touch."""
    stops = records.where("Corrupt_Record IS NULL AND Business_Date IS NOT NULL")
    dates = stops.select("Business_Date").distinct().checkpoint()
    current = change.read(CURRENT).join(dates, "Business_Date", "left_semi") if change.has(CURRENT) else None
    change.replace_parts(CURRENT, merge_current(current, stops, files), dates)
    return dates
