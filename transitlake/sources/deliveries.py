"""Delivered files: land their lines as raw text records, type them, and keep a current table.

A delivered file arrives as `feed_files` (one row per file) and `feed_lines` (one row per
text line). Parsing runs entirely in Spark expressions: csv lines are split by a regular
expression that honours double quotes, fields bind to the file's own header by name, and
json lines go through `from_json`. Nothing is collected to the driver and no Python runs
per row.

Shuffles: the per-file header positions come from one aggregation of the first line of
each file (partial aggregation keeps this to one row per file per task), and the lines
join that small per-file table on `file_id`. Adaptive execution broadcasts it when its
measured size is under the broadcast threshold and otherwise splits a hot file across
tasks with its skew-join handling, so a file holding a third of all lines is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.schema import MEASURES, RAW_COLUMNS, STOP_KEY

# Formats that can be landed, compared trimmed and in lower case.
ACCEPTED_FORMATS = ("csv", "json")

# One csv field: a double-quoted field with doubled quotes inside, or a field that starts otherwise.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?:[^,"][^,]*+)?+'
# A whole csv line made only of such fields; an unclosed quote fails this test.
CSV_LINE = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"
# Successive fields of a csv line that starts with a comma, each with the comma before it;
# so no match is empty and an empty first field is not lost.
_CSV_FIELDS = rf",({_CSV_FIELD})"

# A json string and number, and a line that is one json object with nothing after it.
_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_JSON_PAIR = rf"\s*{_JSON_STRING}\s*:\s*(?:{_JSON_STRING}|{_JSON_NUMBER}|true|false|null|\[.*\]|\{{.*\}})\s*"
JSON_LINE = rf"^\s*\{{(?:\s*|{_JSON_PAIR}(?:,{_JSON_PAIR})*)\}}\s*\z"
# A number of a json line after whatever precedes it, strings being passed over whole.
_NEXT_JSON_NUMBER = rf'\G((?:[^"0-9-]|{_JSON_STRING})*+)({_JSON_NUMBER})'

LANDED_COLUMNS = ["file_id", "line_number", "raw_line", "malformed", *RAW_COLUMNS]

# Typed fields of a delivered record and the text shape each must have to parse.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_FIELDS = ["Station_Latitude", "Station_Longitude", "Station_Chainage"]
INTEGER_FIELDS = ["Stop_Sequence_Number", *MEASURES]


def delivery_format(col: str | Column = "file_format") -> Column:
    """The declared format trimmed and in lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def accepted_files(files: DataFrame) -> DataFrame:
    """Files whose declared format is csv or json; every other format is rejected by name."""
    return files.where(delivery_format().isin(*ACCEPTED_FORMATS)).select(
        "file_id", delivery_format().alias("fmt"), "delivered_at"
    )


def _csv_fields(line: Column) -> Column:
    """Array of the unquoted fields of a csv line."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELDS), 1)
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    """A csv field as text: enclosing quotes removed, doubled quotes made single, empty as NULL."""
    inner = F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(text != "", text)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def csv_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per csv file: the 1-based position of each raw column in its header (0 if absent) and the field count.

    The header is the file's first line, with a leading byte-order mark removed.
    """
    csv_ids = files.where(F.col("fmt") == "csv").select("file_id")
    lines = lines.join(csv_ids, "file_id", "left_semi")
    lowest = lines.groupBy("file_id").agg(F.min("line_number").alias("line_number"))  # only numbers, so map-side
    first = (
        lines.join(lowest, ["file_id", "line_number"])
        .groupBy("file_id", F.col("line_number").alias("header_line"))
        .agg(F.first("line").alias("header"))
    )
    names = F.regexp_replace(_strip_cr(F.col("header")), "^\ufeff", "")
    parsed = first.select("file_id", "header_line", _csv_fields(names).alias("names"))
    return parsed.select(
        "file_id",
        "header_line",
        F.size("names").alias("width"),
        *[F.array_position("names", c).cast("int").alias(f"pos_{c}") for c in RAW_COLUMNS],
    )


def land_files(lines: DataFrame, files: DataFrame, folder: str) -> None:
    """Write each accepted delivered file's lines, in line order, under `<folder>/file_id=<id>/`.

    Range partitioning on (file_id, line_number) splits a large file across several tasks;
    each task writes an ordered part, and the parts of a folder in name order are the
    file as delivered. Files of other formats are rejected and not landed.
    """
    accepted = accepted_files(files).select("file_id")
    (
        lines.join(accepted, "file_id", "left_semi")
        .repartitionByRange("file_id", "line_number")
        .sortWithinPartitions("file_id", "line_number")
        .select("file_id", "line")
        .write.mode("overwrite")
        .partitionBy("file_id")
        .text(folder)
    )


def _json_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def land_records(lines: DataFrame, files: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Every record line of every accepted file as raw text fields, one row per line.

    A csv file's first line is its header; lines empty after removing a trailing carriage
    return are skipped. A csv line binds its fields to the header by name; a line with
    another field count or an unclosed quote is malformed. A json line is one object;
    invalid json is malformed. Malformed records keep `raw_line` and have all fields NULL.
    Columns absent from a file are NULL and extra columns are dropped; repeats stay.
    A json number keeps the text that it has in the line. If `lines` are only some of a
    file's lines, `first_lines` has the first line of every csv file among them.
    """
    accepted = accepted_files(files)
    text = lines.select("file_id", "line_number", _strip_cr(F.col("line")).alias("raw_line"))
    text = text.join(accepted.select("file_id", "fmt"), "file_id")
    headers = csv_headers(lines if first_lines is None else first_lines, accepted)
    records = text.join(headers, "file_id", "left").where(
        (F.col("raw_line") != "")
        & ((F.col("fmt") != "csv") | (F.col("line_number") != F.col("header_line")))
    )

    fields = _csv_fields(F.col("raw_line"))
    csv_ok = F.col("raw_line").rlike(CSV_LINE) & (F.size(fields) == F.col("width"))
    parsed_json = F.from_json(F.regexp_replace("raw_line", _NEXT_JSON_NUMBER, '$1"$2"'), _json_schema())
    json_ok = F.col("raw_line").rlike(JSON_LINE) & F.json_object_keys(F.col("raw_line")).isNotNull()
    is_csv = F.col("fmt") == "csv"
    ok = F.when(is_csv, csv_ok).otherwise(json_ok)

    staged = records.select(
        "file_id",
        "line_number",
        "raw_line",
        (~F.coalesce(ok, F.lit(False))).alias("malformed"),
        F.when(is_csv, fields).alias("_fields"),
        F.when(~is_csv, parsed_json).alias("_json"),
        *[f"pos_{c}" for c in RAW_COLUMNS],
        "fmt",
    )

    def field(c: str) -> Column:
        pos = F.col(f"pos_{c}")
        from_csv = F.when(pos > 0, F.element_at(F.col("_fields"), pos))
        value = F.when(F.col("fmt") == "csv", from_csv).otherwise(F.col("_json").getField(c))
        return F.when(~F.col("malformed"), value).alias(c)

    return staged.select(
        F.col("file_id").cast("long"),
        F.col("line_number").cast("int"),
        "raw_line",
        "malformed",
        *[field(c) for c in RAW_COLUMNS],
    )


def _typed(c: str) -> tuple[Column, Column]:
    """The typed value of one landed text field, and whether a non-empty value failed to parse."""
    raw = F.when(F.col(c) != "", F.col(c))
    if c == "Business_Date":
        value = F.when(raw.rlike(ISO_DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    elif c in INTEGER_FIELDS:
        value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("int"))
    elif c in DECIMAL_FIELDS:
        value = F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def type_records(landed: DataFrame) -> DataFrame:
    """Landed text records typed: dates, integers and decimals parsed, other fields text as landed.

    A record is corrupt when it is malformed or a non-empty typed field fails to parse
    ('n/a', '12.5' or '1,204' as a count); then `Corrupt_Record` holds the line and every
    field is NULL. Otherwise `Corrupt_Record` is NULL.
    """
    typed = {c: _typed(c) for c in RAW_COLUMNS}
    failed = F.col("malformed")
    for _, bad in typed.values():
        failed = failed | bad
    staged = landed.select(
        "file_id",
        "line_number",
        "raw_line",
        failed.alias("_corrupt"),
        *[value.alias(c) for c, (value, _) in typed.items()],
    )
    return staged.select(
        "file_id",
        "line_number",
        F.when(F.col("_corrupt"), F.col("raw_line")).alias("Corrupt_Record"),
        *[F.when(~F.col("_corrupt"), F.col(c)).alias(c) for c in RAW_COLUMNS],
    )


def quarantine(typed: DataFrame) -> DataFrame:
    """Corrupt records with their file and line, for a quarantine table."""
    return typed.where(F.col("Corrupt_Record").isNotNull()).select("file_id", "line_number", "Corrupt_Record")


def stop_records(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Clean typed records with a complete stop key and the delivery time of their file."""
    key_present = None
    for c in STOP_KEY:
        test = F.col(c).isNotNull()
        key_present = test if key_present is None else key_present & test
    delivered = files.select("file_id", "delivered_at")
    return typed.where(F.col("Corrupt_Record").isNull() & key_present).join(delivered, "file_id")


CURRENT_COLUMNS = [*STOP_KEY, *MEASURES, "Source_File_Id"]
#: What else the winning record of a stop brings along.
_CURRENT_VALUES = [*(c for c in RAW_COLUMNS if c not in STOP_KEY), "Source_File_Id", "delivered_at", "line_number"]


def latest_per_stop(records: DataFrame) -> DataFrame:
    """One row per stop key: the record of the latest delivery, ties by larger file, then line.

    `records` carries the stop key, `delivered_at`, `Source_File_Id`, `line_number` and any values. This is one aggregation keyed on the stop, with `max_by` over the
    delivery order, so there is no window sort and each key's few records combine on the
    map side first.
    """
    order = F.struct("delivered_at", "Source_File_Id", "line_number")
    values = [c for c in records.columns if c not in STOP_KEY]
    best = records.groupBy(*STOP_KEY).agg(F.max_by(F.struct(*values), order).alias("_best"))
    return best.select(*STOP_KEY, *[F.col(f"_best.{c}").alias(c) for c in values])


def merge_current(current: DataFrame | None, records: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert delivered records into a current table by stop key; a later delivery replaces an earlier one.

    `current` is a stored current table (with its bookkeeping columns `delivered_at` and
    `line_number`) or None. Merging the same records again, or the deliveries one file at
    a time in delivery order, gives the same table as merging them all at once.
    """
    incoming = stop_records(records, files).withColumnRenamed("file_id", "Source_File_Id").select(*STOP_KEY, *_CURRENT_VALUES)
    return latest_per_stop(incoming if current is None else current.unionByName(incoming))


def current_view(current: DataFrame) -> DataFrame:
    """The current table without its bookkeeping columns."""
    return current.select(*CURRENT_COLUMNS)


def reconcile_declared(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per delivered file: declared record count against landed and malformed records, with a status."""
    counts = landed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("Landed"), F.count_if(F.col("malformed")).alias("Malformed")
    )
    accepted = delivery_format().isin(*ACCEPTED_FORMATS)
    joined = files.join(counts, "file_id", "left")
    landed_n = F.coalesce(F.col("Landed"), F.lit(0)).cast("long")
    declared = F.col("declared_rows").cast("long")
    status = (
        F.when(~accepted, "rejected")
        .when(declared.isNull(), "unknown")
        .when(declared == landed_n, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        F.col("file_id").cast("long"),
        "file_name",
        declared.alias("Declared"),
        landed_n.alias("Landed"),
        F.coalesce(F.col("Malformed"), F.lit(0)).cast("long").alias("Malformed"),
        status.alias("Status"),
    )


def restatements(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Stops delivered in at least two distinct files: file and record counts, first and last delivery."""
    key_present = None
    for c in STOP_KEY:
        test = F.col(c).isNotNull()
        key_present = test if key_present is None else key_present & test
    records = landed.where(~F.col("malformed") & key_present).join(
        files.select("file_id", "delivered_at"), "file_id"
    )
    per_stop = records.groupBy(*STOP_KEY).agg(
        F.count_distinct("file_id").alias("Files"),
        F.count(F.lit(1)).alias("Records"),
        F.min("delivered_at").alias("First_Delivered"),
        F.max("delivered_at").alias("Last_Delivered"),
    )
    return per_stop.where(F.col("Files") >= 2).select(
        *STOP_KEY,
        F.col("Files").cast("long"),
        F.col("Records").cast("long"),
        F.col("First_Delivered").cast("timestamp_ntz"),
        F.col("Last_Delivered").cast("timestamp_ntz"),
    )
