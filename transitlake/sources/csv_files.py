"""Headed CSV exports of stop events: typed reading by column name, and type inference.

Spark reads a folder of CSV files in parallel, one split per block. The header of the
first file names the columns of every file in one read, so the files of one read must
share a header order (as files written by one export do); a file with another one stops
the read with an error. Reading by name makes the column order of that header irrelevant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schema import RAW_SCHEMA


def _typed(c: str, type_name: str) -> Column:
    raw = F.col(f"`{c}`")
    if type_name == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    if type_name == "string":
        return raw
    return raw.try_cast(type_name)


def type_by_name(df: DataFrame) -> DataFrame:
    """The 21 stop-event columns in declared order and types, bound by name; added columns follow as text.

    Times stay `HH:mm:ss` text. Values that do not parse as their type become NULL; a
    declared column missing from the input is NULL.
    """
    declared = []
    for f in RAW_SCHEMA.fields:
        type_name = f.dataType.simpleString()
        if f.name in df.columns:
            declared.append(_typed(f.name, type_name).cast(f.dataType).alias(f.name))
        else:
            declared.append(F.lit(None).cast(f.dataType).alias(f.name))
    known = {f.name for f in RAW_SCHEMA.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c not in known]
    return df.select(*declared, *extras)


def read_stop_events(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV stop-event files by column name into the declared types.

    Every field is read as text (no inference pass over the data), then each declared
    column is parsed by name; added columns are kept after the 21.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    return type_by_name(text)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan headed CSV files and infer every column's type from the values (an extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Save rows as headed CSV, replacing any earlier export; NULL is an empty field.

    Spark's CSV writer trims leading and trailing blanks of text values by default; this
    export keeps every value as it is, so reading it back gives the same rows.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
