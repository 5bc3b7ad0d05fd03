"""Profiles of each layer: schema, counts, NULLs, ranges, duplicates and category values.

Every per-column metric is computed in one fused aggregation (a single scan with partial
aggregation on the map side) and turned into long form with `unpivot`, so the cost does
not grow with the number of metrics. Duplicates and category values need their own
grouping; nothing is collected to the driver except table schemas, which are metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.quality import count_copies, out_of_bounds, weekday_mismatch
from transitlake.schema import CATEGORY_COLUMNS, MEASURES, RANGE_COLUMNS


def _text(c: Column) -> Column:
    """A value as text: integers plain, doubles in Spark's shortest round-trip form."""
    return c.cast("string")


def _report_row(section: Column, column: Column, metric: Column, value: Column) -> Column:
    return F.struct(
        section.alias("section"), column.cast("string").alias("column"), metric.alias("metric"), value.cast("string").alias("value")
    )


def _metric_row(metric: Column, column: Column, value: Column) -> Column:
    return F.struct(metric.alias("metric"), column.cast("string").alias("column"), value.cast("string").alias("value"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: name, 1-based position, Spark SQL type name and the table's row count.

    Column facts come from each table's schema; the row count is one aggregation per
    table, and the counts are unioned into a single job.
    """
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("Column_Name"),
                    F.lit(i).cast("int").alias("Position"),
                    F.lit(f.dataType.simpleString()).alias("Column_Type"),
                )
                for i, f in enumerate(df.schema.fields, start=1)
            ]
        )
        counted = df.agg(F.count(F.lit(1)).alias("Row_Count"))
        parts.append(
            counted.select(F.lit(name).alias("Table_Name"), F.explode(columns).alias("c"), "Row_Count").select(
                "Table_Name", "c.Column_Name", "c.Position", "c.Column_Type", F.col("Row_Count").cast("long")
            )
        )
    return _union_all(parts)


def null_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """NULLs in every column, long form (`column`, `null_count`), from one aggregation."""
    cols = list(df.columns if cols is None else cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "null_count")


def numeric_ranges(df: DataFrame, cols: Iterable[str] = RANGE_COLUMNS) -> DataFrame:
    """Minimum and maximum of each numeric column as text, NULLs ignored; long form (`column`, `metric`, `value`)."""
    cols = [c for c in cols if c in df.columns]
    aggs = []
    for c in cols:
        aggs += [_text(F.min(c)).alias(f"min|{c}"), _text(F.max(c)).alias(f"max|{c}")]
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f"{m}|{c}" for c in cols for m in ("min", "max")], "key", "value")
    parts = F.split("key", r"\|")
    return long.select(parts.getItem(1).alias("column"), parts.getItem(0).alias("metric"), "value")


def duplicate_count(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """One row, `duplicate_rows`: rows minus distinct rows over `subset` (all columns by default), NULLs equal."""
    cols = list(df.columns if subset is None else subset)
    return count_copies(df, cols).agg(F.coalesce(F.sum(F.col("Copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def category_values(df: DataFrame, cols: Iterable[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Each distinct value, NULL included, of each categorical column; long form (`column`, `value`)."""
    cols = [c for c in cols if c in df.columns]
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return texts.unpivot([], cols, "column", "value").distinct()


def profile_raw(raw: DataFrame) -> DataFrame:
    """One profile report of raw stop events in long form (`section`, `column`, `metric`, `value`).

    Sections: schema, total_rows, null_counts, numeric_range, duplicate_rows,
    categorical_values, day_of_week_mismatch, stations_out_of_bounds and
    year_mismatch_in_times. The last is 0: raw times are bare clock text with no year,
    so no time can disagree with its business date's year. Everything except duplicates
    and category values comes from one scan.
    """
    schema_rows = raw.sparkSession.createDataFrame(
        [("schema", f.name, "type", f.dataType.simpleString()) for f in raw.schema.fields],
        "section string, column string, metric string, value string",
    )
    range_cols = [c for c in RANGE_COLUMNS if c in raw.columns]
    fused = raw.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(f"null|{c}") for c in raw.columns],
        *[_text(F.min(c)).alias(f"min|{c}") for c in range_cols],
        *[_text(F.max(c)).alias(f"max|{c}") for c in range_cols],
        F.count_if(weekday_mismatch()).alias("dow"),
        F.count_if(out_of_bounds()).alias("oob"),
    )
    none = F.lit(None).cast("string")
    scalar = fused.select(
        F.explode(
            F.array(
                _report_row(F.lit("total_rows"), none, F.lit("count"), F.col("total")),
                *[
                    _report_row(F.lit("null_counts"), F.lit(c), F.lit("count"), F.col(f"`null|{c}`"))
                    for c in raw.columns
                ],
                *[
                    _report_row(F.lit("numeric_range"), F.lit(c), F.lit(m), F.col(f"`{m}|{c}`"))
                    for c in range_cols
                    for m in ("min", "max")
                ],
                _report_row(F.lit("day_of_week_mismatch"), none, F.lit("count"), F.col("dow")),
                _report_row(F.lit("stations_out_of_bounds"), none, F.lit("count"), F.col("oob")),
                _report_row(F.lit("year_mismatch_in_times"), none, F.lit("count"), F.lit("0")),
            )
        ).alias("r")
    ).select("r.*")
    dups = duplicate_count(raw).select(
        F.lit("duplicate_rows").alias("section"), none.alias("column"), F.lit("count").alias("metric"),
        _text(F.col("duplicate_rows")).alias("value"),
    )
    cats = category_values(raw).select(
        F.lit("categorical_values").alias("section"), "column", F.lit("value").alias("metric"), "value"
    )
    return _union_all([schema_rows, scalar, dups, cats])


def write_report(report: DataFrame, path: str) -> None:
    """Save a report as one JSON document, an array with an object per row, replacing any earlier one.

    A report has some rows per column of a table, so it fits one task.
    """
    report.agg(F.to_json(F.collect_list(F.struct("*"))).alias("document")).write.mode("overwrite").text(path)


def rows_with_nulls(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Rows in which any listed column is NULL."""
    test = None
    for c in cols:
        t = F.col(c).isNull()
        test = t if test is None else test | t
    return df.where(test)


def profile_clean(clean: DataFrame) -> DataFrame:
    """Profile of the clean layer, long form (`metric`, `column`, `value`), from one scan plus one grouping.

    Metrics: null_count of every column, min of each measure, rows_with_null_measure,
    null_group_count, null_group_pct (a 0-1 fraction rounded to 6 decimals) and
    unknown_group_line for each line whose Group is the placeholder 'Unknown'. The
    cleaning steps never write 'Unknown', so such lines come from the raw export.
    """
    any_null = None
    for c in MEASURES:
        t = F.col(c).isNull()
        any_null = t if any_null is None else any_null | t
    fused = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null|{c}") for c in clean.columns],
        *[_text(F.min(c)).alias(f"min|{c}") for c in MEASURES],
        F.count_if(any_null).alias("null_measure_rows"),
        F.count_if(F.col("Group").isNull()).alias("null_group"),
    )
    none = F.lit(None).cast("string")
    pct = F.round(F.try_divide(F.col("null_group").cast("double"), F.col("rows").cast("double")), 6)
    scalar = fused.select(
        F.explode(
            F.array(
                *[_metric_row(F.lit("null_count"), F.lit(c), F.col(f"`null|{c}`")) for c in clean.columns],
                *[_metric_row(F.lit("min"), F.lit(c), F.col(f"`min|{c}`")) for c in MEASURES],
                _metric_row(F.lit("rows_with_null_measure"), none, F.col("null_measure_rows")),
                _metric_row(F.lit("null_group_count"), F.lit("Group"), F.col("null_group")),
                _metric_row(F.lit("null_group_pct"), F.lit("Group"), pct),
            )
        ).alias("r")
    ).select("r.*")
    unknown = (
        clean.where(F.col("Group") == "Unknown")
        .select("Line_Name")
        .distinct()
        .select(F.lit("unknown_group_line").alias("metric"), none.alias("column"), F.col("Line_Name").alias("value"))
    )
    return scalar.unionByName(unknown)


def star_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per star table and column: the table's row count and the column's NULL count, one scan per table."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        parts.append(
            wide.unpivot(["__rows"], df.columns, "column_name", "null_count").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").cast("long").alias("row_count"),
                F.col("null_count").cast("long"),
            )
        )
    return _union_all(parts)


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL lines, stations and business dates, compared exactly."""
    return raw.agg(
        F.count_distinct("Line_Name").alias("Lines"),
        F.count_distinct("Station_Name").alias("Stations"),
        F.count_distinct("Business_Date").alias("Dates"),
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Non-NULL share of every column; empty text counts as present."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    long = wide.unpivot(["__rows"], df.columns, "Column_Name", "Non_Null")
    return long.select(
        "Column_Name",
        F.col("Non_Null").cast("long"),
        F.col("__rows").cast("long").alias("Rows"),
        F.try_divide(F.col("Non_Null").cast("double"), F.col("__rows").cast("double")).alias("Completeness"),
    )


def null_ranking(df: DataFrame) -> DataFrame:
    """Columns ranked by NULL count, most first, ties by name in code-point order.

    The ranking window has no partition key, but it only sees one row per column.
    """
    counts = null_counts(df).select(F.col("column").alias("Column_Name"), F.col("null_count").cast("long").alias("Null_Count"))
    w = Window.orderBy(F.col("Null_Count").desc(), F.col("Column_Name").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("Rank"), "Column_Name", "Null_Count")
