"""Whole-layer jobs: raw stop events to a stored clean layer, star schema and marts.

Each layer reads only what the layer before it stored. All tables of a job are published
together once the last one is complete, so a job that stops half way changes nothing, and
running it again leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.clean import build_clean
from transitlake.operators.marts import build_marts
from transitlake.operators.star import build_star
from transitlake.schema import DIMENSION_ORDER, DIMENSIONS, FACT, MARTS
from transitlake.sources.versions import TableStore, Update

CLEAN_TABLE = "clean_stop_events"


def store_clean(change: Update, raw: DataFrame, fill: str = "previous") -> DataFrame:
    """Write the clean layer, one folder per date, and return it as stored."""
    change.replace(CLEAN_TABLE, build_clean(raw, fill), by=["year", "month", "day"])
    return change.read(CLEAN_TABLE)


def store_star(change: Update, clean: DataFrame) -> dict[str, DataFrame]:
    """Write the fact and the seven dimensions, each sorted by its natural key, and return them as stored."""
    for name, df in build_star(clean).items():
        change.replace(name, df, sort=DIMENSION_ORDER.get(name, ()))
    return {name: change.read(name) for name in [*DIMENSIONS, FACT]}


def store_marts(change: Update, star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the three marts and return them as stored."""
    for name, df in build_marts(star).items():
        change.replace(name, df)
    return {name: change.read(name) for name in MARTS}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: `table_name` and `row_count`, counted by Spark in one job.

    The counts are unioned lazily, so they run as one job over the stored tables.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_layers(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Full refresh of the store at `root` in layer order: clean, then star, then marts.

    Returns every stored table by name.
    """
    store = TableStore(spark, root)
    with store.update() as change:
        store_marts(change, store_star(change, store_clean(change, raw)))
    return {name: store.read(name) for name in [CLEAN_TABLE, *DIMENSIONS, FACT, *MARTS]}
