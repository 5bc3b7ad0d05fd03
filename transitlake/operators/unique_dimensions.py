"""Dimensions with one row per key, where the clean layer holds conflicting attributes.

Each key takes the attributes that most of its rows carry together. Rows are counted per
combination first, so a station on every line costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators import star
from transitlake.schema import DIMENSION_ATTRIBUTES, DIMENSION_ORDER

_BUILD = {"dim_date": star.dim_date, "dim_train": star.dim_train, "dim_station": star.dim_station, "dim_line": star.dim_line}


def settle_attributes(clean: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """`keys`, the `attributes` that most rows of the key carry, and `Variants`, how many combinations it has.

    Ties go to the smallest values, column by column, NULL last. Rows with a NULL key are left out.
    """
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    counted = clean.where(known).groupBy(*keys, *attributes).agg(F.count(F.lit(1)).alias("_rows"))
    order = [x for a in attributes for x in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))]
    best = F.min(F.struct((-F.col("_rows")).alias("_fewest"), *order)).alias("best")
    settled = counted.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("Variants"))
    return settled.select(*keys, *(F.col(f"best.{a}").alias(a) for a in attributes), "Variants")


def unique_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions whose keys can repeat, one row per key, with `Variants`."""
    settled = {name: settle_attributes(clean, DIMENSION_ORDER[name], DIMENSION_ATTRIBUTES[name]) for name in _BUILD}
    counts = lambda name: settled[name].select(*DIMENSION_ORDER[name], "Variants")
    return {name: build(settled[name]).join(counts(name), DIMENSION_ORDER[name]) for name, build in _BUILD.items()}


def attribute_list(dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension, key and attribute, all as text, with the number of variants of the key."""
    parts = []
    for name, df in dimensions.items():
        pairs = [F.struct(F.lit(a).alias("Attribute"), F.col(a).cast("string").alias("Value")) for a in DIMENSION_ATTRIBUTES[name]]
        key = F.concat_ws("||", *(F.col(k).cast("string") for k in DIMENSION_ORDER[name])).alias("Natural_Key")
        parts.append(df.select(F.lit(name).alias("table_name"), key, F.inline(F.array(*pairs)), "Variants"))
    return reduce(DataFrame.unionByName, parts)
