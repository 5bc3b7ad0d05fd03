"""Reading and writing stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a delivered Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table at `path`.

    Never point this at a path that the plan of `df` reads: an overwrite removes the
    old files before the new ones are complete.
    """
    df.write.mode("overwrite").format(fmt).save(path)
