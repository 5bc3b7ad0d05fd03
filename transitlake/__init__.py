"""Spark-native ridership analytics: raw stop events to a clean layer, a star schema and marts.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.
The caller owns the SparkSession.
"""

__all__ = ["schema"]
