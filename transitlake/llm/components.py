"""Connected components of links that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links for each task at least; few links over many tasks cost more in shuffle files than in data.
LINKS_PER_TASK = 1_000


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id reachable, for every id in `links` (a, b).

    In each round, every id points to the smallest id that it or a neighbour points to, and
    then to what that one points to; so chains shorten by half or more in each round. Only
    counts reach the driver.
    """
    links = links.where("a != b")
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    tasks = links.count() // LINKS_PER_TASK + 1  # coalesce() keeps what are fewer partitions already
    links = links.coalesce(tasks)
    found = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component"))
    found = found.coalesce(tasks).checkpoint()
    while True:
        seen = links.join(found.toDF("b", "seen"), "b").coalesce(tasks)
        reached = seen.groupBy(F.col("a").alias("id")).agg(F.min("seen").alias("seen"))
        stepped = found.join(reached, "id").select("id", F.col("component").alias("old"), F.least("component", "seen").alias("next"))
        jumped = stepped.coalesce(tasks).join(found.toDF("next", "further"), "next")
        new = jumped.select("id", "old", F.least("next", "further").alias("component")).coalesce(tasks).checkpoint()
        if new.where("old != component").isEmpty():
            return new.drop("old")
        found = new.drop("old")
