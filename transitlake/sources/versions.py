"""Stored tables that are replaced without readers ever seeing half of one.

A store is a folder of tables. Each table, or each part of a table such as one business date, has
two places. An update writes to the place that is not in use, and nothing changes for readers
until the update is published: then one small file in the store's log names the new places, all
tables of the update at once. An update that stops half way leaves every table as it was, and the
next one writes over what it left. So no table takes more than twice its size. A table can also
grow: then each update adds a folder of rows, which readers see once it is published.

Tables are read through `TableStore.read`. What was read stays readable during the next update,
not during the one after it. One update may run at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

#: `version` orders the updates, `run` tells each from one that stopped before. `part` is NULL for a table that is replaced whole, and so is `place` for rows added to one. `schema` is the table's own, as JSON.
LOG = "version long, run string, table_name string, part string, place int, schema string"

#: The place of a table in parts that has had none so far.
_EMPTY = -1

#: Columns that a table in parts has besides its own.
_BOOKKEEPING = [StructField("_run", StringType()), StructField("_place", IntegerType())]


class TableStore:
    """The tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """What each update published; no rows before the first."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def update(self) -> Update:
        """A new update, to be used in a `with` block: it is published if the block ends without an error."""
        return Update(self)

    def has(self, name: str) -> bool:
        return not self.log().where(F.col("table_name") == name).isEmpty()

    def read(self, name: str) -> DataFrame:
        """The table as last published."""
        log = self.log().where(F.col("table_name") == name)
        return _read(self, name, log.orderBy(F.desc("version")).first(), log)

    def register_views(self, names: Iterable[str]) -> None:
        """Make tables available to SQL by their names in this session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


def _read(store: TableStore, name: str, last: Row | None, log: DataFrame) -> DataFrame:
    """The table `name`, of which `log` tells everything and `last` is the newest row.

    What the log lists is broadcast. All rows of an update share its version, so a shuffle by it
    would bring a whole table to one task.
    """
    if last is None:
        raise LookupError(f"no table {name} has been published in {store.root}")
    schema = StructType.fromJson(json.loads(last["schema"]))
    if last["place"] == _EMPTY:
        return store.spark.createDataFrame([], schema)
    if last["place"] is None:
        added = log.select(F.col("version").alias("_version")).distinct()
        rows = store.spark.read.schema(StructType([*schema, StructField("_version", LongType())])).parquet(f"{store.root}/{name}")
        return rows.join(F.broadcast(added), "_version", "left_semi").select(*schema.names)
    if last["part"] is None:
        return store.spark.read.schema(schema).parquet(_place(store, name, last["place"])).select(*schema.names)
    by = next(f for f in schema if f.metadata.get("part"))
    rows = store.spark.read.schema(StructType([*schema, *_BOOKKEEPING])).parquet(f"{store.root}/{name}")
    current = _parts(log, by.name, by.dataType)
    return rows.join(F.broadcast(current), [by.name, "_place", "_run"], "left_semi").select(*schema.names)


def _place(store: TableStore, name: str, place: int) -> str:
    return f"{store.root}/{name}/_place={place}"


def _parts(log: DataFrame, by: str, kind) -> DataFrame:
    """Of each part of a table: its place and the update that wrote it."""
    newest = log.where("part IS NOT NULL").groupBy("part").agg(F.max(F.struct("version", "place", "run")).alias("last"))
    return newest.select(F.col("part").cast(kind).alias(by), F.col("last.place").alias("_place"), F.col("last.run").alias("_run"))


class Update:
    """Tables that are written now and published together."""

    def __init__(self, store: TableStore):
        self.store = store
        self.before = store.log()
        newest = F.max_by(F.struct(*self.before.columns), "version").alias("last")
        #: The newest row of the log for each table; there are few tables.
        self.last = {r["table_name"]: r["last"] for r in self.before.groupBy("table_name").agg(newest).collect()}
        self.version = 1 + max((r["version"] for r in self.last.values()), default=0)
        self.before_update = dict(self.last)
        self.run = uuid.uuid4().hex
        self.news: list[Row] = []

    def __enter__(self) -> Update:
        return self

    def __exit__(self, error, *_) -> None:
        if error is None and self.news:
            self._frame(self.news).coalesce(1).write.mode("append").parquet(f"{self.store.root}/log")

    def read(self, name: str) -> DataFrame:
        """The table as this update leaves it, so that later tables build on earlier ones."""
        news = self._frame([r for r in self.news if r["table_name"] == name])
        return _read(self.store, name, self.last.get(name), self.before.where(F.col("table_name") == name).unionByName(news))

    def has(self, name: str) -> bool:
        return name in self.last

    def _announce(self, rows: list) -> None:
        self.news += [Row(**dict(zip(self.before.columns, r, strict=True))) for r in rows]
        if rows:
            self.last[rows[0][2]] = self.news[-1]

    def _frame(self, rows: list[Row]) -> DataFrame:
        """Rows of the log as a local relation, which needs no task to be read."""
        columns = {f.name: pa.array([r[f.name] for r in rows], f.type) for f in to_arrow_schema(self.before.schema)}
        return self.store.spark.createDataFrame(pa.table(columns))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table that only grows, and return them as stored."""
        folder = f"{self.store.root}/{name}/_version={self.version}"
        df.write.mode("overwrite").parquet(folder)
        self._announce([(self.version, self.run, name, None, None, df.schema.json())])
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def replace(self, name: str, df: DataFrame, by: Sequence[str] = (), sort: Sequence[str] = ()) -> None:
        """Write a whole table: one folder per value of the `by` columns, or sorted by `sort`.

        Adaptive execution splits a large folder over several tasks and merges small ones. A sorted
        table is ranged first, so that its files follow one another.
        """
        last = self.before_update.get(name)
        place = 1 - last["place"] if last else 0
        out = df
        if by:
            out = df.hint("rebalance", *by).sortWithinPartitions(*by)
        elif sort:
            out = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
        writer = out.write.mode("overwrite")
        (writer.partitionBy(*by) if by else writer).parquet(_place(self.store, name, place))
        self._announce([(self.version, self.run, name, None, place, df.schema.json())])

    def replace_parts(self, name: str, df: DataFrame, parts: DataFrame) -> None:
        """Write those parts of a table that `parts` lists in its only column; all others stay.

        `df` holds these parts whole; it may read the same table. A listed part without rows is
        empty from now on. No part is NULL. Parts are few, such as the dates of a calendar: their
        list passes through the driver, their rows do not.
        """
        by = parts.columns[0]
        schema = StructType([StructField(f.name, f.dataType, True, {"part": f.name == by}) for f in df.schema])
        old = _parts(self.before.where(F.col("table_name") == name), by, df.schema[by].dataType)
        places = parts.distinct().join(old.drop("_run"), by, "left").select(by, (1 - F.coalesce("_place", F.lit(1))).alias("_place"))
        placed = df.join(F.broadcast(places), by).withColumn("_run", F.lit(self.run))
        (
            placed.hint("rebalance", "_place", by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_place", by)
            .parquet(f"{self.store.root}/{name}")
        )
        written = places.select(F.col(by).cast("string"), "_place").collect()
        if not (written or self.has(name)):
            written = [(None, _EMPTY)]
        self._announce([(self.version, self.run, name, part, place, schema.json()) for part, place in written])
