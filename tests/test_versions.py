"""The versioned table store: what readers see before, during and after an update."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tests.conftest import plan_text
from transitlake.sources.versions import TableStore

D1, D2, D3 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def size(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def table(spark, values, kind="day date, n int"):
    return spark.createDataFrame(values, kind)


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(LookupError):
        store.read("a")
    for n in (1, 2, 3):
        with store.update() as change:
            change.replace("a", table(spark, [(D1, n), (None, n)]), by=["day"])
            assert rows(change.read("a")) == [(None, n), (D1, n)]
            change.replace("b", change.read("a").selectExpr("n + 1 AS n"))
    with pytest.raises(ZeroDivisionError):
        with store.update() as change:
            change.replace("a", table(spark, [(D2, 9)]), by=["day"])
            raise ZeroDivisionError
    assert rows(store.read("a")) == [(None, 3), (D1, 3)] and rows(store.read("b")) == [(4,), (4,)]
    assert not store.has("c")


def test_repeated_updates_keep_two_copies_at_most(spark, tmp_path):
    store, sizes = TableStore(spark, str(tmp_path / "store")), []
    for _ in range(5):
        with store.update() as change:
            change.replace("a", table(spark, [(D1, i) for i in range(20_000)]))
        sizes.append(size(tmp_path / "store" / "a"))
    assert sizes[1] == sizes[4]


def test_only_listed_parts_are_written(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    days = lambda *d: table(spark, [(x,) for x in d], "day date")
    with store.update() as change:
        change.replace_parts("a", table(spark, [(D1, 1), (D2, 2)]), days(D1, D2))
    first = {f: os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(tmp_path / "store" / "a") for f in files if f.startswith("part-")}
    with store.update() as change:  # the new rows come from the table itself
        old = store.read("a").where("n = 2").selectExpr("day", "n + 10 AS n")
        change.replace_parts("a", old.unionByName(table(spark, [(D3, 3)])), days(D2, D3))
    assert rows(store.read("a")) == [(D1, 1), (D2, 12), (D3, 3)]
    after = {f: os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(tmp_path / "store" / "a") for f in files if f.startswith("part-")}
    assert all(after[f] == t for f, t in first.items())  # nothing in use was touched
    with pytest.raises(ZeroDivisionError):
        with store.update() as change:
            change.replace_parts("a", table(spark, [(D2, 99)]), days(D2))
            raise ZeroDivisionError
    assert rows(store.read("a")) == [(D1, 1), (D2, 12), (D3, 3)]
    with store.update() as change:  # D2 is listed and has no rows any more
        change.replace_parts("a", table(spark, [(D1, 5)]), days(D1, D2))
    assert rows(store.read("a")) == [(D1, 5), (D3, 3)]


def test_tables_can_be_asked_in_sql(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with store.update() as change:
        change.replace("numbers_of_days", table(spark, [(D1, 1), (D1, 2)]), sort=["n"])
    store.register_views(["numbers_of_days"])
    assert spark.sql("SELECT sum(n) FROM numbers_of_days").first()[0] == 3


def test_rows_of_an_update_are_not_brought_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "grown"))
    with store.update() as change:
        change.append("grown", spark.range(3))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        grown = store.read("grown")
        assert "SortMergeJoin" not in plan_text(grown) and grown.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
