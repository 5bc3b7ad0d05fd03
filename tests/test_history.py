"""The stored history of stops, and how late files arrive. All delivered lines are made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from transitlake.operators.delivery_reports import as_of, feed_delivery_latency
from transitlake.plans import incremental
from transitlake.schema import MEASURES, STOP_KEY
from transitlake.sources.deliveries import land_records, merge_current, type_records
from transitlake.sources.versions import TableStore

HEADER = "Business_Date,Train_Number,Mode,Station_Name,Stop_Sequence_Number,Passenger_Boardings"


def delivered(file_id, *stops):
    return [(file_id, n, t) for n, t in enumerate([HEADER, *(f"{day},{train},S,North,1,{on}" for day, train, on in stops)], 1)]


START = datetime(2024, 1, 5, 3)
FILES = [(i, "csv", START + timedelta(days=days)) for i, days in ((1, 0), (2, 1), (4, 2), (3, 2), (5, 3))] + [(6, "xlsx", START)]
LINES = {
    1: delivered(1, ("2024-01-02", 7, 5), ("2024-01-03", 7, 1)),
    2: delivered(2, ("2024-01-02", 7, 6), ("2024-01-02", 7, 8), ("2024-01-03", 7, 1), ("2024-13-01", 7, 1), ("2024-1-01", 7, 1)),
    3: delivered(3, ("2024-01-02", 7, 5), ("2024-01-04", 9, "")),
    4: delivered(4, ("2024-01-04", 9, ""), ("2024-01-04", 9, 2)),
    5: delivered(5, ("2024-01-04", 9, 2), ("2024-01-02", 7, 5)),
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_id long, file_format string, delivered_at timestamp_ntz")


def lines(spark, *ids):
    return spark.createDataFrame([r for i in ids for r in LINES[i]], "file_id long, line_number int, line string")


def rows(df):
    return sorted(map(str, df.collect()))


def test_history_grows_with_deliveries(spark, files, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "steps"))
    incremental.add_to_history(store, lines(spark, 1, 4), files)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "stop_versions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.add_to_history(store, lines(spark, 2, 3), files)
    incremental.add_to_history(store, lines(spark, 3, 2, 1, 5), files)
    history = store.read(incremental.HISTORY)
    found = [(r["Business_Date"].day, r["Version"], r["Passenger_Boardings"], r["Source_File_Id"], r["Valid_To"] is None) for r in history.orderBy("Business_Date", "Version").collect()]
    assert found == [(2, 1, 5, 1, False), (2, 2, 8, 2, False), (2, 3, 5, 3, True), (3, 1, 1, 1, True), (4, 1, None, 3, False), (4, 2, 2, 4, True)]

    records = type_records(land_records(lines(spark, *LINES), files)).checkpoint()
    for days in (0, 1, 2):
        moment = START + timedelta(days=days)
        current = merge_current(None, records, files.where(files.delivered_at <= moment))
        assert rows(as_of(history, moment).select(*STOP_KEY, *MEASURES)) == rows(current.select(*STOP_KEY, *MEASURES))


def test_delivery_latency(spark, files):
    found = {r["file_id"]: tuple(r)[1:] for r in feed_delivery_latency(land_records(lines(spark, 1, 2), files), files).collect()}
    assert found[1] == (2, date(2024, 1, 2), date(2024, 1, 3), 3, 2, 2.5)
    assert found[2] == (3, date(2024, 1, 2), date(2024, 1, 3), 4, 3, 11 / 3)
    assert found[3] == found[6] == (0, None, None, None, None, None) and len(found) == 6
