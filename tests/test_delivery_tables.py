"""Tables kept from deliveries: lines in pieces, again, late, before their file is registered, and stops half way.

All delivered lines are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from transitlake.operators import marts, star
from transitlake.operators.clean import build_clean
from transitlake.plans import incremental
from transitlake.schema import RAW_COLUMNS
from transitlake.sources.deliveries import current_view, land_records, merge_current, type_records
from transitlake.sources.delivery_tables import CURRENT, LANDED, QUARANTINE
from transitlake.sources.versions import TableStore
from transitlake.streaming import deliveries as stream

FIELDS = ["Business_Date", "Day_Type", "Train_Number", "Mode", "Station_Name", "Stop_Sequence_Number", "Departure_Time_Scheduled", "Passenger_Boardings", "Passenger_Departure_Load"]


def csv(day, train, station, stop, boardings, time="08:10:00", load=10):
    return f"2024-01-0{day},Normal Weekday,{train},Suburban,{station},{stop},{time},{boardings},{load}"


HEADER = ",".join(FIELDS)
LINES = [
    *((1, i, t) for i, t in enumerate([HEADER, csv(2, 7, "North", 1, 5), csv(2, 7, "South", 2, ""), csv(3, 7, "North", 1, 9), "cut,short"], 1)),
    *((2, i, t) for i, t in enumerate([HEADER, csv(2, 7, "North", 1, 8, load=90), csv(4, 9, "North", 1, 2, "17:00:00"), "", csv(4, 9, "West", 2, "n/a")], 1)),
    (3, 1, '{"Business_Date": "2024-01-03", "Day_Type": "Saturday", "Train_Number": "7", "Mode": "Suburban", "Station_Name": "North", "Stop_Sequence_Number": 1, "Passenger_Boardings": 4}'),
    (4, 1, "a spreadsheet"),
]
FILES = [(1, "csv", datetime(2024, 1, 5)), (2, " CSV", datetime(2024, 1, 6)), (3, "json", datetime(2024, 1, 6)), (4, "xlsx", datetime(2024, 1, 7))]


def lines(spark, rows):
    return spark.createDataFrame(rows, stream.INBOX)


def register(spark, rows=FILES):
    return spark.createDataFrame(rows, "file_id long, file_format string, delivered_at timestamp_ntz")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def expected(spark):
    landed = land_records(lines(spark, LINES), register(spark)).checkpoint()
    current = merge_current(None, type_records(landed).checkpoint(), register(spark)).checkpoint()
    tables = star.build_star(build_clean(current.select(*RAW_COLUMNS)))
    return {LANDED: rows(landed), CURRENT: rows(current_view(current))} | {n: rows(t) for n, t in {**tables, **marts.build_marts(tables)}.items()}


def check(store, expected, names):
    for name in names:
        table = store.read(name)
        assert rows(current_view(table) if name == CURRENT else table) == expected[name], name


GROUPINGS = {
    "a file in pieces, its header last": [[LINES[3]], [LINES[1], LINES[2], *LINES[4:]], [LINES[0]]],
    "files again, and twice in one batch": [[*LINES[5:], *LINES[5:]], [*LINES, *LINES]],
}


@pytest.mark.parametrize("groups", GROUPINGS.values(), ids=GROUPINGS)
def test_stream_batches_may_fall_anyhow(spark, tmp_path, expected, groups):
    store = TableStore(spark, str(tmp_path))
    for group in groups:
        stream.process_batch(store, lines(spark, group), register(spark))
    check(store, expected, [LANDED, CURRENT])
    totals = {r["Business_Date"]: (r["Records"], r["Total_Boardings"]) for r in stream.daily_network_totals(spark, str(tmp_path)).collect()}
    assert totals == {date(2024, 1, 2): (3, 13), date(2024, 1, 3): (2, 13), date(2024, 1, 4): (1, 2)}


def test_files_may_be_registered_later(spark, tmp_path, expected):
    store = TableStore(spark, str(tmp_path))
    stream.process_batch(store, lines(spark, []), register(spark, []))
    assert stream.current_stop_events(spark, str(tmp_path)).count() == store.read(LANDED).count() == 0
    stream.process_batch(store, lines(spark, LINES), register(spark, FILES[2:]))
    assert {r["file_id"] for r in store.read(LANDED).collect()} == {3}
    stream.process_batch(store, lines(spark, []), register(spark))
    check(store, expected, [LANDED, CURRENT])


def test_refresh_equals_a_full_build(spark, tmp_path, expected, monkeypatch):
    store, names = TableStore(spark, str(tmp_path)), [n for n in expected]
    incremental.refresh_from_deliveries(store, lines(spark, LINES[:5]), register(spark))
    before = rows(store.read("station_peaks"))
    with monkeypatch.context() as patched:
        patched.setattr(marts, "station_daily_peaks", None)  # after the clean layer and the fact were written
        with pytest.raises(TypeError):
            incremental.refresh_from_deliveries(store, lines(spark, LINES), register(spark))
    assert rows(store.read("station_peaks")) == before
    incremental.refresh_from_deliveries(store, lines(spark, LINES), register(spark))
    check(store, expected, names)
    assert {(r["file_id"], r["line_number"]) for r in store.read(QUARANTINE).collect()} == {(1, 5), (2, 5)}
    updates = store.log().select("version").distinct().count()
    incremental.refresh_from_deliveries(store, lines(spark, LINES), register(spark))  # again: nothing to do
    assert store.log().select("version").distinct().count() == updates
    check(store, expected, names)


def test_stream_restarts_from_its_checkpoint(spark, tmp_path, expected):
    inbox, root, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))
    for group in (LINES[:7], LINES):
        lines(spark, group).coalesce(1).write.mode("append").parquet(inbox)
        stream.start_delivery_stream(spark, inbox, lambda: register(spark), root, checkpoint, files_per_batch=1).awaitTermination()
    check(TableStore(spark, root), expected, [LANDED, CURRENT])
