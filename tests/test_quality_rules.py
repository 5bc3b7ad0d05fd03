"""Manual-count rules checked against plain Python over small built rows."""

from __future__ import annotations

import re
from datetime import datetime

from tests.conftest import plan_text
from transitlake.operators import quality
from transitlake.operators.quality import duplicate_rows

SCHEMA = (
    "Stop_ID string, Stop_Name string, Date string, Time string, Line string, `Group` string, "
    "Direction string, Passenger_Boardings int, Passenger_Alightings int"
)

# Made-up manual counts for the test: real and impossible dates, loose time formats,
# empty and NULL text, and direction values that differ only in case or spacing.
ROWS = [
    ("S1", "Alpha", "2024-02-29", "07:30:00", "L1", "L1", "City (Up)", 10, 3),
    ("S2", "Beta", "2023-02-29", "7:30:00", "L1", "L2", "City (Up)", 2, 9),
    ("S3", "", "2024-13-01", "24:00:00", "L2", None, "city (up)", None, 1),
    (None, "Gamma", "2024-1-05", "08:59:59", "", "", "City (Down)", 4, 8),
    ("S4", None, None, None, None, None, None, -1, 0),
    ("S5", "Delta", "2024-06-30", "18:00:00", "L3", "L3", "City (Down)", 1, 5),
    ("S5", "Delta", "2024-06-31", "17:00:00", "L3", "L3", " Outbound", 6, 2),
]
FIELDS = ["Stop_ID", "Stop_Name", "Date", "Time", "Line"]
NAMES = ["Stop_ID", "Stop_Name", "Date", "Time", "Line", "Group", "Direction", "Passenger_Boardings", "Passenger_Alightings"]


def _obs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _col(name):
    i = NAMES.index(name)
    return [r[i] for r in ROWS]


def _real_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        datetime.strptime(text, "%Y-%m-%d")
        return True
    except ValueError:
        return False


def _clock(text):
    return text is not None and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text) is not None


def test_valid_dates(spark):
    got = tuple(quality.valid_dates(_obs(spark)).collect()[0])
    dates = _col("Date")
    assert got == (len(ROWS), sum(d is None for d in dates), sum(_real_date(d) for d in dates))


def test_valid_times(spark):
    got = tuple(quality.valid_times(_obs(spark)).collect()[0])
    times = _col("Time")
    assert got == (len(ROWS), sum(t is None for t in times), sum(_clock(t) for t in times))


def test_allowed_directions_are_exact(spark):
    got = tuple(quality.allowed_directions(_obs(spark)).collect()[0])
    allowed = set(quality.ALLOWED_DIRECTIONS)
    assert got == (len(ROWS), sum(d in allowed for d in _col("Direction")))


def test_required_and_record_completeness(spark):
    got = {r.Field: (r.Present, r.Rows) for r in quality.required_completeness(_obs(spark), FIELDS).collect()}
    present = {c: [v is not None and v != "" for v in _col(c)] for c in FIELDS}
    assert got == {c: (sum(p), len(ROWS)) for c, p in present.items()}
    rows, complete, share = tuple(quality.record_completeness(_obs(spark), FIELDS).collect()[0])
    expect = sum(all(present[c][i] for c in FIELDS) for i in range(len(ROWS)))
    assert (rows, complete) == (len(ROWS), expect)
    assert abs(share - expect / len(ROWS)) < 1e-12


def test_line_group_agreement_needs_both_present(spark):
    rows, matching, rate = tuple(quality.line_group_agreement(_obs(spark)).collect()[0])
    expect = sum(1 for line, group in zip(_col("Line"), _col("Group")) if line is not None and group is not None and line == group)
    assert (rows, matching) == (len(ROWS), expect)
    assert abs(rate - expect / len(ROWS)) < 1e-12


def test_flow_rules(spark):
    def brute(direction, start, end, first, second):
        window = [
            r for r in ROWS if r[6] == direction and r[3] is not None and start <= r[3] <= end
        ]
        holds = [r for r in window if r[first] is not None and r[second] is not None and r[first] > r[second]]
        return (len(window), len(holds))

    assert tuple(quality.morning_flow_rule(_obs(spark)).collect()[0]) == brute(*quality.MORNING, 7, 8)
    assert tuple(quality.evening_flow_rule(_obs(spark)).collect()[0]) == brute(*quality.EVENING, 8, 7)


def test_trip_completeness_against_python(spark):
    from collections import Counter, defaultdict

    schema = "Business_Date string, Train_Number string, Mode string, Stop_Sequence_Number int, Station_Name string"
    rows = [
        ("d1", "T1", "Rail", 1, "A"),
        ("d1", "T1", "Rail", 2, "B"),
        ("d1", "T1", "Rail", 2, "B"),
        ("d1", "T1", "Rail", 4, "D"),
        ("d1", "T2", "Rail", 2, "B"),
        ("d1", "T2", "Rail", 3, None),
        ("d1", "T2", "Rail", None, "C"),
        ("d2", "T1", "Rail", 1, "A"),
        (None, "T1", "Rail", 1, "A"),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in quality.trip_completeness(spark.createDataFrame(rows, schema)).collect()}
    trips = defaultdict(list)
    for r in rows:
        if all(v is not None for v in r[:3]):
            trips[r[:3]].append(r)
    expect = {}
    for key, trip_rows in trips.items():
        seqs = {r[3] for r in trip_rows if r[3] is not None}
        lo, hi = (min(seqs), max(seqs)) if seqs else (None, None)
        gaps = hi - lo + 1 - len(seqs) if seqs else 0
        repeats = len(trip_rows) - len(Counter(trip_rows))
        expect[key] = (len(trip_rows), len(seqs), lo, hi, lo == 1, gaps, repeats)
    assert got == expect


def test_whole_rows_are_counted_after_they_are_dealt_out(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a"), (1, "a"), (1, None)], "n int, t string")
    assert [tuple(r) for r in duplicate_rows(rows).collect()] == [(1, None, 3)]
    plan = plan_text(duplicate_rows(rows))
    assert plan.rindex("HashAggregate(") < plan.rindex("Exchange hashpartitioning(")
