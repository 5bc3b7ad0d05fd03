"""Operators checked against brute-force Python over small rows built here, odd rows included."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import Row
from pyspark.sql import types as T

from transitlake.operators import clean, marts, profiling, quality, sampling
from transitlake.sources import deliveries

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("Business_Date", T.DateType()),
        T.StructField("Train_Number", T.StringType()),
        T.StructField("Mode", T.StringType()),
        T.StructField("Stop_Sequence_Number", T.IntegerType()),
        T.StructField("Passenger_Boardings", T.IntegerType()),
    ]
)

D1, D2 = date(2024, 3, 4), date(2024, 3, 5)

# Two ordinary trips, one trip with NULL key parts, a NULL sequence number, repeated rows
# and runs of NULLs at the start, middle and end of a trip.
TRIP_ROWS = [
    (D1, "T1", "Rail", 1, 5),
    (D1, "T1", "Rail", 2, None),
    (D1, "T1", "Rail", 3, None),
    (D1, "T1", "Rail", 4, 7),
    (D1, "T1", "Rail", 5, None),
    (D2, "T1", "Rail", 1, None),
    (D2, "T1", "Rail", 2, 3),
    (D2, "T1", "Rail", 2, 3),
    (D2, "T1", "Rail", 3, None),
    (None, None, "Rail", 1, 9),
    (None, None, "Rail", 2, None),
    (D1, "T2", "Bus", None, 4),
    (D1, "T2", "Bus", 1, None),
    (D1, "T2", "Bus", 2, None),
]


def _sort_key(row):
    seq, value = row[3], row[4]
    return (seq is not None, seq if seq is not None else 0, value is not None, value if value is not None else 0)


def _brute_fill(rows, forward: bool):
    trips = defaultdict(list)
    for r in rows:
        trips[r[:3]].append(r)
    out = []
    for trip_rows in trips.values():
        ordered = sorted(trip_rows, key=_sort_key)
        last_seen, previous = None, None
        for i, r in enumerate(ordered):
            value = r[4]
            if value is None:
                value = last_seen if forward else (previous if i > 0 else None)
            out.append(r[:4] + (value,))
            previous = r[4]
            if r[4] is not None:
                last_seen = r[4]
    return Counter(out)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_fill_previous_fills_one_step_only(spark):
    df = spark.createDataFrame(TRIP_ROWS, TRIP_SCHEMA)
    got = clean.fill_previous(df, cols=["Passenger_Boardings"])
    assert _rows(got) == _brute_fill(TRIP_ROWS, forward=False)


def test_fill_forward_carries_last_value(spark):
    df = spark.createDataFrame(TRIP_ROWS, TRIP_SCHEMA)
    got = clean.fill_forward(df, cols=["Passenger_Boardings"])
    assert _rows(got) == _brute_fill(TRIP_ROWS, forward=True)


def test_null_negatives_keeps_zero_and_null(spark):
    schema = "a int, b int, note string"
    rows = [(-1, 0), (0, -5), (None, 3), (7, None), (-2, -2)]
    df = spark.createDataFrame([(a, b, "x") for a, b in rows], schema)
    got = clean.null_negatives(df, cols=["a", "b", "absent"])
    expect = Counter((a if a is None or a >= 0 else None, b if b is None or b >= 0 else None, "x") for a, b in rows)
    assert _rows(got) == expect
    assert got.columns == ["a", "b", "note"]


def test_fill_first_stop_only_at_sequence_one(spark):
    schema = (
        "Stop_Sequence_Number int, Passenger_Boardings int, Passenger_Alightings int, "
        "Passenger_Arrival_Load int, Passenger_Departure_Load int"
    )
    rows = [(1, None, 4, 10, None), (1, 2, 4, 10, 12), (2, None, 4, 10, None), (None, None, 1, 1, None)]
    got = clean.fill_first_stop(spark.createDataFrame(rows, schema))
    expect = Counter(
        (s, (b if b is not None else a) if s == 1 else b, a, al, (dl if dl is not None else al) if s == 1 else dl)
        for s, b, a, al, dl in rows
    )
    assert _rows(got) == expect


def test_fill_by_rule_only_named_lines(spark):
    rows = [("Stony Point", None), ("Stony Point", "G"), ("Other", None), (None, None), ("stony point", None)]
    got = clean.fill_by_rule(spark.createDataFrame(rows, "Line_Name string, Group string"))
    expect = Counter((l, g if g is not None else ("Stony Point" if l == "Stony Point" else None)) for l, g in rows)
    assert _rows(got) == expect


RAW_SCHEMA = "Business_Date date, Day_of_Week string, Passenger_Boardings int, Passenger_Alightings int"
RAW_ROWS = [
    (D1, "Monday", 5, 2),
    (D1, "Monday", 5, 2),
    (D1, "Tuesday", -1, 3),
    (D2, "Tuesday", 6000, -4),
    (D2, "monday", None, None),
    (None, "Friday", 0, 5000),
    (D2, None, 40, 1),
    (D1, "Monday", 5, 2),
]


def _raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)


def test_negative_rows_counts(spark):
    got = quality.negative_rows(_raw(spark)).collect()[0]
    neg_b = sum(1 for r in RAW_ROWS if r[2] is not None and r[2] < 0)
    neg_a = sum(1 for r in RAW_ROWS if r[3] is not None and r[3] < 0)
    either = sum(1 for r in RAW_ROWS if (r[2] is not None and r[2] < 0) or (r[3] is not None and r[3] < 0))
    assert tuple(got) == (neg_b, neg_a, either)


def test_range_check_counts(spark):
    cols = ["Passenger_Boardings", "Passenger_Alightings"]
    got = {r.Column_Name: tuple(r)[1:] for r in quality.range_check(_raw(spark), cols=cols).collect()}
    for i, c in enumerate(cols, start=2):
        values = [r[i] for r in RAW_ROWS]
        present = [v for v in values if v is not None]
        expect = (
            sum(v < 0 for v in present),
            sum(0 <= v <= 5000 for v in present),
            sum(v > 5000 for v in present),
            sum(v is None for v in values),
        )
        assert got[c] == expect


def test_duplicate_rows_and_count(spark):
    counts = Counter(RAW_ROWS)
    expect = Counter({r + (n,): 1 for r, n in counts.items() if n > 1})
    assert _rows(quality.duplicate_rows(_raw(spark))) == expect
    got = profiling.duplicate_count(_raw(spark)).collect()[0].duplicate_rows
    assert got == len(RAW_ROWS) - len(counts)


def test_null_counts_long_form(spark):
    got = {r["column"]: r["null_count"] for r in profiling.null_counts(_raw(spark)).collect()}
    names = ["Business_Date", "Day_of_Week", "Passenger_Boardings", "Passenger_Alightings"]
    assert got == {c: sum(r[i] is None for r in RAW_ROWS) for i, c in enumerate(names)}


def test_weekday_mismatch_dates(spark):
    got = _rows(quality.weekday_mismatch_dates(_raw(spark)))
    expect = Counter()
    for d, name, *_ in RAW_ROWS:
        if d is not None and name is not None and name != d.strftime("%A"):
            expect[(d, name, d.strftime("%A"))] += 1
    assert got == Counter({k + (n,): 1 for k, n in expect.items()})


def test_sigma_outliers_against_sample_deviation(spark):
    values = [10, 11, 9, 10, 12, 10, 11, 9, 10, 200, None, 10]
    df = spark.createDataFrame([(v,) for v in values], "Passenger_Boardings int")
    got = {r.Passenger_Boardings: (r.Rows, r.Is_Outlier) for r in quality.sigma_outliers(df).collect()}
    present = [v for v in values if v is not None]
    mean, sd = statistics.mean(present), statistics.stdev(present)
    expect = {v: (n, abs(v - mean) > 3 * sd) for v, n in Counter(present).items()}
    assert got == expect
    assert got[200][1] is True


def test_above_share_of_max_is_strict(spark):
    values = [100, 75, 76, 50, None, 100, 0]
    df = spark.createDataFrame([(v,) for v in values], "load int")
    got = sorted(r.load for r in marts.above_share_of_max(df, "load").collect())
    top = max(v for v in values if v is not None)
    assert got == sorted(v for v in values if v is not None and v * 4 > top * 3)


def test_rolling_mean_restarts_by_month_number(spark):
    start = date(2023, 1, 25)
    days = [start + timedelta(days=i) for i in range(20)] + [date(2024, 1, 2), date(2024, 1, 3)]
    totals = [(d, (i * 37) % 101 if i != 3 else None) for i, d in enumerate(days)]
    df = spark.createDataFrame(totals, "Business_Date date, Total_Boardings long")
    got = {r.Business_Date: r.Rolling7_Boardings for r in marts.rolling_mean(df, ["Total_Boardings"]).collect()}
    by_month = defaultdict(list)
    for d, v in sorted(totals):
        by_month[d.month].append((d, v))
    for rows in by_month.values():
        for i, (d, _) in enumerate(rows):
            window = [v for _, v in rows[max(0, i - 6) : i + 1] if v is not None]
            expect = math.floor(sum(window) / len(window) + 0.5) if window else None
            assert got[d] == expect, d


def test_sample_rows_is_repeatable_and_a_subset(spark):
    rows = [(i, f"s{i % 7}", None if i % 5 == 0 else i * 2) for i in range(300)] + [(1, "s1", 2)] * 3
    df = spark.createDataFrame(rows, "a int, b string, c int")
    first = sampling.sample_rows(df, n=50, seed=7).collect()
    again = sampling.sample_rows(df.repartition(5), n=50, seed=7).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert len(first) == 50
    assert not Counter(tuple(r) for r in first) - Counter(rows)
    small = sampling.sample_rows(df.limit(10), n=50, seed=7).count()
    assert small == 10


def _record(day, train, seq, station, boardings, delivered, file_id, line):
    return Row(
        Business_Date=day,
        Train_Number=train,
        Mode="Rail",
        Stop_Sequence_Number=seq,
        Station_Name=station,
        Passenger_Boardings=boardings,
        Passenger_Alightings=boardings,
        Passenger_Arrival_Load=boardings,
        Passenger_Departure_Load=boardings,
        Source_File_Id=file_id,
        delivered_at=delivered,
        line_number=line,
    )


def test_latest_per_stop_and_incremental_merge(spark):
    t0 = datetime(2024, 3, 6, 8, 0)
    records = [
        _record(D1, "T1", 1, "A", 5, t0, 1, 2),
        _record(D1, "T1", 1, "A", 6, t0 + timedelta(hours=1), 2, 2),
        _record(D1, "T1", 1, "A", 7, t0 + timedelta(hours=1), 3, 2),
        _record(D1, "T1", 2, "B", 8, t0, 1, 3),
        _record(D1, "T1", 2, "B", 9, t0, 1, 4),
        _record(D2, "T1", 1, "A", None, t0 + timedelta(hours=2), 4, 2),
        _record(D2, "T1", 1, "A", 3, t0, 1, 5),
    ]

    def key(r):
        return (r.Business_Date, r.Train_Number, r.Mode, r.Stop_Sequence_Number, r.Station_Name)

    best = {}
    for r in records:
        k = key(r)
        if k not in best or (r.delivered_at, r.Source_File_Id, r.line_number) > (
            best[k].delivered_at,
            best[k].Source_File_Id,
            best[k].line_number,
        ):
            best[k] = r
    expect = {k: (r.Passenger_Boardings, r.Source_File_Id) for k, r in best.items()}

    def as_map(df):
        return {key(r): (r.Passenger_Boardings, r.Source_File_Id) for r in df.collect()}

    all_at_once = deliveries.latest_per_stop(spark.createDataFrame(records))
    assert as_map(all_at_once) == expect
    first = deliveries.latest_per_stop(spark.createDataFrame(records[:3]))
    step = deliveries.latest_per_stop(
        first.select(*records[0].__fields__).unionByName(spark.createDataFrame(records[3:]))
    )
    assert as_map(step) == expect
    again = deliveries.latest_per_stop(step.select(*records[0].__fields__).unionByName(spark.createDataFrame(records)))
    assert as_map(again) == expect


def test_integrity_report_counts_distinct_orphans(spark):
    fact_rows = [(20240304, 1, 10, 30), (20240304, 2, 10, 60), (20240305, None, 11, 90), (None, 2, 12, 90), (20240306, 3, 12, 30)]
    fact = spark.createDataFrame(
        fact_rows, "Date_Key int, Station_Key long, Arrival_Time_Bucket_Key int, Departure_Time_Bucket_Key int"
    )
    star = {
        "fact_train": fact,
        "dim_date": spark.createDataFrame([(20240304,), (20240305,)], "Date_Key int"),
        "dim_station": spark.createDataFrame([(1,), (2,), (2,), (None,)], "Station_Key long"),
        "dim_time_bucket": spark.createDataFrame([(10,), (30,), (60,)], "Time_Bucket_Key int"),
    }
    keys = [
        ("Date_Key", "dim_date", "Date_Key"),
        ("Station_Key", "dim_station", "Station_Key"),
        ("Line_Key", "dim_line", "Line_Key"),
        ("Arrival_Time_Bucket_Key", "dim_time_bucket", "Time_Bucket_Key"),
        ("Departure_Time_Bucket_Key", "dim_time_bucket", "Time_Bucket_Key"),
    ]
    got = [tuple(r) for r in quality.integrity_report(star, keys).collect()]
    position = {"Date_Key": 0, "Station_Key": 1, "Arrival_Time_Bucket_Key": 2, "Departure_Time_Bucket_Key": 3}
    expect = []
    for fk, dim, pk in keys:
        if fk not in position:
            continue
        known = {r[0] for r in star[dim].collect() if r[0] is not None}
        used = {r[position[fk]] for r in fact_rows}
        expect.append((fk, dim, sum(1 for v in used if v is None or v not in known)))
    assert got == expect
