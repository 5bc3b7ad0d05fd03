"""Transport output, loads and demand, against plain Python over small random rows with NULLs, ties and repeats."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from transitlake.operators import demand

KINDS = (
    "Business_Date date, Train_Number string, Mode string, Stop_Sequence_Number int, Station_Name string, Line_Name string, Direction string, "
    "Day_Type string, Station_Chainage double, Departure_Time_Bucket long, Passenger_Boardings int, Passenger_Alightings int, Passenger_Departure_Load int"
)
NAMES = [part.split()[0] for part in KINDS.split(", ")]
DAYS = [date(2023, 5, 1) + timedelta(days=7 * i) for i in range(5)] + [date(2024, 5, 6), date(2024, 5, 7), date(2025, 5, 5)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)
    made = []
    for day in [*DAYS, None]:
        for train in ["1", "2", "3", "4", None]:
            if draw.random() < 0.35:
                continue
            for stop in [*draw.sample(range(1, 9), 4), None]:
                count = lambda: draw.choice([None, 0, 4, 4, 9])
                names = (draw.choice(["A", "B", "É", None]), draw.choice(["L1", "L2", None]), draw.choice(["U", "D", None]), draw.choice(["Normal", "Normal", "Holiday", None]))
                row = (day, train, "S", stop, *names, draw.choice([None, 0.0, 1500.0, 4000.0]), draw.choice([None, 480, 510]), count(), count(), count())
                made += [row] * draw.choice([1, 1, 2])
    return made


@pytest.fixture(scope="module")
def clean(spark, rows):
    return spark.createDataFrame(rows, KINDS)


def grouped(rows, *keys):
    """Rows as dicts by the values of `keys`, without those where one is NULL."""
    groups = defaultdict(list)
    for r in (dict(zip(NAMES, r, strict=True)) for r in rows):
        if all(r[k] is not None for k in keys):
            groups[tuple(r[k] for k in keys)].append(r)
    return groups


def values(rows, name):
    return [r[name] for r in rows if r[name] is not None]


def average(numbers):
    return mean(numbers) if numbers else None


def same(df, expected):
    found = {tuple(r) for r in df.collect()}
    tidy = lambda rows: {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}
    assert expected and tidy(found) == tidy(expected) and df.count() == len(expected)


TRIP = ("Business_Date", "Train_Number", "Mode")


def test_passenger_kilometres(rows, clean):
    trips = defaultdict(dict)
    for (*trip, stop), same_stop in grouped(rows, *TRIP, "Stop_Sequence_Number").items():
        trips[tuple(trip)][stop] = [max(values(same_stop, c), default=None) for c in ("Line_Name", "Station_Chainage", "Passenger_Departure_Load")]
    sums = defaultdict(lambda: [0.0, 0.0])
    for (day, *_), stops in trips.items():
        ordered = [stops[n] for n in sorted(stops)]
        for (line, at, load), (_, then, _) in zip(ordered, ordered[1:], strict=False):
            if None not in (line, at, load, then):
                sums[day.year, day.month, line][0] += abs(then - at) / 1000
                sums[day.year, day.month, line][1] += abs(then - at) / 1000 * load
    same(demand.passenger_kilometres(clean), [(*k, km, load, load / km if km else None) for k, (km, load) in sums.items()])


def test_line_load_profile(rows, clean):
    loads = {k: (len(g), average(values(g, "Passenger_Departure_Load"))) for k, g in grouped(rows, "Line_Name", "Direction", "Stop_Sequence_Number").items()}
    top = {k[:2]: max((v[1] for o, v in loads.items() if o[:2] == k[:2] and v[1] is not None), default=None) for k in loads}
    same(demand.line_load_profile(clean), [(*k, n, load, load is not None and load == top[k[:2]]) for k, (n, load) in loads.items()])


def test_trip_load_factor(rows, clean):
    expected = []
    for trip, stops in grouped(rows, *TRIP).items():
        last = lambda v: (v is None, v or 0) if not isinstance(v, str) else (False, v)
        known = [s for s in stops if s["Passenger_Departure_Load"] is not None]
        best = min(known, key=lambda s: (-s["Passenger_Departure_Load"], last(s["Stop_Sequence_Number"]), (s["Station_Name"] is None, s["Station_Name"] or "")), default=None)
        expected.append((*trip, *(best[c] if best else None for c in ("Passenger_Departure_Load", "Stop_Sequence_Number", "Station_Name"))))
    same(demand.trip_load_factor(clean), expected)


def test_station_profiles(rows, clean):
    weekdays, months = defaultdict(list), defaultdict(int)
    for (station, day), found in grouped(rows, "Station_Name", "Business_Date").items():
        total = lambda c, found=found: sum(values(found, c)) if values(found, c) else None
        weekdays[station, day.strftime("%A")].append((total("Passenger_Boardings"), total("Passenger_Alightings")))
        months[station, day.year, day.month] += total("Passenger_Boardings") or 0
    expected = [(*k, len(v), *(average([n for n in side if n is not None]) for side in zip(*v, strict=True))) for k, v in weekdays.items()]
    same(demand.station_weekday_profile(clean), expected)
    expected = []
    for (station, year, month), now in months.items():
        before = months.get((station, year - 1, month))
        change = None if before is None else now - before
        expected.append((station, year, month, now, before, change, change / before if before else None))
    assert any(e[4] for e in expected)
    same(demand.station_year_over_year(clean), expected)


def test_missing_train_estimates(rows, clean):
    days, kinds = grouped(rows, *TRIP), defaultdict(Counter)
    for (day, *_), found in days.items():
        kinds[day].update(r["Day_Type"] for r in found)
    usual = {d: min(((-n, t) for t, n in c.items() if t is not None), default=(0, None))[1] for d, c in kinds.items()}
    alike = lambda a, b: (a.weekday(), usual[a]) == (b.weekday(), usual[b])

    def total(trip, measure):
        stops = defaultdict(int)
        for r in days[trip]:
            stops[r["Stop_Sequence_Number"]] = max(stops[r["Stop_Sequence_Number"]], r[measure] or 0)
        return sum(stops.values())

    expected = []
    for day in kinds:
        before = max((d for d in kinds if d < day and alike(d, day)), default=None)
        after = min((d for d in kinds if d > day and alike(d, day)), default=None)
        for train in {t[1:] for t in days}:
            if (day, *train) not in days and (before, *train) in days and (after, *train) in days:
                means = [(total((before, *train), c) + total((after, *train), c)) / 2 for c in ("Passenger_Boardings", "Passenger_Alightings")]
                expected.append((day, *train, before, after, *means))
    same(demand.missing_train_estimates(clean), expected)


def test_manual_count_comparison(spark, clean, rows):
    stops = spark.createDataFrame([(1, "É "), (2, "é"), (3, "B"), (4, "Z")], "Stop_ID long, Stop_Name string")
    seen = [(1, "x", "08:00:00", 5, -1), (2, "x", "08:29:59", 8, None), (2, "x", "8:10:00", 99, 99), (3, "B", "08:30:00", None, 3), (4, "B", "08:30:00", 1, 1), (9, "B", "08:30:00", 1, 1), (None, "B", None, 1, 1)]
    seen = spark.createDataFrame(seen, "Stop_ID long, Stop_Name string, Time string, Passenger_Boardings int, Passenger_Alightings int")
    stations = grouped(rows, "Station_Name", "Departure_Time_Bucket")
    exported = lambda *key: [len(stations[key]), *(average(values(stations[key], c)) for c in ("Passenger_Boardings", "Passenger_Alightings"))]
    (n, on, off), (m, more_on, more_off) = exported("É", 480), exported("B", 510)
    same(demand.manual_count_comparison(seen, stops, clean), [("é", 480, 2, n, 6.5, on, None, off), ("b", 510, 1, m, None, more_on, 3.0, more_off)])
