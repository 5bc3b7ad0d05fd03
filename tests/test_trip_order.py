"""Earlier values in trip order against a plain walk over sorted rows, most of which share no complete trip key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from transitlake.operators.quality import time_regressions
from transitlake.operators.trip_order import with_earlier_values

SCHEMA = "Business_Date date, Train_Number string, Mode string, Stop_Sequence_Number int, Station_Name string, Passenger_Boardings int, Passenger_Alightings int"
D = date(2024, 3, 4)


def made_up(rng):
    maybe = lambda *values: rng.choice([None, *values])
    return [(maybe(D), maybe("T1"), rng.choice(["Rail", None]), maybe(1, 2, 3), maybe("A", "Ä", "b"), maybe(1, 2, 3), maybe(0, 5)) for _ in range(600)]


def plain(rows, known):
    trips = defaultdict(list)
    for r in rows:
        trips[r[:3]].append(r)
    out = Counter()
    for trip in trips.values():
        before = [None, None]
        for r in sorted(trip, key=lambda r: [(v is not None, v if v is not None else 0) if not isinstance(v, str) else (True, v.encode()) for v in r[3:]]):
            out[(*r, *before)] += 1
            before = [v if v is not None or not known else b for v, b in zip(r[5:], before, strict=True)]
    return out


@pytest.mark.parametrize("known", [False, True])
def test_values_before_equal_a_plain_walk(spark, known):
    rows = made_up(random.Random(known))
    df = spark.createDataFrame(rows, SCHEMA)
    found = with_earlier_values(df, {"b": "Passenger_Boardings", "a": "Passenger_Alightings"}, known)
    assert Counter(map(tuple, found.collect())) == plain(rows, known)


def test_times_that_go_backwards(spark):
    at = lambda hour: datetime(2024, 3, 4, hour)
    rows = [(D, "T1", "Rail", i, "A", None, at(h)) for i, h in enumerate([5, 7, 6, 6, 9], 1)]
    rows += [(None, "T1", "Rail", i, "A", None, h and at(h)) for i, h in enumerate([8, None, 5, 4], 1)]
    kind = SCHEMA.replace("Passenger_Alightings int", "Arrival_Time_Scheduled timestamp_ntz")
    found = time_regressions(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r["Business_Date"] is None, r["Stop_Sequence_Number"], r["Previous_Arrival"].hour) for r in found) == [(False, 3, 7), (True, 4, 5)]
