"""The forecast of station boardings: its totals and baseline in plain Python, and how near it comes."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from transitlake.operators.forecast import forecast_station_boardings
from transitlake.plans import queries


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_beats_the_mean(spark, request, scale):
    clean = queries.clean_layer(spark, request.getfixturevalue(scale)).checkpoint()
    totals = defaultdict(int)
    for r in clean.collect():
        if None not in (r["Station_Name"], r["Business_Date"], r["Passenger_Boardings"]):
            totals[r["Station_Name"], r["Business_Date"]] += r["Passenger_Boardings"]
    first = max(d for _, d in totals) - timedelta(days=27)
    trained = defaultdict(list)
    for (station, day), total in totals.items():
        if day < first:
            trained[station].append(total)
    every = [t for own in trained.values() for t in own]
    mean = lambda v: sum(v) / len(v)
    expected = {k: (t, mean(trained[k[0]] or every)) for k, t in totals.items() if k[1] >= first}
    found = {(r[0], r[1]): tuple(r)[2:] for r in forecast_station_boardings(clean).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == actual and abs(found[k][1] - base) < 1e-6 for k, (actual, base) in expected.items())
    error = lambda i: mean([abs(v[i] - v[0]) for v in found.values()])
    assert all(v[2] >= 0 for v in found.values()) and error(2) <= 0.8 * error(1)


def test_counts_of_the_last_days_do_not_matter(spark):
    kinds = "Station_Name string, Business_Date date, Direction string, Departure_Time_Bucket long, Passenger_Boardings int"
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    rows = [("A", day(n), None if n % 2 else "U", 480, 9000 if n == 3 else 10 + n % 3) for n in range(60)]
    rows += [("A", day(59), "U", None, None), ("New", day(59), "D", 60, 5), (None, day(59), "D", 60, 5), ("A", None, "D", 60, 5)]
    scaled = [(*r[:4], r[4] and r[4] * (50 if r[1] and r[1] > day(31) else 1)) for r in rows]
    predictions = [{(r[0], r[1]): r["Predicted"] for r in forecast_station_boardings(spark.createDataFrame(v, kinds)).collect()} for v in (rows, scaled)]
    assert predictions[0] == predictions[1] and len(predictions[0]) == 29
    assert all(8 < p < 13 for (station, d), p in predictions[0].items() if station == "A" and d < day(59))
    short = forecast_station_boardings(spark.createDataFrame(rows[:5], kinds)).collect()
    assert len(short) == 5 and all(r["Baseline"] is None and r["Predicted"] == 0 for r in short)
