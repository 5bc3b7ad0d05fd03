"""The station list, against a worked example."""

from __future__ import annotations

from transitlake.operators.stations import station_master, station_names


def test_spellings_come_together(spark):
    events = [("North Bay", 1.0, 2.0)] * 2 + [("NORTH BAY", 1.0, 1.0)] * 2 + [("North Bay", None, 9.0)] * 5 + [(" Ésk  Station ", None, None), ("Station", 1.0, 1.0), (None, 1.0, 1.0), ("  ", 1.0, 1.0)]
    events = spark.createDataFrame(events, "Station_Name string, Station_Latitude double, Station_Longitude double")
    observations = spark.createDataFrame([("north bay station",), ("north bay station",), ("Busstation",), (None,)], "Stop_Name string")
    stops = spark.createDataFrame([(7, "North Bay"), (5, "North Bay Station"), (8, "ésk")], "Stop_ID long, Stop_Name string")
    found = {r["Station"]: tuple(r)[1:] for r in station_master(station_names(events, observations, stops)).collect()}
    assert found == {
        "north bay": (5, 2, ["NORTH BAY", "North Bay", "North Bay Station", "north bay station"], 9, 2, 1.0, 1.0),
        "ésk": (8, 1, [" Ésk  Station ", "ésk"], 1, 0, None, None),
        "busstation": (None, 0, ["Busstation"], 0, 1, None, None),
    }
