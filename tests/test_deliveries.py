"""Landing of delivered lines against a plain Python parser. The lines are made up for the test."""

from __future__ import annotations

import csv
import json

from transitlake.schema import RAW_COLUMNS
from transitlake.sources.deliveries import land_records, type_records

HEADER = ["Business_Date", "Station_Name", "Station_Latitude", "Passenger_Boardings", "Platform_Number"]
CSV_LINES = [
    "﻿" + ",".join(HEADER),
    ",Central,-37.10,5,1",
    '2024-01-02,"Port, ""Old""",1e5,,',
    ",,,,",
    "2024-01-02,too,few",
    '2024-01-02,"open,1,2,3',
    "2024-01-02,Central,1,2,3\r",
    "2024-01-02,Central,1,2,\r\r",
    "",
    "some prose",
    '2024-01-02,ab"c",1,2,3',
    '2024-01-02,"ab"c,1,2,3',
]
JSON_LINES = [
    '{"Station_Name": "Central", "Station_Latitude": -37.10, "Passenger_Boardings": 5}',
    '{"Station_Latitude": 1e5, "Extra": [1, {"a": 2.0}], "Business_Date": null}',
    '{"Station_Name": "say \\"x\\": 5, 7.10", "Passenger_Boardings": 0}',
    '{"Station_Name": "Central"} junk',
    "{'Station_Name': 'Central'}",
    '{"Station_Name": "Central"',
    '{"Passenger_Boardings": 007}',
    "{}",
    '{"Passenger_Boardings": "", "Station_Name": ""}',
]


def plain_csv(line):
    line = line.removesuffix("\r")
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:  # an unclosed quote, or text after a closed one
        return None
    return dict(zip(HEADER, (f or None for f in fields), strict=True)) if len(fields) == len(HEADER) else None


def plain_json(line):
    try:
        return json.loads(line, parse_float=str, parse_int=str)
    except ValueError:
        return None


def land(spark):
    files = spark.createDataFrame([(1, " CSV", None), (2, "json", None), (3, "xlsx", None)], "file_id long, file_format string, delivered_at timestamp")
    lines = [(1, i, t) for i, t in enumerate(CSV_LINES, 1)] + [(2, i, t) for i, t in enumerate(JSON_LINES, 1)] + [(3, 1, "x")]
    return land_records(spark.createDataFrame(lines, "file_id long, line_number int, line string"), files)


def test_records_equal_a_plain_parser(spark):
    expected = {(1, i): plain_csv(t) for i, t in enumerate(CSV_LINES, 1) if i > 1 and t.strip("\r")}
    expected |= {(2, i): plain_json(t) for i, t in enumerate(JSON_LINES, 1)}
    found = {(r["file_id"], r["line_number"]): r for r in land(spark).collect()}
    assert found.keys() == expected.keys()
    for key, fields in expected.items():
        assert found[key]["malformed"] == (fields is None), key
        assert {c: found[key][c] for c in RAW_COLUMNS} == {c: (fields or {}).get(c) for c in RAW_COLUMNS}, key


def test_empty_text_is_null_in_any_typed_field(spark):
    typed = {(r["file_id"], r["line_number"]): r for r in type_records(land(spark)).collect()}
    assert typed[2, 9]["Corrupt_Record"] is None and typed[2, 9]["Passenger_Boardings"] is None
    assert typed[1, 2]["Station_Latitude"] == -37.1
