"""What each delivered file changed, against files applied one by one. The records are made up for the test."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime

from tests.conftest import plan_text
from transitlake.operators.delivery_reports import delivery_impact, delivery_profile, stop_versions, write_profiles
from transitlake.schema import MEASURES, RAW_COLUMNS, RAW_SCHEMA, STOP_KEY
from transitlake.sources.deliveries import type_records

FILES = [(5, datetime(2024, 1, 9)), (2, datetime(2024, 1, 8)), (1, datetime(2024, 1, 9)), (9, datetime(2024, 1, 10))]


def test_impact_equals_files_applied_one_by_one(spark):
    draw = random.Random(5)
    kinds = ", ".join(["file_id long", "line_number int", "Corrupt_Record string", *(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA)])
    records = []
    for file_id, _ in FILES:
        for line in range(60):
            values = dict.fromkeys(RAW_COLUMNS) | {
                "Business_Date": draw.choice([None, *(date(2024, 1, d) for d in (1, 2, 3))]), "Train_Number": draw.choice("12"), "Mode": "S",
                "Stop_Sequence_Number": draw.choice([1, 2, None]), "Station_Name": draw.choice("AB"),
            }
            values |= {m: draw.choice([None, 1, 2]) for m in MEASURES}
            corrupt = draw.random() < 0.1
            records.append((file_id, line, "bad" if corrupt else None, *(None if corrupt else v for v in values.values())))
    table, expected = {}, {}
    for file_id, _ in sorted(FILES, key=lambda f: (f[1], f[0])):
        own = {}
        for r in records:
            stop = dict(zip(RAW_COLUMNS, r[3:], strict=True))
            key = tuple(stop[c] for c in STOP_KEY)
            if r[0] == file_id and not r[2] and None not in key:
                own[key] = tuple(stop[m] for m in MEASURES)
        total = lambda day: sum(v[0] or 0 for k, v in table.items() if k[0] == day)
        days = {k[0] for k in own}
        before = {d: total(d) for d in days}
        new, changed = defaultdict(int), defaultdict(int)
        for key, value in own.items():
            new[key[0]] += key not in table
            changed[key[0]] += key in table and table[key] != value
        table |= own
        expected |= {(file_id, d): (new[d], changed[d], before[d], total(d)) for d in days}
    files = spark.createDataFrame(FILES, "file_id long, delivered_at timestamp_ntz")
    found = delivery_impact(spark.createDataFrame(records, kinds), files).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_profile_compares_with_earlier_files(spark, tmp_path):
    draw = random.Random(6)
    landed = [(f, i, draw.random() < 0.1, *(draw.choice([None, "a", "b", "c", "A", str(i)]) for _ in RAW_COLUMNS)) for f, _ in FILES[:3] for i in range(20)]
    landed.append((9, 1, True, *(None for _ in RAW_COLUMNS)))
    kinds = ", ".join(["file_id long", "line_number int", "malformed boolean", *(f"`{c}` string" for c in RAW_COLUMNS)])
    files = spark.createDataFrame(FILES, "file_id long, delivered_at timestamp_ntz")
    profile = delivery_profile(spark.createDataFrame(landed, kinds), files)
    expected, earlier = {}, []
    for file_id in (2, 1, 5):
        own = [r[3:] for r in landed if r[0] == file_id and not r[2]]
        for i, name in enumerate(RAW_COLUMNS):
            share = sum(r[i] is None for r in earlier) / len(earlier) if earlier else None
            new = {r[i] for r in own} - {r[i] for r in earlier} - {None}
            expected[file_id, name] = (len(own), sum(r[i] is None for r in own), share, len(new))
        earlier += own
    assert {tuple(r)[:2]: tuple(r)[2:] for r in profile.collect()} == expected
    write_profiles(profile, str(tmp_path / "profiles"))
    for file_id in (2, 1, 5):
        (part,) = (tmp_path / "profiles" / f"file_id={file_id}").glob("part-*")
        document = json.loads(part.read_text())  # one document, whole
        assert document["records"] == expected[file_id, "Mode"][0] and len(document["columns"]) == 21


def test_reports_sort_nothing_where_it_is_read(spark):
    texts = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    landed = spark.createDataFrame([], f"file_id long, line_number int, raw_line string, malformed boolean, {texts}")
    files = spark.createDataFrame([], "file_id long, delivered_at timestamp_ntz")
    assert "SortAggregate" not in plan_text(delivery_profile(landed, files))
    versions = plan_text(stop_versions(type_records(landed), files))
    assert versions.rindex("Aggregate(") < versions.rindex("Exchange hashpartitioning(")
