"""Totals for any combination of attributes, and dimensions with one row per key, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from transitlake.operators.unique_dimensions import attribute_list, settle_attributes, unique_dimensions
from transitlake.plans import queries
from transitlake.plans.cube import ridership_cube
from transitlake.plans.layers import store_star
from transitlake.sources.versions import TableStore


def test_cube_adds_up_every_combination(spark, odd, tmp_path):
    clean = queries.clean_layer(spark, odd).checkpoint()
    store = TableStore(spark, str(tmp_path))
    with store.update() as change:
        store_star(change, clean)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in clean.collect():
        values = (r["Station_Name"], r["Line_Name"], r["Direction"], r["Departure_Time_Bucket"])
        if None not in values:
            for kept in product((True, False), repeat=4):
                total = expected[tuple(v if k else None for v, k in zip(values, kept, strict=True))]
                for i, n in enumerate((1, r["Passenger_Boardings"] or 0, r["Passenger_Alightings"] or 0)):
                    total[i] += n
    rows = ridership_cube(store).collect()
    assert len(rows) == len(expected) and {tuple(r)[:4]: list(r)[4:] for r in rows} == expected
    assert len({r[0] for r in rows}) > 2


def test_most_frequent_attributes_win(spark):
    rows = [("a", "x", 1)] * 2 + [("a", "x", None)] * 2 + [("a", "b", 9), ("c", None, 1), ("c", "z", 2), (None, "x", 1), ("d", None, None)]
    found = settle_attributes(spark.createDataFrame(rows, "k string, v string, n int"), ["k"], ["v", "n"])
    assert {tuple(r) for r in found.collect()} == {("a", "x", 1, 3), ("c", "z", 2, 2), ("d", None, None, 1)}


def test_each_key_has_one_row(spark, odd):
    clean = queries.clean_layer(spark, odd).checkpoint()
    found = attribute_list(unique_dimensions(clean)).where("table_name = 'dim_station'").collect()
    counts = defaultdict(Counter)
    for r in clean.collect():
        if r["Station_Name"] is not None:
            counts[r["Station_Name"]][r["Station_Latitude"], r["Station_Longitude"], r["Station_Chainage"]] += 1
    rank = lambda item: (-item[1], [(v is None, v or 0) for v in item[0]])
    best = {name: min(seen.items(), key=rank)[0] for name, seen in counts.items()}
    names = ["Station_Latitude", "Station_Longitude", "Station_Chainage"]
    expected = {(k, a): (None if v is None else repr(v), len(counts[k])) for k, values in best.items() for a, v in zip(names, values, strict=True)}
    assert len(found) == len(expected)
    assert {(r["Natural_Key"], r["Attribute"]): (r["Value"], r["Variants"]) for r in found} == expected
