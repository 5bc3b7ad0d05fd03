"""Full refreshes of the stored layers: repeated, and stopped half way."""

from __future__ import annotations

import pytest

from transitlake.operators import marts
from transitlake.plans import layers
from transitlake.plans.queries import stop_events
from transitlake.schema import DIMENSION_ORDER
from transitlake.sources.versions import TableStore


def contents(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_a_repeated_or_stopped_refresh_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    root, raw = str(tmp_path / "tables"), stop_events(spark, sf0001)
    first = contents(layers.refresh_layers(spark, raw, root))
    assert contents(layers.refresh_layers(spark, raw, root)) == first
    assert len(first["clean_stop_events"]) == len(first["fact_train"]) == raw.count()

    def stop(_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(layers, "build_marts", stop)  # after the clean layer and the star were written
        with pytest.raises(InterruptedError):
            layers.refresh_layers(spark, raw.limit(10), root)
    store = TableStore(spark, root)
    assert contents({name: store.read(name) for name in first}) == first
    assert contents(layers.refresh_layers(spark, raw, root)) == first


def test_stored_dimensions_are_sorted(spark, sf0001, tmp_path):
    tables = layers.refresh_layers(spark, stop_events(spark, sf0001), str(tmp_path / "tables"))
    for name, order in DIMENSION_ORDER.items():
        keys = [tuple((r[c] is not None, r[c]) for c in order) for r in tables[name].coalesce(1).collect()]
        plain = [tuple((known, "" if value is None else str(value).zfill(12) if isinstance(value, int) else str(value)) for known, value in k) for k in keys]
        assert plain == sorted(plain), name
    assert set(marts.build_marts(tables)) <= set(tables)
