"""The clean layer, star schema and marts agree with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from transitlake.plans import queries as q
from transitlake.plans import reference_sql as ref

CASES = [
    ("clean_layer", ref.CLEAN_STOP_EVENTS_SQL),
    ("dim_date", ref.DIM_DATE_SQL),
    ("dim_time_bucket", ref.DIM_TIME_BUCKET_SQL),
    ("dim_train", ref.DIM_TRAIN_SQL),
    ("dim_station", ref.DIM_STATION_SQL),
    ("dim_line", ref.DIM_LINE_SQL),
    ("dim_direction", ref.DIM_DIRECTION_SQL),
    ("dim_mode", ref.DIM_MODE_SQL),
    ("fact_train", ref.FACT_TRAIN_SQL),
    ("station_daily_peaks", ref.STATION_DAILY_PEAKS_SQL),
    ("station_peaks", ref.STATION_PEAKS_SQL),
    ("daily_totals", ref.DAILY_TOTALS_SQL),
    ("network_trend", ref.NETWORK_TREND_SQL),
    ("high_load_incidents", ref.HIGH_LOAD_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(q, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:3] + CASES[8:11], ids=[c[0] for c in CASES[:3] + CASES[8:11]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd), odd, sql)
