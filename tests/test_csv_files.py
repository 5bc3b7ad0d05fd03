"""Headed CSV exports, read by column name. The rows are made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from transitlake.schema import RAW_COLUMNS
from transitlake.sources.csv_files import read_csv_inferred, read_stop_events


def test_columns_bind_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Passenger_Boardings,Platform,Business_Date,Station_Name\n5,007,2024-01-02," Port, Old"\nn/a,,2024-13-02,\n')
    found = read_stop_events(spark, str(tmp_path))
    assert found.columns == [*RAW_COLUMNS, "Platform"]
    rows = {tuple(r) for r in found.select("Business_Date", "Station_Name", "Passenger_Boardings", "Platform", "Mode").collect()}
    assert rows == {(date(2024, 1, 2), " Port, Old", 5, "007", None), (None, None, None, None, None)}
    assert dict(read_csv_inferred(spark, str(tmp_path)).dtypes)["Platform"] == "int"


def test_another_header_order_is_no_silent_swap(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Passenger_Boardings,Passenger_Alightings\n1,2\n")
    (tmp_path / "b.csv").write_text("Passenger_Alightings,Passenger_Boardings\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_stop_events(spark, str(tmp_path)).collect()
