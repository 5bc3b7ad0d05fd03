"""Saved reports: one JSON document each, which reads back as the report."""

from __future__ import annotations

import json

from tests.conftest import plan_text
from transitlake.operators.profiling import duplicate_count, profile_raw, write_report
from transitlake.sources.tables import read_source


def test_report_is_one_document(spark, sf0001, tmp_path):
    report = profile_raw(read_source(spark, sf0001, "stop_events")).checkpoint()
    for rows in (report, report.limit(0)):
        write_report(rows, str(tmp_path / "report"))
        (document,) = (tmp_path / "report").glob("part-*")
        assert len(json.loads(document.read_text())) == rows.count()
        stored = spark.read.schema(report.schema).json(str(tmp_path / "report"))
        assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))


def test_duplicates_are_counted_after_rows_are_dealt_out(spark):
    found = duplicate_count(spark.createDataFrame([(1, None), (1, None), (None, "a"), (1, "a"), (1, None)], "n int, t string"))
    assert found.first()["duplicate_rows"] == 2
    plan = plan_text(found)
    assert plan.rindex("HashAggregate(") < plan.rindex("Exchange hashpartitioning(")
