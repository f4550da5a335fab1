"""Queries that write what they publish: reports, loaded tables, and rows set aside."""

from __future__ import annotations

import os

import pytest

from flightlens.plans import loads, reports
from flightlens.sources.tables import read_flight_records


def test_workflow_query_writes_each_report(spark, small, scratch):
    rows = reports.all_reports(spark, small, out=scratch).collect()
    for name in reports.REPORT_NAMES:
        assert spark.read.text(os.path.join(scratch, name)).count() == sum(r["report"] == name for r in rows)


def test_typed_table_is_written_by_month(spark, small, scratch):
    table = loads.typed_flight_table(spark, small, scratch)
    months = table.select("Year", "Month").distinct().count()
    folders = [d for d, _, files in os.walk(scratch) if "Month=" in d and files]
    assert len(folders) == months and table.count() == loads.typed_records(read_flight_records(spark, small)).count()
