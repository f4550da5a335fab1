"""How records are written by outcome and how lines are split, on made-up rows."""

from __future__ import annotations
from flightlens.sources.lines import parse_lines
from tests.rows import csv_line

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_missing_values_of_a_line_are_found_at_once(spark):
    lines = spark.createDataFrame([(csv_line({"Year": "1990", "TailNum": ""}),)], "line string")
    parsed = parse_lines(lines)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("NA") <= 2
    row = parsed.first()
    assert (row.n_fields, row.Year, row.TailNum, row.Month) == (29, "1990", "", None)
