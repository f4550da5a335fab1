"""Physical plans: partial aggregation before the shuffle, pruned scans,
pushed filters, and no Python in the report plans."""

from __future__ import annotations

import contextlib
import io
import re

from flightlens.plans import cancellations, ontime, reports, taxi


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_aggregate_partially_before_shuffle(spark, small):
    for df in (reports.on_time_report(spark, small), reports.taxi_time_report(spark, small),
               reports.cancellation_report(spark, small)):
        text = formatted(df)
        assert "partial_" in text
        assert "Exchange" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = formatted(ontime.on_time_rate_by_carrier(spark, small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert set(schema.split("<")[1].rstrip(">").split(",")) == {
        "Year:string", "UniqueCarrier:string", "ArrDelay:string", "DepDelay:string"}


def test_yearly_files_are_pushed_into_the_scan(spark, small):
    text = formatted(reports.cancellation_report(spark, small))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("In(source_file" in line for line in pushed)


def test_no_python_in_report_plans(spark, small):
    for df in (reports.all_reports(spark, small), taxi.mean_taxi_by_airport(spark, small),
               cancellations.median_arrival_delay_by_carrier(spark, small)):
        text = formatted(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_all_reports_share_one_scan(spark, small):
    text = formatted(reports.all_reports(spark, small))
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1
