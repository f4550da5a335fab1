"""The three reports on a hand-worked fixture, from records and from CSV files."""

from __future__ import annotations

import os

import pytest

from flightlens.operators.prepare import distinct_values
from flightlens.plans import reports
from flightlens.plans.reports import (
    cancellation_counts_from,
    cancellation_report_from,
    on_time_report_from,
    taxi_time_report_from,
)
from flightlens.schema import AS_WRITTEN_TAXI
from flightlens.sources import read_yearly_csv, scan_year_range
from tests.rows import GOLDEN, csv_line, golden_fields, golden_records, header_line


def sections(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["pos"]):
        out.setdefault(r["section"], []).append((r["key"], r["value"]))
    return out


R1_TWO_YEARS = {
    "all": [("DL", 1.0), ("AA", 0.6666666666666666), ("CO", 0.5), ("UA", 0.5), ("WN", 0.0)],
    "top": [("DL", 1.0), ("AA", 0.6666666666666666), ("CO", 0.5)],
    "bottom": [("CO", 0.5), ("UA", 0.5), ("WN", 0.0)],
}
R2_INTENDED = {
    "all": [("ATL", 11.0), ("DEN", 0.0), ("JFK", 20.0), ("LAX", 11.0), ("ORD", 14.0),
            ("SFO", 5.25)],
    "top": [("JFK", 20.0), ("ORD", 14.0), ("ATL", 11.0)],
    "bottom": [("LAX", 11.0), ("SFO", 5.25), ("DEN", 0.0)],
}
R2_AS_WRITTEN = {
    "all": [("1846", 16.0), ("2475", 30.0), ("337", 19.5), ("606", 14.5), ("760", 16.0),
            ("967", 0.0), ("ATL", 0.0), ("JFK", 0.0), ("LAX", 0.0), ("ORD", 0.0),
            ("SFO", 0.3333333333333333)],
    "top": [("2475", 30.0), ("337", 19.5), ("1846", 16.0)],
    "bottom": [("JFK", 0.0), ("LAX", 0.0), ("ORD", 0.0)],
}


@pytest.fixture(scope="module")
def golden(spark):
    return golden_records(spark).cache()


def test_on_time_report_two_years(golden):
    assert sections(on_time_report_from(scan_year_range(golden, 2))) == R1_TWO_YEARS


def test_on_time_report_one_year(golden):
    got = sections(on_time_report_from(scan_year_range(golden, 1)))
    assert got == {"all": [("DL", 1.0), ("AA", 0.5)], "top": [("DL", 1.0), ("AA", 0.5)],
                   "bottom": [("DL", 1.0), ("AA", 0.5)]}


def test_taxi_report_intended(golden):
    assert sections(taxi_time_report_from(scan_year_range(golden, 2))) == R2_INTENDED


def test_taxi_report_as_written(golden):
    got = sections(taxi_time_report_from(scan_year_range(golden, 2), AS_WRITTEN_TAXI))
    assert got == R2_AS_WRITTEN


def test_taxi_report_one_year_is_empty(golden):
    assert taxi_time_report_from(scan_year_range(golden, 1)).count() == 0
    assert taxi_time_report_from(scan_year_range(golden, 1), AS_WRITTEN_TAXI).count() == 0


def test_cancellation_report(golden):
    counts = {r["code"]: r["cancellations"] for r in cancellation_counts_from(scan_year_range(golden, 2)).collect()}
    assert counts == {"A": 2, "B": 2, "C": 1}
    assert [tuple(r) for r in cancellation_report_from(scan_year_range(golden, 2)).collect()] == [("top", 1, "A", 2)]
    assert [tuple(r) for r in cancellation_report_from(scan_year_range(golden, 1)).collect()] == [("top", 1, "", 0)]


def test_missing_year_fails(golden):
    with pytest.raises(FileNotFoundError):
        scan_year_range(golden, 3)
    with pytest.raises(ValueError):
        scan_year_range(golden, 0)


def test_distinct_taxi_out_of_one_file(golden):
    rows = golden.where("source_file = '1988.csv' AND TaxiOut <> 'TaxiOut'")
    got = {r["value"] for r in distinct_values(rows, "TaxiOut").collect()}
    assert got == {"0", "11", "12", "14", "16", "18", "20", "25", "30", None}


def write_golden_csv(folder):
    by_year = {}
    for line in GOLDEN:
        f = golden_fields(line)
        by_year.setdefault(f["Year"], []).append(csv_line(f))
    for year, lines in by_year.items():
        # a header first and one repeated in the middle of the file
        body = [header_line()] + lines[:2] + [header_line()] + lines[2:]
        with open(os.path.join(folder, f"{year}.csv"), "w") as fh:
            fh.write("\n".join(body) + "\n")


def test_reports_from_csv_files(spark, scratch):
    write_golden_csv(scratch)
    flights = read_yearly_csv(spark, scratch, 2)
    assert sections(on_time_report_from(flights)) == R1_TWO_YEARS
    assert sections(taxi_time_report_from(flights)) == R2_INTENDED
    assert sections(taxi_time_report_from(flights, AS_WRITTEN_TAXI)) == R2_AS_WRITTEN
    assert [tuple(r) for r in cancellation_report_from(flights).collect()] == [("top", 1, "A", 2)]


def test_csv_scan_fails_on_missing_file(spark, scratch):
    write_golden_csv(scratch)
    with pytest.raises(Exception):
        read_yearly_csv(spark, scratch, 3).count()


def test_workflow_writes_three_folders_in_order(spark, scratch, golden, monkeypatch):
    monkeypatch.setattr(reports, "read_flight_records", lambda s, f: golden)
    written = reports.run_all_reports(spark, "unused", os.path.join(scratch, "out"), num_years=2)
    assert [os.path.basename(p) for p in written] == ["schedule", "taxitime", "cancellation"]
    with open([os.path.join(written[2], n) for n in os.listdir(written[2])
               if n.startswith("part-")][0]) as fh:
        assert fh.read() == "A\t2\n"
    with pytest.raises(Exception):
        reports.run_all_reports(spark, "unused", os.path.join(scratch, "out"), num_years=2)


def test_all_reports_from_one_scan(golden):
    from flightlens.plans.reports import all_reports_from
    rows = all_reports_from(scan_year_range(golden, 2)).collect()
    by = {}
    for r in sorted(rows, key=lambda r: r["pos"]):
        by.setdefault((r["report"], r["section"]), []).append((r["key"], r["value"]))
    for section, want in R1_TWO_YEARS.items():
        assert by[("schedule", section)] == want
    for section, want in R2_INTENDED.items():
        assert by[("taxitime", section)] == want
    assert by[("cancellation", "top")] == [("A", 2.0)]
    one = all_reports_from(scan_year_range(golden, 1)).where("report = 'cancellation'").collect()
    assert [(r["section"], r["pos"], r["key"], r["value"]) for r in one] == [("top", 1, "", 0.0)]


def test_header_csv_reader_types_and_missing(spark, scratch):
    from flightlens.sources import read_header_csv
    write_golden_csv(scratch)
    df = read_header_csv(spark, os.path.join(scratch, "1988.csv"))
    assert df.columns[:3] == ["Year", "Month", "DayofMonth"]
    # Type inference skips lines equal to the header; parsing keeps a repeated
    # one as a row whose numeric fields are null.
    rows = df.collect()
    assert len(rows) == 15
    headers = [r for r in rows if r["UniqueCarrier"] == "UniqueCarrier"]
    assert len(headers) == 1 and headers[0]["Year"] is None
    flights = [r for r in rows if r["UniqueCarrier"] != "UniqueCarrier"]
    assert {r["TaxiOut"] for r in flights} == {0, 11, 12, 14, 16, 18, 20, 25, 30, None}
