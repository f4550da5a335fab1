"""One qualifying row with one change at a time: how each report reacts."""

from __future__ import annotations

import os

import pytest

from flightlens.plans.reports import (
    cancellation_report_from,
    on_time_report_from,
    taxi_means_from,
)
from flightlens.sources import read_positional_csv
from tests.rows import GOLDEN_COLUMNS, records

# Made-up base row that qualifies for all three reports.
BASE = dict(zip(GOLDEN_COLUMNS, "1988,AA,1,2,JFK,LAX,2475,8,30,1,A".split(",")))


def one(spark, **change):
    return records(spark, [dict(BASE, **change)])


def on_time_keys(df):
    return {r["key"]: r["value"] for r in on_time_report_from(df).collect() if r["section"] == "all"}


def taxi(df):
    return {r["airport"]: (r["observations"], r["mean_taxi"]) for r in taxi_means_from(df).collect()}


def leader(df):
    r = cancellation_report_from(df).first()
    return (r["key"], r["value"])


def test_base_row_counts_everywhere(spark):
    df = one(spark)
    assert on_time_keys(df) == {"AA": 1.0}
    assert taxi(df) == {"JFK": (1, 30.0), "LAX": (1, 8.0)}
    assert leader(df) == ("A", 1)


def test_year_na_counts_only_for_cancellations(spark):
    df = one(spark, Year="NA")
    assert on_time_keys(df) == {}
    assert taxi(df) == {}
    assert leader(df) == ("A", 1)


def test_carrier_na_and_empty(spark):
    assert on_time_keys(one(spark, UniqueCarrier="NA")) == {}
    assert on_time_keys(one(spark, UniqueCarrier="")) == {"": 1.0}


@pytest.mark.parametrize("bad", ["", "5.0", " 5", "99999999999"])
def test_non_integer_delay_fails_the_report(spark, bad):
    with pytest.raises(Exception):
        on_time_report_from(one(spark, ArrDelay=bad)).collect()


def test_signed_delay_and_guarded_junk(spark):
    assert on_time_keys(one(spark, ArrDelay="+5")) == {"AA": 1.0}
    assert on_time_keys(one(spark, ArrDelay="+14")) == {"AA": 0.0}
    assert on_time_keys(one(spark, ArrDelay="x", DepDelay="NA")) == {}


def test_taxi_missing_and_junk(spark):
    assert taxi(one(spark, TaxiOut="NA")) == {}
    assert taxi(one(spark, TaxiOut="")) == {"LAX": (1, 8.0)}
    assert taxi(one(spark, TaxiOut="x")) == {"LAX": (1, 8.0)}
    assert taxi(one(spark, TaxiOut="-3")) == {"JFK": (1, -3.0), "LAX": (1, 8.0)}


def test_missing_destination_keeps_key_na(spark):
    assert taxi(one(spark, Dest="NA")) == {"JFK": (1, 30.0), "NA": (1, 8.0)}


def test_cancelled_flag_is_exact_text(spark):
    assert leader(one(spark, Cancelled="1.0")) == ("", 0)
    assert leader(one(spark, Cancelled="01")) == ("", 0)
    assert leader(one(spark, CancellationCode="Z")) == ("Z", 1)
    assert leader(one(spark, CancellationCode="")) == ("", 0)


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def base_line(**change):
    from tests.rows import csv_line
    return csv_line(dict(BASE, **change))


def test_quoted_comma_shifts_fields(spark, scratch):
    # A made-up tail number with a comma inside quotes shifts every later field.
    line = base_line(TailNum='"N1,X"')
    path = write_lines(scratch, "1988.csv", [line])
    df = read_positional_csv(spark, [path])
    row = df.first()
    assert row["TailNum"] == '"N1' and row["ActualElapsedTime"] == 'X"'
    assert row["ArrDelay"] is None


def test_blank_and_short_lines_are_skipped(spark, scratch):
    short = ",".join(base_line().split(",")[:22])
    path = write_lines(scratch, "1988.csv", [base_line(), "", short])
    df = read_positional_csv(spark, [path])
    assert df.count() == 2
    assert leader(df) == ("A", 1)
    assert df.where("CancellationCode = ''").count() == 1
