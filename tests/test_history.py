"""Version periods of flights and the export to yearly files, on made-up flights."""

from __future__ import annotations

import datetime as dt
import os

from flightlens.plans import history
from flightlens.schema import LAYOUT
from tests.rows import csv_line, records

FIRST = {"Year": "1990", "Month": "1", "DayofMonth": "2", "UniqueCarrier": "ZZ", "FlightNum": "7",
         "Origin": "AAA", "Dest": "BBB", "CRSDepTime": "800", "TailNum": ""}


def at(day: int) -> dt.datetime:
    return dt.datetime(1990, 3, day)


def test_periods_follow_changes_only(spark):
    rows = [dict(FIRST, ArrDelay="5", loaded_at=at(1)), dict(FIRST, ArrDelay="5", loaded_at=at(1)),
            dict(FIRST, ArrDelay="5", loaded_at=at(2)),  # delivered again, nothing changed
            dict(FIRST, ArrDelay="8", loaded_at=at(3)), dict(FIRST, ArrDelay="60", loaded_at=at(3)),
            dict(FIRST, ArrDelay="5", loaded_at=at(4)),  # changed back
            dict(FIRST, FlightNum="9", ArrDelay=None, loaded_at=at(2)),
            dict(FIRST, FlightNum="9", ArrDelay=None, loaded_at=at(5)),
            dict({c: c for c in LAYOUT}, loaded_at=at(1))]
    got = history.version_history(records(spark, rows))
    assert sorted((r.FlightNum, r.version, r.ArrDelay, r.valid_from, r.valid_to) for r in got.collect()) == [
        ("7", 1, "5", at(1), at(3)), ("7", 2, "8", at(3), at(4)), ("7", 3, "5", at(4), None),
        ("9", 1, None, at(2), None)]


def test_current_version_is_the_latest(spark, small):
    current = history.flight_version_history(spark, small).where("valid_to is null").select(*LAYOUT)
    latest = history.latest_versions(history.read_flight_records(spark, small)).select(*LAYOUT)
    assert current.count() == latest.count()
    assert current.exceptAll(latest).isEmpty()


def test_export_replaces_only_its_years(spark, scratch, monkeypatch):
    rows = [dict(FIRST, loaded_at=at(1)), dict(FIRST, ArrDelay="3", loaded_at=at(2)),
            dict(FIRST, FlightNum="8", TailNum="N1,2"), dict(FIRST, FlightNum="9", TailNum="N\r1"),
            dict(FIRST, Year="1991")]
    monkeypatch.setattr(history, "read_flight_records", lambda s, f: records(spark, rows))
    for name in ("1990.csv", "1989.csv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("old\n")
    got = history.export_yearly_files(spark, "unused", scratch)
    want = {("1990.csv", csv_line(dict(FIRST, ArrDelay="3"))), ("1991.csv", csv_line(dict(FIRST, Year="1991")))}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    header = ",".join(LAYOUT)
    for name, line in want:
        assert open(os.path.join(scratch, name)).read() == f"{header}\n{line}\n"
    assert open(os.path.join(scratch, "1989.csv")).read() == "old\n"
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == ["1989.csv", "1990.csv", "1991.csv"]


def test_export_of_no_flights(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "read_flight_records", lambda s, f: records(spark, []))
    assert history.export_yearly_files(spark, "unused", scratch).isEmpty()
