"""Consecutive legs of an aircraft's day, including a leg delivered many times."""

from __future__ import annotations

import datetime as dt

from flightlens.plans import traffic
from tests.rows import records


def legs_table(spark):
    # Made-up aircraft day: one leg repeated 2,000 times between two others,
    # plus a revised leg (same schedule, different delays).
    day = {"Year": "1995", "Month": "6", "DayofMonth": "1", "TailNum": "N9X", "Cancelled": "0",
           "UniqueCarrier": "ZZ"}
    t = dt.datetime(1995, 7, 1)
    rows = [dict(day, CRSDepTime="600", CRSArrTime="700", FlightNum="1", Origin="AAA", Dest="BBB",
                 ArrDelay="20", DepDelay="0", loaded_at=t)]
    rows += [dict(day, CRSDepTime="800", CRSArrTime="905", FlightNum="2", Origin="BBB", Dest="CCC",
                  ArrDelay="30", DepDelay="25", loaded_at=t)] * 2000
    rows += [dict(day, CRSDepTime="1000", CRSArrTime="1100", FlightNum="3", Origin="CCC",
                  Dest="AAA", ArrDelay="5", DepDelay="16", loaded_at=t)]
    rows += [dict(day, CRSDepTime="1000", CRSArrTime="1100", FlightNum="3", Origin="CCC",
                  Dest="AAA", ArrDelay="9", DepDelay="40", loaded_at=t + dt.timedelta(days=1))]
    return records(spark, rows), rows


def minutes(hhmm):
    v = int(hhmm)
    return v // 100 * 60 + v % 100


def brute_force_pairs(rows):
    order = sorted(rows, key=lambda r: (int(r["CRSDepTime"]), int(r["FlightNum"]), r["Origin"],
                                        r["Dest"], r["CRSArrTime"], r["CRSDepTime"],
                                        r["UniqueCarrier"], r["ArrDelay"], r["DepDelay"]))
    return list(zip(order, order[1:]))


def test_turnarounds_with_a_hot_leg(spark, monkeypatch):
    monkeypatch.setattr(traffic, "COPY_CHUNK", 7)
    df, rows = legs_table(spark)
    monkeypatch.setattr(traffic, "read_flight_records", lambda s, f: df)
    got = sorted((r["leg"], r["origin"], r["dest"], r["next_origin"], r["gap_minutes"],
                  r["connected"]) for r in traffic.turnaround_times(spark, "unused").collect())
    want = sorted((i + 1, a["Origin"], a["Dest"], b["Origin"],
                   minutes(b["CRSDepTime"]) - minutes(a["CRSArrTime"]), a["Dest"] == b["Origin"])
                  for i, (a, b) in enumerate(brute_force_pairs(rows)))
    assert got == want
    assert len(got) == len(rows) - 1


def test_no_flight_follows_itself(spark, monkeypatch):
    df, _ = legs_table(spark)
    monkeypatch.setattr(traffic, "read_flight_records", lambda s, f: df)
    # Three flights, of which the copies and the older version do not count.
    assert [tuple(r) for r in traffic.late_arrival_propagation_by_carrier(spark, "unused").collect()] == \
        [("ZZ", 2, 2, 2, 1.0)]
    bands = sorted(map(tuple, traffic.delay_recovery_by_turnaround(spark, "unused").collect()))
    assert bands == [(30, 1, 0, 0.0), (60, 1, 0, 0.0)]
