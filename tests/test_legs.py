"""Legs across time zones and clock changes, on made-up legs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightlens.plans import legs

ZONES = [("NYC", "America/New_York"), ("DEN", "America/Denver"), ("PHX", "America/Phoenix")]
LEG = ("leg_id long, tail_num string, origin string, dest string, sched_out timestamp_ntz, "
       "sched_in timestamp_ntz, out_at timestamp_ntz, in_at timestamp_ntz, taxi_out int")


def t(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(f"1996-{text}")


def leg(number, origin, dest, out, into, actual_out=None, actual_in=None, tail="N1"):
    return (number, tail, origin, dest, t(out), t(into), t(actual_out), t(actual_in), None)


@pytest.fixture
def zones(spark):
    return spark.createDataFrame(ZONES, "iata string, time_zone string")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_block_times(spark, zones, session_zone):
    rows = [leg(1, "NYC", "DEN", "01-05T08:00", "01-05T10:00", "01-05T08:10:30", "01-05T10:05:00"),
            # 02:30 is skipped on 7 April and takes the winter offset
            leg(2, "NYC", "PHX", "04-07T02:30", "04-07T05:30"),
            # 01:30 occurs twice on 27 October; the first is summer time
            leg(3, "NYC", "PHX", "10-27T01:30", "10-27T03:30", "10-27T01:30", None),
            leg(4, "NYC", "???", "01-05T08:00", "01-05T10:00")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = {r.leg_id: r for r in legs.block_times(spark.createDataFrame(rows, LEG), zones).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got[1])[1:] == (t("01-05T13:00"), t("01-05T17:00"), t("01-05T13:10:30"), t("01-05T17:05"), 240, 234, -6)
    assert tuple(got[2])[1:] == (t("04-07T07:30"), t("04-07T12:30"), None, None, 300, None, None)
    assert (got[3].sched_out_utc, got[3].sched_block, got[3].actual_block) == (t("10-27T05:30"), 300, None)
    assert (got[4].sched_out_utc, got[4].sched_in_utc, got[4].sched_block) == (t("01-05T13:00"), None, None)


def test_rotation_breaks(spark, zones):
    rows = [leg(1, "NYC", "DEN", "01-05T08:00", "01-05T10:00"),
            leg(5, "DEN", "PHX", "01-05T11:00", "01-05T13:00"),
            leg(4, "DEN", "PHX", "01-05T11:00", "01-05T13:00"),  # logged twice
            leg(6, "PHX", "???", "01-05T14:00", "01-05T15:00"),  # unknown zone
            leg(7, "NYC", "DEN", "01-06T07:00", "01-06T09:00"),
            leg(8, "PHX", "DEN", "01-06T08:59:30", "01-06T10:00"),
            leg(9, "DEN", "NYC", "01-05T08:00", "01-05T13:00", tail="N2")]
    airports = spark.createDataFrame([("NYC", 0.0, 0.0), ("PHX", 0.0, 90.0)], "iata string, lat double, long double")
    got = legs.rotation_breaks(spark.createDataFrame(rows, LEG), zones, airports).orderBy("leg_id").collect()
    assert [tuple(r)[:6] for r in got] == [
        (7, "N1", dt.date(1996, 1, 6), "PHX", "NYC", 16 * 60),
        (8, "N1", dt.date(1996, 1, 6), "DEN", "PHX", -1)]
    assert got[0].gap_miles == pytest.approx(3958.8 * 3.141592653589793 / 2)
    assert got[1].gap_miles is None
