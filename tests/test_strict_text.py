"""Number texts and line ends that a lenient pattern would let through."""

from __future__ import annotations

from flightlens.functions.text import decimal_or_null, int32_or_null
from flightlens.plans import cancellations
from flightlens.sources.lines import strip_cr
from tests.rows import records


def test_line_breaks_are_not_part_of_a_number(spark):
    texts = spark.createDataFrame([("7",), ("7\r",), ("7\n",), ("+7",)], "t string")
    rows = texts.select(int32_or_null("t"), decimal_or_null("t")).collect()
    assert [tuple(r) for r in rows] == [(7, 7.0), (None, None), (None, None), (7, 7.0)]


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "t string")
    assert [r[0] for r in lines.select(strip_cr(lines["t"])).collect()] == ["a\r", "a", "a"]


def test_delays_beyond_32_bits_are_skipped(spark, monkeypatch):
    # Made-up delays.
    rows = [{"UniqueCarrier": "ZZ", "Origin": "AAA", "Dest": "BBB", "ArrDelay": d} for d in ("4", "99999999999", "NA", "")]
    monkeypatch.setattr(cancellations, "read_flight_records", lambda s, f: records(spark, rows))
    assert [tuple(r) for r in cancellations.arrival_delay_histogram_by_carrier(spark, "x").collect()] == [("ZZ", 0, 1)]
    assert cancellations.median_arrival_delay_by_carrier(spark, "x").first()["flights"] == 1
    assert cancellations.route_delay_percentiles(spark, "x").first()["flights"] == 1
