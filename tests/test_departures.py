"""Alerts for overdue departures, over made-up gate messages that come in several deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flightlens.streaming.departures import MESSAGE_SCHEMA, raise_overdue_alerts

DAY = dt.datetime(2001, 3, 1)


def at(clock: str) -> dt.datetime:
    return DAY + dt.timedelta(hours=int(clock[:2]), minutes=int(clock[2:]))


@pytest.fixture
def gate(spark, scratch):
    """Delivers ``(kind, leg, due, sent)`` messages and returns the alerts so far."""
    def deliver(*messages):
        rows = [(kind, leg, "N1", "JFK", due and at(due), at(sent).replace(tzinfo=dt.timezone.utc)) for kind, leg, due, sent in messages]
        path = os.path.join(scratch, "messages")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        found = raise_overdue_alerts(spark, path, os.path.join(scratch, "work")).collect()
        assert all(r["alert_utc"] - r["due_utc"] == dt.timedelta(hours=1) and r["tail_num"] == "N1" for r in found)
        return sorted(r["leg_id"] for r in found)
    return deliver


def test_alerts_come_when_the_hour_has_passed(gate):
    assert gate(("left", 1, "1000", "0955"), ("planned", 1, "1000", "1000"),   # left early
                ("planned", 2, "1000", "1000"), ("planned", 3, "1005", "1005"),
                ("left", 4, "1300", "1010")) == []                            # hours before it is due
    assert gate(("left", 2, "1000", "1100"), ("clock", None, None, "1101")) == []  # exactly an hour late
    assert gate(("clock", None, None, "1107")) == [3]                         # without waiting for it to leave
    assert gate(("left", 3, "1005", "1130")) == [3]
    assert gate(("planned", 4, "1300", "1300"), ("planned", 5, "1300", "1300"), ("planned", 5, "1300", "1300"),
                ("left", 5, "1300", "1401"), ("clock", None, None, "1500")) == [3, 5]
    assert gate(("clock", None, None, "1600")) == [3, 5]


def test_no_legs_no_alerts(gate):
    assert gate(("clock", None, None, "1000")) == []
