"""Builders for small raw-record tables written in the tests.

All flight rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from flightlens.schema import LAYOUT, RECORD_SCHEMA

GOLDEN_COLUMNS = ["Year", "UniqueCarrier", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
                  "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode"]

# A small invented fixture whose report results were worked out by hand.
GOLDEN = [
    "1987,AA,10,5,JFK,LAX,2475,NA,NA,0,NA",
    "1987,AA,10,6,LAX,JFK,2475,NA,NA,0,NA",
    "1987,UA,NA,NA,ORD,SFO,1846,NA,NA,1,NA",
    "1987,DL,30,-20,ATL,ORD,606,NA,NA,0,NA",
    "1988,AA,-5,0,JFK,LAX,2475,8,30,0,",
    "1988,UA,20,20,ORD,SFO,1846,4,20,0,",
    "1988,UA,0,0,SFO,ORD,1846,10,12,0,",
    "1988,DL,1,2,ATL,JFK,760,10,16,0,",
    "1988,WN,40,35,LAX,SFO,337,5,14,0,",
    "1988,CO,3,3,ORD,ATL,606,6,18,0,",
    "1988,CO,9,9,ATL,ORD,606,8,11,0,B",
    "1988,WN,NA,12,SFO,LAX,337,NA,25,0,",
    "1988,AA,NA,NA,JFK,ORD,740,NA,NA,1,B",
    "1988,UA,NA,NA,ORD,JFK,740,NA,NA,1,B",
    "1988,DL,NA,NA,ATL,LAX,1946,NA,NA,1,A",
    "1988,WN,NA,NA,DEN,SFO,967,0,0,1,A",
    "1988,CO,NA,NA,LAX,ATL,1946,NA,NA,1,C",
    "1988,US,NA,NA,LAX,ATL,1946,NA,NA,1,",
]


def full_row(values: dict[str, str]) -> list[str]:
    """29 layout fields, 'NA' where ``values`` has no entry."""
    return [values.get(c, "NA") for c in LAYOUT]


def golden_fields(line: str) -> dict[str, str]:
    return dict(zip(GOLDEN_COLUMNS, line.split(",")))


def header_line() -> str:
    return ",".join(LAYOUT)


def csv_line(values: dict[str, str]) -> str:
    return ",".join(full_row(values))


def records(spark, rows: list[dict[str, str]], loaded_at: dt.datetime | None = None):
    """A raw records table: each dict gives some layout fields (others 'NA');
    ``source_file`` defaults to '<Year>.csv'; ``loaded_at`` to a fixed time."""
    base = loaded_at or dt.datetime(2000, 1, 1)
    data = []
    for i, r in enumerate(rows):
        f = full_row(r)
        src = r.get("source_file") or f"{r.get('Year', '1988')}.csv"
        ts = r.get("loaded_at") or base + dt.timedelta(minutes=i)
        data.append((*f, src, ts))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def golden_records(spark, with_headers: bool = True):
    rows = [golden_fields(line) for line in GOLDEN]
    if with_headers:
        header = {c: c for c in LAYOUT}
        rows = [dict(header, source_file="1987.csv")] + rows[:4] + \
            [dict(header, source_file="1988.csv")] + rows[4:9] + \
            [dict(header, source_file="1988.csv")] + rows[9:]
    return records(spark, rows)
