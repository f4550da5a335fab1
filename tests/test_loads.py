"""Incremental loads: runs by arrival, restarts after a stop, idempotent upserts
and partition-scoped rewrites of the typed table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flightlens.plans import loads
from flightlens.schema import LAYOUT
from flightlens.sources.tables import read_flight_records
from tests.compare import same_rows, spark_rows


def cutoffs(records, parts=3):
    """Delivery times that split the records into ``parts`` runs."""
    times = sorted({r[0] for r in records.select(F.col("loaded_at").cast("string")).collect()})
    step = max(1, len(times) // parts)
    return [times[i] for i in range(step, len(times), step)][: parts - 1]


def test_incremental_runs_equal_one_full_load(spark, small, scratch):
    records = read_flight_records(spark, small)
    target = os.path.join(scratch, "inc")
    marks = cutoffs(records)
    for until in marks:
        assert loads.load_new_arrivals(spark, records, target, until=until) is not None
    last = loads.load_new_arrivals(spark, records, target)
    assert last is not None
    assert loads.load_new_arrivals(spark, records, target) is None
    runs = loads.committed_runs(spark, target)
    assert [r["run"] for r in runs] == list(range(1, len(marks) + 2))
    got = spark_rows(loads.read_loaded(spark, target))
    want = spark_rows(loads.typed_records(records))
    assert same_rows(got, want) is None


def test_stopped_run_is_redone_without_duplicates(spark, small, scratch):
    records = read_flight_records(spark, small)
    target = os.path.join(scratch, "inc")
    first = cutoffs(records)[0]
    loads.load_new_arrivals(spark, records, target, until=first)
    # A stopped second run: its data folder is written but never committed.
    partial = loads.typed_records(records).limit(5)
    partial.write.partitionBy("Year", "Month").parquet(f"{target}/data/load_run=000002")
    assert loads.read_loaded(spark, target).count() == \
        records.where(f"Year <> 'Year' AND loaded_at <= '{first}'").count()
    loads.load_new_arrivals(spark, records, target)
    got = spark_rows(loads.read_loaded(spark, target))
    assert same_rows(got, spark_rows(loads.typed_records(records))) is None


def test_equal_arrival_times_land_in_one_run(spark, scratch):
    from tests.rows import records as build
    import datetime as dt
    t = dt.datetime(2001, 5, 5, 12, 0)
    rows = [{"Year": "1990", "Month": "1", "loaded_at": t},
            {"Year": "1990", "Month": "2", "loaded_at": t},
            {"Year": "1990", "Month": "3", "loaded_at": t + dt.timedelta(seconds=1)}]
    df = build(spark, rows)
    target = os.path.join(scratch, "eq")
    first = loads.load_new_arrivals(spark, df, target, until="2001-05-05 12:00:00")
    assert first["rows"] == 2
    assert loads.load_new_arrivals(spark, df, target)["rows"] == 1


def test_merge_runs_equal_latest_versions(spark, small, scratch):
    records = read_flight_records(spark, small)
    target = os.path.join(scratch, "merge")
    for until in cutoffs(records, 4):
        loads.merge_new_deliveries(spark, records, target, until=until)
    loads.merge_new_deliveries(spark, records, target)
    got = spark_rows(loads.read_current_flights(spark, target))
    want = spark_rows(loads.latest_versions(records))
    assert same_rows(got, want) is None


def test_applying_a_delivery_twice_changes_nothing(spark, small, scratch):
    records = read_flight_records(spark, small)
    data = os.path.join(scratch, "current")
    loads.upsert_current(spark, records, data)
    once = spark_rows(loads.read_upserted(spark, data).select(*LAYOUT))
    loads.upsert_current(spark, records, data)
    loads.upsert_current(spark, records.where("Month = '3'"), data)
    twice = spark_rows(loads.read_upserted(spark, data).select(*LAYOUT))
    assert same_rows(once, twice) is None


def test_latest_version_prefers_later_delivery_then_greater_fields(spark):
    import datetime as dt
    from tests.rows import records as build
    key = {"Year": "1990", "Month": "1", "DayofMonth": "2", "UniqueCarrier": "AA",
           "FlightNum": "7", "Origin": "AAA", "Dest": "BBB", "CRSDepTime": "900"}
    t = dt.datetime(1990, 3, 1)
    rows = [dict(key, ArrDelay="5", loaded_at=t),
            dict(key, ArrDelay="9", loaded_at=t + dt.timedelta(days=1)),
            dict(key, ArrDelay="1", loaded_at=t + dt.timedelta(days=1)),
            dict(key, ArrDelay="9", loaded_at=t + dt.timedelta(days=1))]
    out = loads.latest_versions(build(spark, rows)).collect()
    assert len(out) == 1 and out[0]["ArrDelay"] == "9"


def test_reloading_a_file_replaces_its_rows_only(spark, scratch):
    from tests.rows import records as build
    path = os.path.join(scratch, "typed")
    row = lambda file, year, month, number: {"source_file": file, "Year": year, "Month": month, "FlightNum": number}
    first = [row("1990.csv", "1990", "1", "1"), row("1990.csv", "1990", "2", "2"), row("1990.csv", "NA", "1", "3"),
             row("1991.csv", "1991", "1", "4"), row("1991.csv", "NA", "1", "5")]
    loads.write_typed_flight_table(loads.typed_records(build(spark, first)), path)
    again = [row("1990.csv", "1990", "1", "6")]
    loads.write_typed_flight_table(loads.typed_records(build(spark, again)), path)
    assert sorted(r["FlightNum"] for r in loads.read_typed_flight_table(spark, path).collect()) == [4, 5, 6]


def test_a_load_stopped_before_its_commit_changes_nothing(spark, scratch):
    from tests.rows import records as build
    data = os.path.join(scratch, "current")
    flight = {"Year": "", "Month": None, "UniqueCarrier": "ZZ"}
    loads.upsert_current(spark, build(spark, [dict(flight, FlightNum="1")]), data)
    stopped = build(spark, [dict(flight, FlightNum="9")]).withColumn("part", F.lit("=|null"))
    stopped.write.partitionBy("part").parquet(f"{data}/rows/load=2")
    assert [r["FlightNum"] for r in loads.read_upserted(spark, data).collect()] == ["1"]
    loads.upsert_current(spark, build(spark, [dict(flight, FlightNum="2")]), data)
    found = [(r["Year"], r["Month"], r["FlightNum"]) for r in loads.read_upserted(spark, data).collect()]
    assert sorted(found) == [("", None, "1"), ("", None, "2")]
