"""The command-line runner over yearly CSV files, as the original jobs ran."""

from __future__ import annotations

import os

import pytest

from flightlens.cli import main
from tests.test_golden import R1_TWO_YEARS, R2_INTENDED, write_golden_csv


def read_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                lines += fh.read().splitlines()
    return lines


def expected(sections):
    return [f"{k}\t{v}" for s in ("all", "top", "bottom") for k, v in sections[s]]


def test_schedule_job(spark, scratch):
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    write_golden_csv(src)
    out = os.path.join(scratch, "schedule")
    main(["schedule", src, out, "2"], spark=spark)
    assert read_lines(out) == expected(R1_TWO_YEARS)
    with pytest.raises(Exception):
        main(["schedule", src, out, "2"], spark=spark)


def test_workflow_job(spark, scratch):
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    write_golden_csv(src)
    out = os.path.join(scratch, "out")
    written = main(["workflow", src, out, "2"], spark=spark)
    assert [os.path.basename(p) for p in written] == ["schedule", "taxitime", "cancellation"]
    assert read_lines(written[0]) == expected(R1_TWO_YEARS)
    assert read_lines(written[1]) == expected(R2_INTENDED)
    assert read_lines(written[2]) == ["A\t2"]


def test_missing_year_fails(spark, scratch):
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    write_golden_csv(src)
    with pytest.raises(Exception):
        main(["cancellation", src, os.path.join(scratch, "c"), "3"], spark=spark)


def test_workflow_stops_before_writing_on_a_bad_delay(spark, scratch):
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    write_golden_csv(src)
    # A made-up line whose padded delay cannot be read as an integer.
    from tests.rows import csv_line
    with open(os.path.join(src, "1988.csv"), "a") as fh:
        fh.write(csv_line({"Year": "1988", "UniqueCarrier": "AA", "ArrDelay": " 7",
                           "DepDelay": "1"}) + "\n")
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        main(["workflow", src, out, "2"], spark=spark)
    assert not os.path.exists(os.path.join(out, "schedule"))


def test_load_and_stream_commands(spark, small, scratch):
    typed = os.path.join(scratch, "typed")
    assert main(["load-typed", small, typed], spark=spark) == [typed]
    target = os.path.join(scratch, "inc")
    first = main(["load-new", small, target, "--until", "1990-01-01 00:00:00"], spark=spark)
    assert first and first[0].startswith("run 1:")
    assert main(["load-new", small, target], spark=spark)[0].startswith("run 2:")
    assert main(["load-new", small, target], spark=spark) == []
    work = os.path.join(scratch, "stream")
    assert main(["stream", "cancellations_by_code", small, work], spark=spark) == [f"{work}/table"]
    from flightlens.plans.cancellations import cancellations_by_code
    assert sorted(tuple(r) for r in spark.read.parquet(f"{work}/table").collect()) == \
        sorted(tuple(r) for r in cancellations_by_code(spark, small).collect())
