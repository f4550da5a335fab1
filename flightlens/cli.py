"""Command-line runner for the yearly reports and the workflow.

    python -m flightlens schedule     <input> <output> <num years> [options]
    python -m flightlens taxitime     <input> <output> <num years> [options]
    python -m flightlens cancellation <input> <output> <num years> [options]
    python -m flightlens workflow     <input> <output> <num years> [options]
    python -m flightlens query <name> <tables folder> <output> [--output-format F]
    python -m flightlens list
    python -m flightlens load-typed  <tables folder> <table path>
    python -m flightlens validate    <tables folder> <output>
    python -m flightlens split-lines <tables folder> <output>
    python -m flightlens load-new    <tables folder> <target> [--until TS]
    python -m flightlens merge-new   <tables folder> <target> [--until TS]
    python -m flightlens stream <job> <tables folder> <work> [--every "1 minute"]

``<input>`` holds yearly files ``<year>.csv`` (the default ``--format csv``)
or the loaded Parquet tables (``--format table``). Each report is written as
``key<TAB>value`` lines to ``<output>`` (``<output>/<report>/`` for the
workflow); an existing output folder is refused. Works the same under
``spark-submit``. ``query`` runs any query of the catalogue over a folder of
loaded tables and writes its result (Parquet by default; ``--output-format
csv`` or ``show``); ``list`` prints the query names. The remaining commands run
the load jobs (typed table, validation split, raw-line quarantine, incremental
load and revision merge, each one run per call) and the streaming jobs (until
the available deliveries are consumed, or continuously with ``--every``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans import reports
from flightlens.schema import AS_WRITTEN_TAXI, INTENDED_TAXI
from flightlens.session import build_session
from flightlens.sources import read_flight_records, read_yearly_csv, scan_year_range
from flightlens.sources.sinks import write_report_tsv
from flightlens.sources.tables import DEFAULT_START_YEAR


def _records(spark: SparkSession, args) -> DataFrame:
    if args.format == "csv":
        return read_yearly_csv(spark, args.input, args.num_years, args.start_year)
    return scan_year_range(read_flight_records(spark, args.input), args.num_years,
                           args.start_year)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flightlens", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["schedule", "taxitime", "cancellation", "workflow"])
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("num_years", type=int)
    p.add_argument("--start-year", type=int, default=DEFAULT_START_YEAR)
    p.add_argument("--format", choices=["csv", "table"], default="csv")
    p.add_argument("--threshold", type=int, default=15, help="on-time limit in minutes")
    p.add_argument("--top", type=int, default=3, help="rows in the top and bottom sections")
    p.add_argument("--as-written", action="store_true",
                   help="taxitime over the fields one position right of the intended ones")
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    return p


def _query_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flightlens query")
    p.add_argument("name")
    p.add_argument("folder")
    p.add_argument("output")
    p.add_argument("--output-format", choices=["parquet", "csv", "show"], default="parquet")
    p.add_argument("--master", default=None)
    return p


def run_query(argv: list[str], spark: SparkSession | None = None) -> list[str]:
    """Run one catalogue query and write (or show) its result."""
    from flightlens.plans.catalog import catalog

    args = _query_parser().parse_args(argv)
    queries = catalog()
    if args.name not in queries:
        raise SystemExit(f"unknown query {args.name!r}; see 'python -m flightlens list'")
    spark = spark or build_session(args.master, app_name=f"flightlens-{args.name}")
    result = queries[args.name](spark, args.folder)
    if args.output_format == "show":
        result.show(50, truncate=False)
        return []
    writer = result.write.mode("errorifexists")
    if args.output_format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return [args.output]


STREAMS = {
    "on_time_by_carrier": ("on_time_by_carrier_stream", "table"),
    "cancellations_by_code": ("cancellations_by_code_stream", "table"),
    "taxi_by_airport": ("taxi_by_airport_stream", "table"),
    "latest_flight_version": (None, "upsert"),
    "late_row_alerts": ("late_row_alerts_stream", "append"),
    "daily_counts": ("daily_counts_stream", "append"),
}


def run_job(command: str, argv: list[str], spark: SparkSession | None = None) -> list[str]:
    """Run one load or streaming job."""
    from flightlens.plans import loads, quality
    from flightlens.streaming import jobs

    p = argparse.ArgumentParser(prog=f"flightlens {command}")
    if command == "stream":
        p.add_argument("job", choices=sorted(STREAMS))
    p.add_argument("folder")
    p.add_argument("target")
    p.add_argument("--until", default=None, help="load deliveries up to this loaded_at")
    p.add_argument("--every", default=None, help="stream continuously with this trigger interval")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = spark or build_session(args.master, app_name=f"flightlens-{command}")
    if command == "load-typed":
        loads.typed_flight_table(spark, args.folder, args.target)
        return [args.target]
    if command == "validate":
        quality.validate_flight_records(spark, args.folder, args.target)
        return [f"{args.target}/outcome={x}" for x in ("flights", "quarantine")]
    if command == "split-lines":
        quality.quarantine_bad_lines(spark, args.folder, args.target)
        return [f"{args.target}/outcome={x}" for x in ("quarantine", "parsed")]
    if command in ("load-new", "merge-new"):
        records = read_flight_records(spark, args.folder)
        run = (loads.load_new_arrivals if command == "load-new" else loads.merge_new_deliveries)
        done = run(spark, records, args.target, until=args.until)
        return [f"run {done['run']}: {done['rows']} rows up to {done['mark']}"] if done else []
    builder, mode = STREAMS[args.job]
    source = jobs.record_stream(spark, args.folder)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if mode == "upsert":
        query = jobs.start_latest_flight_version(spark, source, args.target, trigger)
    elif mode == "table":
        query = jobs.start_running_table(getattr(jobs, builder)(source), args.target, trigger)
    else:
        query = jobs.start_appending(getattr(jobs, builder)(source), args.target, trigger)
    query.awaitTermination()
    return [f"{args.target}/table"]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[str]:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["list"]:
        from flightlens.plans.catalog import catalog
        return list(catalog())
    if argv[:1] == ["query"]:
        return run_query(argv[1:], spark)
    if argv[:1] and argv[0] in ("load-typed", "validate", "split-lines", "load-new",
                                "merge-new", "stream"):
        return run_job(argv[0], argv[1:], spark)
    args = _parser().parse_args(argv)
    spark = spark or build_session(args.master, app_name=f"flightlens-{args.job}")
    records = _records(spark, args)
    if args.job == "workflow":
        return reports.write_all_reports(records, args.output, args.threshold, args.top)
    if args.job == "schedule":
        report = reports.on_time_report_from(records, args.threshold, args.top)
    elif args.job == "taxitime":
        pairs = AS_WRITTEN_TAXI if args.as_written else INTENDED_TAXI
        report = reports.taxi_time_report_from(records, pairs, args.top)
    else:
        report = reports.cancellation_report_from(records)
    write_report_tsv(report, args.output)
    return [args.output]


def run() -> int:
    """Console entry: run, print what was written, exit 0."""
    for line in main(sys.argv[1:]):
        print(line)
    return 0


if __name__ == "__main__":
    sys.exit(run())
