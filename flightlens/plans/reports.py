"""The three yearly reports and the workflow that runs them together.

* On-time report: carriers by on-time rate (arrival plus departure delay at
  most 15 minutes), then the best three and the worst three.
* Taxi-time report: pooled mean taxi minutes per airport listed by code,
  then the three longest and three shortest.
* Cancellation report: the most common cancellation code and its count.

Each report reads a run of consecutive yearly files chosen by file name, has the
columns ``section, pos, key, value``, and is written as ``key<TAB>value`` lines to
an output folder that must not exist yet: ``out``, or a new one in the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.flights import ON_TIME_THRESHOLD, on_time, on_time_guard
from flightlens.functions.text import decimal_or_null, is_decimal_text, is_present, strict_int
from flightlens.operators.aggregate import count_by, most_common, pooled_mean, rate_by
from flightlens.operators.prepare import (
    cancelled_with_reason,
    flag_on_time,
    taxi_guard,
    taxi_observations_of,
)
from flightlens.operators.ranking import ranked_sections
from flightlens.schema import AS_WRITTEN_TAXI, INTENDED_TAXI
from flightlens.session import new_dir
from flightlens.sources.lines import split_line, strip_cr
from flightlens.sources.sinks import write_report_tsv
from flightlens.sources.tables import (
    DEFAULT_START_YEAR,
    read_flight_lines,
    read_flight_records,
    scan_year_range,
    select_year_files,
)

DEFAULT_NUM_YEARS = 5
TOP_K = 3


# ---------------------------------------------------------------- DataFrame level

def on_time_rates_strict(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """``(carrier, flights, on_time_flights, on_time_rate)`` pooled over all
    rows; a delay that is not a 32-bit integer fails the job."""
    flags = flag_on_time(records, threshold, keys=["UniqueCarrier"], strict=True)
    return rate_by(flags.withColumnRenamed("UniqueCarrier", "carrier"), ["carrier"])


def on_time_report_from(records: DataFrame, threshold: int = ON_TIME_THRESHOLD,
                        k: int = TOP_K) -> DataFrame:
    """On-time report over already selected records: section 'all' lists
    carriers by rate descending (ties by carrier), then 'top' and 'bottom'."""
    rates = on_time_rates_strict(records, threshold)
    return ranked_sections(rates, "carrier", "on_time_rate", k)


def taxi_means_from(records: DataFrame, pairs=INTENDED_TAXI) -> DataFrame:
    """``(airport, observations, mean_taxi)``: one pooled mean per airport over
    its departure and arrival observations."""
    return pooled_mean(taxi_observations_of(records, pairs))


def taxi_time_report_from(records: DataFrame, pairs=INTENDED_TAXI, k: int = TOP_K) -> DataFrame:
    """Taxi-time report over already selected records: 'all' by airport code,
    then the ``k`` longest and ``k`` shortest means."""
    return ranked_sections(taxi_means_from(records, pairs), "airport", "mean_taxi", k,
                           all_by_key=True)


def cancellation_counts_from(records: DataFrame) -> DataFrame:
    """``(code, cancellations)`` over cancelled flights with a reason."""
    cancelled = cancelled_with_reason(records).select(F.col("CancellationCode").alias("code"))
    return count_by(cancelled, ["code"], "cancellations")


def cancellation_report_from(records: DataFrame) -> DataFrame:
    """One row ``('top', 1, code, count)`` for the most common code, ties to the
    smallest code; ``('top', 1, '', 0)`` when nothing qualifies."""
    best = most_common(cancellation_counts_from(records), "code", "cancellations")
    return best.select(F.lit("top").alias("section"), F.lit(1).cast("long").alias("pos"),
                       F.col("code").alias("key"), F.col("cancellations").alias("value"))


# ---------------------------------------------------------------- queries

def _yearly(spark: SparkSession, folder: str, start_year: int, num_years: int) -> DataFrame:
    return scan_year_range(read_flight_records(spark, folder), num_years, start_year)


def published(report: DataFrame, out: str) -> DataFrame:
    """The report, after its lines are written to ``out``. It has a row or two for each carrier,
    airport or code, which stay in memory so that the input is read once."""
    report = report.persist()
    write_report_tsv(report, out)
    return report


def on_time_report(spark: SparkSession, folder: str, start_year: int = DEFAULT_START_YEAR,
                   num_years: int = DEFAULT_NUM_YEARS, threshold: int = ON_TIME_THRESHOLD,
                   k: int = TOP_K, out: str | None = None) -> DataFrame:
    """Carriers ranked by on-time rate over consecutive yearly files, then the
    best three and the worst three."""
    report = on_time_report_from(_yearly(spark, folder, start_year, num_years), threshold, k)
    return published(report, out or new_dir(spark, "on_time_report", folder))


def taxi_time_report(spark: SparkSession, folder: str, start_year: int = DEFAULT_START_YEAR,
                     num_years: int = DEFAULT_NUM_YEARS, k: int = TOP_K,
                     out: str | None = None) -> DataFrame:
    """Pooled mean taxi minutes per airport (taxi-out at the origin, taxi-in at
    the destination), listed by code, then the three longest and shortest."""
    report = taxi_time_report_from(_yearly(spark, folder, start_year, num_years), INTENDED_TAXI, k)
    return published(report, out or new_dir(spark, "taxi_time_report", folder))


def taxi_time_report_as_written(spark: SparkSession, folder: str,
                                start_year: int = DEFAULT_START_YEAR,
                                num_years: int = DEFAULT_NUM_YEARS,
                                k: int = TOP_K, out: str | None = None) -> DataFrame:
    """The taxi-time report computed over the fields one position right of the
    intended ones: (Dest, Cancelled) and (Distance, TaxiOut). Kept to
    reproduce figures that earlier runs produced with that field mapping."""
    report = taxi_time_report_from(_yearly(spark, folder, start_year, num_years), AS_WRITTEN_TAXI, k)
    return published(report, out or new_dir(spark, "taxi_time_report_as_written", folder))


def cancellation_report(spark: SparkSession, folder: str, start_year: int = DEFAULT_START_YEAR,
                        num_years: int = DEFAULT_NUM_YEARS, out: str | None = None) -> DataFrame:
    """The most common cancellation code over consecutive yearly files and its count."""
    report = cancellation_report_from(_yearly(spark, folder, start_year, num_years))
    return published(report, out or new_dir(spark, "cancellation_report", folder))


REPORT_NAMES = ["schedule", "taxitime", "cancellation"]


def report_observations(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """One pass over the records emitting ``(report, key, v)`` observations
    for all three reports: an on-time flag per guarded flight under its
    carrier, up to two taxi values under their airports, and a 1 per
    counted cancellation under its code. A guarded delay that is not a 32-bit
    integer fails the job, as in the on-time report."""
    (k1, v1), (k2, v2) = INTENDED_TAXI
    taxi_rows = taxi_guard(INTENDED_TAXI)
    code = F.col("CancellationCode")
    counted = ((F.col("Cancelled") == "1") & is_present(code, "CancellationCode") & (code != ""))

    def item(report: str, key, value) -> F.Column:
        return F.struct(F.lit(report).alias("report"), key.alias("key"),
                        value.cast("double").alias("v"))

    items = F.array(
        F.when(on_time_guard(), item("schedule", F.col("UniqueCarrier"),
                                     on_time(strict_int("ArrDelay"), strict_int("DepDelay"),
                                             threshold))),
        F.when(taxi_rows & is_decimal_text(v1),
               item("taxitime", F.coalesce(F.col(k1), F.lit("NA")), decimal_or_null(v1))),
        F.when(taxi_rows & is_decimal_text(v2),
               item("taxitime", F.coalesce(F.col(k2), F.lit("NA")), decimal_or_null(v2))),
        F.when(counted, item("cancellation", code, F.lit(1))))
    return records.select(F.inline(F.filter(items, lambda x: x.isNotNull())))


def all_reports_from(records: DataFrame, threshold: int = ON_TIME_THRESHOLD,
                     k: int = TOP_K) -> DataFrame:
    """The three reports over the same input as one table
    ``(report, section, pos, key, value)`` with ``value`` as a double.

    All three share one scan and one shuffle: the records are expanded into
    report observations, reduced to one row per (report, key) with map-side
    combining, and only those rows are ranked, per report."""
    agg = (report_observations(records, threshold).groupBy("report", "key")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")))
    value = F.when(F.col("report") == "cancellation", F.col("n").cast("double")) \
        .otherwise(F.col("s") / F.col("n"))
    per_report = Window.partitionBy("report")
    by_value = per_report.orderBy(F.col("value").desc(), F.col("key").asc())
    by_key = per_report.orderBy(F.col("key").asc())
    # A sentinel cancellation row with count 0 ranks first only when no
    # cancellation qualifies, giving the report's ('', 0) row without a
    # second pass over the input.
    sentinel = records.sparkSession.range(1).select(
        F.lit("cancellation").alias("report"), F.lit(None).cast("string").alias("key"),
        F.lit(0.0).alias("value"))
    ranked = agg.select("report", "key", value.alias("value")).unionByName(sentinel).select(
        "report", "key", "value",
        F.row_number().over(by_value).alias("_r"),
        F.row_number().over(by_key).alias("_a"),
        F.count(F.lit(1)).over(per_report).alias("_n"))
    cut = F.col("_n") - F.least(F.col("_n"), F.lit(k))

    def entry(name: str, pos) -> F.Column:
        return F.struct(F.lit(name).alias("section"), pos.cast("long").alias("pos"))

    is_cancellation = F.col("report") == "cancellation"
    tags = F.array(
        F.when(F.col("report") == "schedule", entry("all", F.col("_r")))
        .when(F.col("report") == "taxitime", entry("all", F.col("_a"))),
        F.when(~is_cancellation & (F.col("_r") <= k), entry("top", F.col("_r"))),
        F.when(~is_cancellation & (F.col("_r") > cut), entry("bottom", F.col("_r") - cut)),
        F.when(is_cancellation & (F.col("_r") == 1), entry("top", F.lit(1))))
    sections = ranked.select("report", F.coalesce(F.col("key"), F.lit("")).alias("key"),
                             "value", F.inline(F.filter(tags, lambda t: t.isNotNull())))
    return sections.select("report", "section", "pos", "key", "value")


def write_reports(combined: DataFrame, out: str) -> list[str]:
    """Write the rows of :func:`all_reports_from` as ``key<TAB>value`` lines: schedule, then
    taxitime, then cancellation, each to ``<out>/<report>/``. An existing output folder is refused
    and the first failure stops the run, so later reports are not written. Returns the folders."""
    written = []
    for name in REPORT_NAMES:
        report = combined.where(F.col("report") == name).drop("report")
        if name == "cancellation":
            report = report.withColumn("value", F.col("value").cast("long"))
        written.append(f"{out.rstrip('/')}/{name}")
        write_report_tsv(report, written[-1])
    return written


def all_reports(spark: SparkSession, folder: str, start_year: int = DEFAULT_START_YEAR,
                num_years: int = DEFAULT_NUM_YEARS, out: str | None = None) -> DataFrame:
    """On-time, taxi-time and cancellation reports over the same yearly files, each
    written to its own folder."""
    combined = all_reports_from(_yearly(spark, folder, start_year, num_years)).persist()
    write_reports(combined, out or new_dir(spark, "all_reports", folder))
    return combined


def write_all_reports(records: DataFrame, out: str, threshold: int = ON_TIME_THRESHOLD,
                      k: int = TOP_K) -> list[str]:
    """:func:`write_reports` for already selected ``records``, which are read once: the few
    hundred rows of all three reports are kept in memory."""
    return write_reports(all_reports_from(records, threshold, k).persist(), out)


def run_all_reports(spark: SparkSession, folder: str, out: str,
                    start_year: int = DEFAULT_START_YEAR,
                    num_years: int = DEFAULT_NUM_YEARS) -> list[str]:
    """The workflow over the loaded records of consecutive yearly files: see
    :func:`write_all_reports`."""
    return write_all_reports(_yearly(spark, folder, start_year, num_years), out)


# ---------------------------------------------------------------- from raw lines

def cancellation_report_from_lines_df(lines: DataFrame) -> DataFrame:
    """The cancellation report read straight from raw file lines: one trailing
    carriage return removed, split at every comma, lines with fewer than 23
    pieces skipped, piece 21 the flag and piece 22 the code."""
    pieces = lines.select(split_line(strip_cr(F.col("line"))).alias("p"))
    flagged = pieces.where(F.size("p") >= 23).select(
        F.get(F.col("p"), 21).alias("Cancelled"),
        F.get(F.col("p"), 22).alias("CancellationCode"))
    return cancellation_report_from(flagged)


def cancellation_report_from_lines(spark: SparkSession, folder: str,
                                   start_year: int = DEFAULT_START_YEAR,
                                   num_years: int = DEFAULT_NUM_YEARS) -> DataFrame:
    """The cancellation report computed from the raw lines of consecutive
    yearly files, skipping blank and short lines without failing."""
    lines = select_year_files(read_flight_lines(spark, folder), num_years, start_year)
    return cancellation_report_from_lines_df(lines)


__all__ = [
    "all_reports", "all_reports_from", "cancellation_counts_from", "cancellation_report",
    "cancellation_report_from", "cancellation_report_from_lines",
    "cancellation_report_from_lines_df", "on_time_rates_strict",
    "on_time_report", "on_time_report_from", "run_all_reports", "taxi_means_from",
    "taxi_time_report", "taxi_time_report_as_written", "taxi_time_report_from",
]
