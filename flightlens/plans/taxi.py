"""Taxi-time queries: pooled and per-endpoint means, monthly trends,
anomalies, states, quantiles and the values the parsers drop.

A taxi value counts when its text is a decimal number ('-3' is; '', '-' and
'NA' are not). Each flight gives up to two observations: taxi-out at its
origin and taxi-in at its destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.flights import not_header
from flightlens.functions.text import decimal_or_null, float_or_null, int32_or_null, is_decimal_text
from flightlens.operators.aggregate import pooled_mean
from flightlens.operators.joins import join_lookup
from flightlens.operators.prepare import distinct_values, taxi_observations_of
from flightlens.plans.reports import taxi_means_from
from flightlens.schema import AS_WRITTEN_TAXI, INTENDED_TAXI
from flightlens.sources.tables import read_airport_codes, read_flight_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder)


def mean_taxi_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean taxi minutes per airport over all years: taxi-out at the
    origin and taxi-in at the destination in one key space. Any text that a floating-point
    parser reads counts."""
    return pooled_mean(taxi_observations_of(_records(spark, folder), number=float_or_null))


def mean_taxi_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled mean over the fields one position right of the intended
    ones: the cancelled share per destination mixed with the mean taxi-out per
    distance text."""
    return taxi_means_from(_records(spark, folder), AS_WRITTEN_TAXI)


def taxi_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight unpivoted into its taxi-out ('out', origin) and taxi-in
    ('in', destination) observations."""
    return taxi_observations_of(_records(spark, folder), INTENDED_TAXI)


def _endpoint_mean(records: DataFrame, key: str, value: str, key_name: str,
                   mean_name: str) -> DataFrame:
    obs = (records.where(not_header() & is_decimal_text(value))
           .select(F.col(key).alias(key_name), decimal_or_null(value).alias("v")))
    return pooled_mean(obs, key_name, "v", "observations", mean_name)


def mean_taxi_out_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-out minutes per departure airport."""
    return _endpoint_mean(_records(spark, folder), "Origin", "TaxiOut", "origin",
                          "mean_taxi_out")


def mean_taxi_in_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-in minutes per arrival airport."""
    return _endpoint_mean(_records(spark, folder), "Dest", "TaxiIn", "dest", "mean_taxi_in")


def taxi_out_by_airport_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean taxi-out per departure airport, to track congestion."""
    r = _records(spark, folder)
    year = int32_or_null("Year")
    month = int32_or_null("Month")
    obs = r.where(not_header() & is_decimal_text("TaxiOut") & year.isNotNull()
                  & month.isNotNull())
    return (obs.groupBy(F.col("Origin").alias("origin"), year.alias("year"),
                        month.alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg(decimal_or_null("TaxiOut")).alias("mean_taxi_out")))


def taxi_out_anomalies(spark: SparkSession, folder: str, sigmas: float = 3.0) -> DataFrame:
    """Flights whose taxi-out exceeds their origin's mean by more than
    ``sigmas`` population standard deviations.

    The per-origin statistics are one row per airport. They are kept in memory
    once (so counting them for the broadcast check does not cost a second pass
    over the flights) and joined back through a size-checked broadcast."""
    r = _records(spark, folder)
    obs = (r.where(not_header() & is_decimal_text("TaxiOut"))
           .select(F.col("Origin").alias("origin"), F.col("Year").alias("year"),
                   F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
                   F.col("UniqueCarrier").alias("carrier"),
                   F.col("FlightNum").alias("flight_num"),
                   decimal_or_null("TaxiOut").alias("taxi_out")))
    stats = obs.groupBy("origin").agg(F.avg("taxi_out").alias("origin_mean"),
                                       F.stddev_pop("taxi_out").alias("origin_sd")).persist()
    joined = join_lookup(obs, stats, ["origin"])
    return (joined.where(F.col("taxi_out") > F.col("origin_mean") + sigmas * F.col("origin_sd"))
            .select("origin", "year", "month", "day", "carrier", "flight_num", "taxi_out",
                    "origin_mean", "origin_sd"))


def taxi_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean taxi time per state; observations at airports missing from
    the code table are dropped and a null state is its own group.

    Observations are first reduced to one row per airport, so the join with
    the airport table sees a few hundred rows whatever the flight volume."""
    obs = taxi_observations_of(_records(spark, folder), INTENDED_TAXI)
    per_airport = obs.groupBy("airport").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("taxi").alias("s"))
    states = read_airport_codes(spark, folder).select(F.col("iata").alias("airport"), "state")
    joined = join_lookup(per_airport, states, ["airport"])
    return (joined.groupBy("state")
            .agg(F.count(F.lit(1)).alias("airports"),
                 F.sum("n").cast("long").alias("observations"),
                 (F.sum("s") / F.sum("n")).alias("mean_taxi")))


def approx_taxi_out_quantiles_by_origin(spark: SparkSession, folder: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of taxi-out per departure airport
    from mergeable quantile sketches (rank error about n / ``accuracy``)."""
    r = _records(spark, folder)
    obs = r.where(not_header() & is_decimal_text("TaxiOut")).select(
        F.col("Origin").alias("origin"), decimal_or_null("TaxiOut").alias("t"))
    q = F.percentile_approx("t", [0.5, 0.9], accuracy)
    return (obs.groupBy("origin").agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
            .select("origin", "observations", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def taxi_unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi texts (other than 'NA') that are not decimal numbers and so are
    silently dropped by the taxi reports, with how many rows hold each."""
    r = _records(spark, folder).where(not_header())
    pairs = r.select(F.inline(F.array(
        F.struct(F.lit("TaxiIn").alias("field"), F.col("TaxiIn").alias("value")),
        F.struct(F.lit("TaxiOut").alias("field"), F.col("TaxiOut").alias("value")))))
    bad = pairs.where(F.col("value").isNotNull() & (F.col("value") != "NA")
                      & ~is_decimal_text("value"))
    return bad.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def taxi_out_distinct_values(spark: SparkSession, folder: str,
                             source_file: str = "1996.csv") -> DataFrame:
    """Distinct taxi-out texts of one yearly file ('NA' shown once as null)."""
    r = _records(spark, folder).where(F.col("source_file") == source_file)
    r = r.where(~F.col("TaxiOut").eqNullSafe(F.lit("TaxiOut")))
    return distinct_values(r, "TaxiOut")
