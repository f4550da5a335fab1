"""The building blocks of the yearly reports, each applied to the whole
records table, for inspecting what a step keeps or produces: projection by
position, header and missing-value guards, the cancellation filter, the
on-time flag, strict and lenient casts, the taxi unpivot, and the ranking
steps that shape a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.flights import ON_TIME_FIELDS, not_header
from flightlens.operators import prepare, ranking
from flightlens.plans.reports import on_time_rates_strict, taxi_means_from
from flightlens.sources.tables import read_flight_records

# Field positions the on-time report reads: Year, UniqueCarrier, ArrDelay, DepDelay.
ON_TIME_POSITIONS = [0, 8, 14, 15]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder)


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the on-time report reads, chosen by position."""
    return prepare.project_fields(_records(spark, folder), ON_TIME_POSITIONS)


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records without repeated header lines (any on-time field equal to its name)."""
    return prepare.drop_header_rows(_records(spark, folder), ON_TIME_FIELDS)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose on-time fields are all present (not 'NA', not null)."""
    return prepare.drop_missing(_records(spark, folder), ON_TIME_FIELDS)


def cancelled_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Records that count as cancellations: flag exactly '1' and a reason code."""
    return prepare.cancelled_with_reason(_records(spark, folder))


def flag_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """``(UniqueCarrier, on_time)`` for every guarded record; fails on a delay
    that is not a 32-bit integer."""
    return prepare.flag_on_time(_records(spark, folder))


def cast_int_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded on-time fields with both delays as 32-bit integers (fails on junk)."""
    r = prepare.drop_missing(prepare.drop_header_rows(_records(spark, folder), ON_TIME_FIELDS),
                             ON_TIME_FIELDS)
    return prepare.cast_int_strict(r.select(*ON_TIME_FIELDS), ["ArrDelay", "DepDelay"])


def cast_double_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Departure airport and taxi-out as a double, for records whose taxi-out
    text is a decimal number."""
    r = _records(spark, folder).where(not_header()).select("Origin", "TaxiOut")
    return prepare.cast_double_or_drop(r, "TaxiOut")


def unpivot_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header record unpivoted into its (origin, taxi-out) and
    (destination, taxi-in) observations, without the missing-value guard."""
    return prepare.unpivot_taxi(_records(spark, folder).where(not_header()))


def rank_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, key, value)``: carriers by on-time rate, best first."""
    return ranking.rank_by_metric(on_time_rates_strict(_records(spark, folder)),
                                  "carrier", "on_time_rate")


def top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most punctual carriers over all years."""
    return ranking.top_k(on_time_rates_strict(_records(spark, folder)), "carrier",
                         "on_time_rate", k)


def bottom_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` least punctual carriers over all years, lowest last."""
    return ranking.bottom_k(on_time_rates_strict(_records(spark, folder)), "carrier",
                            "on_time_rate", k)


def list_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, key, value)``: airports in code order with their pooled mean taxi time."""
    return ranking.list_by_key(taxi_means_from(_records(spark, folder)), "airport", "mean_taxi")


def concat_sections(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The on-time sections over all years, appended with duplicates kept. The
    carrier rates (one row per carrier) are kept in memory so the three sections
    share one pass over the records."""
    rates = on_time_rates_strict(_records(spark, folder)).persist()
    return ranking.concat_sections(
        ("all", ranking.rank_by_metric(rates, "carrier", "on_time_rate")),
        ("top", ranking.top_k(rates, "carrier", "on_time_rate", k)),
        ("bottom", ranking.bottom_k(rates, "carrier", "on_time_rate", k)))
