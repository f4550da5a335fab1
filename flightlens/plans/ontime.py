"""On-time performance queries.

A flight is on time when ArrDelay + DepDelay <= 15 minutes. The base rows of
every query here have Year, UniqueCarrier, ArrDelay and DepDelay present
(not 'NA', not a header word); the strict queries fail on a delay that is not
a 32-bit integer, the others skip such rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.flights import ON_TIME_THRESHOLD, on_time, on_time_base
from flightlens.functions.text import int32_or_null
from flightlens.operators.aggregate import rate_by
from flightlens.operators.joins import join_lookup
from flightlens.operators.ranking import extremes_within, rank_by_metric
from flightlens.plans.reports import on_time_rates_strict
from flightlens.sources.tables import read_carrier_codes, read_flight_records


def on_time_base_rows(records: DataFrame, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Base rows with typed helpers: ``carrier``, ``year`` (int or null) and
    ``on_time`` (0/1). Rows whose delays are not integer text are skipped."""
    arr = int32_or_null("ArrDelay")
    dep = int32_or_null("DepDelay")
    return (records.where(on_time_base())
            .withColumns({"carrier": F.col("UniqueCarrier"),
                          "year": int32_or_null("Year"),
                          "on_time": on_time(arr, dep, threshold)}))


def on_time_rates(records: DataFrame, keys: Sequence[str | Column],
                  names: Sequence[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """``keys`` + flights, on_time_flights, on_time_rate over base rows,
    optionally restricted by ``where`` (evaluated on base rows)."""
    base = on_time_base_rows(records)
    if where is not None:
        base = base.where(where)
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if names:
        cols = [c.alias(n) for c, n in zip(cols, names)]
    out_names = list(names) if names else [k for k in keys]
    return rate_by(base.select(*cols, "on_time"), out_names)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder)


# ---------------------------------------------------------------- strict, pooled

def on_time_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, on-time flights and on-time rate per carrier over all years.
    Fails when a guarded delay is not a 32-bit integer."""
    return on_time_rates_strict(_records(spark, folder))


def carrier_on_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every carrier numbered by on-time rate, best first, ties by carrier code."""
    ranked = rank_by_metric(on_time_rates_strict(_records(spark, folder)),
                            "carrier", "on_time_rate")
    return ranked.select("pos", F.col("key").alias("carrier"),
                         F.col("value").alias("on_time_rate"))


# ---------------------------------------------------------------- by dimension

def on_time_rate_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per carrier and year, for trend lines."""
    r = _records(spark, folder)
    return on_time_rates(r, ["year", "carrier"], where=F.col("year").isNotNull())


def on_time_rate_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per carrier and calendar month of each year."""
    month = int32_or_null("Month")
    r = _records(spark, folder)
    return on_time_rates(r, ["year", month, "carrier"], ["year", "month", "carrier"],
                         where=F.col("year").isNotNull() & month.isNotNull())


def on_time_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per directed origin-destination route over all years."""
    return on_time_rates(_records(spark, folder), ["Origin", "Dest"], ["origin", "dest"])


def on_time_rate_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per departure airport over all years."""
    return on_time_rates(_records(spark, folder), ["Origin"], ["origin"])


def on_time_rate_by_dep_hour(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate by scheduled departure hour (hhmm divided by 100; 2400 is 24)."""
    dep = int32_or_null("CRSDepTime")
    hour = F.floor(dep / 100).cast("int")
    return on_time_rates(_records(spark, folder), [hour], ["hour"], where=dep.isNotNull())


def on_time_rate_by_origin_hour(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per departure airport and scheduled departure hour, for
    congestion heat maps."""
    dep = int32_or_null("CRSDepTime")
    hour = F.floor(dep / 100).cast("int")
    return on_time_rates(_records(spark, folder), ["Origin", hour], ["origin", "hour"],
                         where=dep.isNotNull())


def on_time_rate_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate by day of week (1 = Monday)."""
    dow = int32_or_null("DayOfWeek")
    return on_time_rates(_records(spark, folder), [dow], ["day_of_week"],
                         where=dow.isNotNull())


def on_time_rate_by_distance_band(spark: SparkSession, folder: str,
                                  band_miles: int = 500) -> DataFrame:
    """On-time rate by flight distance in bands of ``band_miles`` (lower bound)."""
    dist = int32_or_null("Distance")
    band = (F.floor(dist / band_miles) * band_miles).cast("int")
    return on_time_rates(_records(spark, folder), [band], ["band"], where=dist.isNotNull())


# ---------------------------------------------------------------- multi-level

def on_time_rollup_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (carrier, year), carrier subtotals and a grand total in one
    result, labelled by ``level``. One ROLLUP aggregation, one shuffle."""
    base = on_time_base_rows(_records(spark, folder)).where(F.col("year").isNotNull())
    agg = (base.rollup("carrier", "year")
           .agg(F.count(F.lit(1)).alias("flights"),
                F.sum("on_time").cast("long").alias("on_time_flights"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "carrier_year")
             .when(F.col("_g") == 1, "carrier").otherwise("all"))
    return agg.select(level.alias("level"), "carrier", "year", "flights", "on_time_flights",
                      (F.col("on_time_flights") / F.col("flights")).alias("on_time_rate"))


def _yearly_rates(records: DataFrame) -> DataFrame:
    return on_time_rates(records, ["year", "carrier"], where=F.col("year").isNotNull())


def on_time_extremes_by_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per year, the ``k`` most and ``k`` least punctual carriers."""
    rates = _yearly_rates(_records(spark, folder))
    ext = extremes_within(rates, ["year"], "carrier", "on_time_rate", k)
    return ext.select("year", "section", "pos", "carrier", "on_time_rate")


def _previous_year(col: str, year: str = "year", carrier: str = "carrier") -> Column:
    """``col`` of the same carrier in the previous calendar year, or null when
    the carrier has no row for that year. A lag over the carrier's yearly rows
    (a handful per carrier), so the yearly rates are computed once."""
    w = Window.partitionBy(carrier).orderBy(year)
    return F.when(F.lag(year).over(w) == F.col(year) - 1, F.lag(col).over(w))


def carrier_rank_change_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's punctuality rank within its year and the move since the
    previous calendar year (positive = improved)."""
    rates = _yearly_rates(_records(spark, folder))
    w = Window.partitionBy("year").orderBy(F.col("on_time_rate").desc(), F.col("carrier"))
    ranked = rates.select("year", "carrier", "on_time_rate",
                          F.row_number().over(w).cast("int").alias("rank"))
    out = ranked.withColumn("prev_rank", _previous_year("rank").cast("int"))
    return out.select("year", "carrier", "on_time_rate", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def year_over_year_on_time_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's on-time rate against its rate in the previous calendar year."""
    rates = _yearly_rates(_records(spark, folder)).select("year", "carrier", "on_time_rate")
    out = rates.withColumn("prev_rate", _previous_year("on_time_rate"))
    return out.select("year", "carrier", "on_time_rate", "prev_rate",
                      (F.col("on_time_rate") - F.col("prev_rate")).alias("change"))


def rolling_12_month_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month on-time rate per carrier for every month in which
    it flew; months without flights count as zero."""
    month = int32_or_null("Month")
    base = (on_time_base_rows(_records(spark, folder))
            .where(F.col("year").isNotNull() & month.between(1, 12))
            .withColumn("month", month))
    monthly = (base.groupBy("carrier", "year", "month")
               .agg(F.count(F.lit(1)).alias("f"), F.sum("on_time").alias("o"))
               .withColumn("_m", F.col("year").cast("long") * 12 + F.col("month") - 1))
    w = Window.partitionBy("carrier").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "year", "month", "carrier",
        F.sum("f").over(w).cast("long").alias("flights_12m"),
        (F.sum("o").over(w) / F.sum("f").over(w)).alias("on_time_rate_12m"))


def on_time_with_carrier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier on-time rates labelled with the carrier name from the code table
    (exact code match; null when the code is not listed)."""
    rates = on_time_rates(_records(spark, folder), ["carrier"])
    names = read_carrier_codes(spark, folder).select(
        F.col("Code").alias("carrier"), F.col("Description").alias("description"))
    out = join_lookup(rates, names, ["carrier"], "left")
    return out.select("carrier", "description", "flights", "on_time_flights", "on_time_rate")


__all__ = [
    "carrier_on_time_ranking", "carrier_rank_change_by_year", "on_time_base_rows",
    "on_time_extremes_by_year", "on_time_rate_by_carrier", "on_time_rate_by_carrier_month",
    "on_time_rate_by_carrier_year", "on_time_rate_by_day_of_week",
    "on_time_rate_by_dep_hour", "on_time_rate_by_distance_band", "on_time_rate_by_origin",
    "on_time_rate_by_origin_hour",
    "on_time_rate_by_route", "on_time_rates", "on_time_rollup_carrier_year",
    "on_time_with_carrier_names", "rolling_12_month_on_time",
    "year_over_year_on_time_change",
]
