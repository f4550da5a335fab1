"""Cancellation, diversion and delay-cause queries.

A cancellation counts when Cancelled is exactly '1' and its code is not 'NA',
'' or the header word. Codes are exact text: 'b' and 'B' differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.flights import not_header
from flightlens.functions.text import int32_or_null, is_int32_text, is_int_text, is_present
from flightlens.operators.aggregate import count_by, most_common, top_item_per_group
from flightlens.operators.prepare import cancelled_with_reason
from flightlens.plans.reports import cancellation_counts_from
from flightlens.schema import CAUSE_FIELDS
from flightlens.sources.tables import read_flight_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def cancellations_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per cancellation code over all years."""
    return cancellation_counts_from(_records(spark, folder))


def most_common_cancellation_code(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one row: the most common code and its count, ties to the
    smallest code, ('', 0) when there are no cancellations."""
    return most_common(cancellation_counts_from(_records(spark, folder)), "code",
                       "cancellations")


def most_common_code_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The leading cancellation code of each year and its count."""
    year = int32_or_null("Year")
    c = cancelled_with_reason(_records(spark, folder).where(not_header() & year.isNotNull()))
    counts = count_by(c.select(year.alias("year"), F.col("CancellationCode").alias("code")),
                      ["year", "code"], "cancellations")
    return top_item_per_group(counts, ["year"], "code", "cancellations")


def cancellations_by_code_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations per code and calendar month, pooled over years."""
    month = int32_or_null("Month")
    c = cancelled_with_reason(_records(spark, folder).where(not_header() & month.isNotNull()))
    return count_by(c.select(month.alias("month"), F.col("CancellationCode").alias("code")),
                    ["month", "code"], "cancellations")


def cancellation_rate_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scheduled flights cancelled, per carrier and year."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(
        not_header() & year.isNotNull() & is_present("UniqueCarrier")
        & F.col("Cancelled").isin("0", "1"))
    return (r.groupBy(year.alias("year"), F.col("UniqueCarrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _count_if(F.col("Cancelled") == "1").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


def cancellation_codes_by_carrier_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier with one column per reason code A to D,
    one for any other code text, and the total. Conditional counts in one
    aggregation, so no separate pass is needed to find the pivot values."""
    r = _records(spark, folder).where(not_header() & (F.col("Cancelled") == "1"))
    code = F.col("CancellationCode")
    named = ["A", "B", "C", "D"]
    return (r.groupBy(F.col("UniqueCarrier").alias("carrier"))
            .agg(*[_count_if(code.eqNullSafe(c)).alias(f"code_{c.lower()}") for c in named],
                 _count_if(~code.isin(*named) | code.isNull()).alias("code_other"),
                 F.count(F.lit(1)).alias("total")))


def diversion_rate_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flights diverted away from each destination airport."""
    r = _records(spark, folder).where(not_header() & F.col("Diverted").isin("0", "1"))
    return (r.groupBy(F.col("Dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _count_if(F.col("Diverted") == "1").alias("diverted"))
            .withColumn("diversion_rate", F.col("diverted") / F.col("flights")))


CAUSE_OUTPUT = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]


def delay_cause_minutes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay minutes per carrier by cause, with the late-aircraft
    share of all cause minutes (null when there are none)."""
    cond = not_header()
    for c in CAUSE_FIELDS:
        cond = cond & is_int_text(c)
    r = _records(spark, folder).where(cond)
    sums = [F.sum(F.col(c).try_cast("long")).cast("long").alias(o)
            for c, o in zip(CAUSE_FIELDS, CAUSE_OUTPUT)]
    agg = r.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("rows"), *sums)
    total = sum((F.col(o) for o in CAUSE_OUTPUT), F.lit(0))
    return agg.withColumn("late_aircraft_share",
                          F.when(total != 0, F.col("late_aircraft_min") / total))


def delay_cause_trend_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay minutes per carrier and year split by cause, over rows
    whose five cause fields are integer text, to follow shifts in the cause mix."""
    year = int32_or_null("Year")
    cond = not_header() & year.isNotNull()
    for c in CAUSE_FIELDS:
        cond = cond & is_int_text(c)
    r = _records(spark, folder).where(cond)
    sums = [F.sum(F.col(c).try_cast("long")).cast("long").alias(o)
            for c, o in zip(CAUSE_FIELDS, CAUSE_OUTPUT)]
    return r.groupBy(F.col("UniqueCarrier").alias("carrier"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), *sums)


def arrival_delay_histogram_by_carrier(spark: SparkSession, folder: str,
                                       width: int = 15) -> DataFrame:
    """Rows per carrier and arrival-delay bucket of ``width`` minutes
    (bucket = lower bound; -1 falls in -15)."""
    r = _records(spark, folder).where(not_header() & is_present("UniqueCarrier")
                                      & is_int32_text("ArrDelay"))
    d = F.col("ArrDelay").try_cast("long")
    bucket = (F.floor(d / width) * width).cast("int")
    return count_by(r.select(F.col("UniqueCarrier").alias("carrier"), bucket.alias("bucket")),
                    ["carrier", "bucket"], "rows")


def median_arrival_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median (mean of the two middle values when n is even) and 90th
    percentile (value at position ceil(0.9 n)) of arrival delay per carrier.

    Spark's exact percentiles keep a count per distinct value, so memory
    grows with the number of distinct delays, not with rows."""
    r = _records(spark, folder).where(not_header() & is_present("UniqueCarrier")
                                      & is_int32_text("ArrDelay"))
    d = F.col("ArrDelay").try_cast("long")
    return (r.groupBy(F.col("UniqueCarrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.percentile(d, 0.5).alias("median_arr_delay"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY try_cast(ArrDelay AS BIGINT))")
                 .alias("p90"))
            .select("carrier", "flights", "median_arr_delay",
                    F.col("p90").cast("int").alias("p90_arr_delay")))


def route_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile (value at position ceil(0.9 n)) of
    arrival delay per directed route, over rows whose arrival delay is a 32-bit
    integer. Memory per route grows with its distinct delays, not its rows."""
    r = _records(spark, folder).where(not_header() & is_int32_text("ArrDelay"))
    d = F.col("ArrDelay").try_cast("long")
    return (r.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.percentile(d, 0.5).alias("median_arr_delay"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY try_cast(ArrDelay AS BIGINT))")
                 .alias("p90"))
            .select("origin", "dest", "flights", "median_arr_delay",
                    F.col("p90").cast("int").alias("p90_arr_delay")))
