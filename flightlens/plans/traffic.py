"""Traffic queries: busiest airports and routes, market shares, hubs, route
counts, aircraft use, monthly volume, schedule padding and aircraft days.

Distinct counts are computed in two levels (group by the detail key, then by
the report key), so each level is an ordinary aggregation that combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.flights import hhmm_minutes, not_header
from flightlens.functions.text import (
    decimal_or_null,
    int32_or_null,
    is_decimal_text,
    is_int_text,
    is_present,
)
from flightlens.operators.aggregate import count_by
from flightlens.operators.joins import join_lookup
from flightlens.operators.versions import pack_texts, unpack_texts
from flightlens.schema import UNKNOWN_TAILS
from flightlens.plans.loads import latest_versions
from flightlens.sources.tables import read_flight_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder).where(not_header())


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def busiest_airports_by_year(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` airports of each year by departures plus arrivals, ties by code."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull())
    ends = r.select(year.alias("year"),
                    F.explode(F.array(F.col("Origin"), F.col("Dest"))).alias("airport"))
    moves = count_by(ends, ["year", "airport"], "movements")
    w = Window.partitionBy("year").orderBy(F.col("movements").desc(), F.col("airport"))
    ranked = moves.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "airport", "movements")


def busiest_routes_top10(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most flown directed routes over all years (cancelled too)."""
    routes = count_by(_records(spark, folder).select(F.col("Origin").alias("origin"),
                                                     F.col("Dest").alias("dest")),
                      ["origin", "dest"], "flights")
    best = routes.orderBy(F.col("flights").desc(), "origin", "dest").limit(top)
    w = Window.orderBy(F.col("flights").desc(), "origin", "dest")
    return best.select(F.row_number().over(w).alias("pos"), "origin", "dest", "flights")


def distinct_routes_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed routes and flights per carrier and year (flown flights)."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull() & ~F.col("Cancelled").eqNullSafe("1"))
    per_route = count_by(r.select(year.alias("year"), F.col("UniqueCarrier").alias("carrier"),
                                  "Origin", "Dest"),
                         ["year", "carrier", "Origin", "Dest"], "n")
    return per_route.groupBy("year", "carrier").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("n").cast("long").alias("flights"))


def route_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers serving each directed route per year, and its flights."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull() & ~F.col("Cancelled").eqNullSafe("1")
                                      & is_present("UniqueCarrier"))
    per_carrier = count_by(r.select(year.alias("year"), F.col("Origin").alias("origin"),
                                    F.col("Dest").alias("dest"), "UniqueCarrier"),
                           ["year", "origin", "dest", "UniqueCarrier"], "n")
    return per_carrier.groupBy("year", "origin", "dest").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("n").cast("long").alias("flights"))


def route_seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route and calendar month (pooled over years): flights and
    their ratio to the route's mean month (its flights / 12, months without
    flights counting as zero), so 1.5 means half again as busy as usual."""
    month = int32_or_null("Month")
    r = _records(spark, folder).where(month.between(1, 12))
    per = count_by(r.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                            month.alias("month")), ["origin", "dest", "month"], "flights")
    total = F.sum("flights").over(Window.partitionBy("origin", "dest"))
    return per.withColumn("seasonality_index", F.col("flights") / (total / 12.0))


def carrier_market_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's share of all flights of each year (cancelled included)."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull())
    per = count_by(r.select(year.alias("year"), F.col("UniqueCarrier").alias("carrier")),
                   ["year", "carrier"], "flights")
    total = F.sum("flights").over(Window.partitionBy("year"))
    return per.withColumn("share", F.col("flights") / total)


def carrier_main_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier, the origin it departs from most (ties to the smallest code)
    and that airport's share of its departures. The total and the arg-max come
    from one aggregation over the (carrier, origin) counts."""
    per = count_by(_records(spark, folder).select(F.col("UniqueCarrier").alias("carrier"),
                                                  F.col("Origin").alias("hub")),
                   ["carrier", "hub"], "n")
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("hub").alias("hub")))
    agg = per.groupBy("carrier").agg(F.sum("n").cast("long").alias("departures"),
                                     best.alias("_b"))
    return agg.select("carrier", F.col("_b.hub").alias("hub"), "departures",
                      (-F.col("_b.neg")).alias("hub_departures"),
                      (-F.col("_b.neg") / F.col("departures")).alias("hub_share"))


def _known_tail():
    return is_present("TailNum") & ~F.col("TailNum").isin(*UNKNOWN_TAILS)


def aircraft_utilization_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and airborne minutes per aircraft per year (flown flights)."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull() & ~F.col("Cancelled").eqNullSafe("1")
                                      & _known_tail())
    air_ok = is_int_text("AirTime")
    return (r.groupBy(year.alias("year"), F.col("TailNum").alias("tail_num"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.coalesce(F.sum(F.when(air_ok, F.col("AirTime").try_cast("long"))),
                            F.lit(0)).cast("long").alias("air_minutes"),
                 _count_if(air_ok).alias("air_rows")))


def monthly_flight_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled, cancelled and diverted flights per calendar month."""
    year = int32_or_null("Year")
    month = int32_or_null("Month")
    r = _records(spark, folder).where(year.isNotNull() & month.isNotNull())
    return (r.groupBy(year.alias("year"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _count_if(F.col("Cancelled") == "1").alias("cancelled"),
                 _count_if(F.col("Diverted") == "1").alias("diverted")))


def schedule_padding_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scheduled minus actual block time per directed route (positive when
    flights beat the schedule)."""
    r = _records(spark, folder).where(is_int_text("ActualElapsedTime")
                                      & is_int_text("CRSElapsedTime"))
    pad = F.col("CRSElapsedTime").try_cast("long") - F.col("ActualElapsedTime").try_cast("long")
    return (r.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(pad).alias("mean_padding")))


# ---------------------------------------------------------------- aircraft days

DAY_KEY = ["TailNum", "Year", "Month", "DayofMonth"]


def _flown_legs(spark: SparkSession, folder: str, need_arrival: bool,
                latest: bool = False) -> DataFrame:
    cond = (~F.col("Cancelled").eqNullSafe("1") & is_int_text("CRSDepTime")
            & is_int_text("FlightNum") & _known_tail())
    if need_arrival:
        cond = cond & is_int_text("CRSArrTime")
    records = _records(spark, folder)
    return ((latest_versions(records) if latest else records).where(cond)
            .withColumns({"_dep": F.col("CRSDepTime").try_cast("long"),
                          "_num": F.col("FlightNum").try_cast("long")}))


def aircraft_daily_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and day: legs flown, where the day started and ended, and
    how many carriers flew it. First and last legs come from min and max of
    an ordering struct, so no group is ever sorted."""
    legs = _flown_legs(spark, folder, need_arrival=False)
    order = F.struct("_dep", "_num", "Origin", "Dest")
    return (legs.groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.min(order).alias("_first"), F.max(order).alias("_last"),
                 F.count_distinct("UniqueCarrier").alias("carriers"))
            .select(F.col("TailNum").alias("tail_num"), F.col("Year").alias("year"),
                    F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
                    "legs", F.col("_first.Origin").alias("first_origin"),
                    F.col("_last.Dest").alias("last_dest"), "carriers"))


# Pairs of identical legs are generated in chunks of this many rows, so a leg
# delivered millions of times is expanded by many tasks, not one.
COPY_CHUNK = 1_000_000

LEG = ["Origin", "Dest", "CRSArrTime", "CRSDepTime"]


def _distinct_legs(legs: DataFrame) -> DataFrame:
    """Legs collapsed to one row per distinct leg of an aircraft's day with
    ``copies``, in day order with ``before`` (copies of earlier legs) and
    the next distinct leg's fields. Collapsing is an aggregation that combines
    map-side, so repeated deliveries never pile up in one window task; the
    window sees each distinct leg of an aircraft's day once. Both hold the
    texts of a day and of a leg packed, which takes less memory."""
    rows = pack_texts(legs.select(*DAY_KEY, "_dep", "_num", *LEG), DAY_KEY, "_day")
    distinct = pack_texts(rows, LEG, "_leg").groupBy("_day", "_dep", "_num", "_leg").agg(F.count(F.lit(1)).alias("copies"))
    # Legs tied on the schedule order (revisions of one flight) are ordered by
    # their remaining fields, so the pairing is deterministic.
    w = Window.partitionBy("_day").orderBy("_dep", "_num", "_leg")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    seq = distinct.select(
        "_day", "_leg", "copies",
        F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("before"),
        F.lead("_leg").over(w).alias("_next"))
    for columns, name in ((DAY_KEY, "_day"), (LEG, "_leg"), ([f"_next_{c}" for c in LEG], "_next")):
        seq = unpack_texts(seq, columns, name)
    return seq


def turnaround_times(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled ground minutes between consecutive legs of an aircraft's day
    and whether the next leg leaves from where the previous one landed.
    Identical legs are adjacent copies: each copy but the last pairs with the
    next copy, the last with the next distinct leg."""
    seq = _distinct_legs(_flown_legs(spark, folder, need_arrival=True))
    last = seq.where(F.col("_next_CRSDepTime").isNotNull()).select(
        *DAY_KEY, "Origin", "Dest", "CRSArrTime",
        (F.col("before") + F.col("copies")).alias("leg"),
        F.col("_next_Origin").alias("next_origin"), F.col("_next_CRSDepTime").alias("next_dep"))
    # Copies of one leg: rows before+1 .. before+copies-1, each followed by a copy.
    chunked = seq.where(F.col("copies") > 1).select(
        *DAY_KEY, "Origin", "Dest", "CRSArrTime", "CRSDepTime", "before", "copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 2) / COPY_CHUNK).cast("long")))
        .alias("chunk"))
    lo = F.col("before") + 1 + F.col("chunk") * COPY_CHUNK
    hi = F.least(F.col("before") + F.col("copies") - 1, lo + COPY_CHUNK - 1)
    copies = chunked.repartition("chunk", *DAY_KEY).select(
        *DAY_KEY, "Origin", "Dest", "CRSArrTime",
        F.explode(F.sequence(lo, hi)).alias("leg"),
        F.col("Origin").alias("next_origin"), F.col("CRSDepTime").alias("next_dep"))
    pairs = last.unionByName(copies)
    return pairs.select(
        F.col("TailNum").alias("tail_num"), F.col("Year").alias("year"),
        F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
        F.col("leg").cast("int"), F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"), "next_origin",
        (hhmm_minutes("next_dep") - hhmm_minutes("CRSArrTime")).cast("int").alias("gap_minutes"),
        (F.col("Dest") == F.col("next_origin")).alias("connected"))


def _next_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each flown leg with the aircraft's next leg of the day: carrier, arrival
    delay, the next leg's departure delay and the scheduled ground minutes. Only
    the latest version of a flight counts, so no flight follows itself."""
    legs = _flown_legs(spark, folder, need_arrival=True, latest=True)
    day = Window.partitionBy(*DAY_KEY).orderBy("_dep", "_num", "Origin", "Dest", "CRSArrTime",
                                               "CRSDepTime", "UniqueCarrier")
    gap = F.lead(hhmm_minutes("CRSDepTime")).over(day) - hhmm_minutes("CRSArrTime")
    return legs.select(F.col("UniqueCarrier").alias("carrier"), int32_or_null("ArrDelay").alias("arr"),
                       F.lead(int32_or_null("DepDelay")).over(day).alias("next_dep"), gap.alias("gap"))


def late_arrival_propagation_by_carrier(spark: SparkSession, folder: str,
                                        late: int = 15) -> DataFrame:
    """How often a late arrival makes the aircraft's next leg leave late.

    Legs of an aircraft's day are paired with the next leg; a pair counts under
    the carrier of the first leg when both its arrival delay and the next leg's
    departure delay are integers. ``late_in`` pairs arrived more than ``late``
    minutes late, ``late_in_late_out`` of those also left the next leg more than
    ``late`` minutes late; ``propagation_rate`` is their ratio (null without late
    arrivals)."""
    pairs = _next_legs(spark, folder).where("arr is not null and next_dep is not null")
    late_in = F.col("arr") > late
    agg = pairs.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(late_in).alias("late_in"),
        F.count_if(late_in & (F.col("next_dep") > late)).alias("late_in_late_out"))
    return agg.withColumn("propagation_rate",
                          F.when(F.col("late_in") > 0, F.col("late_in_late_out") / F.col("late_in")))


def delay_recovery_by_turnaround(spark: SparkSession, folder: str, late: int = 15,
                                 band_minutes: int = 30) -> DataFrame:
    """For legs that arrived more than ``late`` minutes late, the share whose
    aircraft's next leg still left within ``late`` minutes, by scheduled ground
    time band (``band_minutes`` wide, lower bound; negative gaps form their own
    bands)."""
    pairs = _next_legs(spark, folder).where((F.col("arr") > late) & F.col("next_dep").isNotNull()
                                            & F.col("gap").isNotNull())
    band = (F.floor(F.col("gap") / band_minutes) * band_minutes).cast("int")
    agg = pairs.groupBy(band.alias("gap_band")).agg(
        F.count(F.lit(1)).alias("late_arrivals"), F.count_if(F.col("next_dep") <= late).alias("recovered"))
    return agg.withColumn("recovery_rate", F.col("recovered") / F.col("late_arrivals"))


def hub_bank_profile(spark: SparkSession, folder: str, slot_minutes: int = 15) -> DataFrame:
    """Departures per ``slot_minutes`` slot of the scheduled departure time at
    each carrier's main hub (its most used origin), to show connecting banks.
    The hubs are one row per carrier, joined as a lookup."""
    hubs = carrier_main_hub(spark, folder).select("carrier", "hub").persist()
    r = _records(spark, folder).where(is_int_text("CRSDepTime"))
    slot = (F.floor(hhmm_minutes("CRSDepTime") / slot_minutes) * slot_minutes).cast("int")
    deps = r.select(F.col("UniqueCarrier").alias("carrier"), F.col("Origin").alias("hub"),
                    slot.alias("slot_minute"))
    on_hub = join_lookup(deps, hubs, ["carrier", "hub"])
    return count_by(on_hub, ["carrier", "hub", "slot_minute"], "departures")


def taxi_out_by_hub_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-out per scheduled departure hour at each carrier's main hub
    (its most used origin), over departures whose taxi-out is a decimal
    number, to see when a hub's ramps congest."""
    hubs = carrier_main_hub(spark, folder).select("carrier", "hub").persist()
    r = _records(spark, folder).where(is_int_text("CRSDepTime") & is_decimal_text("TaxiOut"))
    deps = r.select(F.col("UniqueCarrier").alias("carrier"), F.col("Origin").alias("hub"),
                    F.floor(int32_or_null("CRSDepTime") / 100).cast("int").alias("hour"),
                    decimal_or_null("TaxiOut").alias("taxi_out"))
    on_hub = join_lookup(deps, hubs, ["carrier", "hub"])
    return on_hub.groupBy("carrier", "hub", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.avg("taxi_out").alias("mean_taxi_out"))


def cancellation_streaks_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route and year, the longest run of consecutive calendar
    days on each of which at least one flight was cancelled, and how many such
    days there were. Days are reduced to one row per (route, date) before the
    gaps-and-islands window, so a route's window holds at most a year of days."""
    y, m, d = (int32_or_null(c) for c in ("Year", "Month", "DayofMonth"))
    day = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    r = _records(spark, folder).where(F.col("Cancelled") == "1")
    days = (r.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                     y.alias("year"), day.alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("origin", "dest", "year").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("origin", "dest", "year", "_island").agg(
        F.count(F.lit(1)).alias("run"))
    return runs.groupBy("origin", "dest", "year").agg(
        F.max("run").alias("longest_streak_days"),
        F.sum("run").cast("long").alias("cancellation_days"))


def schedule_padding_trend_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scheduled minus actual block time per carrier and year (positive
    when flights beat the schedule), to see schedules padded over time."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull() & is_int_text("ActualElapsedTime")
                                      & is_int_text("CRSElapsedTime"))
    pad = F.col("CRSElapsedTime").try_cast("long") - F.col("ActualElapsedTime").try_cast("long")
    return (r.groupBy(F.col("UniqueCarrier").alias("carrier"), year.alias("year"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(pad).alias("mean_padding")))


def approx_distinct_tails_by_carrier_year(spark: SparkSession, folder: str,
                                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per carrier and year from HyperLogLog++
    sketches (relative standard deviation ``rsd``)."""
    year = int32_or_null("Year")
    r = _records(spark, folder).where(year.isNotNull() & _known_tail())
    return (r.groupBy(year.alias("year"), F.col("UniqueCarrier").alias("carrier"))
            .agg(F.approx_count_distinct("TailNum", rsd).cast("double").alias("distinct_tails")))
