"""What the log of single aircraft means for travellers and airports: connections, the earliest
arrivals from the hub, signs of congestion, and lasting changes of delays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.aggregate import count_by, most_common
from flightlens.operators.asof import latest_before
from flightlens.plans.legs import legs_in_utc, unique_legs, whole_minutes
from flightlens.session import work_root
from flightlens.sources.tables import read_table


def minutes(number: int) -> Column:
    return F.make_dt_interval(mins=F.lit(number))


# ---------------------------------------------------------------- connections

def connections(legs: DataFrame, least: int = 45, most: int = 180, change: int = 30) -> DataFrame:
    """``(airport, connections, missed, missed_rate)`` over pairs of legs that travellers could
    plan to change between: ``least`` to ``most`` minutes apart by schedule, by another aircraft
    and not back. A connection is missed if in fact less than ``change`` minutes were left.

    Legs meet only others of the same airport and slot of ``most`` minutes, and pairs are counted as they
    are found."""
    slot = lambda at: F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), at) / most)
    slots = F.array_distinct(F.array(slot(F.col("sched_in") + minutes(least)), slot(F.col("sched_in") + minutes(most))))
    first = legs.where("in_at is not null").select(
        F.col("dest").alias("airport"), F.explode(slots).alias("slot"), F.col("origin").alias("home"), F.col("tail_num").alias("tail"),
        (F.col("sched_in") + minutes(least)).alias("from"), (F.col("sched_in") + minutes(most)).alias("until"),
        (F.col("in_at") + minutes(change)).alias("ready"))
    second = legs.where("out_at is not null").select(
        F.col("origin").alias("airport"), slot(F.col("sched_out")).alias("slot"), "dest", "tail_num", "sched_out", "out_at")
    pairs = first.join(second, ["airport", "slot"]).where("sched_out between from and until and tail != tail_num and dest != home")
    counts = pairs.groupBy("airport").agg(F.count("*").alias("connections"), F.count_if(F.col("out_at") < F.col("ready")).alias("missed"))
    return counts.withColumn("missed_rate", F.col("missed") / F.col("connections"))


def missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """How often travellers changing planes at an airport would have missed their connection."""
    return connections(unique_legs(read_table(spark, folder, "aircraft_legs")))


# ---------------------------------------------------------------- earliest arrivals

def earliest_arrivals(legs: DataFrame, change: int = 30) -> DataFrame:
    """``(day, airport, arrival_utc)``: for each day the earliest scheduled arrival at every airport
    of a traveller who is at the busiest airport from midnight, from legs on the UTC clock.

    Every round takes the legs that leave airports reached earlier than before. Only the
    best arrival for each day and airport is kept, so the rounds are as many as the longest journey
    has legs."""
    hub = most_common(count_by(legs, ["origin", "origin_zone"], "n").select(F.struct("origin", "origin_zone").alias("hub"), "n"),
                      "hub", "n", default_item=None).first()["hub"]
    schema = "day date, airport string, arrival_utc timestamp_ntz"
    if hub is None:
        return legs.sparkSession.createDataFrame([], schema)
    work_root(legs.sparkSession)
    local_day = lambda c: F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(hub["origin_zone"]), F.col(c)))
    # Usually one day, none if the leg spans the hub's midnight.
    days = F.when(local_day("sched_in") <= local_day("sched_out"), F.sequence(local_day("sched_in"), local_day("sched_out")))
    daily = legs.select(F.explode(days).alias("day"), "origin", "dest", "sched_out", "sched_in").where(F.col("dest") != hub["origin"])
    daily = daily.repartition("day").checkpoint()

    def arrivals(legs: DataFrame) -> DataFrame:
        return legs.groupBy("day", F.col("dest").alias("airport")).agg(F.min("sched_in").alias("arrival_utc"))

    best = new = arrivals(daily.where(F.col("origin") == hub["origin"])).checkpoint()
    while not new.isEmpty():
        ready = new.select("day", F.col("airport").alias("origin"), (F.col("arrival_utc") + minutes(change)).alias("ready"))
        onward = arrivals(daily.join(ready, ["day", "origin"]).where("sched_out >= ready"))
        known = best.withColumnRenamed("arrival_utc", "known")
        new = (onward.join(known, ["day", "airport"], "left").where("known is null or arrival_utc < known").drop("known")).checkpoint()
        best = best.unionByName(new).groupBy("day", "airport").agg(F.min("arrival_utc").alias("arrival_utc")).checkpoint()
    return best


def earliest_arrivals_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """For each day the earliest time at which a traveller from the busiest airport can reach every
    other airport, changes included."""
    return earliest_arrivals(legs_in_utc(read_table(spark, folder, "aircraft_legs"), read_table(spark, folder, "airport_zones")))


# ---------------------------------------------------------------- signs of congestion

def last_taxi_outs(legs: DataFrame) -> DataFrame:
    """For each departure the taxi-out of the latest other take-off at the airport before it, by
    local clock times. Of take-offs at the same time the later departure counts, then the greater
    ``leg_id``."""
    left = legs.where("out_at is not null")
    take_off = F.col("out_at") + F.make_dt_interval(mins=F.col("taxi_out"))
    events = left.where("taxi_out is not null").select("origin", F.struct(take_off.alias("off_at"), "out_at", "leg_id", "taxi_out").alias("event"))
    # A leg's own take-off is not news, so the last two are looked up.
    found = latest_before(left.select("leg_id", "origin", "out_at", "taxi_out"), events, "origin", "out_at", most=2)
    seen = F.try_element_at(F.filter("latest", lambda e: e["leg_id"] != F.col("leg_id")), F.lit(-1))
    found = found.withColumn("seen", seen).withColumn("off_at", F.col("seen.off_at"))
    return found.select("leg_id", "origin", "out_at", "taxi_out", F.col("seen.leg_id").alias("seen_leg_id"),
                        F.col("seen.taxi_out").alias("seen_taxi_out"), whole_minutes("off_at", "out_at").alias("minutes_ago"))


def last_taxi_out_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """For each departure the newest known taxi-out at its airport."""
    return last_taxi_outs(unique_legs(read_table(spark, folder, "aircraft_legs")))


# ---------------------------------------------------------------- lasting changes

def periods(days: pd.DataFrame, penalty: float = 5.0) -> pd.DataFrame:
    """The days of one airport (``airport, day, n, delay, square``: legs, sum of delays and of their
    squares) split into consecutive periods of lowest cost: the squared distances from each period's mean, plus
    ``penalty * variance * ln(legs)`` for each period. Of equal costs the fewest periods
    count, then those that start earliest."""
    days = days.sort_values("day")
    n, total, square = (np.append(0, days[c].to_numpy(float).cumsum()) for c in ("n", "delay", "square"))
    spread = max(square[-1] / n[-1] - (total[-1] / n[-1]) ** 2, 0.0)
    each = penalty * spread * math.log(n[-1])
    least = 1e-9 * (square[-1] + 1)  # costs that differ by less are equal
    cost, number, end = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for i in range(len(n) - 2, -1, -1):
        later = slice(i + 1, None)
        costs = square[later] - square[i] - (total[later] - total[i]) ** 2 / (n[later] - n[i]) + each + cost[later]
        best = np.flatnonzero(costs <= costs.min() + least)
        chosen = best[np.argmin(number[later][best])]
        cost[i], number[i], end[i] = costs[chosen], number[later][chosen] + 1, i + 1 + chosen
    rows, start, before = [], 0, None
    while start < len(days):
        stop = end[start]
        mean = (total[stop] - total[start]) / (n[stop] - n[start])
        rows.append((days["airport"].iloc[0], len(rows) + 1, days["day"].iloc[start], days["day"].iloc[stop - 1],
                     int(n[stop] - n[start]), mean, None if before is None else mean - before))
        start, before = stop, mean
    return pd.DataFrame(rows, columns=["airport", "period", "first_day", "last_day", "departures", "mean_delay", "change"])


def delay_periods(legs: DataFrame) -> DataFrame:
    """Periods of similar departure delays for each airport, by :func:`periods`. The legs are added up
    by day first, so one airport is never more than its days."""
    delay = F.timestamp_diff("MICROSECOND", F.col("sched_out"), F.col("out_at")) / 60_000_000
    days = (legs.where("out_at is not null").select(F.col("origin").alias("airport"), F.to_date("sched_out").alias("day"), delay.alias("delay"))
            .groupBy("airport", "day").agg(F.count("*").alias("n"), F.sum(F.col("delay") * F.col("delay")).alias("square"), F.sum("delay").alias("delay")))
    return days.groupBy("airport").applyInPandas(
        lambda group: periods(group), "airport string, period int, first_day date, last_day date, departures long, mean_delay double, change double")


def airport_delay_change_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The dates on which an airport's departure delays rose or fell lastingly."""
    return delay_periods(unique_legs(read_table(spark, folder, "aircraft_legs")))
