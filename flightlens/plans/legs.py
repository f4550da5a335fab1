"""The gate-to-gate log of single aircraft, with its local clock times put on one UTC clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.sources.tables import read_airport_codes, read_table

EARTH_RADIUS_MILES = 3958.8


def whole_minutes(start: str, end: str) -> Column:
    """Minutes from one zone-less time to another, rounded down."""
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")
    return F.floor(seconds / 60).cast("long")


def with_zones(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """``legs`` with the time zones of both airports, ``origin_zone`` and ``dest_zone``;
    null for an airport that ``zones (iata, time_zone)`` lacks."""
    for end in ("origin", "dest"):
        named = zones.select(F.col("iata").alias(end), F.col("time_zone").alias(f"{end}_zone"))
        legs = legs.join(named, end, "left")
    return legs


def to_utc(zone: str, local: str) -> Column:
    """The UTC clock time of a local one. A time that a clock change skips takes the offset
    before the change; of a repeated time the first is meant."""
    return F.convert_timezone(F.col(zone), F.lit("UTC"), F.col(local))


def unique_legs(legs: DataFrame) -> DataFrame:
    """``legs`` without repeats: a leg logged several times keeps its smallest ``leg_id``."""
    facts = [c for c in legs.columns if c != "leg_id"]
    return legs.groupBy(*facts).agg(F.min("leg_id").alias("leg_id"))


def legs_in_utc(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Every leg once, with its four times on the UTC clock. Legs with an airport of unknown
    zone are left out, as they have no place in the order."""
    known = with_zones(unique_legs(legs), zones).where("origin_zone is not null and dest_zone is not null")
    times = [to_utc(f"{end}_zone", c).alias(c) for end, columns in (("origin", ("sched_out", "out_at")), ("dest", ("sched_in", "in_at")))
             for c in columns]
    return known.select("leg_id", "tail_num", "origin", "dest", "origin_zone", *times)


def block_times(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Scheduled and actual gate-to-gate minutes of every leg, and how far they differ."""
    timed = with_zones(legs, zones).select(
        "leg_id",
        to_utc("origin_zone", "sched_out").alias("sched_out_utc"),
        to_utc("dest_zone", "sched_in").alias("sched_in_utc"),
        to_utc("origin_zone", "out_at").alias("out_utc"),
        to_utc("dest_zone", "in_at").alias("in_utc"))
    return (timed.withColumn("sched_block", whole_minutes("sched_out_utc", "sched_in_utc"))
            .withColumn("actual_block", whole_minutes("out_utc", "in_utc"))
            .withColumn("over_schedule", F.col("actual_block") - F.col("sched_block")))


def leg_block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged leg on the UTC clock, with its actual against its scheduled block time."""
    return block_times(read_table(spark, folder, "aircraft_legs"),
                       read_table(spark, folder, "airport_zones"))


def miles_between(a: str, b: str) -> Column:
    """Great-circle distance between the points ``(a_lat, a_long)`` and ``(b_lat, b_long)``."""
    lat_a, lat_b = F.radians(f"{a}_lat"), F.radians(f"{b}_lat")
    long_a, long_b = F.radians(f"{a}_long"), F.radians(f"{b}_long")
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((long_b - long_a) / 2), 2))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def rotation_breaks(legs: DataFrame, zones: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs that leave from another airport than the one where the aircraft last landed.

    A leg logged twice counts once. Legs with an airport of unknown zone are left out, as
    they have no place in the order."""
    timed = (with_zones(unique_legs(legs), zones).where("origin_zone is not null and dest_zone is not null")
             .select("leg_id", "tail_num", "origin", "dest", F.to_date("sched_out").alias("day"),
                     to_utc("origin_zone", "sched_out").alias("leaves"),
                     to_utc("dest_zone", "sched_in").alias("lands")))
    before = Window.partitionBy("tail_num").orderBy("leaves", "leg_id")
    breaks = (timed.withColumn("landed_at", F.lag("dest").over(before))
              .withColumn("landed", F.lag("lands").over(before))
              .where(F.col("landed_at") != F.col("origin"))
              .withColumnRenamed("origin", "left_from"))
    for end in ("landed_at", "left_from"):
        place = airports.select(F.col("iata").alias(end), F.col("lat").alias(f"{end}_lat"),
                                F.col("long").alias(f"{end}_long"))
        breaks = breaks.join(place, end, "left")
    return breaks.select("leg_id", "tail_num", "day", "landed_at", "left_from",
                         whole_minutes("landed", "leaves").alias("gap_minutes"),
                         miles_between("landed_at", "left_from").alias("gap_miles"))


def tail_rotation_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where the log of an aircraft misses a leg, and how large the gap is."""
    return rotation_breaks(read_table(spark, folder, "aircraft_legs"),
                           read_table(spark, folder, "airport_zones"),
                           read_airport_codes(spark, folder))


def _aircraft_legs():
    """The legs of each aircraft in order."""
    return Window.partitionBy("tail_num").orderBy("sched_out", "leg_id")


def ground_stays(legs: DataFrame) -> DataFrame:
    """``(airport, came, went)``: how long aircraft stood where their last leg had landed, from
    legs on the UTC clock. A missing actual time is taken as scheduled."""
    landed = F.lag(F.struct("dest", F.coalesce("in_at", "sched_in").alias("at"))).over(_aircraft_legs())
    stays = legs.select(F.col("origin").alias("airport"), landed.alias("landed"), F.coalesce("out_at", "sched_out").alias("went"))
    return stays.where("landed.dest = airport and landed.at < went").select("airport", F.col("landed.at").alias("came"), "went")


def most_at_once(stays: DataFrame) -> DataFrame:
    """``(airport, stays, most_at_once, reached_at)``: the greatest number of stays at one instant
    and the earliest such instant. An aircraft that leaves makes room for one that comes then.

    Arrivals count +1 and departures -1, added up in order of time: first over whole days,
    then inside each day, so a busy airport is spread over as many tasks as it has days."""
    change = F.inline(F.array(F.struct(F.col("came").alias("at"), F.lit(1).alias("change")), F.struct(F.col("went").alias("at"), F.lit(-1).alias("change"))))
    changes = (stays.select("airport", change).groupBy("airport", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    days = changes.groupBy("airport", "day").agg(F.sum("change").alias("of_day"))
    earlier = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("airport", "day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("airport", "day").orderBy("at")
    counts = changes.join(days, ["airport", "day"]).select("airport", "at", (F.col("before") + F.sum("change").over(inside)).alias("standing"))
    first = counts.groupBy("airport", "standing").agg(F.min("at").alias("at"))
    peak = first.groupBy("airport").agg(F.max(F.struct("standing", "at")).alias("peak"))
    total = stays.groupBy("airport").agg(F.count("*").alias("stays"))
    return total.join(peak, "airport").select("airport", "stays", F.col("peak.standing").alias("most_at_once"), F.col("peak.at").alias("reached_at"))


def peak_aircraft_on_ground(spark: SparkSession, folder: str) -> DataFrame:
    """The most aircraft standing at each airport at once, to plan parking stands."""
    legs = legs_in_utc(read_table(spark, folder, "aircraft_legs"), read_table(spark, folder, "airport_zones"))
    return most_at_once(ground_stays(legs))


def first_causes(legs: DataFrame, late_after: int = 15, turnaround: int = 30) -> DataFrame:
    """For every late departure the leg where the lateness began, from legs on the UTC clock.

    A late leg is held up if the aircraft's leg before was late too, landed at its origin, and
    left less than ``turnaround`` minutes until the scheduled departure. As held-up legs follow one another, the
    cause is the last leg so far that was not held up."""
    late = F.coalesce(F.col("out_at") > F.col("sched_out") + F.make_dt_interval(mins=F.lit(late_after)), F.lit(False))
    ready = F.col("in_at") + F.make_dt_interval(mins=F.lit(turnaround))
    order = _aircraft_legs()
    legs = legs.select("*", late.alias("late"), F.row_number().over(order).alias("place"),
                       F.lag(F.struct(late.alias("late"), "dest", ready.alias("ready"))).over(order).alias("before"))
    held_up = F.coalesce(F.col("late") & F.expr("before.late and before.dest = origin and before.ready > sched_out"), F.lit(False))
    start = F.when(~held_up, F.struct("leg_id", "origin", "place", whole_minutes("sched_out", "out_at").alias("delay")))
    cause = F.last(start, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return legs.withColumn("cause", cause).where("late").select(
        "leg_id", "tail_num", F.col("cause.leg_id").alias("cause_leg_id"), F.col("cause.origin").alias("cause_airport"),
        F.col("cause.delay").alias("cause_delay"), (F.col("place") - F.col("cause.place")).cast("long").alias("steps_back"))


def late_leg_first_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every late departure traced back to the leg of the aircraft where the lateness began."""
    return first_causes(legs_in_utc(read_table(spark, folder, "aircraft_legs"), read_table(spark, folder, "airport_zones")))
