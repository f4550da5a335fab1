"""Flights over time: every version with the period in which it was current, the current
versions written back as yearly files, and how published rankings changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.flights import ON_TIME_THRESHOLD, not_header
from flightlens.functions.text import int32_or_null, is_int_text
from flightlens.operators.aggregate import rate_by
from flightlens.operators.versions import latest_per_key, pack_texts, unpack_texts
from flightlens.plans.loads import latest_versions
from flightlens.schema import FLIGHT_KEY, LAYOUT
from flightlens.session import new_dir
from flightlens.sources.sinks import write_yearly_files
from flightlens.sources.tables import read_flight_records


def version_history(records: DataFrame) -> DataFrame:
    """``(fields, version, valid_from, valid_to)`` for every version of every flight.

    Of rows delivered at the same time the greatest by its fields counts. A delivery that
    changes nothing starts no new version. ``valid_to`` is null for the current version."""
    state = [c for c in LAYOUT if c not in FLIGHT_KEY]
    rows = records.where(not_header()).select(*LAYOUT, "loaded_at")
    rows = pack_texts(pack_texts(rows, FLIGHT_KEY, "_flight"), state, "_state")
    rows = latest_per_key(rows, ["_flight", "loaded_at"], ["_state"])
    flight = Window.partitionBy("_flight").orderBy("loaded_at")
    changed = (rows.withColumn("_same", F.col("_state").eqNullSafe(F.lag("_state").over(flight)))
                   .where("not _same"))
    versions = changed.select("_flight", "_state", F.row_number().over(flight).cast("long").alias("version"),
                              F.col("loaded_at").alias("valid_from"),
                              F.lead("loaded_at").over(flight).alias("valid_to"))
    versions = unpack_texts(unpack_texts(versions, FLIGHT_KEY, "_flight"), state, "_state")
    return versions.select(*LAYOUT, "version", "valid_from", "valid_to")


def flight_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all flights, written as a table to a new folder and read back."""
    target = new_dir(spark, "flight_version_history", folder)
    history = version_history(read_flight_records(spark, folder))
    history.write.parquet(target)
    return spark.read.schema(history.schema).parquet(target)


def yearly_lines(flights: DataFrame) -> DataFrame:
    """``(source_file, line)``: each flight as a line of its yearly file. Fields are neither
    quoted nor escaped, so a flight with a comma or line break in a field is left out."""
    texts = [F.coalesce(c, F.lit("NA")) for c in LAYOUT]
    readable = ~F.concat(*texts).rlike("[,\\r\\n]")
    return flights.where(readable).select("source_file", F.concat_ws(",", *texts).alias("line"))


def export_yearly_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The current flights written as clean yearly CSV files to ``target`` (a new folder
    unless given), and the flight lines read back from the files written."""
    target = target or new_dir(spark, "export_yearly_files", folder)
    header = ",".join(LAYOUT)
    flights = latest_versions(read_flight_records(spark, folder))
    files = write_yearly_files(yearly_lines(flights), target, header)
    if not files:
        return spark.createDataFrame([], "source_file string, line string")
    lines = spark.read.text([f"{target}/{name}" for name in files])
    return lines.where(F.col("value") != header).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))


def _yearly_ranking(flights: DataFrame, name: str) -> DataFrame:
    """``(year, carrier, <name>_flights, <name>_rate, <name>_rank)`` over current versions of flights."""
    delay = [F.col(c).try_cast("decimal(38,0)") for c in ("ArrDelay", "DepDelay")]
    counted = flights.where(~F.col("UniqueCarrier").isin("NA", "UniqueCarrier") & is_int_text("ArrDelay") & is_int_text("DepDelay"))
    flags = counted.select(int32_or_null("Year").alias("year"), F.col("UniqueCarrier").alias("carrier"),
                           (delay[0] + delay[1] <= ON_TIME_THRESHOLD).cast("int").alias("on_time"))
    rates = rate_by(flags, ["year", "carrier"])
    best = Window.partitionBy("year").orderBy(F.desc("on_time_rate"), "carrier")
    return rates.select("year", "carrier", F.col("flights").alias(f"{name}_flights"), F.col("on_time_rate").alias(f"{name}_rate"),
                        F.row_number().over(best).alias(f"{name}_rank"))


def ranking_restatements(records: DataFrame, month: int = 3) -> DataFrame:
    """Each year's carriers by on-time rate as published and as of today.

    The published ranking takes what had been delivered when the given ``month`` of the next
    year began. A carrier that one side lacks has no flights, rate and rank there."""
    year = int32_or_null("Year")
    dated = records.where(year.isNotNull())
    published = F.make_timestamp_ntz(year + 1, F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    then = _yearly_ranking(latest_versions(dated.where(F.col("loaded_at") < published)), "published")
    now = _yearly_ranking(latest_versions(dated), "current")
    return then.join(now, ["year", "carrier"], "full").fillna(0, ["published_flights", "current_flights"])


def on_time_ranking_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late and corrected deliveries changed each year's carrier ranking since it was published."""
    return ranking_restatements(read_flight_records(spark, folder))
