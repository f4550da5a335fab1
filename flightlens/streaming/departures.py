"""Alerts for aircraft that have not left the gate, from the stream of gate messages.

Each message tells of one leg of an aircraft: ``planned`` comes when the leg is due to leave and
``left`` when it leaves the gate, which may be earlier. Messages of any other kind, such as a
plain clock signal, only tell how late it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightlens.streaming.jobs import FILES_PER_BATCH, start_appending

MESSAGE_SCHEMA = ("kind string, leg_id long, tail_num string, origin string, "
                  "due_utc timestamp_ntz, sent_at timestamp")
ALERT_SCHEMA = "leg_id long, tail_num string, origin string, due_utc timestamp_ntz, alert_utc timestamp_ntz"
#: What is remembered of the messages of legs whose time is not up.
WAITING = "kind array<string>, leg_id array<long>, tail_num array<string>, origin array<string>, due_utc array<long>"


def instant(utc: str) -> Column:
    """The point in time of a UTC clock time, whatever the zone of the session."""
    seconds = (F.col(utc) - F.expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("interval second").cast("decimal(18,6)")
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def overdue_departures(messages: DataFrame, wait_minutes: int = 60, lateness: str = "1 minute",
                       groups: int = 1000) -> DataFrame:
    """One row for each planned leg that has not left ``wait_minutes`` after it was due, as soon as
    the messages have passed that time by ``lateness``, which is how far out of order they may come.
    A leg that leaves exactly when its time is up is in time.

    Legs are spread evenly over ``groups`` states, whatever their aircraft or airport, and are
    forgotten once their time is up, so a state holds only a share of the legs due about now.
    ``groups`` has to stay the same for as long as a checkpoint is used."""
    wait = wait_minutes * 60_000_000
    names = [c.split()[0] for c in WAITING.split(", ")]

    def watch(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [pd.DataFrame(dict(zip(names, state.get, strict=True)))] if state.exists else []
        new = [batch[names].assign(due_utc=batch["due_utc"].astype("datetime64[us]").astype("int64")) for batch in batches]
        seen = pd.concat(known + new).drop_duplicates()
        ends = seen["due_utc"] + wait
        over = ends <= state.getCurrentWatermarkMs() * 1000
        if over.all():
            state.remove()
        else:
            state.update(tuple(seen.loc[~over, c].tolist() for c in names))
            state.setTimeoutTimestamp(-(-int(ends[~over].min()) // 1000))
        left = seen.loc[seen["kind"] == "left", "leg_id"]
        alerts = seen[over & (seen["kind"] == "planned") & ~seen["leg_id"].isin(left)]
        if len(alerts):
            times = {"due_utc": alerts["due_utc"], "alert_utc": alerts["due_utc"] + wait}
            yield alerts[["leg_id", "tail_num", "origin"]].assign(**{c: t.astype("datetime64[us]") for c, t in times.items()})

    # A departure after the wait changes nothing. The condition names the time of the message, so
    # Spark applies it after the watermark, and messages that it drops still move the clock.
    in_time = F.col("sent_at") <= instant("due_utc") + F.make_dt_interval(mins=F.lit(wait_minutes))
    return (messages.withWatermark("sent_at", lateness)
            .where((F.col("kind") == "planned") | (F.col("kind") == "left") & in_time)
            .withColumn("part", F.pmod(F.xxhash64("leg_id"), F.lit(groups))).groupBy("part")
            .applyInPandasWithState(watch, ALERT_SCHEMA, WAITING, "append", GroupStateTimeout.EventTimeTimeout))


def raise_overdue_alerts(spark: SparkSession, messages: str, work: str,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read the messages that have come to the folder ``messages`` since the last call, append the
    alerts they lead to to ``<work>/table``, and return that table. Legs that wait, and what has been
    read and written, are kept in ``<work>/checkpoint``, so a restart neither repeats nor loses an alert.
    Files have to come in order of time; those taken together may be in any order."""
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(messages)
    start_appending(overdue_departures(stream), work).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/table")
