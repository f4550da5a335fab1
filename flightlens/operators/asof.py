"""As-of joins: for each row the latest rows of another table up to its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, by: str, at: str, most: int = 1) -> DataFrame:
    """``rows`` with ``latest``: an array that ends with the up to ``most`` latest ``event`` structs of
    the same ``by`` whose time is not after the row's; earlier ones may come before them.

    ``events`` has the columns ``by`` and ``event``, a struct whose first field is its time and which
    is ordered by its fields. No pairs are formed: both tables are sorted together and each row takes
    what came last. The order is cut into days, each of which starts with the last events of
    the days before, so one busy key is spread over many tasks.
    """
    time = events.schema["event"].dataType.fieldNames()[0]
    events = events.select(by, F.to_date(f"event.{time}").alias("_day"), "event")
    rows = rows.withColumn("_day", F.to_date(at))
    last = Window.partitionBy(by, "_day").orderBy(F.desc("event"))
    closing = events.withColumn("_place", F.row_number().over(last)).where(F.col("_place") <= most)
    recent = Window.partitionBy(by).orderBy("event").rowsBetween(1 - most, 0)
    closing = closing.select(by, "_day", "event", F.collect_list("event").over(recent).alias("_before"))

    days = rows.select(by, "_day").distinct()
    none = lambda column: F.lit(None).cast(closing.schema[column].dataType).alias(column)
    in_order = Window.partitionBy(by).orderBy("_day", "event").rowsBetween(Window.unboundedPreceding, 0)  # nulls, the days, first
    opening = (closing.unionByName(days.select(by, "_day", none("event"), none("_before")))
               .withColumn("_before", F.last("_before", ignorenulls=True).over(in_order))
               .where("event is null").drop("event"))

    of_day = Window.partitionBy(by, "_day")
    seen = events.select(by, "_day", F.col(f"event.{time}").alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row"),
                         "event", F.collect_list("event").over(of_day.orderBy("event").rowsBetween(1 - most, 0)).alias("_seen"))
    asking = rows.select(by, "_day", F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"), none("event"), none("_before").alias("_seen"))
    so_far = of_day.orderBy("_at", "_kind", "event").rowsBetween(Window.unboundedPreceding, 0)
    found = (seen.unionByName(asking).withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far)).where("_kind = 1")
             .join(opening, [by, "_day"], "left"))
    empty = F.array().cast(closing.schema["_before"].dataType)
    latest = F.concat(F.coalesce("_before", empty), F.coalesce("_seen", empty))
    return found.select("_row.*", latest.alias("latest")).drop("_day")
