"""Grouped aggregates used across the reports.

All of them are plain ``groupBy().agg()`` with decomposable functions (count,
sum, min/max of structs), so Spark combines map-side before the shuffle: a hot
key holding a third of the rows is reduced inside each input partition and
only one partial row per partition and key crosses the network.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rate_by(df: DataFrame, keys: Sequence[str], flag: str = "on_time",
            total: str = "flights", hits: str = "on_time_flights",
            rate: str = "on_time_rate") -> DataFrame:
    """Per group: row count, sum of a 0/1 ``flag`` and their ratio in [0, 1]."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total), F.sum(flag).cast("long").alias(hits))
            .withColumn(rate, F.col(hits) / F.col(total)))


def pooled_mean(obs: DataFrame, key: str = "airport", value: str = "taxi",
                count: str = "observations", mean: str = "mean_taxi") -> DataFrame:
    """Per key: number of observations and their mean (one pooled mean)."""
    return obs.groupBy(key).agg(F.count(F.lit(1)).alias(count), F.avg(value).alias(mean))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Row count per group as a bigint column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_item_per_group(counts: DataFrame, group: Sequence[str], item: str,
                       count: str) -> DataFrame:
    """Per group, the item with the largest count, ties to the smallest item in
    byte order. An aggregate (min of a struct), not a window, so it combines
    map-side and never sorts a whole group."""
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(item).alias("item")))
    return (counts.groupBy(*group).agg(best.alias("_b"))
            .select(*group, F.col("_b.item").alias(item), (-F.col("_b.neg")).alias(count)))


def most_common(counts: DataFrame, item: str, count: str,
                default_item: str = "", default_count: int = 0) -> DataFrame:
    """Exactly one row: the item with the largest count, ties to the smallest
    item in byte order, or ``(default_item, default_count)`` when ``counts``
    is empty."""
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(item).alias("item")))
    one = counts.agg(best.alias("_b"))
    return one.select(
        F.coalesce(F.col("_b.item"), F.lit(default_item)).alias(item),
        F.coalesce(-F.col("_b.neg"), F.lit(default_count)).cast("long").alias(count))
