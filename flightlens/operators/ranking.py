"""Ranking, top and bottom lists, and multi-section reports.

These operate on aggregated rows (one per carrier, airport or code), never on
flight rows: a global ordering is one sorted partition, which is cheap for a
few hundred groups. Per-group rankings partition by the group key instead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc_order(key: str, metric: str) -> list[Column]:
    return [F.col(metric).desc(), F.col(key).asc()]


def rank_by_metric(df: DataFrame, key: str, metric: str) -> DataFrame:
    """``(pos, key, value)``: every group numbered by ``metric`` descending,
    ties by key ascending in byte order. NaN sorts highest."""
    w = Window.orderBy(*_desc_order(key, metric))
    return df.select(F.row_number().over(w).cast("long").alias("pos"),
                     F.col(key).alias("key"), F.col(metric).alias("value"))


def list_by_key(df: DataFrame, key: str, metric: str) -> DataFrame:
    """``(pos, key, value)``: every group in byte order of its key."""
    w = Window.orderBy(F.col(key).asc())
    return df.select(F.row_number().over(w).cast("long").alias("pos"),
                     F.col(key).alias("key"), F.col(metric).alias("value"))


def top_k(df: DataFrame, key: str, metric: str, k: int = 3) -> DataFrame:
    """The first ``min(n, k)`` rows of :func:`rank_by_metric`."""
    return rank_by_metric(df, key, metric).where(F.col("pos") <= k)


def bottom_k(df: DataFrame, key: str, metric: str, k: int = 3) -> DataFrame:
    """The last ``min(n, k)`` rows of :func:`rank_by_metric`, still in
    descending order (the lowest value last), numbered from 1."""
    ranked = rank_by_metric(df, key, metric)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    cut = n - F.least(n, F.lit(k))
    return (ranked.withColumn("_cut", cut).where(F.col("pos") > F.col("_cut"))
            .select((F.col("pos") - F.col("_cut")).alias("pos"), "key", "value"))


def concat_sections(*sections: tuple[str, DataFrame]) -> DataFrame:
    """Append ``(name, (pos, key, value))`` sections as one
    ``(section, pos, key, value)`` table, duplicates kept."""
    out = None
    for name, part in sections:
        tagged = part.select(F.lit(name).alias("section"), "pos", "key", "value")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def ranked_sections(df: DataFrame, key: str, metric: str, k: int = 3,
                    all_by_key: bool = False) -> DataFrame:
    """The three-section report in one pass over the aggregated rows.

    Section 'all' lists every group (by metric descending, or by key with
    ``all_by_key``); 'top' is the first ``min(n, k)`` by metric descending and
    'bottom' the last ``min(n, k)`` of that order, pos restarting at 1 in each.
    Gives ``n + 2 * min(n, k)`` rows; top and bottom overlap when n < 2k.

    Each ranked row is emitted into the sections it belongs to with one
    ``inline``, so the aggregate is computed once, not once per section."""
    by_value = Window.orderBy(*_desc_order(key, metric))
    everyone = Window.partitionBy()
    ranked = df.select(
        F.col(key).alias("key"), F.col(metric).alias("value"),
        F.row_number().over(by_value).alias("_r"),
        F.count(F.lit(1)).over(everyone).alias("_n"))
    if all_by_key:
        ranked = ranked.withColumn("_a", F.row_number().over(Window.orderBy(F.col("key").asc())))
    else:
        ranked = ranked.withColumn("_a", F.col("_r"))
    cut = F.col("_n") - F.least(F.col("_n"), F.lit(k))

    def entry(name: str, pos: Column) -> Column:
        return F.struct(F.lit(name).alias("section"), pos.cast("long").alias("pos"))

    tags = F.array(
        entry("all", F.col("_a")),
        F.when(F.col("_r") <= k, entry("top", F.col("_r"))),
        F.when(F.col("_r") > cut, entry("bottom", F.col("_r") - cut)))
    return (ranked.select("key", "value", F.inline(F.filter(tags, lambda t: t.isNotNull())))
            .select("section", "pos", "key", "value"))


def extremes_within(df: DataFrame, partition: Sequence[str], key: str, metric: str,
                    k: int = 3) -> DataFrame:
    """Per partition group, 'top' and 'bottom' sections of ``k`` rows by
    ``metric`` descending (ties by key ascending), bottom still descending."""
    w = Window.partitionBy(*partition).orderBy(*_desc_order(key, metric))
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition))
    ranked = df.select(*partition, key, metric,
                       F.row_number().over(w).alias("_r"), n.alias("_n"))
    cut = F.col("_n") - F.least(F.col("_n"), F.lit(k))
    tags = F.array(
        F.when(F.col("_r") <= k, F.struct(F.lit("top").alias("section"),
                                           F.col("_r").cast("long").alias("pos"))),
        F.when(F.col("_r") > cut, F.struct(F.lit("bottom").alias("section"),
                                            (F.col("_r") - cut).cast("long").alias("pos"))))
    return ranked.select(*partition, key, metric,
                         F.inline(F.filter(tags, lambda t: t.isNotNull())))
