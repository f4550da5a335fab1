"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source starts with the same inclusion probability, its source's
target divided by its size. The flight phase takes three undecided documents at a time
and moves their probabilities along the direction that keeps both the expected number of
words and of documents, until one of them reaches 0 or 1. Large sources are split into
buckets that fly by themselves; each leaves two undecided documents at most, which fly
again together. The last two of a source are landed together
with a few held back, on the choice closest to its target.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import stored, word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents that fly together.
BUCKET = 2_000
#: Documents of a source, from large to small, that are decided last by trying all choices.
LANDING = 12
EDGE = 1e-9


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, documents, target)`` from ``(source, size)`` rows.

    The targets add up to ``share`` times all sizes, shared by weight. No target exceeds
    ``most`` times its source's size; what is above is shared again among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    sources = (sources.withColumn("weight", weight.cast("double"))
               .withColumn("cap", most * F.col("source_size"))
               .withColumn("all_words", share * F.sum("source_size").over(everything)))
    # Sources fill up in order of cap to weight. `level` is the words per unit of weight
    # that remain for a source and all that fill up later.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    sources = (sources.withColumn("level", (F.col("all_words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                  / F.sum("weight").over(after))
               .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return sources.select("source", "source_size", "documents",
                          F.when(F.col("full"), F.col("cap")).otherwise(level["level"] * F.col("weight")).alias("target"))


def fly(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 with the sums of ``p`` and ``p * size`` unchanged.
    At most two stay in between."""
    p, draws = p.tolist(), rng.random(len(p)).tolist()
    sizes, active = size.tolist(), []
    for i, draw in enumerate(draws):
        if not EDGE < p[i] < 1 - EDGE:
            p[i] = float(round(p[i]))
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[j] for j in active)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - p[j]) / u if u > 0 else -p[j] / u for j, u in zip(active, step, strict=True) if u)
        down = min(p[j] / u if u > 0 else (p[j] - 1) / u for j, u in zip(active, step, strict=True) if u)
        move = up if draw * (up + down) < down else -down
        for j, u in zip(active, step, strict=True):
            p[j] += move * u
            if not EDGE < p[j] < 1 - EDGE:
                p[j] = float(round(p[j]))
        active = [j for j in active if 0 < p[j] < 1]
    return np.array(p, float)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few undecided documents so that their words, then their number, come
    nearest to what is expected. All choices are tried."""
    undecided = np.flatnonzero((p > 0) & (p < 1))
    choices = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    words = np.abs(choices @ size[undecided] - p[undecided] @ size[undecided])
    number = np.abs(choices.sum(axis=1) - p[undecided].sum())
    p = p.copy()
    p[undecided] = choices[np.lexsort((number, words))[0]]
    return p


def _flight(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "key"], ascending=False, kind="stable")
        size, p = rows["size"].to_numpy(float), rows["p"].to_numpy().copy()
        flying = np.ones(len(p), bool)
        undecided = np.flatnonzero((p > EDGE) & (p < 1 - EDGE) & (size > 0))
        if last and len(undecided):  # documents of all sizes wait, to even out what the others leave
            flying[undecided[np.linspace(0, len(undecided) - 1, LANDING).astype(int)]] = False
        p[flying] = fly(p[flying], size[flying], np.random.default_rng(len(rows)))
        return rows.assign(p=land(p, size) if last else p)
    return run


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        share: float = 1.5) -> DataFrame:
    """``(key, size, source_size, target, copies, taken)`` for every document.

    ``size`` counts the words of the text (0 for null) and ``copies`` (0, 1 or 2) says how
    often the mix takes the document; ``taken`` is their product. Each source's taken words
    come within about a document's size of its target. A null source is a source of its own,
    named last. The choice depends only on ids and sizes, so reruns agree.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")),
                   "sizes")
    targets = stored(source_targets(sizes, share), "targets").withColumnRenamed("source", "of")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(rate + F.lit(EDGE)).cast("int"))
            .withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0)))
            .withColumn("draw", F.xxhash64("key", "size")))
    decided = []
    while True:
        last = largest <= BUCKET
        buckets = 1 if last else -(-largest // BUCKET)
        flown = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
        flown = stored(flown.groupBy("source", "bucket").applyInPandas(_flight(last), flown.schema).drop("bucket"), "flight")
        decided.append(flown.where("p = 0 or p = 1"))
        if last:
            break
        rows, largest = flown.where("p > 0 and p < 1"), 2 * buckets
    copies = F.col("whole") + F.col("p").cast("int")
    return (reduce(DataFrame.unionByName, decided)
            .select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
