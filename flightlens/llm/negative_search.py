"""Hard negatives from an R-tree packed by sort-tile-recursion.

The vectors are put into tiles by cutting the table into equal slices along one coordinate, each
slice along the next, and so on, and are stored in the order of the tiles. Runs of that order are
the leaves of an R-tree: each has the least and greatest value of every coordinate, and so have
the nodes above. From these and an anchor come the least and greatest inner product that a node
can hold. A search opens the most promising node first and passes over nodes that lie outside the
wanted scores or are below the worst result that still counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import integer_vectors, matrix, stored

#: Vectors in a leaf, and children of the nodes above.
LEAF, FANOUT = 512, 8
#: Parts into which a slice is cut.
SLICES = 4
#: Vectors on which the cuts are fitted, and those of them that a tile needs.
SAMPLE, LEAST = 20_000, 16
#: Anchors that are searched together; the driver holds no more of them.
ANCHORS = 20_000
NO_LIMIT = 2**62


class Tiles:
    """Cuts fitted on a sample, so that the tiles hold about the same number of vectors. The
    coordinates that vary most are cut; tiles are sorted along the next one."""

    def __init__(self, sample: np.ndarray, depth: int):
        order = np.argsort(-sample.var(axis=0), kind="stable") if len(sample) else np.zeros(1, int)
        depth = min(depth, len(order) - 1)
        self.order, self.along = order[:depth], order[depth]
        self.cuts: dict[tuple[int, int], np.ndarray] = {}
        self._walk(sample, fit=True)

    def _walk(self, rows: np.ndarray, fit: bool = False) -> np.ndarray:
        tile = np.zeros(len(rows), np.int64)
        for level, coordinate in enumerate(self.order):
            part = np.zeros(len(rows), np.int64)
            for slice_ in np.unique(tile):
                at = tile == slice_
                if fit:
                    self.cuts[level, slice_] = np.quantile(rows[at, coordinate], np.arange(1, SLICES) / SLICES)
                if (level, slice_) in self.cuts:
                    part[at] = np.searchsorted(self.cuts[level, slice_], rows[at, coordinate])
            tile = tile * SLICES + part
        return tile

    def of(self, rows: np.ndarray) -> np.ndarray:
        return self._walk(rows)


class Boxes:
    """An R-tree over rows in packed order."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        low = high = rows
        step = LEAF
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            step = FANOUT

    def search(self, anchor: np.ndarray, search: Search, ids: np.ndarray, labels: np.ndarray) -> None:
        """Offer the search all rows that can still count, the most promising first."""
        top = len(self.levels) - 1
        queue: list[tuple[float, int, int]] = []

        def push(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] * anchor for side in self.levels[level])
            least, most = np.minimum(low, high).sum(axis=1), np.maximum(low, high).sum(axis=1)
            for i in np.flatnonzero(search.wants(least, most)):
                heapq.heappush(queue, (-most[i], level, first + int(i)))

        push(top, 0, 1)
        while queue and search.wants(np.full(1, -np.inf), np.full(1, -queue[0][0]))[0]:
            _, level, node = heapq.heappop(queue)
            if level:
                push(level - 1, node * FANOUT, (node + 1) * FANOUT)
            else:
                leaf = slice(node * LEAF, (node + 1) * LEAF)
                search.offer(self.rows[leaf] @ anchor, ids[leaf], labels[leaf])


class Search:
    """The best rows for each score window ``low..high`` of one anchor: those with the anchor's
    label if ``alike``, else those with another. Ties go to the smaller id."""

    def __init__(self, anchor_id: int, label: int, alike: bool, windows: list[tuple[int, int]], most: int):
        self.anchor_id, self.label, self.alike, self.most = anchor_id, label, alike, most
        self.low, self.high = np.array(windows, np.float64).T
        self.worst = self.low.copy()  # scores below do not count any more
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]

    def wants(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a node with scores between ``least`` and ``most`` can hold a result."""
        return ((least[:, None] <= self.high) & (most[:, None] >= self.worst)).any(axis=1)

    def offer(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fits = (labels == self.label) & (ids != self.anchor_id) if self.alike else labels != self.label
        fits &= (scores >= self.worst.min()) & (scores <= self.high.max())
        scores, ids = scores[fits], ids[fits]
        for i in range(len(self.found)):
            inside = (scores >= self.worst[i]) & (scores <= self.high[i])
            if inside.any():
                all_scores, all_ids = (np.concatenate(x) for x in zip(self.found[i], (scores[inside], ids[inside]), strict=True))
                best = np.lexsort((all_ids, -all_scores))[:self.most]
                self.found[i] = all_scores[best], all_ids[best]
                if len(best) == self.most:
                    self.worst[i] = all_scores[best[-1]]


def packed(rows: DataFrame, width: int) -> DataFrame:
    """``(key, label, vector)`` stored in the order of the tiles. The cuts are fitted on a
    sample; all rows are stored. Equal vectors share a tile but may lie in several files."""
    number = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("key"), F.lit(2**40)) <= int(2**40 * min(1.0, SAMPLE / max(number, 1))))
    sample = drawn.select("vector").limit(2 * SAMPLE).toPandas()["vector"]
    most = min(number / LEAF, len(sample) / LEAST)
    tiles = Tiles(np.array(sample.tolist(), np.float64).reshape(-1, width), int(np.ceil(np.log(max(most, 1)) / np.log(SLICES))))
    shared = rows.sparkSession.sparkContext.broadcast(tiles)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(2), width)
            tile, along = shared.value.of(found), found[:, shared.value.along]
            yield pa.record_batch([*batch.columns, pa.array(tile), pa.array(along)], ["key", "label", "vector", "tile", "along"])

    placed = rows.mapInArrow(place, "key long, label long, vector array<int>, tile long, along double")
    placed = placed.repartitionByRange("tile", "along", "key").sortWithinPartitions("tile", "along", "key")
    return stored(placed.drop("tile", "along"), "packed-vectors")


def _best(index: DataFrame, width: int, searches: pd.DataFrame, alike: bool, most: int) -> DataFrame:
    """``(anchor_id, place, key, score, rank)``: the best rows of each window. ``searches`` has
    ``key, label, vector, windows`` for a bounded number of anchors."""
    shared = index.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = np.array(shared.value["vector"].tolist(), np.float64)
        states = [Search(s.key, s.label, alike, s.windows, most) for s in shared.value.itertuples()]
        for batch in batches:
            if len(batch):
                ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                tree = Boxes(matrix(batch.column(2), width))
                for anchor, state in zip(anchors, states, strict=True):
                    tree.search(anchor, state, ids, labels)
        for state in states:
            for place, (scores, ids) in enumerate(state.found):
                if len(ids):
                    yield pa.record_batch([pa.array(np.full(len(ids), state.anchor_id)), pa.array(np.full(len(ids), place, np.int32)),
                                           pa.array(ids), pa.array(scores.astype(np.int64))], ["anchor_id", "place", "key", "score"])

    found = index.mapInArrow(run, "anchor_id long, place int, key long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors_every: int = 100, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of the vectors scaled by 256 and rounded down. Anchors are the rows
    whose integer key is divisible by ``anchors_every``. An anchor's positives are the best other rows of
    its label; its negatives for a positive are the best rows of other labels that score at most
    as high as the positive and at least ``least_percent`` of that. Ties go to the smaller key.
    Rows without key, label or usable vector take no part, nor do vectors of another width than
    the longest. Rows with equal keys are separate rows, of which one is an anchor.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = integer_vectors(rows.where("key is not null and label is not null"), "vector").withColumn("label", F.xxhash64("label"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    index = packed(rows.where(F.size("vector") == width), width)
    anchors = index.where(F.col("key") % anchors_every == 0)
    blocks = -(-anchors.count() // ANCHORS)
    found = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toPandas().drop_duplicates("key")
        own["windows"] = [[(-NO_LIMIT, NO_LIMIT)]] * len(own)
        best = stored(_best(index, width, own, True, positives), "positives")
        scores = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))
        own = own.drop(columns="windows").merge(scores.toPandas(), left_on="key", right_on="anchor_id")
        own["windows"] = [[(-(-least_percent * s["score"] // 100), s["score"]) for s in scores] for scores in own["scores"]]
        worse = _best(index, width, own, False, negatives).withColumnRenamed("key", "negative_id").withColumnRenamed("score", "negative_score")
        chosen = best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(stored(worse.join(chosen, ["anchor_id", "place"]), "negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not found:
        return spark.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, found).select(*[c.split()[0] for c in columns.split(", ")])
