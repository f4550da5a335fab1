"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at a place of a random projection where few lie.
Vectors close to a split go to both sides, so near neighbours seldom part, and a pair is
missed only if every tree parts it. Vectors are compared within leaves only, by their
exact cosine. The splits are fitted on a bounded sample; all vectors are put into leaves.
Equal vectors are one node of the graph, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import stored
from flightlens.llm.components import components

TREES = 8
#: Share of a node's vectors on either side of a split that go both ways.
SPILL = 0.05
#: Least distance from a split within which vectors go both ways, so that a split through
#: a dense group does not part it. Projections of unit vectors have a deviation of one.
MARGIN = 0.15
#: Random directions tried for a split, and the shares of vectors below it.
TRIALS = 4
PLACES = (0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9)
#: A node is a leaf if every split tried sends more than this share of its vectors both ways,
#: as in a group of near copies: parting it would only repeat the group in many leaves.
MOST_SPILL = 0.3
#: Vectors that a leaf should hold, and that one task compares with as many others.
LEAF = 256
BLOCK = 2048
#: Vectors on which the splits are fitted.
SAMPLE = 20_000


class Tree:
    """Splits fitted on a sample. ``leaf_share`` is the share of vectors in a leaf."""

    def __init__(self, sample: np.ndarray, leaf_share: float, rng: np.random.Generator):
        self.splits: list[tuple[np.ndarray, float, float, int, int]] = []
        least = max(leaf_share * len(sample), 8)
        self.root = self._grow(sample, least, rng)

    def _grow(self, rows: np.ndarray, least: float, rng: np.random.Generator) -> int:
        """The number of a split, or -1 for a leaf. Of some random splits the one that sends
        the fewest rows both ways for those on its smaller side is taken; rows that none can
        part well stay together."""
        if len(rows) <= least:
            return -1
        best = None
        for direction in rng.standard_normal((TRIALS, rows.shape[1])).astype(np.float32):
            along = np.sort(rows @ direction)
            for share in PLACES:
                low, at, high = along[[int(len(rows) * x) for x in (share - SPILL, share, share + SPILL)]]
                if at == along[0]:
                    continue
                low, high = min(low, at - MARGIN), max(high, at + MARGIN)
                both = np.searchsorted(along, high, "right") - np.searchsorted(along, low)
                cost = both / min(share, 1 - share)
                if best is None or cost < best[0]:
                    best = cost, both, direction, low, at, high
        if best is None or best[1] > MOST_SPILL * len(rows):
            return -1
        _, _, direction, low, at, high = best
        number = len(self.splits)
        self.splits.append((direction, low, high, -1, -1))
        along = rows @ direction
        left = self._grow(rows[along < at], least, rng)
        right = self._grow(rows[along >= at], least, rng)
        self.splits[number] = (direction, low, high, left, right)
        return number

    def leaves(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf's number with the positions of its rows."""
        open_nodes = [(self.root, 0, np.arange(len(rows)))]
        while open_nodes:
            split, leaf, at = open_nodes.pop()
            if split < 0:
                yield leaf, at
                continue
            direction, low, high, left, right = self.splits[split]
            along = rows[at] @ direction
            open_nodes += [(left, 2 * split + 1, at[along <= high]), (right, 2 * split + 2, at[along >= low])]


def unit_rows(vectors: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of length one, filled with zeros up to ``width``."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(kind)


def _compare(least: float):
    """Links within one block of a leaf or between two, each pair counted in the first
    leaf that it shares: ``(node, n_links, root)`` for every node with a link."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = unit_rows(group["vector"], len(group["vector"].iloc[0]))
        near = rows @ rows.T >= least
        np.fill_diagonal(near, False)
        side = group["side"].to_numpy()
        if side.min() != side.max():
            near &= side[:, None] != side
        busy = near.any(axis=1)
        group, near = group[busy], near[busy][:, busy]
        if not len(group):
            return pd.DataFrame({"node": group["node"], "n_links": group["copies"], "root": group["node"]})
        # Which earlier leaves hold each row; pairs with one in common were counted there.
        here = group["leaf"].iloc[0]
        row = np.repeat(np.arange(len(group)), group["leaves"].map(len))
        leaf = np.concatenate(group["leaves"].tolist())
        row, leaf = row[leaf < here], leaf[leaf < here]
        names, column = np.unique(leaf, return_inverse=True)
        earlier = np.zeros((len(group), len(names)), np.float32)
        earlier[row, column] = 1
        links = (near & (earlier @ earlier.T == 0)) @ group["copies"].to_numpy()
        root, last = np.arange(len(group)), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
            root = root[root]
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "n_links": links, "root": node[root]})
    return run


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 least: float = 0.9) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    Vectors are linked when their cosine is ``least`` or more; only vectors of equal length
    are compared. ``component_id`` is the smallest key that links lead to, and only that row
    is kept. Null, empty and zero vectors and those with null or non-finite components have
    no links.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(rows.select("key", F.when(valid, F.col("vector")).alias("vector")), "vectors")
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"))
    nodes = nodes.select("vector", F.xxhash64("vector").alias("node"), "copies")
    nodes = stored(nodes, "distinct-vectors")
    number, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not number:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    drawn = nodes.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) <= int(1e6 * min(1.0, SAMPLE / number)))
    sample = unit_rows(drawn.select("vector").limit(2 * SAMPLE).toPandas()["vector"], width, np.float32)
    forest = vectors.sparkSession.sparkContext.broadcast(
        [Tree(sample, LEAF / number, np.random.default_rng(i)) for i in range(TREES)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_rows(batch["vector"], width, np.float32)
            leaves: list[list[int]] = [[] for _ in range(len(batch))]
            for i, tree in enumerate(forest.value):
                for leaf, at in tree.leaves(units):
                    for row in at:
                        leaves[row].append(i << 32 | leaf)
            yield batch.assign(leaves=leaves)

    placed = stored(nodes.mapInPandas(place, "vector array<double>, node long, copies long, leaves array<long>"), "placed")
    spread = placed.select("*", F.explode("leaves").alias("leaf"), F.size("vector").alias("width"))
    # A leaf of many vectors is compared in pairs of blocks, so no task gets all of it.
    sizes = stored(spread.groupBy("leaf", "width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("held"))
                   .where("held > 1").drop("held"), "leaf-sizes")
    spread = spread.join(sizes, ["leaf", "width"]).withColumn("side", F.pmod(F.hash("node"), F.col("blocks")))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("node", "vector", "copies", "leaves", "leaf", "width", "side",
                           F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))
    found = stored(spread.groupBy("leaf", "width", "first", "second")
                   .applyInPandas(_compare(least), "node long, n_links long, root long"), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = (nodes.join(links, "node", "left").join(roots, "node", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    nodes = stored(nodes, "linked-vectors")
    joined = stored(rows.join(nodes, "vector", "left").select("key", "n_links", "root"), "rooted-vectors")
    smallest = stored(joined.where("root is not null").groupBy("root").agg(F.min("key").alias("component_id")), "smallest-vectors")
    component = F.coalesce("component_id", "key")
    return joined.join(smallest, "root", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))
