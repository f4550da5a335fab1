"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets of similarity ``t`` share a token among the first ``(1 - t) n + 1`` tokens of each
in *any* order of all tokens, so candidates must share such prefix tokens under several
orders. All orders put rare tokens first and differ in how they break ties. The first order
makes the candidates through an index of prefix tokens, also using the tokens' places. Each
set has a tally, the number of its tokens in each of some classes; two tallies differ by no more than
their sets do, so they rule out most candidates before any text is moved. The other orders
filter the rest; what is left is verified on the whole sets.

Large groups of near copies would make a candidate of every pair. Therefore each document
is first compared with one leader, the least edited document that shares a prefix token,
and the links found are joined into components. Only pairs from different components can
still matter, and all of these are compared. Documents with equal sets count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import for_join, slices, stored
from flightlens.llm.components import components

#: The most frequent tokens whose frequency is used in the orders. The bound keeps the
#: broadcast below 4 MB; it affects the number of candidates, never the result.
RANKED_TOKENS = 200_000
ORDERS = 3
#: Classes of a tally. It affects the number of texts that are compared, never the result.
CLASSES = 128
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of the word shingles of a text."""
    found = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    total = np.full(len(found) - length + 1, length, np.uint64)
    for i in range(length):
        total = (total ^ hashes[i:i + len(total)]) * MIX
        total ^= total >> np.uint64(29)
    return np.unique(total)


def tallies(sets: list[np.ndarray]) -> pa.Array:
    """How many tokens of each set are in each class, 127 at most."""
    counts = [np.bincount((s % np.uint64(CLASSES)).view(np.int64), minlength=CLASSES) for s in sets]
    values = np.minimum(np.concatenate(counts), 127).astype(np.int8)
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, CLASSES, dtype=np.int32), values)


class TokenOrders:
    """Orders of all tokens: by frequency, then by a hash that differs for each order."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens = np.append(tokens[order], np.uint64(2**64 - 1))
        self.counts = np.append(np.minimum(counts[order], 65535), 0).astype(np.uint64)

    def prefix(self, tokens: np.ndarray, length: int, order: int) -> np.ndarray:
        """The first ``length`` tokens of a set under one order."""
        at = np.searchsorted(self.tokens, tokens)
        count = np.where(self.tokens[at] == tokens, self.counts[at], np.uint64(0))
        tie = (tokens ^ np.uint64(order * 0x5851F42D4C957F2D)) * MIX
        return tokens[np.argsort(count << np.uint64(48) | tie >> np.uint64(16), kind="stable")[:length]]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _signed(np.concatenate([np.empty(0, np.uint64), *arrays])))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Texts are split at ASCII white space with A-Z in lower case. A text with fewer than
    ``words`` words is one shingle; one without words has none and is linked with nothing.
    Documents are linked when their shared shingles are at least ``percent`` of all their
    shingles; ``component_id`` is the smallest key that links lead to. Rows without a key are
    linked only through rows with exactly the same shingles.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    kind = texts.schema["key"].dataType.simpleString()

    def prefix_length(n: int) -> int:
        return n - -(-percent * n // 100) + 1

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "digest", "n", "node", "tally", "tokens", "counts"]
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(1)).to_pylist()
            for part in slices(sizes, 1 << 24):
                rows = batch.slice(part.start, part.stop - part.start)
                sets = [shingles(t.as_py(), words) for t in rows.column(1)]
                node = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64())
                none = pa.nulls(len(sets), pa.list_(pa.int64()))
                yield pa.record_batch([rows.column(0), rows.column(2), pa.array(map(len, sets), pa.int64()),
                                       _signed(node.to_numpy()), tallies(sets), none, none], names)
                tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
                again = counts > 1
                yield pa.record_batch([pa.nulls(1, batch.schema.field(0).type), *[pa.nulls(1, pa.int64())] * 3,
                                       pa.nulls(1, pa.list_(pa.int8())), _lists([tokens[again]]), _lists([counts[again]])], names)

    found = stored(texts.mapInArrow(profile, f"key {kind}, digest long, n long, node long, tally array<tinyint>, tokens array<long>, counts array<long>"), "profiles")
    profiles = found.where("n is not null").select("key", "digest", "n", "node", "tally")
    ranked = (found.where("n is null").select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
              .groupBy("x.tokens").agg(F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "tokens").limit(RANKED_TOKENS).toPandas())
    orders = docs.sparkSession.sparkContext.broadcast(
        TokenOrders(ranked["tokens"].to_numpy(np.int64).view(np.uint64), ranked["n"].to_numpy(np.int64)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(0)).to_pylist()
            for part in slices(sizes, 1 << 23):
                found = (shingles(t.as_py(), words) for t in batch.column(0)[part.start:part.stop])
                sets = {xxhash.xxh3_64_intdigest(s.tobytes()): s for s in found if len(s)}
                first = [orders.value.prefix(s, prefix_length(len(s)), 0) for s in sets.values()]
                lengths = [len(p) for p in first]
                yield pa.record_batch([
                    _signed(np.concatenate([np.empty(0, np.uint64), *first])), _signed(np.repeat(np.array([*sets], np.uint64), lengths)),
                    pa.array(np.repeat([len(s) for s in sets.values()], lengths).astype(np.int32)),
                    pa.array(np.concatenate([np.empty(0, np.int32), *(np.arange(n, dtype=np.int32) for n in lengths)]))],
                    ["token", "node", "n", "place"])

    def spread(rows: DataFrame, column: str) -> DataFrame:
        """The rows of the tokens that are found with several values of the column."""
        rows = rows.withColumn("low", F.min(column).over(same_token)).withColumn("high", F.max(column).over(same_token))
        return rows.where("low != high").drop("low", "high")

    # All that follows needs entries by token, so they are moved once.
    same_token = Window.partitionBy("token")
    held = spread(texts.select("text").mapInArrow(index, "token long, node long, n int, place int"), "node")
    edited = F.struct((F.col("place") / F.col("n")).alias("edited"), "node", "n", "place")
    held = held.withColumn("least", F.min("n").over(same_token)).withColumn("leader", F.min(edited).over(same_token))

    def may_link(n: Column, place: Column, m: Column, other: Column) -> Column:
        """Whether sets of n and m tokens can be similar if no token before these places is shared."""
        return (100 + percent) * F.least(n - place, m - other) >= percent * (n + m)

    # An entry that could not be linked even with the smallest set of its bucket is of no use.
    # Equal texts have equal entries, of which one is enough.
    smallest = F.greatest(F.col("least"), F.col("n") * percent / 100)
    shared = held.where((100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + smallest) - 1e-6)
    shared = stored(shared.distinct(), "shared-entries")
    leader = F.col("leader")
    led = (shared.where((F.col("node") != leader["node"])
                        & may_link(F.col("n"), F.col("place"), leader["n"], leader["place"]))
           .groupBy("node").agg(F.min("leader").alias("leader")).select(F.col("node").alias("a"), F.col("leader.node").alias("b")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of ``(a, b, a_text, b_text)`` the pairs that pass the other orders' filters and are similar."""
        shared = lambda x, y: len(np.intersect1d(x, y, assume_unique=True))
        for batch in batches:
            passed = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = shingles(one.as_py(), words), shingles(other.as_py(), words)
                under = lambda s, i: orders.value.prefix(s, prefix_length(len(s)), i)
                both = shared(x, y) if all(shared(under(x, i), under(y, i)) for i in range(1, ORDERS)) else 0
                passed.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()

    def comparable(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose tallies do not rule out that they are similar."""
        for end in ("b", "a"):
            pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("n").alias(f"{end}_n"), F.col("tally").alias(f"{end}_tally")), end)
        apart = F.aggregate(F.zip_with("a_tally", "b_tally", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
        return pairs.where((100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """The similar ones of the pairs ``(a, b)``. Their texts are moved, as sets take several times the room."""
        pairs = stored(pairs, "pairs")
        sets = stored(profiles.where("key is not null").join(ends(pairs), "node", "left_semi")
                      .groupBy("node").agg(F.min(F.struct("key", "digest", "n", "tally")).alias("row")).select("node", "row.*"), "sets")
        pairs = stored(comparable(pairs, sets), "candidates")
        chosen = sets.join(ends(pairs), "node", "left_semi").select("node", "key", "digest")
        held = texts.join(for_join(stored(chosen, "chosen")), ["key", "digest"]).select("node", "text").dropDuplicates(["node"])
        # Many pairs can have the same b, so its text joins them while they are still narrow.
        for end in ("b", "a"):
            pairs = pairs.join(held.select(F.col("node").alias(end), F.col("text").alias(f"{end}_text")), end)
        return stored(pairs.select("a", "b", "a_text", "b_text").mapInArrow(similar, "a long, b long"), "similar")

    links = verified(led)
    roots = components(links)
    placed = shared.join(roots, "node", "left").select("token", "node", "n", "place", F.coalesce("root", "node").alias("root"))
    placed = stored(spread(placed, "root"), "unsettled")
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "root")])
    rest = placed.join(other, "token").where((F.col("root") != F.col("other_root")) & (F.col("node") < F.col("other_node"))
                                             & may_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
    rest = verified(rest.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    rooted = profiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    if not rest.isEmpty():
        # These links join whole components, so only the components' roots take part.
        for end in ("a", "b"):
            known = roots.select(F.col("node").alias(end), "root")
            rest = rest.join(known, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        joined = components(rest).select(F.col("node").alias("root"), F.col("root").alias("final"))
        rooted = rooted.join(joined, "root", "left").withColumn("root", F.coalesce("final", "root"))
    rooted = stored(rooted.select("key", "n", "root"), "rooted")
    smallest = stored(rooted.where("n > 0").groupBy("root").agg(F.min("key").alias("component_id"), F.count("*").alias("members"))
                      .where("members > 1").drop("members"), "smallest")
    return rooted.join(smallest, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "key")).otherwise(F.col("key")).alias("component_id"))
