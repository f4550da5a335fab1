"""Document scores from a masked language model.

A small network predicts every word from the two words on either side. The vectors of the four
neighbours, one table for each place, are summed and squashed. The word itself is found in a binary
tree whose leaves are the hashes of words: at each node the sum decides how likely the way to the right is, and a
word's probability is the product along its way. So all words are predicted in the same manner,
and their probabilities add up to one. The sum of the log-probabilities of all words is the
pseudo-log-likelihood of a document.

The tree and the tables grow with the square root of the corpus. The tree starts from the counts of
all words. The network is then trained in numpy on all documents: in each round every task starts
from the shared weights and learns from its own part, and each row of weights is averaged over the
tasks that used it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import slices

REACH = (-2, -1, 1, 2)
#: Columns of the weights. The last one of a node weighs a constant.
WIDTH = 16
#: Characters that are worked on at a time. No window reaches from one piece to the next.
PIECE = 1 << 16
RATE = 0.1
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: An odd factor and its inverse modulo 2**64, for the hash of a run of bytes.
FACTOR = 0x9E3779B97F4A7C15
POWERS, INVERSE = (np.cumprod(np.append(np.uint64(1), np.full(8 * PIECE, f, np.uint64)))
                   for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of at most :data:`PIECE` characters, cut at white space if there is any."""
    start = 0
    while len(text) - start > PIECE:
        cut = max(text.rfind(c, start, start + PIECE) for c in " \n")
        end = cut if cut > start else start + PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, A-Z in lower case, and the text that each is from."""
    parts = [text.encode().lower() for text in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    first, end = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(data * POWERS[:len(data)]))
    code = (sums[end] - sums[first]) * INVERSE[first]
    code = (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    starts = np.cumsum([len(part) + 1 for part in parts])
    return code ^ code >> np.uint64(32), np.searchsorted(starts, first, side="right")


@dataclass(frozen=True)
class MaskedModel:
    """The weights: first the ``2**bits`` nodes of the tree, of which the first is not used, then for each
    place of :data:`REACH` the neighbours and the edge of a text."""

    bits: int
    weights: np.ndarray

    @property
    def near_bits(self) -> int:
        return self.bits - 3

    def neighbours(self, code: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
        """For each place the rows of weights of the words there."""
        edge = 1 << self.near_bits
        at = np.arange(len(code)) + 2 * (text + 1)  # two edges before, between and after the texts
        near = np.full(len(code) + 2 * (text[-1] + 2) if len(code) else 0, edge)
        near[at] = code >> np.uint64(64 - self.near_bits)
        return [(1 << self.bits) + i * (edge + 1) + near[at + shift] for i, shift in enumerate(REACH)]

    def log_p(self, code: np.ndarray, text: np.ndarray, learner: Learner | None = None) -> np.ndarray:
        """The log-probability of each word. A ``learner`` takes a step for all of them."""
        weights = self.weights if learner is None else learner.weights
        near = self.neighbours(code, text)
        leaf = (code >> np.uint64(64 - self.bits)).astype(np.int64) + (1 << self.bits)
        order = np.argsort(leaf)  # so that the words of a node lie together
        leaf = leaf[order]
        hidden = np.tanh(sum(weights.take(rows, axis=0) for rows in near)).take(order, axis=0)
        hidden[:, -1] = 1
        odds, back, steps = np.ones(len(code)), np.zeros_like(hidden), []
        for depth in range(self.bits):
            node = leaf >> self.bits - depth
            side = 1 - 2 * (leaf >> self.bits - depth - 1 & 1).astype(weights.dtype)
            way = weights.take(node, axis=0)
            against = np.exp(np.minimum(-side * np.einsum("ij,ij->i", way, hidden), 30))
            odds *= 1 + against
            if learner is not None:
                error = (side * against / (1 + against))[:, None]
                back += error * way
                steps.append((node, error * hidden))
        if learner is not None:
            for node, slope in steps:
                learner.step(node, slope)
            back *= 1 - hidden * hidden
            for rows in near:
                rows = rows[order]
                together = np.argsort(rows)
                learner.step(rows[together], back.take(together, axis=0))
        found = np.empty(len(code))
        found[order] = -np.log(odds)
        return found


class Learner:
    """Weights that learn, each at a rate that falls with its past slopes."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.spread = np.full_like(weights, 1e-6)
        self.used = np.zeros(len(weights), np.int64)

    def step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move the weights of sorted ``rows`` along the sum of their slopes."""
        if len(rows):
            first = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
            rows, slope = rows[first], np.add.reduceat(slopes, first)
            spread = self.spread.take(rows, axis=0) + slope * slope
            self.used[rows] += np.diff(first, append=len(slopes))
            self.spread[rows] = spread
            slope *= RATE
            slope /= np.sqrt(spread)
            self.weights[rows] += slope


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The pieces of all texts in groups of about :data:`PIECE` characters, with their places in the batch."""
    for batch in batches:
        found = [(i, part) for i, text in enumerate(batch["text"]) for part in pieces(text)]
        for group in slices([len(part) for _, part in found], PIECE):
            rows, parts = zip(*found[group], strict=True)
            yield np.array(rows), list(parts)


def _start(counts: np.ndarray) -> np.ndarray:
    """Weights of a tree whose leaves are as likely as the ``counts``, and of small random neighbours."""
    bits = len(counts).bit_length() - 1
    near = len(REACH) * ((1 << bits - 3) + 1)
    weights = np.random.default_rng(0).normal(0, 0.1, ((1 << bits) + near, WIDTH)).astype(np.float32)
    weights[:1 << bits, -1] = 0
    below = counts + 0.5
    for depth in range(bits - 1, -1, -1):
        left, right = below[::2], below[1::2]
        weights[1 << depth:2 << depth, -1] = np.log(left / right)
        below = left + right
    return weights


def fit(docs: DataFrame, text: str = "text", rounds: int = 2) -> MaskedModel:
    """Train the network on all documents. Each is used in one of ``rounds`` rounds. Null
    texts are ignored."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(10, int(size ** 0.5).bit_length())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << bits, np.int64)
        for _, parts in _parts(batches):
            counts += np.bincount((hashed_words(parts)[0] >> np.uint64(64 - bits)).astype(np.int64), minlength=len(counts))
        leaf = np.flatnonzero(counts)
        yield pd.DataFrame({"leaf": leaf, "n": counts[leaf]})

    found = texts.mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << bits)
    counts[found["leaf"].to_numpy(int)] = found["n"]
    model = MaskedModel(bits, _start(counts))
    columns = [f"w{i}" for i in range(WIDTH)]
    for i in range(rounds):
        start = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            learner = Learner(start.value.weights)
            for _, parts in _parts(batches):
                start.value.log_p(*hashed_words(parts), learner)
            rows = np.flatnonzero(learner.used)
            used = learner.used[rows]
            yield pd.DataFrame(learner.weights[rows] * used[:, None].astype(float), columns=columns).assign(row=rows, used=used)

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i)
        learned = part.mapInPandas(train, ", ".join(f"{c} double" for c in columns) + ", row long, used long")
        mean = learned.groupBy("row").agg(*[(F.sum(c) / F.sum("used")).cast("float").alias(c) for c in columns]).toPandas()
        weights = model.weights.copy()
        weights[mean["row"].to_numpy(int)] = mean[columns].to_numpy(np.float32)
        model = replace(model, weights=weights)
    return model


def score(docs: DataFrame, model: MaskedModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, log_likelihood, perplexity)`` for every row: the sum of the words'
    log-probabilities, and the exponential of its negative mean. Texts without words have
    likelihood 0 and no perplexity."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for rows, parts in _parts(iter([batch])):
                code, part = hashed_words(parts)
                words += np.bincount(rows[part], minlength=len(batch))
                total += np.bincount(rows[part], shared.value.log_p(code, part), minlength=len(batch))
            yield pd.DataFrame({"key": batch["key"], "n_words": words, "log_likelihood": total})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInPandas(run, f"key {kind}, n_words long, log_likelihood double")
    return scored.select(F.col("key").alias(key), "n_words", "log_likelihood",
                         F.when(F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))).alias("perplexity"))
