"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to four bytes is counted on a
labelled sample. The counts are then frozen: a byte costs ``-log2 P`` bits, where a
byte unseen after its context pays the context's escape probability and is coded by
the next shorter context, down to 8 bits for any byte. The probability left to unseen
bytes is shared out so that every context's probabilities add up to one, so the cost
of a text is an exact code length. The language that codes the text in the fewest bits
wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import slices

#: Bytes in a counted window: the coded byte and up to four bytes of context.
WINDOW = 5
#: Bytes worked on at a time, so that memory does not grow with a text.
PIECE = 1 << 17
#: Longer windows seen once say little about a language and are not kept.
RARE = 1
UNKNOWN = "und"
#: Different draws of a sample, far more than a corpus has documents.
DRAWS = 1 << 60
PREDICTION = "lang string, score double, bits_per_byte double"


def pieces(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A text in pieces, each with the bytes of context before it and their number."""
    for start in range(0, len(text), PIECE):
        lead = min(start, WINDOW - 1)
        yield text[start - lead:start + PIECE], lead


class ContextTrees:
    """The frozen context trees of all languages, merged into one tree whose nodes
    hold a cost for each language.

    ``counts`` has columns ``lang, length, code, n``: how often the window of
    ``length`` bytes packed into the integer ``code`` occurs in a language's sample.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        column = {name: i for i, name in enumerate(self.languages)}
        alphabet = np.unique(counts.loc[counts["length"] == 1, "code"].to_numpy(np.int64))
        self.symbol = np.full(256, len(alphabet))  # one symbol for all bytes never seen
        self.symbol[alphabet] = np.arange(len(alphabet))
        self.width = len(alphabet) + 1
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        contexts, shorter = np.zeros(1, np.int64), np.full((1, len(column)), 1 / 256)
        for length in range(1, WINDOW + 1):
            part = counts[counts["length"] == length]
            codes, row = np.unique(part["code"].to_numpy(np.int64), return_inverse=True)
            seen = np.zeros((len(codes), len(column)))
            seen[row, part["lang"].map(column).to_numpy(int)] = part["n"]
            context = np.searchsorted(contexts, codes >> 8)
            if length > 1:
                below = shorter[np.searchsorted(contexts, codes & ((1 << 8 * (length - 1)) - 1))]
            else:
                below = np.full(seen.shape, 1 / 256)
            total, kinds, covered = (np.zeros((len(contexts), len(column))) for _ in range(3))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            np.add.at(covered, context, np.where(seen > 0, below, 0))
            all_mass = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, kinds / all_mass / np.maximum(1 - covered, 1e-9), 1.0)
            p = np.where(seen > 0, seen / all_mass[context], escape[context] * below)
            # Row len(contexts) stands for a context, len(codes) for a window not in any sample.
            child = np.full((len(contexts) + 1, len(alphabet) + 1), len(codes), np.int32)
            child[context, self.symbol[codes & 255]] = np.arange(len(codes))
            self.levels.append((child.ravel(), np.log2(p).astype(np.float32),
                                np.log2(np.vstack([escape, np.ones(len(column))])).astype(np.float32)))
            contexts, shorter = codes, p

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of each non-empty text (rows) by language (columns)."""
        parts = [(i, part, lead) for i, text in enumerate(texts) for part, lead in pieces(text)]
        total = np.zeros((len(texts), len(self.languages)))
        for s in slices([len(part) for _, part, _ in parts], PIECE):
            rows, data, leads = zip(*parts[s], strict=True)
            np.add.at(total, list(rows), self._bits(data, leads))
        return total

    def _bits(self, texts: Sequence[bytes], leads: Sequence[int]) -> np.ndarray:
        """Code length of each text after its first ``lead`` bytes, which are context only."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.cumsum([0, *map(len, texts[:-1])])
        symbol, width = self.symbol.take(data), self.width
        node, path = np.zeros(len(data), np.int32), []
        for child, known, _ in self.levels:
            found = child.take(node.astype(np.int64) * width + symbol)
            path.append((node, found))
            node = np.empty_like(found)
            node[1:] = found[:-1]
            node[starts] = len(known)
        cost = np.zeros((len(data), len(self.languages)), np.float32)
        left = np.arange(len(data))
        for (_, known, escape), (node, found) in zip(self.levels[::-1], path[::-1], strict=True):
            found = found.take(left)
            hit = found < len(known)
            at = left[hit]
            cost[at] += known.take(found[hit], axis=0)
            left = left[~hit]
            cost[left] += escape.take(node.take(left), axis=0)
        cost[left] -= 8
        for start, lead in zip(starts, leads, strict=True):
            cost[start:start + lead] = 0
        return -np.add.reduceat(cost, starts, axis=0, dtype=np.float64)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, its probability among the languages, and bits per byte."""
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "bits_per_byte": np.nan}, index=texts.index)
        lettered = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        if not self.languages or not lettered:
            return out
        bits, sizes = [], []
        for s in slices([len(texts.iloc[i]) for i in lettered], PIECE):
            data = [texts.iloc[i].lower().encode() for i in lettered[s]]
            bits.append(self.bits(data))
            sizes += map(len, data)
        bits = np.vstack(bits)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        odds = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        out.iloc[lettered, 0] = np.array(self.languages, object)[best]
        out.iloc[lettered, 1] = 1 / odds
        out.iloc[lettered, 2] = least / sizes
        return out


def _window_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = [part for text in texts for part in pieces(text.lower().encode())]
            for s in slices([len(part) for part, _ in parts], 4 * PIECE):
                windows: list[list[np.ndarray]] = [[] for _ in range(WINDOW)]
                for part, lead in parts[s]:
                    data = np.frombuffer(part, np.uint8).astype(np.int64)
                    code = data
                    for length in range(min(WINDOW, len(data))):
                        if length:
                            code = code[:-1] << 8 | data[length:]
                        windows[length].append(code[max(lead - length, 0):])
                for length, codes in enumerate(windows, 1):
                    if codes:
                        code, n = np.unique(np.concatenate(codes), return_counts=True)
                        yield pd.DataFrame({"lang": lang, "length": length, "code": code, "n": n})


def drawn_below(documents: int, of: int) -> int:
    """The draw below which about ``documents`` rows out of ``of`` lie."""
    return -(-DRAWS * min(documents, of) // of)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        documents_per_language: int = 1500) -> ContextTrees:
    """Learn the context trees from rows with a text and a language.

    The fit uses a sample of about ``documents_per_language`` whole documents of each
    language, chosen by a hash of ``key`` and text; the windows are counted on the executors and
    only the sample's distinct windows reach the driver. Rows whose text or language is
    null are ignored. Without any labelled row there are no languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(DRAWS)).alias("draw"))
    rows = rows.where("text is not null and lang is not null")
    found = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not found:
        return ContextTrees(pd.DataFrame({"lang": [], "length": [], "code": [], "n": []}))
    below = F.create_map(*[F.lit(x) for name, n in found.items() for x in (name, drawn_below(documents_per_language, n))])
    sample = rows.where(F.col("draw") < below[F.col("lang")]).select("lang", "text")
    counts = (sample.mapInPandas(_window_counts, "lang string, length int, code long, n long")
              .groupBy("lang", "length", "code").agg(F.sum("n").alias("n"))
              .where((F.col("length") <= 2) | (F.col("n") > RARE)))
    return ContextTrees(counts.toPandas())


def predict(docs: DataFrame, model: ContextTrees, text: str = "text") -> Column:
    """Column ``struct<lang, score, bits_per_byte>`` for the text column of ``docs``.

    ``lang`` is ``und`` with score 0 where the text is null, has no letter, or nothing
    was learned; ``score`` is the probability of the language given the text if all
    learned languages are equally likely beforehand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return identify(docs[text])
