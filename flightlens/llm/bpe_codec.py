"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded by themselves, and
neighbours are joined up the tree. Joining re-encodes a window around the seam. The
window grows on both sides until it ends where a non-space character meets white
space: no piece of the split pattern spans such a place and no piece's match depends on
what lies beyond it, so all tokens outside the window are final. Decoding concatenates
the bytes of the halves.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import slices

#: How a text is split into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded in one go.
LEAF = 8192
SAFE_CUT = re.compile(r"\w(?=[ \n])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding given by the content of a ``.tiktoken`` rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def last_cut(text: str, start: int, end: int) -> int:
    """The last safe cut of ``text[start:end]``, or ``start``."""
    reach = 64
    while True:
        low = max(start, end - reach)
        cuts = [m.end() for m in SAFE_CUT.finditer(text, low, end)]
        if cuts or low == start:
            return cuts[-1] if cuts else start
        reach *= 2


def first_cut(text: str, start: int, end: int) -> int:
    """The first safe cut of ``text[start:end]``, or ``end``."""
    found = SAFE_CUT.search(text, start, end)
    return found.end() if found else end


def encode(codec: tiktoken.Encoding, text: str, start: int = 0, end: int | None = None,
           leaf: int = LEAF) -> list[int]:
    """Token ids of ``text[start:end]``, equal to encoding it in one go."""
    end = len(text) if end is None else end
    if end - start <= leaf:
        return codec.encode_ordinary(text[start:end])
    middle = (start + end) // 2
    left, right = encode(codec, text, start, middle, leaf), encode(codec, text, middle, end, leaf)
    low, high = last_cut(text, start, middle), first_cut(text, middle, end)
    stale_left = len(codec.encode_ordinary(text[low:middle]))
    stale_right = len(codec.encode_ordinary(text[middle:high]))
    return left[:len(left) - stale_left] + codec.encode_ordinary(text[low:high]) + right[stale_right:]


def decode(codec: tiktoken.Encoding, ids: list[int], leaf: int = LEAF) -> bytes:
    """The bytes of a list of token ids."""
    if len(ids) <= leaf:
        return codec.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(codec, ids[:middle], leaf) + decode(codec, ids[middle:], leaf)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose second column holds few megabytes."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_pylist()
        for s in slices([size + 1 for size in sizes], 1 << 21):
            yield batch.slice(s.start, s.stop - s.start)


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``(key, ids)`` for every row: the token ids of the whole text, packed as
    little-endian unsigned 32-bit integers. A null text has no tokens. The rank file
    is read by the driver only."""
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks.value)
        for rows in small_batches(batches):
            ids = [np.array(encode(codec, t.as_py() or ""), "<u4").tobytes() for t in rows.column(1)]
            yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, rank_file: str, key: str = "doc_id",
                     ids: str = "ids") -> DataFrame:
    """``(key, ids, data)``: packed ids as made by :func:`encode_documents` with the
    bytes that they stand for. Null ids give no bytes."""
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks.value)
        for rows in small_batches(batches):
            data = [decode(codec, np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in rows.column(1)]
            yield pa.record_batch([*rows.columns, pa.array(data, pa.binary())], ["key", "ids", "data"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, data binary").withColumnRenamed("key", key)
