"""Token counts from a compiled finite-state tokenizer.

The byte-level BPE tokenizer of a ``tokenizer.json`` file is compiled into two
deterministic machines.

The *splitter* finds where pieces start. It has eight states and reads character
classes that include what the next characters decide. Texts are cut into equal chunks;
each chunk is summarised by its state map (which state each state leads to), the maps
are composed by a parallel prefix scan, and every chunk then runs from its true state.

The *counter* reads the bytes of a piece. Each transition is annotated with the number
of tokens that it adds to (or, when a byte merges earlier tokens, takes from) the count.
A state holds the starts at which a token may still be open, each with the token before
it. This decides the count because a token sequence is the BPE encoding of its bytes
exactly if every two neighbours are. Transitions are compiled when a text first needs
them and kept by the Python worker.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from flightlens.llm.common import slices

#: Character classes: letter, number, other, space and other white space before a
#: non-space, white space before white space or the end, apostrophe before a contraction
#: of one and of two letters, end of text.
LETTER, NUMBER, OTHER, SPACE, BLANK, GAP, SHORT, LONG, END = range(9)
#: Splitter states: at a piece start; in letters, numbers, others or white space; after a
#: space that joins what follows; one or two characters before a contraction ends.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, JOINING, ONE_LEFT, TWO_LEFT = range(8)
CHUNK = 128


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by state (rows) and class (columns)."""
    step = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    step[:, [LETTER, NUMBER, OTHER, SPACE, BLANK, GAP, SHORT, LONG, END]] = [
        IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, FRESH, IN_GAP, ONE_LEFT, TWO_LEFT, FRESH]
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (GAP, IN_GAP)):
        begins[inside, kind] = False
    begins[JOINING, [LETTER, NUMBER, OTHER]] = False
    for state in (IN_OTHERS, JOINING):  # an apostrophe inside a run of others starts no contraction
        step[state, [SHORT, LONG]], begins[state, [SHORT, LONG]] = IN_OTHERS, False
    step[ONE_LEFT, :END], begins[ONE_LEFT, :END] = FRESH, False
    step[TWO_LEFT, :END], begins[TWO_LEFT, :END] = ONE_LEFT, False
    return step, begins


STEP, BEGINS = _splitter()
#: The next state at ``class * 8 + state``.
NEXT = STEP.T.astype(np.intp).ravel()


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Letter, number, white space (as GAP) or other, by code point."""
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", GAP)):
        for m in regex.finditer(pattern, points):
            low, high = (i + 0x800 * (i >= 0xD800) for i in (m.start(), m.end() - 1))
            kinds[low:high + 1] = kind
    return kinds


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points; ``ends`` are the positions of the
    separators that close the texts."""
    kind = _character_classes()[points]
    kind[ends] = END
    following = np.append(kind[1:], END)
    after = np.append(points[1:], [0, 0])
    blank = (kind == GAP) & (following != GAP) & (following != END)
    quote = np.flatnonzero((points == ord("'")) & (kind == OTHER))
    one, two = after[quote], after[quote + 1]
    short = np.isin(one, [*map(ord, "stmd")])
    long = np.isin(one * 256 + two, [a * 256 + b for a, b in (b"re", b"ve", b"ll")])
    kind[blank] = np.where(points[blank] == 32, SPACE, BLANK)
    kind[quote[short]], kind[quote[long]] = SHORT, LONG

    rows = -(-len(kind) // CHUNK)
    chunks = np.full(rows * CHUNK, END, np.uint8)
    chunks[:len(kind)] = kind
    chunks = chunks.reshape(rows, CHUNK).T.astype(np.intp) * 8
    maps = np.tile(np.arange(8)[:, None], (1, rows))
    for column in chunks:
        maps = NEXT.take(maps + column)
    maps = maps.T.copy()
    reach = 1
    while reach < rows:  # maps[i] becomes the map of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(FRESH, maps[:-1, FRESH])
    for column in chunks:
        column += state  # from here on, class * 8 + state
        state = NEXT.take(column)
    return np.flatnonzero(BEGINS.T.ravel().take(chunks.T.reshape(-1)[:len(kind)]))


class Counter:
    """The compiled counter. ``merges`` are pairs of byte strings, best first."""

    def __init__(self, merges: list[tuple[bytes, bytes]], most_states: int = 300_000):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        # Both map equal byte strings to one object, which keeps the states small.
        self.tokens = {t: t for t in tokens}
        self.open = {p: self.tokens.get(p, p) for t in tokens for p in (t[:i] for i in range(1, len(t)))}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.most_states = most_states
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states. State 0 stands for a transition not compiled yet."""
        self.column = np.full(256, -1)
        self.columns = 0
        self.table = np.zeros((1 << 15, 32), np.int32)
        self.starts: dict[tuple, tuple] = {}
        self.states: list[tuple] = [(), ((b"", None, 0),)]
        self.number = {self.states[1]: 1}

    def are_neighbours(self, a: bytes, b: bytes) -> bool:
        """Whether the bytes of two tokens are encoded as these two tokens."""
        known = self.neighbours.get((a, b))
        if known is None:
            parts = [bytes([x]) for x in a + b]
            while len(parts) > 1:
                best = min(range(len(parts) - 1),
                           key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
                if (parts[best], parts[best + 1]) not in self.rank:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            known = self.neighbours[a, b] = parts == [a, b]
        return known

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``."""
        still_open, last = [], None
        for begun, before, count in self.states[state]:
            grown = begun + bytes([byte])
            if last is None and grown in self.tokens and (before is None or self.are_neighbours(before, grown)):
                last = (self.tokens[grown], count + 1)
            if grown in self.open:
                still_open.append((self.open[grown], before, count))
        token, added = last
        key = tuple(self.starts.setdefault(x, x) for x in
                    (*((t, before, count - added) for t, before, count in still_open), (b"", token, 0)))
        target = self.number.get(key)
        if target is None:
            target = self.number[key] = len(self.states)
            self.states.append(key)
        if self.column[byte] < 0:
            self.column[byte] = self.columns
            self.columns += 1
        rows, columns = self.table.shape
        if target >= rows or self.columns > columns:
            grown = np.zeros((rows + (target >= rows) * (1 << 15), columns + 16 * (self.columns > columns)), np.int32)
            grown[:rows, :columns] = self.table
            self.table = grown
        self.table[state, self.column[byte]] = target << 10 | (added + 512)

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:start + length]``. All pieces advance
        together, one byte at a time."""
        if len(self.states) > self.most_states:
            self.clear()
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, total = np.ones(len(starts), np.int32), np.zeros(len(starts), np.int32)
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for i, n in enumerate(alive):
            byte, now = data[starts[:n] + i], state[:n]
            column = self.column[byte]
            edge = self.table[now, column]
            if column.min() < 0 or not edge.all():
                edge[column < 0] = 0
                missing = edge == 0
                for pair in np.unique(now[missing].astype(np.int64) << 8 | byte[missing]).tolist():
                    self.compile(pair >> 8, pair & 255)
                edge = self.table[now, self.column[byte]]
            state[:n] = edge >> 10
            total[:n] += (edge & 1023) - 512
        counts = np.empty(len(starts), np.int64)
        counts[order] = total
        return counts


class Tokenizer:
    """Counts tokens as the tokenizer of a ``tokenizer.json`` text would, without adding
    special tokens. Special strings inside a text count as one token each."""

    def __init__(self, content: str):
        spec = json.loads(content)
        split, model = spec["pre_tokenizer"], spec["model"]
        if (model["type"], split["type"], split["use_regex"], split["add_prefix_space"],
                spec["normalizer"]) != ("BPE", "ByteLevel", True, False, None):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        # Printable bytes stand for themselves in the file; the others follow from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = sorted({*range(256)} - {*plain})
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.counter = Counter([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        for part in slices([len(t) for t in texts], 1 << 19):
            segments, owner = [], []
            for i in range(part.start, part.stop):
                found = self.special.split(texts[i]) if self.special else [texts[i]]
                counts[i] += len(found) - 1
                segments += found
                owner += [i] * len(found)
            joined = "\0".join(segments) + "\0"
            points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
            data = np.frombuffer(joined.encode(), np.uint8)
            ends = np.cumsum([len(s) + 1 for s in segments]) - 1
            starts = piece_starts(points, ends)
            offset = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            bounds = np.append(offset[starts], len(data))
            closing = np.isin(starts, ends, assume_unique=True)
            owners = np.array(owner)[np.searchsorted(ends, starts[~closing])]
            pieces = self.counter.count(data, bounds[:-1][~closing], np.diff(bounds)[~closing])
            np.add.at(counts, owners, pieces)
        return counts


@lru_cache(maxsize=2)
def compiled(content: str) -> Tokenizer:
    """The tokenizer of a file's content, kept by each Python worker."""
    return Tokenizer(content)


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Column: the number of tokens of a text column, 0 for null or empty texts. The
    tokenizer file is read by the driver only."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(compiled(content.value).count(texts.fillna("").tolist()))

    return count(docs[text])
