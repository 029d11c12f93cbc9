"""Vectorised work on the UTF-8 bytes of many texts at once, used inside Spark tasks.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z read as a-z.  Hashes are polynomial sums over byte values modulo 2**64, so
the hash of any stretch follows from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _folded_letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(_MULTIPLIER))


LETTERS = _folded_letters()
BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(_MULTIPLIER))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, SLICE_BYTES + 65536), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:count]


class Stretches:
    """Hashes of stretches of one byte buffer."""

    def __init__(self, buffer: np.ndarray, letters: np.ndarray = LETTERS):
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(letters[buffer] * powers(_MULTIPLIER, len(buffer)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each [start, end)."""
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The same hashes of all stretches of ``length`` bytes, in order."""
        sums = self.sums[length:] - self.sums[:-length]
        return mix(sums * powers(_INVERSE, len(self.sums))[:len(sums)])


class Words:
    """The words of several texts: their bounds in one buffer, the text each belongs to, and hashes."""

    def __init__(self, texts: list[bytes]):
        self.texts = len(texts)
        self.joined = b"\n".join(texts) + b"\n"
        self.buffer = np.frombuffer(self.joined, np.uint8)
        self.text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        space = SPACE[self.buffer]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text = np.searchsorted(self.text_ends, self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=self.texts)
        self.stretches = Stretches(self.buffer)
        self.hashes = self.stretches.hashes(self.starts, self.ends)

    def prefixes(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word, apart from those of whole words."""
        ends = np.minimum(self.starts + length, self.ends)
        return self.stretches.hashes(self.starts, ends) ^ np.uint64(length)


class Lookup:
    """Positions of 64-bit keys in a fixed table, with a bitmap that settles most misses."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.keys >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the table (their indices), and the table row of each."""
        maybe = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[maybe]
        return maybe[hit], self.order[at[hit]]


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text; null texts are empty.

    Yields the first row, the row after the last, and the texts as bytes.  A
    longer text makes a run of its own.
    """
    texts = [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]
    first, size = 0, 0
    for row, text in enumerate(texts):
        if size and size + len(text) > max_bytes:
            yield first, row, texts[first:row]
            first, size = row, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts), texts[first:]
