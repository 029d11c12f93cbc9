"""Exact counts of word-id n-grams in counting quotient filters.

An n-gram's ids are packed into one number, which four Feistel rounds permute.
The permutation can be undone, so its leading bits (the quotient) and all the
others (the remainder) together still name the n-gram, and no two n-grams ever
share a counter.  A filter keeps its entries in order: how many each quotient
has, then the remainders, then the counts.  Permuted numbers are evenly spread,
so ranges of quotients hold equal shares of all n-grams, whatever the text.
"""

from __future__ import annotations

import numpy as np

from payrecon.llm.bytewise import mix

ROUND_KEYS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
RUN_ENTRIES = 16
MANY = 255
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Packing:
    """Three ids of ``bits`` bits each (16 to 32), permuted as two halves of whole bytes; id 0 means no word."""

    def __init__(self, bits: int):
        if bits > 32:
            raise ValueError("word ids take more than 32 bits")
        bits = max(bits, 16)
        self.half_bytes = -(-3 * bits // 16)
        half = 8 * self.half_bytes
        self.bits, self.half, self.over = np.uint64(bits), np.uint64(half), np.uint64(2 * bits - half)
        self.mask = np.uint64((1 << half) - 1)

    def permute(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted halves of n-grams, given by their ids as unsigned 64-bit numbers."""
        tail = (second << self.bits) | third
        high, low = (first << self.over) | (tail >> self.half), tail & self.mask
        for key in ROUND_KEYS:
            high, low = low, high ^ (mix(low + key) & self.mask)
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that ``permute`` made into these halves."""
        for key in ROUND_KEYS[::-1]:
            high, low = low ^ (mix(high + key) & self.mask), high
        tail = low | ((high & ((np.uint64(1) << self.over) - np.uint64(1))) << self.half)
        return high >> self.over, tail >> self.bits, tail & ((np.uint64(1) << self.bits) - np.uint64(1))


def counted(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> Entries:
    """The distinct entries in order, with the sums of their counts (1 each if not given)."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(high)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return high[starts], low[starts], sums.astype(np.int64)


def _as_bytes(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _from_bytes(data: memoryview, count: int, width: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8, count * width).reshape(count, width)
    return values.view("<u8").ravel()


class FilterRange:
    """Reads and writes the filters of one range of quotients, that whose first ``part_bits`` bits are ``part``."""

    def __init__(self, packing: Packing, part: int, part_bits: int):
        self.packing, self.part, self.part_bits = packing, part, part_bits

    def _rest_bits(self, quotient_bits: int) -> int:
        return int(self.packing.half) - self.part_bits - quotient_bits

    def pack(self, entries: Entries) -> bytes:
        high, low, counts = entries
        quotient_bits = min(max(len(high) // RUN_ENTRIES, 1).bit_length() - 1, self._rest_bits(0))
        rest = np.uint64(self._rest_bits(quotient_bits))
        quotients = (high >> rest) & np.uint64((1 << quotient_bits) - 1)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits).astype("<u4")
        return b"".join([
            bytes([quotient_bits]), runs.tobytes(),
            _as_bytes(high & ((np.uint64(1) << rest) - np.uint64(1)), -(-int(rest) // 8)),
            _as_bytes(low, self.packing.half_bytes),
            np.minimum(counts, MANY).astype(np.uint8).tobytes(), counts[counts >= MANY].astype("<i8").tobytes()])

    def unpack(self, data: bytes) -> Entries:
        quotient_bits, at = data[0], 1
        runs = np.frombuffer(data, "<u4", 1 << quotient_bits, at)
        at += runs.nbytes
        size, view, rest = int(runs.sum()), memoryview(data), self._rest_bits(quotient_bits)
        width = -(-rest // 8)
        low_rest = _from_bytes(view[at:], size, width)
        at += size * width
        low = _from_bytes(view[at:], size, self.packing.half_bytes)
        at += size * self.packing.half_bytes
        counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
        counts[counts == MANY] = np.frombuffer(data, "<i8", -1, at + size)
        quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), runs)
        start = np.uint64(self.part << (int(self.packing.half) - self.part_bits))
        return start | (quotients << np.uint64(rest)) | low_rest, low, counts

    def merge(self, filters: list[bytes]) -> Entries:
        """The entries of several filters, each in order already, with their counts added up."""
        high, low, counts = (np.concatenate(x) for x in zip(*map(self.unpack, filters)))
        return counted(high, low, counts)
