"""Removing passages that an earlier document holds, found with suffix arrays."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.bytewise import BYTES, Stretches, text_slices
from payrecon.llm.scratch import materialize

GRAM = 20
GROUP_BITS = 10
# Texts are hashed and sorted in blocks whose arrays stay in a core's cache.
BLOCK_BYTES = 1 << 16
SORT_BYTES = 1 << 17
NO_ID = (1 << 63) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in ascending order, by the difference cover {1, 2} modulo 3.

    Sorts the triples at sampled positions, recurses on their names unless
    those already differ, and merges in the suffixes at the other positions.
    ``symbols`` are whole numbers above 0.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    base = int(text.max()) + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, n) >= 1 << 62:  # number the pairs, so that a third symbol still fits
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    new = np.ones(len(order), np.int64)
    new[1:] = triples[order][1:] != triples[order][:-1]
    if new.sum() < len(order):
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    zeros, size = np.arange(0, n, 3), len(order) + 1
    pair = lambda at: text[at] * size + rank[at + 1]
    triple = lambda at: pairs[at] * size + rank[at + 2]
    zeros = zeros[np.argsort(pair(zeros))]
    first = sampled % 3 == 1
    before = (np.searchsorted(pair(sampled[first]), pair(zeros)) + np.searchsorted(triple(sampled[~first]), triple(zeros)))
    result = np.empty(n, np.int64)
    is_zero = np.zeros(n, bool)
    is_zero[before + np.arange(len(zeros))] = True
    result[is_zero], result[~is_zero] = zeros, sampled
    return result


def first_holders(contexts: list[bytes], holders: np.ndarray, length: int) -> list[np.ndarray]:
    """For every start of a ``length``-byte string in each context the smallest holder of an equal string."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    buffer = np.frombuffer(b"\0".join(contexts) + bytes(length), np.uint8)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - length + 1
    begins = np.cumsum(counts) - counts
    symbols = buffer.astype(np.int64) + 1
    symbols[firsts[1:] - 1] = 0
    number = np.full(len(buffer), -1, np.int64)
    starts = np.repeat(firsts - begins, counts) + np.arange(counts.sum())
    number[starts] = np.arange(len(starts))
    order = suffix_array(symbols[:firsts[-1] + sizes[-1]] + 1)
    order = order[number[order] >= 0]
    words = np.ndarray(len(buffer) - 7, np.uint64, buffer, strides=(1,))
    new = np.zeros(len(order), bool)
    new[0] = True
    for at in (*range(0, length - 7, 8), length - 8):
        word = words[order + at]
        new[1:] |= word[1:] != word[:-1]
    holder = np.repeat(holders, counts)[number[order]]
    least = np.minimum.reduceat(holder, np.flatnonzero(new))[np.cumsum(new) - 1]
    result = np.empty(len(order), np.int64)
    result[number[order]] = least
    return np.split(result, begins[1:])


class Contexts:
    """Runs of neighbouring ``length``-byte strings that share their smallest 20-byte gram.

    Equal strings have equal smallest grams wherever they occur, so runs with
    different ``anchors`` need not be compared.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.joined = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes) - sizes
        cuts = (np.flatnonzero(np.diff(begins // BLOCK_BYTES)) + 1).tolist()
        buffer, blocks = np.frombuffer(self.joined, np.uint8), [_NO_RUNS]
        for first, last in zip([0, *cuts], [*cuts, len(texts)]):
            if (sizes[first:last] >= length).any():
                begin, end = int(begins[first]), int(begins[last - 1] + sizes[last - 1])
                firsts, lasts, text, anchors, hashes = _runs(buffer[begin:end], sizes[first:last], length)
                blocks.append((firsts + begin, lasts + begin, text + first, anchors, hashes))
        self.firsts, self.lasts, self.text, self.anchors, self.hashes = map(np.concatenate, zip(*blocks))


_NO_RUNS = (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)


def _runs(buffer: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First byte, end, text, smallest gram and hash of every run in the texts of these ``sizes`` that fill ``buffer``."""
    stretches = Stretches(buffer, BYTES)
    least = stretches.windows(GRAM)
    window, width = length - GRAM + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    run = np.flatnonzero(new)
    held = np.diff(np.append(run, len(starts)))
    if held.max() > window:  # periodic text makes longer runs
        within = np.arange(len(starts)) - np.repeat(run, held)
        run = np.flatnonzero(within % window == 0)
        held = np.diff(np.append(run, len(starts)))
    firsts = starts[run]
    lasts = firsts + held - 1 + length
    return firsts, lasts, np.searchsorted(np.cumsum(sizes), firsts, side="right"), least[run], stretches.hashes(firsts, lasts)


def _groups(ids: pa.Array, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids as numbers, null last, and the group of neighbouring ids in which each text is handled."""
    numbers = np.array([NO_ID if x is None else x for x in ids.to_pylist()], np.int64)
    groups = numbers >> GROUP_BITS
    for at in np.flatnonzero(numbers == NO_ID):
        groups[at] = -1 - zlib.crc32(texts[at])
    return numbers, groups


def _anchor_rows(parts: int, length: int):
    """Anchors of every slice of rows; ``several`` are in more than one document of the slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch):
                _, groups = _groups(batch.column("doc_id")[first:last], texts)
                rows = []
                for group in np.unique(groups):
                    found = Contexts([texts[i] for i in np.flatnonzero(groups == group)], length)
                    order = np.argsort(found.anchors)
                    anchors, text = found.anchors[order], found.text[order]
                    new = np.ones(len(anchors), bool)
                    new[1:] = anchors[1:] != anchors[:-1]
                    at = np.flatnonzero(new)
                    several = (np.minimum.reduceat(text, at) != np.maximum.reduceat(text, at) if len(at)
                               else np.zeros(0, bool))
                    anchors = anchors[at] & ~np.uint64(1) | several.astype(np.uint64)
                    part = (anchors >> np.uint64(1)) % np.uint64(parts)
                    order = np.argsort(part, kind="stable")
                    cuts = np.searchsorted(part[order], np.arange(parts + 1))
                    rows += [(i, int(group), anchors[order[a:b]].tobytes())
                             for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("part", "group", "anchors"), row)) for row in rows],
                    pa.schema([("part", pa.int32()), ("group", pa.int64()), ("anchors", pa.binary())]))
    return run


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Of each row's anchors those that other rows hold too, or several documents of its own."""
    each = [np.frombuffer(x, np.uint64) for x in rows["anchors"]]
    every = np.concatenate(each)
    keys, at, counts = np.unique(every >> np.uint64(1), return_inverse=True, return_counts=True)
    several = (counts > 1) | (np.bincount(at, every & np.uint64(1), len(keys)) > 0)
    cuts = np.cumsum([len(x) for x in each])[:-1]
    kept = [(x >> np.uint64(1))[keep].tobytes() for x, keep in zip(each, np.split(several[at], cuts))]
    return pd.DataFrame({"group": rows["group"], "anchors": kept})


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one group and slice compressed together, which halves what is shuffled."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for first, last, texts in text_slices(batch):
            ids, groups = _groups(batch.column("doc_id")[first:last], texts)
            rows = []
            for group in np.unique(groups):
                own = np.flatnonzero(groups == group)
                sizes = np.array([len(texts[i]) for i in own], np.int64)
                rows.append({"group": int(group), "ids": ids[own].tobytes(), "sizes": sizes.tobytes(),
                             "texts": packer.compress(b"".join(texts[i] for i in own))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("group", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())]))


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"]])
    texts = []
    for packed, sizes in zip(rows["texts"], rows["sizes"]):
        text, at = zstandard.ZstdDecompressor().decompress(packed), 0
        for size in np.frombuffer(sizes, np.int64).tolist():
            texts.append(text[at:at + size])
            at += size
    return ids, texts


def _least_ids(found: Contexts, ids: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts among the ``chosen``: where one is, their hashes, and the smallest id that holds each."""
    order = chosen[np.argsort(found.hashes[chosen])]
    hashes = found.hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    holders = ids[found.text[order]]
    return order[new], hashes[new], np.minimum.reduceat(holders, np.flatnonzero(new)) if len(order) else holders


def _shared_contexts(parts: int, length: int):
    def run(texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        if not len(texts) or not len(repeated):
            return pd.DataFrame({"part": [], "group": [], "hashes": [], "holders": [], "sizes": [], "contexts": []})
        ids, own = _unpacked(texts)
        found = Contexts(own, length)
        anchors = np.concatenate([np.frombuffer(x, np.uint64) for x in repeated["anchors"]])
        at, hashes, holders = _least_ids(found, ids, np.flatnonzero(np.isin(found.anchors >> np.uint64(1), anchors)))
        part = (found.anchors[at] >> np.uint64(1)) % np.uint64(parts)
        rows = []
        for i in np.unique(part):
            mine = np.flatnonzero(part == i)
            bounds = list(zip(found.firsts[at[mine]].tolist(), found.lasts[at[mine]].tolist()))
            rows.append((int(i), texts["group"].iloc[0], hashes[mine].tobytes(), holders[mine].tobytes(),
                         np.array([b - a for a, b in bounds], np.uint8).tobytes(),
                         b"".join(found.joined[a:b] for a, b in bounds)))
        return pd.DataFrame(rows, columns=["part", "group", "hashes", "holders", "sizes", "contexts"])
    return run


def _judged(length: int):
    """Which strings of each group's contexts are in a document before the group's first holder, as bits."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["hashes"]])
        holders = np.concatenate([np.frombuffer(x, np.int64) for x in rows["holders"]])
        sizes = np.concatenate([np.frombuffer(x, np.uint8) for x in rows["sizes"]]).astype(np.int64)
        text = b"".join(rows["contexts"])
        ends = np.cumsum(sizes)
        distinct, one, at = np.unique(hashes, return_index=True, return_inverse=True)
        least = np.full(len(distinct), NO_ID)
        np.minimum.at(least, at, holders)
        contexts = [text[b - a:b] for a, b in zip(sizes[one].tolist(), ends[one].tolist())]
        anchors = Contexts(contexts, length).anchors  # one each, as every context is a single run
        by_anchor = np.argsort(anchors, kind="stable")
        anchors = anchors[by_anchor]
        # A context that no other shares its anchor with has no strings in common with others.
        earlier = np.repeat(least[:, None], length - GRAM + 1, axis=1)
        _, at_anchor, uses = np.unique(anchors, return_inverse=True, return_counts=True)
        by_anchor, anchors = by_anchor[uses[at_anchor] > 1], anchors[uses[at_anchor] > 1]
        first, bytes_before = 0, np.append(0, np.cumsum(sizes[one][by_anchor])).tolist()
        new = np.append(np.flatnonzero(np.diff(anchors, prepend=~anchors[:1])), len(anchors))
        for b in new[1:].tolist():
            if bytes_before[b] - bytes_before[first] >= SORT_BYTES or b == len(anchors):
                own = by_anchor[first:b]
                for context, strings in zip(own, first_holders([contexts[i] for i in own], least[own], length)):
                    earlier[context, :len(strings)] = strings
                first = b
        bits = ((earlier[at] < holders[:, None]) << np.arange(earlier.shape[1])).sum(axis=1)
        cuts = np.cumsum([len(x) // 8 for x in rows["hashes"]])[:-1]
        return pd.DataFrame({"group": rows["group"], "hashes": rows["hashes"],
                             "earlier": [x.astype(np.int64).tobytes() for x in np.split(bits, cuts)]})
    return run


def _cut_out(length: int):
    def run(texts: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        if not len(texts):
            return pd.DataFrame({"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []})
        ids, own = _unpacked(texts)
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        change = np.zeros(sizes.sum() + 1, np.int32)
        if len(judged):
            found = Contexts(own, length)
            hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in judged["hashes"]])
            bits = np.concatenate([np.frombuffer(x, np.int64) for x in judged["earlier"]])
            order = np.argsort(hashes)
            hashes, bits = hashes[order], bits[order]
            at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
            known = np.flatnonzero(hashes[at] == found.hashes) if len(hashes) else np.zeros(0, np.int64)
            _, least_hash, least_id = _least_ids(found, ids, known)
            least = least_id[np.searchsorted(least_hash, found.hashes[known])]
            repeats = np.where(ids[found.text[known]] > least, -1, bits[at[known]])
            some = repeats != 0
            repeats, firsts, ends = repeats[some], found.firsts[known[some]], found.lasts[known[some]]
            for i in range(length - GRAM + 1):
                starts = firsts + i
                starts = starts[(repeats >> i & 1 == 1) & (starts + length <= ends)]
                change[starts] += 1  # one context holds each start, so starts differ
                change[starts + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        buffer, rows, at = np.frombuffer(b"".join(own), np.uint8), [], 0
        for doc_id, size in zip(ids.tolist(), sizes.tolist()):
            out = gone[at:at + size]
            spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
            kept = buffer[at:at + size][~out].tobytes() if spans else buffer[at:at + size].tobytes()
            rows.append((None if doc_id == NO_ID else doc_id, size, int(out.sum()), spans, kept))
            at += size
        frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return frame.astype({"doc_id": "Int64"})
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50, digest_only: bool = False) -> DataFrame:
    """What is left of every text without the bytes covered by strings that an earlier document holds.

    A ``length``-byte string (GRAM + 8 to 63 + GRAM) counts as repeated when
    it also starts in a document with a smaller ``doc_id``; texts are judged
    as they came, in UTF-8, and null texts are empty.  Rows without
    ``doc_id`` come last.  Rows that share an id do not repeat one another.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes
    left, which may end within a character (``kept_sha256`` instead with
    ``digest_only``).

    Only text around grams that several documents hold is sorted.  It is
    dealt out by those grams, so each task builds the suffix array of its
    share by the difference cover algorithm and compares neighbours there.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // 5000)
    repeated = materialize(
        slim.mapInArrow(_anchor_rows(parts, length), "part int, group long, anchors binary")
        .groupBy("part").applyInPandas(_repeated, "group long, anchors binary").where("length(anchors) > 0"), "anchors")
    texts = slim.mapInArrow(_packed_texts, "group long, ids binary, sizes binary, texts binary")
    judged = materialize(
        texts.groupBy("group").cogroup(repeated.groupBy("group"))
        .applyInPandas(_shared_contexts(parts, length),
                       "part int, group long, hashes binary, holders binary, sizes binary, contexts binary")
        .groupBy("part").applyInPandas(_judged(length), "group long, hashes binary, earlier binary"), "repeated-strings")
    cut = _cut_out(length)

    def digested(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        left = cut(own, others)
        return left.drop(columns="kept").assign(kept_sha256=[hashlib.sha256(x).hexdigest() for x in left["kept"]])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, "
    return (texts.groupBy("group").cogroup(judged.groupBy("group"))
            .applyInPandas(digested if digest_only else cut,
                           schema + ("kept_sha256 string" if digest_only else "kept binary")))
