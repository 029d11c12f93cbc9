"""Packing tokenised documents into sequences of one window with next to no padding."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from payrecon.llm.bytewise import text_slices
from payrecon.llm.scratch import materialize

UNITS = 32
DEPTH = 4
CACHED_WORDS = 400_000

# Words of these characters need no Unicode normalisation; the bar is left out, as special tokens have it.
PLAIN_WORD = re.compile("[!-{}~À-ÖØ-öø-ÿ]+")
# The tokenizer's splitting rule for such words in lower case: endings, letters, single digits, other signs.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


class PieceIds(dict):
    """Token ids of the pieces that words are split into, as packed bytes."""

    def __init__(self, tokenizer: Tokenizer, dtype: type):
        super().__init__()
        self.model, self.dtype, self.bytewise = tokenizer.model, dtype, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        symbols = piece if piece.isascii() else self.bytewise.pre_tokenize_str(piece)[0][0]
        packed = self[piece] = np.array([token.id for token in self.model.tokenize(symbols)], self.dtype).tobytes()
        return packed


class WordIds(dict):
    """Token ids of single words as packed bytes, encoded when first asked for.

    The tokenizer drops white space and never joins what it separates, so the
    ids of a text are those of its words one after another.  Most new words
    differ from known ones in case or punctuation only, so their pieces are
    kept too.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.pieces = PieceIds(self.tokenizer, self.dtype)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            packed = b"".join([self.pieces[piece] for piece in PIECES.findall(text.lower())])
        else:
            packed = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        self[word] = packed
        return packed

    def text(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_word_ids: dict[str, WordIds] = {}


def word_ids(tokenizer_file: str) -> WordIds:
    """The cache of this Python worker, kept from task to task."""
    if tokenizer_file not in _word_ids:
        _word_ids[tokenizer_file] = WordIds(tokenizer_file)
    return _word_ids[tokenizer_file]


def combinations(units: int = UNITS, depth: int = DEPTH) -> np.ndarray:
    """Every way to fill ``units`` with up to ``depth`` whole sizes, as counts per size (one row each)."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if not left:
            found.append(parts)
        elif len(parts) < depth:
            for size in range(min(left, parts[-1] if parts else left), 0, -1):
                extend([*parts, size], left - size)

    extend([], units)
    return np.stack([np.bincount(parts, minlength=units + 1)[1:] for parts in found])


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """x >= 0 that brings ``x @ matrix`` near ``target``, one coordinate at a time."""
    gram, x = matrix @ matrix.T, np.zeros(len(matrix))
    slope = -(matrix @ target).astype(float)
    for _ in range(sweeps):
        for at in range(len(x)):
            step = max(-x[at], -slope[at] / gram[at, at])
            if step:
                x[at] += step
                slope += step * gram[at]
    return x


class PackingPlan:
    """Where the n-th document tail of each length goes.

    ``runs``: tails of one length that take the same place in consecutive
    sequences (length, first n, first sequence, offset).  All other tails are
    laid end to end on a line, which is cut into the gaps of those sequences
    and then into further sequences.
    """

    def __init__(self, histogram: dict[int, int], window: int):
        self.window, unit = window, max(1, window // UNITS)
        lengths = np.array(sorted(histogram), np.int64)
        counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
        sizes = -(-lengths // unit)
        ways = combinations(-(-window // unit))
        wanted = non_negative_least_squares(ways, np.bincount(sizes, counts, ways.shape[1] + 1)[1:])
        share = 1.0
        while True:
            self._lay_out(lengths, counts, sizes, ways, np.floor(wanted * share).astype(np.int64))
            if self.line_tokens >= self.gap_tokens:
                break
            share = share * 0.95 if share > 0.1 else 0.0
        self._cut_rest()

    def _lay_out(self, lengths, counts, sizes, ways, repeats) -> None:
        window = self.window
        stock = {size: [[int(n), int(c), 0] for n, c in zip(lengths[sizes == size], counts[sizes == size])][::-1]
                 for size in np.unique(sizes).tolist()}
        self.runs, self.gaps, self.sequences, line = [], [], 0, 0
        for way in np.argsort(-repeats, kind="stable"):
            left = int(repeats[way])
            slots = np.repeat(np.arange(1, ways.shape[1] + 1), ways[way])[::-1].tolist()
            while left > 0:
                picks = []
                for at, size in enumerate(slots):
                    nth = slots[:at].count(size)
                    if nth >= len(stock.get(size, [])):
                        break
                    picks.append(stock[size][nth])
                if len(picks) < len(slots):
                    break
                now = min(left, *(pick[1] for pick in picks))
                offset = 0
                for pick in picks:
                    self.runs.append((pick[0], pick[2], self.sequences, offset))
                    offset += pick[0]
                    pick[1] -= now
                    pick[2] += now
                if offset < window:
                    self.gaps.append((line, window - offset, self.sequences, offset))
                    line += now * (window - offset)
                self.sequences += now
                left -= now
                for size in set(slots):
                    stock[size] = [x for x in stock[size] if x[1]]
        self.gap_tokens, at, self.line = line, 0, {}
        for size in np.unique(sizes).tolist():
            for length, count, first in stock[size]:
                self.line[length] = (first, at)
                at += count * length
        self.line_tokens = at

    def _cut_rest(self) -> None:
        """Cut the line beyond the gaps into whole windows, and its end into powers of two."""
        rest, at = self.line_tokens - self.gap_tokens, self.gap_tokens
        if rest >= self.window:
            self.gaps.append((at, self.window, self.sequences, 0))
            self.sequences += rest // self.window
            at += rest // self.window * self.window
        rest %= self.window
        while rest:
            size = 1 << (rest.bit_length() - 1)
            self.gaps.append((at, size, self.sequences, 0))
            self.sequences, at, rest = self.sequences + 1, at + size, rest - size
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        self.run_keys, self.run_rows = (runs[:, 0] << 48) + runs[:, 1], runs
        self.gap_rows = np.array(self.gaps, np.int64).reshape(-1, 4)

    def place(self, length: int, nth: int) -> list[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of the ``nth`` tail of this length."""
        first, at = self.line.get(length, (1 << 47, 0))
        if nth < first:
            run = self.run_rows[np.searchsorted(self.run_keys, (length << 48) + nth, side="right") - 1]
            return [(length, int(run[2]) + nth - int(run[1]), int(run[3]))]
        at += (nth - first) * length
        pieces = []
        while length:
            start, size, sequence, offset = self.gap_rows[
                np.searchsorted(self.gap_rows[:, 0], at, side="right") - 1].tolist()
            into = (at - start) % size
            take = min(length, size - into)
            pieces.append((take, sequence + (at - start) // size, offset + into))
            at, length = at + take, length - take
        return pieces


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, window: int) -> DataFrame:
    """Ids of every whole text with ``end_id`` behind, and each document's rank within its run of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        end = np.array([end_id], words.dtype).tobytes()
        chunk = TaskContext.get().partitionId() << 24
        for batch in batches:
            for first, last, texts in text_slices(batch, max_bytes=8 << 20):
                ids = [words.text(text) + end for text in texts]
                tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // words.dtype().itemsize
                tail = tokens % window
                order = np.argsort(tail, kind="stable")
                ranks = np.empty_like(order)
                ranks[order] = np.arange(len(order)) - np.searchsorted(tail[order], tail[order])
                full = tokens // window
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(np.full(len(ids), chunk)), pa.array(tokens),
                     pa.array(tail), pa.array(ranks), pa.array(np.cumsum(full) - full), pa.array(ids, pa.binary())],
                    ["doc_id", "chunk", "tokens", "tail", "nth", "full_before", "ids"])
                chunk += 1

    schema = docs.select("doc_id").schema
    for name in ("chunk", "tokens", "tail", "nth", "full_before"):
        schema = schema.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(run, schema.add("ids", "binary"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Cut every document's ids into pieces and give each a place in a sequence of at most ``window`` ids.

    A null text counts as empty and holds ``end_id`` alone; rows with the same
    ``doc_id`` are packed one by one.  Whole windows of long documents are
    sequences of their own.  For the remaining tails, shallow combinations of
    lengths that fill a window are weighed by non-negative least squares
    against the histogram of lengths; what rounding leaves over is cut into
    the gaps.  The plan depends on the histogram alone, which has at most
    ``window`` rows.

    Returns one row per piece: ``doc_id``, ``start`` in its document,
    ``length``, ``ids_crc32`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.
    """
    rows = materialize(tokenized(docs, tokenizer_file, end_id, window), "token-ids")
    plan = PackingPlan({r["tail"]: r["count"] for r in rows.where("tail > 0").groupBy("tail").count().collect()}, window)
    earlier = Window.partitionBy("tail").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    full = (rows.groupBy("chunk").agg(F.sum(F.floor(F.col("tokens") / window)).alias("full"))
            .select("chunk", F.coalesce(F.sum("full").over(chunks), F.lit(0)).alias("full_first")))
    firsts = (rows.groupBy("chunk", "tail").count()
              .select("chunk", "tail", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
              .join(full, "chunk"))
    wide = word_ids(tokenizer_file).dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, pieces = [], []
            columns = [batch.column(x).to_pylist() for x in ("tokens", "tail", "nth", "full", "ids")]
            for at, (tokens, tail, nth, whole, packed) in enumerate(zip(*columns)):
                ids = np.frombuffer(packed, wide).astype("<u4")
                places = [(window, plan.sequences + whole + i, 0) for i in range(tokens // window)]
                start = 0
                for length, sequence, offset in places + (plan.place(tail, nth) if tail else []):
                    which.append(at)
                    pieces.append((start, length, zlib.crc32(ids[start:start + length].tobytes()), tokens, sequence, offset))
                    start += length
            table = np.array(pieces, np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(which, pa.int64())), *map(pa.array, table.T.copy())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    schema = docs.select("doc_id").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    return (rows.join(firsts, ["chunk", "tail"])
            .select("doc_id", "tokens", "tail", (F.col("nth") + F.col("first")).alias("nth"),
                    (F.col("full_before") + F.col("full_first")).alias("full"), "ids").mapInArrow(cut, schema))
