"""Document quality from a conditional random field over the lines of each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.bytewise import Words, text_slices

#: Upper ends of the levels that a measure between 0 and 1 is sorted into.
LEVELS = np.array([0.0, 0.01, 0.03, 0.08, 0.2, 0.5])
MEASURES = ("capitals", "digits", "sentence marks", "other marks", "spaces", "repeated words", "length")
_SLOTS = len(LEVELS) + 2  # one more level above the last, and one for a missing neighbour


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


_SENTENCE = b".,;:'\"?!-()"
_CLASSES = [_byte_class(bytes(range(65, 91))), _byte_class(b"0123456789"), _byte_class(_SENTENCE),
            _byte_class(bytes(x for x in range(33, 127) if not chr(x).isalnum() and x not in _SENTENCE)),
            _byte_class(b" \t")]


class Lines:
    """Lines of several texts: the first line and number of lines of each text, lengths, and feature numbers."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        ends = np.flatnonzero(words.buffer == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        self.length = ends - starts
        text = np.searchsorted(words.text_ends, ends, side="right")
        self.counts = np.bincount(text, minlength=len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts
        size = np.maximum(self.length, 1)
        shares = [np.add.reduceat(table[words.buffer], starts) / size for table in _CLASSES]
        line = np.searchsorted(ends, words.starts)
        again = np.zeros(len(line), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
        in_line = np.maximum(np.bincount(line, minlength=len(ends)), 1)
        shares += [np.bincount(line, again, len(ends)) / in_line, np.log1p(self.length) / 20]
        own = np.stack([np.searchsorted(LEVELS, share) for share in shares], axis=1)
        missing = np.full_like(own[:1], _SLOTS - 1)
        before, after = np.concatenate([missing, own[:-1]]), np.concatenate([own[1:], missing])
        before[self.firsts], after[self.firsts + self.counts - 1] = missing, missing
        levels = np.concatenate([own, before, after], axis=1)
        self.features = levels + np.arange(levels.shape[1]) * _SLOTS


N_FEATURES = 3 * len(MEASURES) * _SLOTS


def chain_marginals(good: np.ndarray, firsts: np.ndarray, counts: np.ndarray,
                    moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once, in log space.

    ``good`` is each line's score for the label good (bad scores 0) and
    ``moves[a, b]`` the score of label b after label a.  Returns each line's
    probability of being good, and the expected number of each move.
    """
    order = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps), side="left")
    ahead, back = np.zeros((len(good), 2)), np.zeros((len(good), 2))
    ahead[firsts, 1] = good[firsts]
    for step in range(1, steps):
        at = firsts[:active[step]] + step
        last = ahead[at - 1]
        ahead[at, 0] = np.logaddexp(last[:, 0] + moves[0, 0], last[:, 1] + moves[1, 0])
        ahead[at, 1] = np.logaddexp(last[:, 0] + moves[0, 1], last[:, 1] + moves[1, 1]) + good[at]
    for step in range(steps - 1, 0, -1):
        at = firsts[:active[step]] + step
        bad_next, good_next = back[at, 0], back[at, 1] + good[at]
        back[at - 1, 0] = np.logaddexp(bad_next + moves[0, 0], good_next + moves[0, 1])
        back[at - 1, 1] = np.logaddexp(bad_next + moves[1, 0], good_next + moves[1, 1])
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    expected = np.zeros((2, 2))
    later = np.ones(len(good), bool)
    later[firsts] = False
    at = np.flatnonzero(later)
    for a in (0, 1):
        for b in (0, 1):
            expected[a, b] = np.exp(ahead[at - 1, a] + moves[a, b] + b * good[at] + back[at, b] - total[at]).sum()
    return np.exp(both[:, 1] - total), expected


class LineField:
    """Feature weights and label moves of the field."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean probability of a text's lines being good."""
        lines = Lines(texts)
        good, _ = chain_marginals(self.weights[lines.features].sum(axis=1), lines.firsts, lines.counts, self.moves)
        weight = lines.length + 1.0
        text = np.repeat(np.arange(len(texts)), lines.counts)
        return np.bincount(text, good * weight, len(texts)) / np.bincount(text, weight, len(texts))


def fit_line_field(texts: list[bytes], quality: np.ndarray, steps: int = 150) -> LineField:
    """Fit by maximum likelihood, every line carrying the label of its document."""
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    if not len(texts):
        return LineField(weights, moves)
    lines = Lines(texts)
    label = np.repeat(quality, lines.counts)
    n_features = lines.features.shape[1]
    held = np.zeros((2, 2))
    held[0, 0], held[1, 1] = ((lines.counts - 1) * (quality == 0)).sum(), ((lines.counts - 1) * quality).sum()
    first, second = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        good, expected = chain_marginals(weights[lines.features].sum(axis=1), lines.firsts, lines.counts, moves)
        by_feature = np.bincount(lines.features.ravel(), np.repeat(good - label, n_features), N_FEATURES)
        gradient = np.concatenate([by_feature, (expected - held).ravel()]) / len(label)
        gradient += 1e-4 * np.concatenate([weights, moves.ravel()])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, moves = weights - move[:-4], moves - move[-4:].reshape(2, 2)
    return LineField(weights, moves)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column],
                  max_documents: int = 4000, max_bytes: int = 100_000) -> LineField:
    """Fit the field on a draw of labelled documents.

    ``learn_from`` says of a ``doc_id`` column which rows may be learned from.
    ``max_documents`` bounds the expected number of documents fitted on;
    longer texts than ``max_bytes`` are not drawn for fitting.  Null labels
    say nothing; an id labelled twice counts as bad if either label is.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & learn_from(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(draw < max_documents / max(known.count(), 1))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .where(F.octet_length("text") <= max_bytes).select("doc_id", "text", "quality")
              .toArrow().sort_by([("doc_id", "ascending")]))
    texts = [x.encode() for x in sample["text"].to_pylist()]
    return fit_line_field(texts, np.array(sample["quality"].to_pylist(), np.int64))


def score_quality(docs: DataFrame, field: LineField, column: str = "score") -> DataFrame:
    """Append each whole text's quality between 0 and 1; a null text is one empty line.

    All columns of ``docs`` stay; one already named ``column`` is replaced.
    """
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(*kept).withColumn(column, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([field.score(texts) for _, _, texts in text_slices(batch)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, column])

    return docs.select(*kept).mapInArrow(scored, schema)
