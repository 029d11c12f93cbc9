"""Toxicity scores from a linear classifier learned from positive and unlabelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.bytewise import Lookup, Words, text_slices
from payrecon.llm.scratch import materialize

PREFIX_LENGTHS = (4, 5, 6)
MIN_POSITIVE = 2


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text index and hash of every word and word prefix, repeats included."""
    words = Words(texts)
    hashes = [words.hashes, *(words.prefixes(length) for length in PREFIX_LENGTHS)]
    return np.tile(words.text, len(hashes)), np.concatenate(hashes)


class PositiveUnlabelledModel:
    """Logistic weights of telling terms; the score is the probability of the positive class."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bias: float):
        self.terms, self.weights, self.bias = terms, weights, bias
        self._lookup: Lookup | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_lookup": None}

    def score(self, texts: list[bytes]) -> np.ndarray:
        margin = np.full(len(texts), self.bias)
        if len(self.terms):
            self._lookup = self._lookup or Lookup(self.terms)
            text, hashes = text_terms(texts)
            found, term = self._lookup.find(hashes)
            pairs = np.unique(text[found] * len(self.terms) + term)
            margin += np.bincount(pairs // len(self.terms), self.weights[pairs % len(self.terms)], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit_positive_unlabelled(terms: np.ndarray, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 400) -> PositiveUnlabelledModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic classifier.

    ``positive`` and ``unlabelled`` hold, for each text, which of ``terms`` it has.
    The risk of the negative class is what the unlabelled texts show less
    ``prior`` times what the positive ones show; where that falls below zero
    the step undoes it instead of following it.  The loss is the probability
    given to the wrong class, which keeps single texts from ruling the risk.
    """
    bias = float(np.log(prior / (1 - prior)))
    if not len(terms) or not positive or not unlabelled:
        return PositiveUnlabelledModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    n_pos, n_unl, size = len(positive), len(unlabelled), len(terms)
    cells = lambda rows: (np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate(rows).astype(np.int64))
    (pos_row, pos_col), (unl_row, unl_col) = cells(positive), cells(unlabelled)
    weights, first, second = np.zeros(size), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        pos = 1 / (1 + np.exp(-(bias + np.bincount(pos_row, weights[pos_col], n_pos))))
        unl = 1 / (1 + np.exp(-(bias + np.bincount(unl_row, weights[unl_col], n_unl))))

        def slope(rows: np.ndarray, cols: np.ndarray, by_text: np.ndarray) -> np.ndarray:
            return np.append(np.bincount(cols, by_text[rows], size), by_text.sum()) / len(by_text)

        from_positive = prior * slope(pos_row, pos_col, pos * (1 - pos))
        negative = slope(unl_row, unl_col, unl * (1 - unl)) - from_positive
        gradient = negative - from_positive if unl.mean() >= prior * pos.mean() else -negative
        gradient[:size] += 1e-4 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:size], bias - move[size]
    return PositiveUnlabelledModel(terms, weights, float(bias))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in text_slices(batch):
            text, hashes = text_terms(texts)
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            keep = np.ones(len(text), bool)
            keep[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            ends = np.searchsorted(text[keep], np.arange(len(texts) + 1))
            hashes = hashes[keep]
            rows = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive")[first:last], batch.column("drawn")[first:last], pa.array(rows, pa.binary())],
                ["positive", "drawn", "terms"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many positive and how many drawn texts each term occurs."""
    for batch in batches:
        rows = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("terms")]
        if not rows:
            continue
        terms, at = np.unique(np.concatenate(rows), return_inverse=True)
        sizes = [len(x) for x in rows]
        count = lambda name: np.bincount(at, np.repeat(batch.column(name).to_numpy(zero_copy_only=False), sizes), len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(count("positive").astype(np.int64)),
                                          pa.array(count("drawn").astype(np.int64))], ["term", "positive", "drawn"])


def telling_terms(sample: DataFrame, n_pos: int, n_unl: int, max_terms: int) -> np.ndarray:
    """The terms that stand out most in positive texts, of those that at least ``MIN_POSITIVE`` of them have."""
    c = F.col
    counts = (sample.mapInArrow(_term_counts, "term long, positive long, drawn long").groupBy("term")
              .agg(F.sum("positive").alias("positive"), F.sum("drawn").alias("drawn")))
    share, base = c("positive") / max(n_pos, 1), (c("drawn") + 0.5) / (n_unl + 1)
    standing = (share - base) / F.sqrt(base * (1 - F.least(base, F.lit(0.99))) / max(n_pos, 1))
    chosen = (counts.where(c("positive") >= MIN_POSITIVE).withColumn("standing", standing)
              .where((c("standing") > 5) & (share > 3 * base)).orderBy(F.desc("standing"), "term").limit(max_terms))
    return np.array([r.term for r in chosen.select("term").collect()], np.int64).view(np.uint64)


def _only(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leave of each text's terms the positions of those in ``terms``."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(terms)
        for batch in batches:
            rows = [lookup.find(np.frombuffer(x.as_buffer(), np.uint64))[1].astype(np.int32).tobytes() for x in batch.column("terms")]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), batch.column("drawn"), pa.array(rows, pa.binary())],
                                             ["positive", "drawn", "terms"])
    return kept


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column],
                   max_positive: int = 3000, max_unlabelled: int = 6000, max_terms: int = 2000) -> PositiveUnlabelledModel:
    """Fit the classifier on confirmed toxic documents and a draw of all documents.

    ``learn_from`` says of a ``doc_id`` column which rows may be learned from.
    ``max_positive`` and ``max_unlabelled`` bound the expected number of
    documents that are fitted on, drawn by a hash of their id.  The class
    prior is the share of toxic rows among the labels that may be learned
    from.  Null labels say nothing; an id labelled twice is toxic if either is.
    The texts' terms are stored and counted by Spark; of each text only the at
    most ``max_terms`` telling ones reach the driver, however long it is.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn_from(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    rows, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(toxic / rows if rows else 0.1, 0.001), 0.5)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    positive = known.where((F.col("toxic") == 1) & (draw < max_positive / max(toxic, 1)))
    positive = positive.select("doc_id", F.lit(True).alias("positive"))
    sample = (docs.select("doc_id", "text").where(learn_from(F.col("doc_id")))
              .join(F.broadcast(positive), "doc_id", "left")
              .withColumn("drawn", draw < max_unlabelled / max(docs.count(), 1))
              .where("positive or drawn")
              .select(F.coalesce("positive", F.lit(False)).alias("positive"), "drawn", "text")
              .mapInArrow(_distinct_terms, "positive boolean, drawn boolean, terms binary"))
    sample = materialize(sample, "toxicity-sample")
    n_pos, n_unl = sample.agg(F.count_if("positive"), F.count_if("drawn")).first()
    terms = telling_terms(sample, n_pos, n_unl, max_terms)
    if not len(terms):
        return fit_positive_unlabelled(terms, [], [], prior)
    fitted = sample.mapInArrow(_only(terms), "positive boolean, drawn boolean, terms binary").toArrow()
    rows = [np.frombuffer(x.as_buffer(), np.int32) for x in fitted["terms"]]
    picked = lambda name: [x for x, is_in in zip(rows, fitted[name].to_pylist()) if is_in]
    return fit_positive_unlabelled(terms, picked("positive"), picked("drawn"), prior)


def score_toxicity(docs: DataFrame, model: PositiveUnlabelledModel, column: str = "score") -> DataFrame:
    """Append each whole text's probability of being toxic; null and empty texts get the score of no evidence.

    All columns of ``docs`` stay; one already named ``column`` is replaced.
    """
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(*kept).withColumn(column, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([model.score(texts) for _, _, texts in text_slices(batch)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, column])

    return docs.select(*kept).mapInArrow(scored, schema)
