"""Document likelihood under a language model that sums over all ways to spell words from subword pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.llm.bytewise import Lookup, Stretches, Words, text_slices
from payrecon.llm.scratch import materialize

WORD_END = "</w>"
_LAST = np.uint64(0xA5A5A5A5A5A5A5A5)  # tells pieces that end a word from others with the same bytes
DISCOUNT = 0.75
END = b""  # the end of a document, counted as a token; no word is empty


def _hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return Stretches(np.frombuffer(b"".join(words), np.uint8)).hashes(starts, ends)


class PieceLattice:
    """Subword pieces with log probabilities; pieces that end a word are kept apart from those that do not.

    A word is drawn piece by piece until one that ends it, so the
    probabilities of all words sum to 1.  Every single byte is a piece, which
    lets any word be spelled.
    """

    def __init__(self, pieces: list[tuple[bytes, bool]], log_probs: np.ndarray):
        self.pieces, self.log_probs = pieces, log_probs
        self.longest = max(len(text) for text, _ in pieces)
        ends = np.array([last for _, last in pieces])
        self.lookup = Lookup(_hashes([text for text, _ in pieces]) ^ np.where(ends, _LAST, np.uint64(0)))

    @classmethod
    def from_vocabulary(cls, tokenizer_file: str) -> PieceLattice:
        """Pieces of a byte-level vocabulary with word ends, scored by rank (the n-th in proportion to 1/n)."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(x): x for x in plain}
        byte_of |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
        ranks = {(bytes([x]), last): 1000 for x in range(256) for last in (False, True)}
        for piece, rank in Tokenizer.from_file(tokenizer_file).get_vocab().items():
            text = piece.removesuffix(WORD_END)
            if text and all(char in byte_of for char in text):
                ranks[bytes(byte_of[char] for char in text).lower(), piece.endswith(WORD_END)] = rank + 1
        pieces = sorted(ranks)
        weight = 1.0 / np.array([ranks[piece] for piece in pieces])
        return cls(pieces, np.log(weight / weight.sum()))

    def _paths(self, words: list[bytes]):
        """Forward recursion over all words at once: node scores, and every piece's place as it was added."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        buffer = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        starts = np.cumsum(sizes) - sizes
        nodes = starts + np.arange(len(words))  # one node more than bytes for each word
        stretches = Stretches(buffer)
        ahead = np.full(len(buffer) + len(words), -np.inf)
        ahead[nodes] = 0
        steps = []
        for end in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
            active = np.searchsorted(-sizes, -end, side="right")
            closing = np.where(sizes[:active] == end, _LAST, np.uint64(0))
            for length in range(1, min(end, self.longest) + 1):
                at = starts[:active] + end
                found, piece = self.lookup.find(stretches.hashes(at - length, at) ^ closing)
                to = nodes[:active][found] + end
                ahead[to] = np.logaddexp(ahead[to], ahead[to - length] + self.log_probs[piece])
                steps.append((to, length, piece))
        return order, nodes + sizes, ahead, steps

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations."""
        order, last, ahead, _ = self._paths(words)
        result = np.empty(len(words))
        result[order] = ahead[last]
        return result

    def expected_uses(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in ``words``, each counted once."""
        _, last, ahead, steps = self._paths(words)
        back = np.full(len(ahead), -np.inf)
        back[last] = -ahead[last]  # so that all paths of a word sum to 1
        uses = np.zeros(len(self.pieces))
        for to, length, piece in reversed(steps):
            onward = back[to] + self.log_probs[piece]
            uses += np.bincount(piece, np.exp(ahead[to - length] + onward), len(uses))
            back[to - length] = np.logaddexp(back[to - length], onward)
        return uses


def word_table(docs: DataFrame, learn_from: Callable[[Column], Column]) -> DataFrame:
    """Every distinct word of all documents and the end token: ``word``, and ``uses`` in those learned from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = np.array(batch.column("learned").to_pylist(), bool)
            for first, last, texts in text_slices(batch):
                words, known = Words(texts), learned[first:last]
                _, at, group = np.unique(words.hashes, return_index=True, return_inverse=True)
                uses = np.bincount(group, known[words.text], len(at)).astype(np.int64)
                text = words.joined.lower()
                found = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*found, END], pa.binary()), pa.array(np.append(uses, known.sum()))], ["word", "uses"])

    learned = F.coalesce(learn_from(F.col("doc_id")), F.lit(False)).alias("learned")
    return (docs.select(learned, "text").mapInArrow(run, "word binary, uses long")
            .groupBy("word").agg(F.sum("uses").alias("uses")))


def fit_lattice(words: DataFrame, start: PieceLattice) -> PieceLattice:
    """One round of expectation-maximisation over every distinct word learned from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(start.pieces))
        for batch in batches:
            total += start.expected_uses(batch.column("word").to_pylist())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

    sums = (words.where((F.col("uses") > 0) & (F.length("word") > 0)).select("word")
            .mapInArrow(run, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow())
    uses = np.bincount(sums["piece"].to_numpy(), sums["uses"].to_numpy(), len(start.pieces)) + 0.01
    return PieceLattice(start.pieces, np.log(uses / uses.sum()))


def score_documents(docs: DataFrame, tokenizer_file: str, learn_from: Callable[[Column], Column],
                    common_words: int = 200_000) -> DataFrame:
    """Log10 probability of every whole text under two models learned from the rows that ``learn_from`` picks.

    A text is its words (A-Z as a-z) and an end.  The base model adds 0.1 to
    every word count.  The lattice model takes whole words by their discounted
    count and spells the rest of the probability from subword pieces, summed
    over all segmentations.  Null and empty texts hold the end alone.  Each
    row is scored by itself, also where ids repeat.

    Word scores are computed once per distinct word.  Those of the at most
    ``common_words`` most frequent words are broadcast; others are joined.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    words = materialize(word_table(docs, learn_from), "words")
    seen = F.when(F.col("uses") > 0, 1).otherwise(0)
    tokens, distinct, ends = words.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.coalesce(F.sum(seen), F.lit(0)),
        F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("uses"))), F.lit(0))).first()
    lattice = PieceLattice.from_vocabulary(tokenizer_file)
    for _ in range(2):  # further rounds gain less than a hundredth
        lattice = fit_lattice(words, lattice)
    spelled = DISCOUNT * (distinct - (ends > 0)) + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, uses = batch.column("word").to_pylist(), batch.column("uses").to_numpy()
            is_end = np.array([not text for text in texts], bool)
            whole = np.where(is_end, uses + 1, np.maximum(uses - DISCOUNT, 0))
            with np.errstate(divide="ignore"):
                spelling = np.where(is_end, -np.inf, lattice.score(texts) + np.log(spelled))
                score = np.logaddexp(np.log(whole), spelling) - np.log(tokens + 2)
            base = np.log10((uses + 0.1) / (tokens + 0.1 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(texts).view(np.int64)), batch.column("uses"), pa.array(base), pa.array(score / np.log(10))],
                ["hash", "uses", "base", "score"])

    scores = materialize(words.mapInArrow(scored, "hash long, uses long, base double, score double"), "word-scores")
    power = F.floor(F.log2(F.col("uses") + 1)).cast("int")
    sizes = {r["power"]: r["count"] for r in scores.groupBy(power.alias("power")).count().collect()}
    least, room = max(sizes, default=0) + 1, common_words
    while least > 0 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    common = scores.where(power >= least).toArrow()
    table = [common[name].to_numpy() for name in ("uses", "base", "score")]
    keys = common["hash"].to_numpy().view(np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(keys)
        row = TaskContext.get().partitionId() << 36
        end_hash = _hashes([END])
        names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "hash", "times"]
        for batch in batches:
            for first, last, texts in text_slices(batch):
                read, n = Words(texts), len(texts)
                text = np.concatenate([read.text, np.arange(n)])
                hashes = np.concatenate([read.hashes, np.repeat(end_hash, n)])
                found, at = lookup.find(hashes)
                sums = [np.bincount(text[found], weight[at], n) for weight in (table[0] > 0, table[1], table[2])]
                rest = np.ones(len(hashes), bool)
                rest[found] = False
                order = np.lexsort((hashes[rest], text[rest]))
                text, hashes = text[rest][order], hashes[rest][order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(text)))
                none = lambda kind, count: pa.nulls(count, kind)
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), ids[first:last], pa.array(read.counts + 1),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     none(pa.int64(), n), none(pa.int64(), n)], names)
                k = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + text[at]), none(ids.type, k), *(none(pa.int64(), k) for _ in range(2)),
                     *(none(pa.float64(), k) for _ in range(2)), pa.array(hashes[at].view(np.int64)), pa.array(times)], names)
                row += n

    schema = docs.select(F.lit(0).cast("long").alias("row"), "doc_id").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base", "double"), ("score", "double"),
                       ("hash", "long"), ("times", "long")):
        schema = schema.add(name, kind)
    parts = materialize(docs.select("doc_id", "text").mapInArrow(counted, schema), "document-words")
    rare = (parts.where(F.col("hash").isNotNull()).select("row", "hash", "times").join(scores, "hash").groupBy("row")
            .agg(F.sum(F.when(F.col("uses") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.col("base")).alias("rare_base"),
                 F.sum(F.col("times") * F.col("score")).alias("rare_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return (parts.where(F.col("hash").isNull()).join(rare, "row", "left")
            .select("doc_id", "n_tokens", plus("n_known", "rare_known").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    plus("base", "rare_base").alias("base_score"), plus("score", "rare_score").alias("score")))
