"""Phrases of two and three words that occur together more often than their parts suggest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.bytewise import text_slices
from payrecon.llm.quotient_filter import FilterRange, Packing, counted
from payrecon.llm.scratch import materialize

SHARD_BYTES = 1 << 23
PART_NGRAMS = 1 << 20
BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = bytes(range(256)).lower()


def word_stream(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts``, and the number of each word in order, with -1 between pieces.

    ASCII letters are lower-cased.  Punctuation and line breaks end a piece, as
    does the end of a text; blanks and tabs part words.
    """
    buffer = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(LOWER), np.uint8)
    kinds = KINDS[buffer]
    inside = kinds == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(buffer[inside])])
    coded = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    place = np.arange(len(starts))
    place[1:] += np.cumsum(piece[1:] != piece[:-1])
    stream = np.full(len(starts) and place[-1] + 1, -1, np.int32)
    stream[place] = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, stream


SHARD_SCHEMA = "shard long, lang string, words array<binary>, counts array<long>, stream binary"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, last, texts in text_slices(batch, max_bytes=SHARD_BYTES):
            by_lang = {}
            for lang, text in zip(langs[first:last], texts):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                words, stream = word_stream(own)
                counts = np.bincount(stream[stream >= 0], minlength=len(words))
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "shard": [number], "lang": [lang],
                    "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                    "counts": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(counts, pa.int64())),
                    "stream": [stream.tobytes()]})


def _filters(packing: Packing, part_bits: int):
    """Turn shards into filters of their n-grams, one for each range of quotients."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream, known in zip(batch.column("stream"), batch.column("ids")):
                words = np.frombuffer(stream.as_buffer(), np.int32)
                table = np.zeros(max(words.max(initial=0), 0) + 2, np.uint64)
                table[known.values.field("word").to_numpy()] = known.values.field("id").to_numpy()
                ids = np.concatenate([table[words], np.zeros(2, np.uint64)])
                first, second, third = ids[:-2], ids[1:-1], ids[2:]
                pair = (first > 0) & (second > 0)
                triple = pair & (third > 0)
                high, low, counts = counted(*packing.permute(*(
                    np.concatenate([x[pair], y]) for x, y in
                    ((first, first[triple]), (second, second[triple]), (np.zeros_like(third), third[triple])))))
                parts = (high >> (packing.half - np.uint64(part_bits))).astype(np.int64)
                cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)] if len(parts) else []
                rows = [(int(parts[a]), FilterRange(packing, int(parts[a]), part_bits).pack((high[a:b], low[a:b], counts[a:b])))
                        for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                                  pa.array([r[1] for r in rows], pa.binary())], ["part", "filter"])
    return build


def _merged(packing: Packing, part_bits: int, min_count: int):
    def merge(table: pa.Table) -> pa.Table:
        entries = FilterRange(packing, table["part"][0].as_py(), part_bits).merge(table["filter"].to_pylist())
        often = entries[2] >= min_count
        ids = packing.restore(entries[0][often], entries[1][often])
        return pa.table({**{name: x.astype(np.int64) for name, x in zip(("first", "second", "third"), ids)},
                         "n": entries[2][often]})
    return merge


def frequent_ngrams(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, two- and three-word phrases with at least ``min_count`` occurrences, by language.

    Returns the words (``id, lang, word, n``), the phrases as word ids
    (``first, second, third, n``; ``third`` is 0 for two words) and each
    language's number of words (``lang, total``).  Only words that are frequent
    themselves get ids, as no phrase is more frequent than its words.  Texts are
    counted in shards of bounded size; all tables in between are written.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = materialize(rows.mapInArrow(_shards, SHARD_SCHEMA), "word-shards")
    held = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("word", "entry"))
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    totals = materialize(totals, "word-totals")
    words = (held.groupBy("lang", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n"))
             .where(F.col("n") >= min_count).withColumn("id", F.monotonically_increasing_id()))
    words = materialize(words, "frequent-words")
    row = F.col("id").bitwiseAND((1 << 33) - 1)
    top_part, top_row = words.agg(F.max(F.shiftright("id", 33)), F.max(row)).first()
    row_bits = (top_row or 0).bit_length()
    words = words.withColumn("id", F.shiftleft(F.shiftright("id", 33), row_bits) + row + 1)
    packing = Packing((((top_part or 0) + 1) << row_bits).bit_length())
    ngrams = 2 * (totals.agg(F.sum("total")).first()[0] or 0)
    part_bits = max(ngrams // PART_NGRAMS, 1).bit_length() - 1

    known = (held.select("shard", "lang", F.col("word").alias("nth"), F.col("entry.words").alias("word"))
             .join(words, ["lang", "word"]).groupBy("shard")
             .agg(F.collect_list(F.struct(F.col("nth").alias("word"), "id")).alias("ids")))
    filters = (shards.select("shard", "stream").join(known, "shard").select("stream", "ids")
               .mapInArrow(_filters(packing, part_bits), "part long, filter binary"))
    phrases = filters.groupBy("part").applyInArrow(_merged(packing, part_bits, min_count),
                                                   "first long, second long, third long, n long")
    return words.withColumn("word", F.col("word").cast("string")), materialize(phrases, "frequent-phrases"), totals


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language (null: ``und``) by how strongly their parts hold together.

    A phrase of ``a`` occurrences is cut into two parts of ``l`` and ``r``
    occurrences where that makes 1000000 * a * a / (l * r), rounded down, least.
    A phrase is left out when a longer one around it makes up ``inside_percent``
    of its occurrences or more.  Null and empty texts have no words; a repeated
    row counts each time.  Returns ``lang, rank, phrase, a, l, r, n, score``,
    ``n`` being the language's number of words.
    """
    words, phrases, totals = frequent_ngrams(docs, min_count)
    pairs = phrases.where("third = 0").select("first", "second", "n")
    triples = phrases.where("third > 0")
    around = (triples.select("first", "second", "n").union(triples.select("second", "third", "n"))
              .groupBy("first", "second").agg(F.max("n").alias("longer")))
    left = (pairs.join(around, ["first", "second"], "left")
            .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("n"), F.lit(True)))
            .select("first", "second", F.lit(0).alias("third"), F.col("n").alias("a"),
                    F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end")))
    start = pairs.select("first", "second", F.col("n").alias("start"))
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("end"))
    found = left.unionByName(triples.withColumnRenamed("n", "a").join(start, ["first", "second"]).join(end, ["second", "third"]))
    for place in ("first", "second", "third"):
        own = words.select(F.col("id").alias(place), F.struct("lang", "word", "n").alias(f"{place}_word"))
        found = found.join(own, place, "left")

    # Decimals, as a product of counts may take more than 64 bits.
    found = found.withColumns({
        "last_n": F.coalesce("third_word.n", "second_word.n"), "first_n": F.col("first_word.n"),
        "rest_n": F.coalesce("end", "second_word.n")})
    score = lambda l, r: F.expr(f"1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div "
                                f"(cast({l} as decimal(19,0)) * cast({r} as decimal(19,0)))")
    late = F.col("late") < F.col("early")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumns({"early": score("first_n", "rest_n"), "late": score("start", "last_n")})
            .select(F.col("first_word.lang").alias("lang"),
                    F.concat_ws(" ", "first_word.word", "second_word.word", "third_word.word").alias("phrase"), "a",
                    F.when(late, F.col("start")).otherwise(F.col("first_n")).alias("l"),
                    F.when(late, F.col("last_n")).otherwise(F.col("rest_n")).alias("r"),
                    F.when(late, F.col("late")).otherwise(F.col("early")).alias("score"))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
