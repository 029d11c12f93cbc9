"""Mixing sources to target weights by whole copies of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.bytewise import text_slices
from payrecon.llm.scratch import materialize

BLOCK_ROWS = 2_000
FAN_IN = 64


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(text.split()) for _, _, texts in text_slices(batch) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), batch.column("text_hash"), pa.array(sizes, pa.int64())],
            ["doc_id", "source", "text_hash", "size"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words.  None gets more than ``most`` times its
    size; what it cannot take goes to the others by weight.  So every target
    is the smaller of the cap and one common level times the weight, and the
    level is found by filling sources in the order in which they reach caps.
    One row per source is sorted as a whole.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("place", place).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((share * F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    filled = weighed.withColumn("level", level).withColumn("rank", F.row_number().over(by_cap))
    free = F.when(F.col("level") * F.col("weight") < most * F.col("source_size"), F.col("rank"))
    common = F.min_by("level", free).over(whole)
    return filled.select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce(common * F.col("weight"), F.lit(0.0))).alias("target"))


def settle(sizes: np.ndarray, fractions: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Pivotal rounding: turn copy probabilities into 0 or 1, all but one at most.

    Two documents at a time trade probability, word for word, until one of
    them is 0 or 1, in a random direction that leaves both expectations as
    they were.  The words expected in total never change.  ``last`` also
    rounds the one that remains.
    """
    draws = np.random.default_rng(seed).random(2 * len(sizes) + 1).tolist()
    result, size = fractions.tolist(), sizes.tolist()
    held = -1
    for at in range(len(size)):
        if not 0 < result[at] < 1:
            continue
        if not size[at]:
            result[at] = float(draws[at] < result[at])
            continue
        if held < 0:
            held = at
            continue
        ratio = size[at] / size[held]
        p, q = result[held], result[at]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        change = up if draws[at] * (up + down) < down else -down
        p, q = p + change, q - change / ratio
        p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        result[held], result[at] = p, q
        held = held if 0 < p < 1 else at if 0 < q < 1 else -1
    if last and held >= 0:
        result[held] = float(draws[-1] < result[held])
    return np.array(result)


def _rounded(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], kind="stable")
        seed = int(rows["block"].iloc[0]) * 2 + last
        return rows.assign(fraction=settle(rows["size"].to_numpy(), rows["fraction"].to_numpy(), seed, last))
    return run


def choose_copies(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, text_hash, size, source_size, target, copies``.

    Every document of a source is due the same number of copies on average;
    the whole part is given and the fraction settled by pivotal rounding,
    first within blocks of about ``BLOCK_ROWS`` documents of a source, then
    among the one undecided document that each block leaves, ``FAN_IN`` blocks
    at a time.  Each row counts as a document, also where rows repeat.
    """
    measured = materialize(docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
                           .mapInArrow(word_counts, docs.select("doc_id", "source").schema
                                       .add("text_hash", "long").add("size", "long")), "document-sizes")
    blocks = max(1, measured.count() // BLOCK_ROWS)
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(measured, weights, share, most).withColumnRenamed("source", "its_source")
    rows = (measured.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
            .withColumn("whole", F.floor(due)).withColumn("fraction", due - F.floor(due))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks))))
    settled = None
    while True:
        last = blocks == 1
        rows = materialize(rows.groupBy("source", "block").applyInPandas(_rounded(last), rows.schema), "copies")
        if last:
            break
        whole = rows.where("fraction in (0, 1)")
        settled = whole if settled is None else settled.unionByName(whole)
        blocks = -(-blocks // FAN_IN)
        rows = rows.where("fraction not in (0, 1)").withColumn("block", F.pmod("block", F.lit(blocks)))
    rows = rows if settled is None else settled.unionByName(rows)
    return rows.withColumn("copies", (F.col("whole") + F.col("fraction")).cast("long")).drop("whole", "fraction", "block")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with the same columns."""
    order = Window.partitionBy("doc_id").orderBy("source", "text_hash")
    copies = (choose_copies(docs).withColumn("nth", F.row_number().over(order)).where("copies > 0")
              .select(F.col("doc_id").alias("mix_id"), F.col("nth").alias("mix_nth"), "copies"))
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", F.xxhash64("text")))
    numbered = docs.select(F.struct(*docs.columns).alias("row"), nth.alias("nth"))
    same = F.col("row.doc_id").eqNullSafe(F.col("mix_id")) & (F.col("nth") == F.col("mix_nth"))
    return (numbered.join(copies, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
