"""Rows left out ahead of a join, and the memory that hashing long batches takes."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from payrecon.llm.bytewise import text_slices
from payrecon.llm.gram_join import gram_sets
from payrecon.llm.id_bits import probably_listed


def test_all_listed_rows_and_few_others_stay(spark):
    rows = spark.range(20_000).select((F.col("id") * 7).alias("doc_id"), F.lit("x").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, "x")], "doc_id long, text string"))
    keys = rows.where("doc_id % 10 = 3").select("doc_id")
    left = probably_listed(rows, keys.union(keys), "doc_id")
    assert left.columns == rows.columns
    assert left.join(keys, "doc_id").count() == keys.count() == 2000
    assert left.count() < 2000 + 18_000 // 8
    assert probably_listed(rows, keys.limit(0), "doc_id").count() == 0


def test_hashing_a_long_batch_takes_little_memory():
    # Made-up texts of numbered words.
    texts = [" ".join(f"word{i * j % 997}" for j in range(300)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    gram_sets([b"a b c d e f"])
    tracemalloc.start()
    for _, _, part in text_slices(batch):
        gram_sets(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6
