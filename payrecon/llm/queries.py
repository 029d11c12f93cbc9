"""Corpus jobs over the tables ``documents``, ``labels`` and ``embeddings`` of one folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import collocations, gram_join, lattice_lm, line_dedup, line_quality, merkle, mixing, packing, radix_dedup
from payrecon.llm import simhash, suffix_dedup, topk, toxicity
from payrecon.llm.neighbours import with_next
from payrecon.llm.scratch import materialize

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed random fold of each document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because other documents repeat them, and a digest of the rest."""
    left = line_dedup.drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is the next document's start.

    ``near_edited`` and ``near_next`` are the shares of equal bits with the
    edited copy and with the next document.  For documents whose id is
    divisible by 20, ``n_near`` counts the others within 7 of 128 bits.
    """
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next", F.lit(1), half))
    both = (with_next(docs, "text")
            .select("doc_id", "nth", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
            .select("doc_id", "nth", "n_chars", digest(F.col("edited")).alias("edited_sha256"),
                    F.posexplode(F.array("text", "edited")).alias("version", "text")))
    keys = ["doc_id", "nth", "n_chars", "edited_sha256"]
    prints = simhash.fingerprints(both, [*keys, "version"])
    own, other = (F.max(F.when(F.col("version") == v, F.struct("high", "low"))) for v in (0, 1))
    pairs = materialize(prints.groupBy(*keys).agg(own.alias("own"), other.alias("edited")), "fingerprints")
    classes = pairs.groupBy("own").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"),
                                       F.count_if(F.col("doc_id") % 20 == 0).alias("asked")).select("*", "own.*")
    near = (simhash.near_fingerprints(classes.where("asked > 0"), classes)
            .join(classes.select("doc_id", "n"), "doc_id").groupBy(F.col("query_id").alias("doc_id"))
            .agg(F.sum("n").alias("others")))
    counts = (classes.where("asked > 0").join(near, "doc_id", "left")
              .select(F.col("own").alias("same"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_near")))
    bits = lambda name: (F.col(f"{name}.high"), F.col(f"{name}.low"))
    return (with_next(pairs.drop("nth"), "own")
            .join(counts, (F.col("own") == F.col("same")) & (F.col("doc_id") % 20 == 0), "left")
            .select("doc_id", "n_chars", "edited_sha256", simhash.as_text(*bits("own")).alias("fingerprint"),
                    simhash.as_text(*bits("edited")).alias("edited_fingerprint"),
                    simhash.likeness(*bits("own"), *bits("edited")).alias("near_edited"),
                    simhash.likeness(*bits("own"), *bits("next")).alias("near_next"), "n_near"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"), lambda doc_id: fold(doc_id, 3) != 1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    field = line_quality.learn_quality(docs, table(spark, sf_dir, "labels"), lambda doc_id: fold(doc_id, 5) != 0)
    return line_quality.score_quality(docs, field).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids cut into pieces and placed in training sequences of 4096 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner product."""
    return topk.largest_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that brings its sources to their target weights."""
    copies = mixing.choose_copies(table(spark, sf_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scores = lattice_lm.score_documents(table(spark, sf_dir, "documents"), tokenizer, lambda doc_id: fold(doc_id, 10) != 0)
    return scores.withColumn("held_out", fold(F.col("doc_id"), 10) == 0)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and the smallest id among its near duplicates."""
    return gram_join.near_duplicates(table(spark, sf_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the bytes in passages that an earlier document holds, and a digest of the others."""
    return suffix_dedup.remove_repeated_passages(table(spark, sf_dir, "documents"), digest_only=True)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that are equal but for white space, and whether it stays."""
    return radix_dedup.mark_duplicates(table(spark, sf_dir, "documents"))


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that hold together most."""
    return collocations.mine_phrases(table(spark, sf_dir, "documents"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place under one digest of the whole table, with the proof checked.

    For a third of the documents the proof is checked against a text whose
    letters A-Z have been made small, so that those with such letters must fail.
    """
    docs = table(spark, sf_dir, "documents")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    text = F.when(tampered, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    of = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    manifest = merkle.build_manifest(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
        of(F.col("text")).alias("digest"), F.when(tampered, of(text)).alias("claimed")), ["doc_id"])
    path, claimed = F.col("path"), F.coalesce("claimed", "digest")
    return (merkle.prove(manifest)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                    merkle.path_digest(path).alias("proof_sha256"), merkle.folded(path, claimed).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
