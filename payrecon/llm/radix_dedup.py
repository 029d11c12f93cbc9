"""Exact duplicates by splitting texts on their bytes, from the first to the last."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.scratch import materialize

FIRST_BYTES = 64
GROWTH = 16
SHARE_ROWS = 64


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty.

    The pattern skips single spaces, which are right already.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def shares(held: Column) -> Column:
    """Into how many shares a group of ``held`` rows is dealt: about the square root of its rows."""
    return F.floor(F.sqrt(held / SHARE_ROWS)) + 1


def split_by_start(texts: DataFrame) -> DataFrame:
    """Store ``texts`` (``doc_id, text_sha256, bytes``), split by their first bytes.

    Adds a ``row`` number, ``part`` (the first ``FIRST_BYTES`` bytes) and
    ``held``, how many rows start with them.  ``bytes`` keeps what follows, only
    where the start is shared: nothing else of a text is needed once it is alone.
    """
    split = texts.select(
        "doc_id", "text_sha256", F.substring("bytes", 1, FIRST_BYTES).alias("part"),
        F.pmod(F.xxhash64("doc_id"), shares(F.lit(texts.count()))).alias("share"),
        F.substring("bytes", FIRST_BYTES + 1, 2**31 - 1).alias("bytes"))
    sizes = split.groupBy("part", "share").count().select(
        "part", "share", F.sum("count").over(Window.partitionBy("part")).alias("held"))
    shared = lambda column: F.when(F.col("held") > 1, F.col(column)).alias(column)
    return materialize(split.join(sizes, ["part", "share"]).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256", "held", shared("part"), shared("bytes")), "texts")


def group_equal(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` (``row, doc_id, part, held, bytes``) that share both ``part`` and ``bytes`` with others.

    Returns ``row``, the ``keeper`` of its group (``doc_id`` and ``row`` of the
    smallest ``doc_id``, nulls last) and ``held``, the group's size.  Each pass
    splits every group by its texts' next bytes, wider from pass to pass, and
    ends when all groups hold one text or have come to its end.  Only texts that
    are not alone yet are carried on.  Groups are counted in shares, which are
    then summed, so that a group with any part of all rows spreads over many tasks.
    """
    width, found = FIRST_BYTES * GROWTH, []
    keys = ["part", "digit", "share"]
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    whole = Window.partitionBy("part", "digit")
    while not rows.isEmpty():
        split = rows.select("row", "doc_id", "part", F.substring("bytes", 1, width).alias("digit"),
                            F.pmod(F.xxhash64("row"), shares(F.col("held"))).alias("share"),
                            F.substring("bytes", width + 1, 2**31 - 1).alias("bytes"))
        groups = (split.groupBy(*keys).agg(F.count("*").alias("n"), smallest.alias("first"))
                  .select(*keys, F.sum("n").over(whole).alias("held"), F.min("first").over(whole).alias("keeper"))
                  .where("held > 1"))
        met = materialize(split.join(groups, keys).select(
            "row", "doc_id", "held", "keeper", (F.length("digit") < width).alias("ended"), "bytes"), "equal-so-far")
        found.append(met.where("ended").select("row", "keeper", "held"))
        rows = met.where("not ended").select("row", "doc_id", F.col("keeper.row").alias("part"), "held", "bytes")
        width *= GROWTH
    return reduce(DataFrame.union, found) if found else rows.select(
        "row", F.struct(F.lit(False).alias("unknown"), "doc_id", "row").alias("keeper"), "held")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Texts are equal when they are the same after each run of white space is read
    as one space; a null text is empty.  The smallest ``doc_id`` stays, and one
    of its rows if it is repeated; rows without ``doc_id`` come last.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    texts = docs.select("doc_id", one_space(F.col("text")).cast("binary").alias("bytes"))
    rows = split_by_start(texts.withColumn("text_sha256", F.sha2("bytes", 256)))
    groups = group_equal(rows.where("held > 1").drop("text_sha256"))
    alone = F.col("keeper").isNull()
    return rows.select("row", "doc_id", "text_sha256").join(groups, "row", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("held", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keeper.row") == F.col("row"))).alias("kept"), "text_sha256")
