"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.hot_keys import join_counted
from payrecon.llm.scratch import materialize

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: no outer white space, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """Runs of ``line, documents`` sorted by line hash, on levels.

    A level holds fewer than ``fan`` runs; when it is full, they are merged
    into one run on the next level, so that a lookup meets few runs and each
    line is rewritten a logarithmic number of times.
    """

    def __init__(self, fan: int = 3):
        self.fan = fan
        self.levels: list[list[DataFrame]] = []

    def add(self, counts: DataFrame, level: int = 0) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(materialize(counts.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) >= self.fan:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self.add(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("line").agg(F.sum("documents").alias("documents"))

    def unseen(self, counts: DataFrame) -> DataFrame:
        """The rows of ``counts`` whose line is in no run."""
        for run in (run for level in self.levels for run in level):
            counts = counts.join(run.hint("merge"), "line", "left_anti")
        return counts

    def totals(self) -> DataFrame:
        return self._merged([run for level in self.levels for run in level])


def repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4) -> DataFrame:
    """Per document the hashes of the lines it loses: ``doc_id, dropped``.

    Documents come in batches of descending ids.  A batch's lines that no run
    holds yet belong to their largest document, which keeps them; all others
    are repeats.  They are dropped if the final runs count ``min_documents``.
    """
    hashes = F.transform(F.filter(F.transform(lines_of(F.col("text")), line_key),
                                  lambda key: F.length(key) >= min_length), lambda key: F.xxhash64(key))
    known = docs.where(F.col("doc_id").isNotNull())
    cuts = known.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum(((F.col("doc_id") <= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    lines = materialize(known.select("doc_id", F.explode(F.array_distinct(hashes)).alias("line"))
                        .withColumn("batch", batch), "line-hashes")
    runs, repeats = LineRuns(), None
    for number in range(len(cuts) + 1):
        own = lines.where(F.col("batch") == number).drop("batch")
        counts = own.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("doc_id"))
        keepers = runs.unseen(counts).select("line", "doc_id")
        again = materialize(own.join(keepers, ["line", "doc_id"], "left_anti"), "repeated-lines")
        repeats = again if repeats is None else repeats.unionByName(again)
        runs.add(counts.drop("doc_id"))
    common = materialize(runs.totals().where(F.col("documents") >= min_documents)
                         .select("line", F.col("documents").alias("held")), "common-lines")
    return (join_counted(repeats, common, "line", lines.count())
            .groupBy("doc_id").agg(F.collect_list("line").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold, save in the largest ``doc_id``.

    Lines are compared without outer white space and with A-Z as a-z, and only
    from ``min_length`` characters on.  A null or empty text is one empty
    line.  Rows without ``doc_id`` keep all lines; rows that share an id count
    one by one and keep or lose a line together.

    ``text`` holds what is left, ``n_lines`` and ``n_dropped`` are added; other
    columns stay, also those that this adds under the same names in ``docs``,
    which are replaced.  Line hashes have 64 bits; for a wrong drop three
    documents' lines would have to share one.
    """
    drops = repeated_lines(docs, min_length, min_documents).withColumnRenamed("doc_id", "drop_id")
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    lines = lines_of(F.col("row.text"))

    def stays(line: Column) -> Column:
        key = line_key(line)
        return ~((F.length(key) >= min_length) & F.array_contains(F.col("dropped"), F.xxhash64(key)))

    left = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays))
    return (docs.select(F.struct(*docs.columns).alias("row"))
            .join(drops, F.col("row.doc_id") == F.col("drop_id"), "left")
            .select("row", F.size(lines).cast("long").alias("n_lines"), left.alias("left"))
            .select(*(F.col(f"row.{c}") for c in kept), F.array_join("left", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("left")).alias("n_dropped")))
