"""Groups of near-duplicate documents by exact Jaccard similarity of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from payrecon.llm.bytewise import Words, mix, powers, text_slices
from payrecon.llm.components import connected_components
from payrecon.llm.id_bits import probably_listed
from payrecon.llm.scratch import materialize

GRAM_WORDS = 5
HEAD_GRAMS = 64
PATH_GRAMS = 32
BLOCK_SETS = 1000
LEAST_ROWS = 32 * BLOCK_SETS
SLICE_SETS = 256
_FACTOR = 0xD1342543DE82EF95


def gram_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as hashes in ascending order, which is the global order of the join.

    With fewer than five words the whole sequence is one shingle.
    """
    words = Words(texts)
    text, hashes, n = words.text, words.hashes, len(words.text)
    factors = powers(_FACTOR, GRAM_WORDS + 1)
    grams = np.zeros(max(0, n - GRAM_WORDS + 1), np.uint64)
    for i in range(GRAM_WORDS if len(grams) else 0):
        grams += hashes[i:i + len(grams)] * factors[i]
    whole = np.flatnonzero(text[:len(grams)] == text[GRAM_WORDS - 1:]) if len(grams) else np.zeros(0, np.int64)
    firsts = np.cumsum(words.counts) - words.counts
    short = np.flatnonzero((words.counts > 0) & (words.counts < GRAM_WORDS))
    ones = [(hashes[firsts[i]:firsts[i] + words.counts[i]] * factors[:words.counts[i]]).sum() for i in short]
    owner = np.concatenate([text[whole], short])
    grams = mix(np.concatenate([grams[whole], np.array(ones, np.uint64) + factors[-1:]]))
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    owner, grams = owner[new], grams[new]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [grams[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, order-free hash and first grams of every document's set."""
    for batch in batches:
        for first, last, texts in text_slices(batch):
            sets = gram_sets(texts)
            sums = [np.array([f(x).sum() if len(x) else 0 for x in sets], np.uint64).view(np.int64)
                    for f in (mix, lambda x: mix(x + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array([len(x) for x in sets], pa.int64()), *map(pa.array, sums),
                 pa.array([(x[:HEAD_GRAMS] >> np.uint64(1)).view(np.int64) for x in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "head"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's whole set in place of its text; the other columns stay."""
    for batch in batches:
        kept = [name for name in batch.schema.names if name != "text"]
        for first, last, texts in text_slices(batch):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name)[first:last] for name in kept),
                 pa.array([x.tobytes() for x in gram_sets(texts)], pa.binary())], [*kept, "grams"])


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every gram of every set."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_SETS):
            part = batch.slice(first, SLICE_SETS)
            sets = [np.frombuffer(x, np.int64) for x in part.column("grams").to_pylist()]
            sizes = np.array([len(x) for x in sets], np.int64)
            row = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(row), part.column("component").take(row),
                 pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets))],
                ["doc_id", "component", "size", "gram"])


class GramTrie:
    """Ordered sets in a prefix tree whose chains of single children are one node.

    Sets are kept in order, so a node is a range of them together with the
    run of grams that they share next.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(x) for x in self.sets])
        self.nodes = [(0, len(sets), 0)]
        self.runs, self.children = [], []
        for first, last, depth in self.nodes:
            low, high = self.sets[first][depth:], self.sets[last - 1][depth:]
            shared = min(len(low), len(high))
            differ = np.flatnonzero(low[:shared] != high[:shared])
            end = depth + (int(differ[0]) if len(differ) else shared)
            self.runs.append(self.sets[first][depth:end])
            self.children.append([])
            if last - first > 1:
                keys = [int(x[end]) if len(x) > end else -1 for x in self.sets[first:last]]
                cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
                for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                    if keys[a] >= 0 or b - a < len(keys):
                        self.children[-1].append(len(self.nodes))
                        self.nodes.append((first + a, first + b, end))

    def link(self, groups: np.ndarray, threshold: int = 80) -> np.ndarray:
        """Join the groups of all sets whose Jaccard similarity reaches ``threshold`` percent.

        One walk through the tree carries the overlaps of every set with the
        path so far, which all sets below a node share.  A subtree is left
        when no set can reach the threshold with the grams that remain.
        """
        groups, count = groups[self.order].copy(), len(self.sets)
        _, grams = np.unique(np.concatenate(self.sets), return_inverse=True)
        holders = np.repeat(np.arange(count), self.sizes)[np.argsort(grams, kind="stable")]
        ends = np.cumsum(np.bincount(grams))
        begins, firsts = ends - np.bincount(grams), np.cumsum(self.sizes) - self.sizes
        stack = [(0, np.zeros(count, np.int64))]
        while stack and (groups != groups[0]).any():
            node, overlap = stack.pop()
            first, last, depth = self.nodes[node]
            run = grams[firsts[first] + depth:firsts[first] + depth + len(self.runs[node])]
            if len(run):
                held = ends[run] - begins[run]
                at = np.repeat(begins[run] - np.cumsum(held) + held, held) + np.arange(held.sum())
                overlap = overlap + np.bincount(holders[at], minlength=count)
            most = self.sizes[first:last].max()
            reach = np.minimum(overlap + most - depth - len(run), self.sizes)
            near = (100 + threshold) * reach >= threshold * (self.sizes + self.sizes[first:last].min())
            near &= (100 + threshold) * (overlap + most - depth - len(run)) >= threshold * (self.sizes + most)
            if self.children[node]:
                if near.any():
                    stack += [(child, overlap) for child in self.children[node]]
                continue
            near = (100 + threshold) * overlap >= threshold * (self.sizes + self.sizes[first])
            joined = np.unique(np.append(groups[near], groups[first:last]))
            groups[np.isin(groups, joined)] = joined[0]
        result = np.empty_like(groups)
        result[self.order] = groups
        return result


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "pivot"]).drop_duplicates("doc_id")
    sets = [np.frombuffer(x, np.uint64) for x in rows["grams"]]
    number = {group: i for i, group in enumerate(sorted(set(rows["linked"])))}
    groups = GramTrie(sets).link(rows["linked"].map(number).to_numpy())
    names = np.array(sorted(number))
    return pd.DataFrame({"doc_id": rows["doc_id"], "linked": names[groups]})


def _met(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["doc_id", "grams"])
    names, groups = np.unique(rows["component"], return_inverse=True)
    joined = GramTrie([np.frombuffer(x, np.uint64) for x in rows["grams"]]).link(groups)
    return pd.DataFrame({"a": names[groups], "b": names[joined]}).query("a != b").drop_duplicates()


def _shared_paths(sets: DataFrame) -> DataFrame:
    """Paths that several sets are on: ``path, doc_id, least``, the smallest id on the path.

    A path is two grams in a row among a set's first ones.  Sets that are 80
    percent alike share one: always up to 32 grams, and beyond with a
    probability above 1 - 1e-9, as the order of grams is that of their hashes.
    """
    start = F.slice("head", 1, PATH_GRAMS)
    pairs = F.transform(F.slice("head", 2, PATH_GRAMS - 1), lambda x, i: F.xxhash64(F.get(start, i), x))
    paths = sets.where("n_shingles > 1").select(F.explode(pairs).alias("path"), "doc_id")
    shared = paths.groupBy("path").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return materialize(paths.join(shared.drop("n"), "path"), "shared-paths")


def _candidates(sets: DataFrame, paths: DataFrame) -> DataFrame:
    """Groups of sets that are probably linked: ``node, component``.

    The sets on a path are tied to the smallest of them if half of their
    first grams, as far as both lists reach, agree.
    """
    ties = paths.where("doc_id > least").select("doc_id", "least").distinct()
    heads = sets.select("doc_id", "head")
    reach = lambda name: F.when(F.size(name) < HEAD_GRAMS, F.lit((1 << 63) - 1)).otherwise(F.array_max(name))
    limit = F.least(reach("head"), reach("other"))
    both = F.size(F.filter(F.array_union("head", "other"), lambda x: x <= F.col("limit")))
    near = (ties.join(heads, "doc_id")
            .join(heads.select(F.col("doc_id").alias("least"), F.col("head").alias("other")), "least")
            .withColumn("limit", limit).where(F.size(F.array_intersect("head", "other")) * 2 >= both))
    return connected_components(near.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))


def _links_between(docs: DataFrame, paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Links between the components in ``reached`` (``node, component``), as components ``a, b``.

    Only sets that share a path with a set of another component can have one.
    Their grams are put in order, first those that one component alone holds,
    then from rare to common.  Linked sets share one of the first fifth of
    their grams in any order, so the sets that have such a gram in common meet
    and are compared in full.  Rare grams share a block, those with the same
    smallest set the same one, so that like sets meet once and not once for
    every gram; a set that is the smallest for very many rows has several
    blocks.  Where a gram has more sets than a block holds, these are cut into
    shares of which every two meet, except those of its largest component.
    A set holds a gram once, so none has a large share of all rows.
    """
    on = (paths.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
          .select("path", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    several = F.min("component") < F.max("component")
    mixed = on.groupBy("path").agg(several.alias("mixed")).where("mixed").select("path")
    apart = materialize(on.join(mixed, "path").select("doc_id", "component").distinct(), "ids-apart")
    sets = probably_listed(docs.select("doc_id", "text"), apart, "doc_id").join(apart, "doc_id")
    sets = sets.select("doc_id", "component", "text")
    sets = materialize(sets.mapInArrow(_sets, sets.drop("text").schema.add("grams", "binary"))
                       .where("length(grams) > 8"), "sets-apart")
    grams = sets.mapInArrow(_gram_rows, sets.drop("grams").schema.add("size", "long").add("gram", "long"))
    same, one = Window.partitionBy("gram"), Window.partitionBy("doc_id", "component", "size")
    mixed = F.min("component").over(same) < F.max("component").over(same)
    first = materialize(
        grams.withColumn("n", F.count("*").over(same)).withColumn("mixed", mixed).where("mixed")
        .withColumn("nth", F.row_number().over(one.orderBy("n", "gram"))).withColumn("others", F.count("*").over(one))
        .where(F.col("size") - F.col("others") + F.col("nth") <= F.floor(F.col("size") / 5) + 1)
        .select("gram", "doc_id", "component").distinct(), "first-grams")
    holders = (first.groupBy("gram", "component").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
               .groupBy("gram").agg(F.sum("n").alias("held"), F.max(F.struct("n", "component")).alias("main"),
                                    F.count("*").alias("several"), F.min("least").alias("least")).where("several > 1"))
    before = F.sum("held").over(Window.partitionBy("least").orderBy("held", "gram"))
    is_large = F.col("held") > BLOCK_SETS
    holders = materialize(holders.select(
        "gram", "held", F.xxhash64("least", F.floor(before / LEAST_ROWS)).alias("place"), F.col("main.component").alias("main"),
        F.when(is_large, F.ceil(F.col("main.n") / BLOCK_SETS)).otherwise(0).alias("mains"),
        F.when(is_large, F.ceil((F.col("held") - F.col("main.n")) / BLOCK_SETS)).otherwise(1).alias("rest")), "holders")
    total = holders.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    spot, is_main = F.xxhash64("doc_id"), (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    share = F.when(is_main, F.pmod(spot, "mains")).otherwise(F.col("mains") + F.pmod(spot, "rest"))
    others = F.explode(F.sequence(F.when(is_main, F.col("mains")).otherwise(0), F.col("mains") + F.col("rest") - 1))
    block = F.when(F.col("mains") > 0, F.col("gram")).otherwise(F.pmod("place", F.lit(total // BLOCK_SETS + 1)))
    placed = materialize(
        first.join(holders, "gram")
        .select("doc_id", block.alias("block"), share.alias("share"), others.alias("other"))
        .select("doc_id", "block", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high"))
        .distinct(), "placed-sets")
    return probably_listed(sets, placed, "doc_id").join(placed, "doc_id").groupBy("block", "low", "high").applyInPandas(_met, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when their sets of five-word shingles (A-Z as
    a-z) have a Jaccard similarity of at least 0.8; ``component_id`` is the
    smallest id that links reach.  Null texts and texts without words have no
    links.  Rows without ``doc_id`` are returned without component; rows that
    share an id are one document for its links.

    Equal sets are joined first and go on as one.  Candidate groups are cut
    into blocks.  Each block, with the group's smallest document in all of
    them, is joined through its prefix tree.  Links between the components
    found so far, also those across blocks, are then looked for by the sets'
    rarest grams.
    """
    measured = materialize(docs.select("doc_id", "text").mapInArrow(
        _heads, docs.select("doc_id").schema.add("n_shingles", "long").add("set_a", "long").add("set_b", "long")
        .add("head", ArrayType(LongType()))), "gram-heads")
    key = ["n_shingles", "set_a", "set_b"]
    sets = materialize(measured.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                       .agg(F.min(F.struct("doc_id", "head")).alias("one")).select(*key, "one.*"), "gram-sets")
    paths = _shared_paths(sets)
    groups = _candidates(sets, paths)
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks")
    texts = (probably_listed(docs.select("doc_id", "text"), members, "doc_id").join(members, "doc_id")
             .select("doc_id", "component", "blocks", "text"))
    whole = materialize(texts.mapInArrow(_sets, texts.drop("text").schema.add("grams", "binary")), "candidate-sets")
    pivot = F.col("doc_id") == F.col("component")
    home = F.pmod(F.xxhash64("doc_id"), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["component", "doc_id", "grams", "linked", "pivot", "block"]
    placed = whole.withColumn("linked", F.col("doc_id")).withColumn("pivot", pivot)
    first = placed.where(~pivot).withColumn("block", home).union(placed.where(pivot).select("*", every.alias("block")))
    found = first.select(*columns).groupBy("component", "block").applyInPandas(_linked, "doc_id long, linked long")
    reached = connected_components(found.select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
    joined = connected_components(_links_between(docs, paths, reached)).select(
        F.col("node").alias("part"), F.col("component").alias("whole"))
    classes = (sets.join(reached, sets.doc_id == reached.node, "left")
               .withColumn("part", F.coalesce("component", "doc_id")).join(joined, "part", "left")
               .select(*key, F.coalesce("whole", "part").alias("component_id")))
    return (measured.select("doc_id", *key).join(classes, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Of rows that share an id one stays, unless the id is null.
    """
    groups = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    first = F.row_number().over(Window.partitionBy("row.doc_id").orderBy(F.xxhash64("row")))
    kept = whole.where("row.doc_id is not null").join(groups, F.col("row.doc_id") == F.col("kept_id"))
    kept = kept.select("row", first.alias("nth")).where("nth = 1").select("row.*")
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
