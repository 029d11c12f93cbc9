"""A Merkle manifest: one digest that covers every row of a table, and a short proof for each row.

Rows are the leaves of one tree per group (a language, say); the groups' roots
are the leaves of a last tree, whose root stands for the whole table.  Every
``FANOUT`` neighbouring nodes become one, and each inner node is stored as a
record from its digest to its children's.  Proofs come from these records
alone: requests for leaves start at the root, follow the digits of the leaf's
rank and collect the children they pass by.  Leaves below one node travel as
one request, so no node is asked more than once per step, the root included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.scratch import materialize

FANOUT = 8


def hashed(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Append ``place`` (from 0, by ``order``, nulls first) and ``size`` among the rows of the same ``tree``.

    Rows are sorted into ranges over all tasks, so a tree may hold any share of
    them; only the number of its rows in each range is summed up.
    """
    placed = materialize(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)),
                         "ranked")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(tree, "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select(tree, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(whole).alias("size")))
    return (placed.join(runs, [tree, "range"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "range", "shift"))


@dataclass
class Manifest:
    """``root`` is None for a table without rows; ``height`` counts the levels from it to the trees' roots.

    ``leaves`` are the rows given, with ``tree``, ``place``, ``size`` and
    ``digest``; ``records`` map the ``digest`` of each inner node to its
    ``children``; ``subroots`` have each ``tree``, its root's ``digest``,
    ``height`` and ``place`` in the last tree.
    """

    root: str | None
    height: int
    leaves: DataFrame
    records: DataFrame
    subroots: DataFrame


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records above ``nodes`` (``tree, place, size, digest``) and the roots they end in."""
    height, records = 0, nodes.select("digest", F.array("digest").alias("children")).limit(0)
    roots = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        height, largest = height + 1, -(-largest // FANOUT)
        children = F.sort_array(F.collect_list(F.struct("place", "digest"))).getField("digest")
        parents = (nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                   .agg(F.ceil(F.first("size") / FANOUT).alias("size"), children.alias("children")))
        nodes = materialize(parents.withColumn("digest", hashed(F.array_join("children", ""))), "merkle-level")
        roots = roots.union(nodes.where("size = 1").select("tree", "digest", F.lit(height)))
        records = records.union(nodes.select("digest", "children"))
    return records, roots


def build_manifest(rows: DataFrame, order: list[str]) -> Manifest:
    """Build the trees over ``rows``, which name their ``tree`` (never null) and carry their ``digest``.

    Leaves ascend by ``order``, nulls first, and trees by name.  Equal rows are
    leaves of their own with equal digests.
    """
    # Stored before they are ordered: ranges are sampled first, which would hash every row twice.
    leaves = materialize(ranked(materialize(rows, "merkle-rows"), "tree", order), "merkle-leaves")
    records, roots = _grow(leaves)
    subroots = materialize(ranked(roots.select(F.lit("all").alias("last"), "tree", "digest", "height"), "last", ["tree"]),
                           "merkle-subroots")
    above, top = _grow(subroots.select(F.col("last").alias("tree"), "place", "size", "digest"))
    root = top.first()
    stored = materialize(records.union(above).dropDuplicates(["digest"]), "merkle-records")
    return Manifest(root and root.digest, root.height if root else 0, leaves, stored, subroots)


def _passed(children: Column, digit: Column) -> Column:
    """The children beside the chosen one, as the texts before and after it."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def _descend(asked: DataFrame, records: DataFrame, until: int) -> DataFrame:
    """Follow requests (``tree, subroot, digest, height, place, path``) down to ``until`` levels above the leaves."""
    left = asked.agg(F.max("height")).first()[0] or 0
    while left > until:
        is_open = F.col("height") > until
        step = (asked.where(is_open).join(records, "digest")
                .select("tree", "subroot", "height", "place", "path", "children",
                        F.posexplode("children").alias("digit", "child"))
                .select("tree", "subroot", F.col("child").alias("digest"), (F.col("height") - 1).alias("height"),
                        (F.col("place") * FANOUT + F.col("digit")).alias("place"),
                        F.concat("path", F.array(_passed(F.col("children"), F.col("digit")))).alias("path")))
        asked = materialize(asked.where(~is_open).unionByName(step), "merkle-requests")
        left -= 1
    return asked


def prove(manifest: Manifest) -> DataFrame:
    """Append to each leaf ``subroot`` and ``path``, the nodes beside its way to the root, lowest first.

    Each step of ``path`` has the digests ``before`` and ``after`` the node on
    the way, joined; both are empty where it has no siblings.
    """
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    start = F.lit(0).cast("long").alias("place")
    top = manifest.subroots.where("place = 0").select(
        F.col("last").alias("tree"), F.lit(manifest.root).alias("subroot"), F.lit(manifest.root).alias("digest"),
        F.lit(manifest.height).alias("height"), start, no_path.alias("path"))
    above = _descend(top, manifest.records, 0).select("place", "path")
    trees = manifest.subroots.join(above, "place").select(
        "tree", F.col("digest").alias("subroot"), "digest", "height", start, "path")
    nodes = (_descend(trees, manifest.records, 1).join(manifest.records, "digest", "left")
             .select("tree", "subroot", F.col("place").alias("parent"), "path", "children"))
    digit = (F.col("place") % FANOUT).cast("int")
    last = F.when(F.col("children").isNull(), no_path).otherwise(F.array(_passed(F.col("children"), digit)))
    return (manifest.leaves.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(nodes, ["tree", "parent"])
            .withColumn("path", F.reverse(F.concat("path", last))).drop("parent", "children"))


def path_digest(path: Column) -> Column:
    """Digest of a proof: of all siblings in it, lowest level first."""
    return hashed(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""))


def folded(path: Column, digest: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, digest, lambda own, step: hashed(F.concat(step.before, own, step.after)))
