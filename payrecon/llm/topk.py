"""Exact search for the largest inner products with one ball tree per shard."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.scratch import materialize

LEAF_ROWS = 256
SHARD_ROWS = 8192
QUERY_ROWS = 512


class BallTree:
    """Vectors cut in half again and again along their widest direction; every node is a ball around its mean."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, nodes = np.arange(len(ids)), [(0, len(ids))]
        centres, radii, children = [], [], []
        at = 0
        while at < len(nodes):
            first, last = nodes[at]
            own = vectors[order[first:last]]
            centres.append(own.mean(axis=0))
            radii.append(np.sqrt(((own - centres[-1]) ** 2).sum(axis=1).max()))
            if last - first > LEAF_ROWS:
                widest = np.argmax(own.max(axis=0) - own.min(axis=0))
                order[first:last] = order[first:last][np.argsort(own[:, widest], kind="stable")]
                middle = (first + last) // 2
                children.append(len(nodes))
                nodes += [(first, middle), (middle, last)]
            else:
                children.append(-1)
            at += 1
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes, self.children = nodes, children
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int,
               floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows that reach ``floor``; ``bounds`` caps each node's scores."""
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            child = self.children[node]
            if child >= 0:
                heapq.heappush(heap, (-bounds[child], child))
                heapq.heappush(heap, (-bounds[child + 1], child + 1))
                continue
            first, last = self.nodes[node]
            found = self.vectors[first:last] @ query
            near = np.flatnonzero((found >= floor) & (self.ids[first:last] != query_id))
            if len(near):
                scores, ids = np.concatenate([scores, found[near]]), np.concatenate([ids, self.ids[first:last][near]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return scores, ids


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    return pd.DataFrame({"dims": rows["dims"].iloc[:1], "part": rows["part"].iloc[:1],
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "vectors": [np.stack(rows["vector"]).astype(np.int64).tobytes()]})


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query row the ``k`` other rows of largest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    floor(scale * x), so scores are exact whole numbers as long as they stay
    below 2**53.  Ties go to the smaller ``vec_id``.  Rows without id or
    vector, or with a null or non-finite component, take no part, and only
    vectors of equal length are compared.  A row is its query's own when the
    ids are equal.

    Queries in blocks meet every shard's ball tree.  The first shard is
    searched beforehand; its k-th scores are the floors below which all other
    shards cut off branches.
    """
    spark = vectors.sparkSession
    big = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    usable = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
        .select("vec_id", F.size("embedding").alias("dims"), is_query.alias("is_query"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    schema = "dims int, part int, ids binary, vectors binary"
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    trees = materialize(usable.withColumn("part", part(shards)).drop("is_query").groupBy("dims", "part")
                        .applyInPandas(_packed, schema), "shards").withColumnsRenamed({"ids": "rows", "vectors": "data"})
    queries = materialize(usable.where("is_query").withColumn("part", part(blocks)).groupBy("dims", "part")
                          .applyInPandas(_packed, schema), "queries").withColumnRenamed("part", "block")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                data = np.frombuffer(row["data"], np.int64).reshape(-1, dims).astype(float)
                tree = BallTree(np.frombuffer(row["rows"], np.int64), data)
                asked = np.frombuffer(row["vectors"], np.int64).reshape(-1, dims).astype(float)
                asked_ids = np.frombuffer(row["ids"], np.int64)
                floors = np.frombuffer(row["floors"], float) if row["floors"] else np.full(len(asked), -np.inf)
                reach = np.sqrt((asked**2).sum(axis=1))[:, None] * tree.radii
                bounds = asked @ tree.centres.T + reach * (1 + 1e-9) + 1e-3
                hits = [tree.search(*x, k, floor) for x, floor in zip(zip(asked_ids, asked, bounds), floors)]
                sizes = [len(ids) for _, ids in hits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(sizes), dims), pa.int32()),
                     pa.array(np.full(sum(sizes), row["block"]), pa.int32()), pa.array(np.repeat(asked_ids, sizes)),
                     pa.array(np.concatenate([ids for _, ids in hits] or [np.zeros(0, np.int64)])),
                     pa.array(np.concatenate([s for s, _ in hits] or [np.zeros(0)]).astype(np.int64))],
                    ["dims", "block", "query_id", "vec_id", "score"])

    found = "dims int, block int, query_id long, vec_id long, score long"
    first = queries.join(trees.where("part = 0"), "dims").withColumn("floors", F.lit(None).cast("binary"))
    start = materialize(first.mapInArrow(searched, found), "first-shard")

    def floors_of(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(asked["ids"].iloc[0], np.int64) if len(asked) else []
        full = rows.groupby("query_id")["score"].agg(["size", "min"])
        kth = full["min"].where(full["size"] >= k).reindex(ids).fillna(-np.inf)
        return asked.assign(floors=[kth.to_numpy(float).tobytes()] * len(asked))

    primed = (start.groupBy("dims", "block").cogroup(queries.groupBy("dims", "block"))
              .applyInPandas(floors_of, "dims int, block int, ids binary, vectors binary, floors binary"))
    rest = (primed.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))) if shards > 1
            else primed.withColumn("part", F.lit(0)).where("false"))
    every = start.unionByName(rest.join(trees, ["dims", "part"]).mapInArrow(searched, found))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
