"""Connected components of links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.hot_keys import join_counted
from payrecon.llm.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns ``a, b``), the component being its smallest node.

    Links are rewired again and again to the smallest neighbour, first of the
    larger and then of the smaller ends, until each node hangs on its
    component's smallest.  Tables between the rounds are written.  Nodes with
    many links are summed before they are shuffled, and their links stay in
    place when they are rewired.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    before, count = None, links.count()
    while True:
        upward = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = (links.union(upward).groupBy("a")
                 .agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("held")))
        larger = (join_counted(upward, least, "a", 2 * count)
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(smallest, "a")
        links = materialize(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(smallest.select("a", "least")).where("a > b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before, count = state, state[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
