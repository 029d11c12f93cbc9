"""First-arrival deduplication for batch input.

The survivor of each key is the row that arrived first by an explicit arrival
order.  It is computed as the least row per key, with the arrival order in
front, an ordinary aggregate: Spark combines it map-side before the shuffle, so
a key that holds a large share of all rows (a client re-sending one transaction
all month) is reduced to one row per input partition instead of landing whole in
one task, as a ``row_number`` window over the key would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of payment messages and of settlement lines.
PAYMENT_ARRIVAL = ("timestamp", "partition", "offset", "topic")
SETTLEMENT_ARRIVAL = ("source_file", "line_no")


def first_arrival(df: DataFrame, key: str, order: Sequence[str], ties_by_hash: bool = False) -> DataFrame:
    """One row per distinct ``key``: the row that is first in ``order``, unchanged.

    Rows that tie in ``order`` are ranked by their remaining columns in column
    order (ascending, NULL first), so identical repeats collapse and the
    survivor never depends on partitioning or task timing.  The shuffle carries
    each column once.  ``ties_by_hash`` ranks them by one hash of those columns
    instead, so that rows are compared by ``order`` and a number only; the
    shuffle then carries ``order`` twice.  Use it where ties are copies of one row.
    """
    rest = [c for c in df.columns if c != key]
    if ties_by_hash:
        others = [F.col(c) for c in rest if c not in order]
        least = F.min_by(F.struct(*rest), F.struct(*order, *([F.xxhash64(*others)] if others else [])))
    else:
        least = F.min(F.struct(*dict.fromkeys([*order, *rest])))
    first = df.groupBy(key).agg(least.alias("_first"))
    # The grouping key is passed through as is, so the output stays hash
    # partitioned on it and a following join on the key needs no new shuffle.
    return first.select(*[F.col(key) if c == key else F.col(f"_first.`{c}`").alias(c) for c in df.columns])


def dedup_payments(standardized: DataFrame) -> DataFrame:
    """Keep the first message per ``txn_id`` by timestamp, then partition, offset and topic.

    These four name one message, so ties are copies of it and the survivor does
    not depend on the columns that ``standardized`` carries.
    """
    return first_arrival(standardized, "txn_id", PAYMENT_ARRIVAL, ties_by_hash=True)


def dedup_settlements(valid: DataFrame) -> DataFrame:
    """Keep the first line per ``txn_id`` by source file, then line number."""
    return first_arrival(valid, "txn_id", SETTLEMENT_ARRIVAL)


def last_arrival(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per distinct ``key``: the row that is last in ``order``, which must tell apart all but copies."""
    rest = [c for c in df.columns if c != key]
    last = df.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_last"))
    return last.select(*[F.col(key) if c == key else F.col(f"_last.`{c}`").alias(c) for c in df.columns])


def first_and_last_arrival(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``key, first, last``: the ``columns`` of the rows that ``first_arrival`` and ``last_arrival`` keep.

    Both come from one pass over ``df``, whose rows are parsed and shuffled once.
    """
    others = [F.col(c) for c in df.columns if c != key and c not in order]
    row = F.struct(*[c for c in columns if c != key])
    return df.groupBy(key).agg(F.min_by(row, F.struct(*order, F.xxhash64(*others))).alias("first"),
                               F.max_by(row, F.struct(*order)).alias("last"))
