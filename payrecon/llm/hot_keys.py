"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key`` and its number of rows as ``held``.

    ``total`` is at least the sum of ``held``.  A key that holds more than one
    in ``HOT_KEYS`` of it is hot, so there are fewer than ``HOT_KEYS`` hot keys
    at any size; they are broadcast and their rows stay where they are.  All
    other rows are shuffled by key.  ``held`` is left out of the result.
    """
    is_hot = F.col("held") * HOT_KEYS > total
    hot, other = F.broadcast(lookup.where(is_hot).drop("held")), lookup.where(~is_hot).drop("held")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(other, key))
