"""Leaving out most rows that a join would not keep, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16


def probably_listed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, and about one in ``BITS_PER_KEY`` of the others.

    Worth its while ahead of a join that keeps few of many long rows.  The
    hashes of ``keys`` are broadcast as a bitmap, two bytes for each key.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS_PER_KEY * max(1, keys.count())))
    at = F.bitmap_bit_position(bit)
    maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(bit) == F.col("_bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))
