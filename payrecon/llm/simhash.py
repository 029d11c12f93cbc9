"""Document fingerprints whose bits are majority votes of weighted term hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 5
BITS = 128
_LANES = 0x0000000100000001
GROUP_BITS = 8


def gram_hashes(text: Column) -> Column:
    """The texts' runs of five words as structs of word hashes; fewer words are one run, none give none."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(folded, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``high`` and ``low``, the two halves of a 128-bit fingerprint.

    Terms are runs of five words (A-Z read as a-z), weighted by how often they
    occur.  Each term's hash votes for or against every bit.  Equal texts have
    equal fingerprints; a text without words has all bits unset.  ``keys``
    must tell the rows apart.

    Votes are counted with the row's own partition first, so only one row of
    sums per text is shuffled.  One sum holds the votes on two bits.
    """
    at = [F.slice("hashes", i + 1, F.greatest(F.size("hashes"), F.lit(1))).alias(f"w{i}") for i in range(GRAM_WORDS)]
    grams = F.slice(F.arrays_zip(*at), F.lit(1), F.greatest(F.size("hashes") - GRAM_WORDS + 1, F.lit(1)))
    terms = (texts.select(*keys, gram_hashes(F.coalesce(F.col(text), F.lit(""))).alias("hashes"))
             .select(*keys, F.explode_outer(grams).alias("gram"))
             .select(*keys, F.when(F.col("gram.w0").isNotNull(), F.xxhash64("gram")).alias("low"),
                     F.when(F.col("gram.w0").isNotNull(), F.xxhash64(F.lit(1), "gram")).alias("high")))
    votes = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_LANES))).alias(f"{half}_{bit}")
             for half in ("low", "high") for bit in range(32)]
    counted = terms.groupBy(*keys).agg(F.count("low").alias("terms"), *votes)

    def bits(half: str) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            sums = F.col(f"{half}_{bit}")
            for lane, count in ((bit, sums.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(sums, 32))):
                mask = 1 << lane if lane < 63 else -(1 << 63)
                value = value.bitwiseOR(F.when(count * 2 > F.col("terms"), F.lit(mask)).otherwise(F.lit(0)).cast("long"))
        return value

    return counted.select(*keys, bits("high").alias("high"), bits("low").alias("low"))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of equal bits."""
    return 1 - (F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))) / float(BITS)


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs of a query and a fingerprint at most ``radius`` bits apart: ``query_id, doc_id, distance``.

    Both sides have ``doc_id, high, low``.  The 128 bits are cut into
    ``radius + 1`` blocks, one of which must be equal in both; each block in
    front gives one permuted table.  A pair is reported by the first table
    that finds it.
    """
    width = BITS // (radius + 1)
    bits = F.concat(*(F.lpad(F.bin(half), 64, "0") for half in ("high", "low")))
    blocks = [F.substring(bits, 1 + i * width, width if i < radius else BITS) for i in range(radius + 1)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select(F.col("doc_id").alias(name), F.array(F.col("high"), F.col("low")).alias(f"{name}_bits"),
                            F.array(*blocks).alias(f"{name}_blocks"))
                .select("*", F.posexplode(f"{name}_blocks").alias("table", "front")))

    first = F.array_position(F.zip_with("query_id_blocks", "doc_id_blocks", lambda a, b: a == b), True) - 1
    distance = sum(F.bit_count(F.col("query_id_bits")[i].bitwiseXOR(F.col("doc_id_bits")[i])) for i in (0, 1))
    return (tables(queries, "query_id").join(tables(prints, "doc_id"), ["table", "front"])
            .where((first == F.col("table")) & (distance <= radius) & (F.col("query_id") != F.col("doc_id")))
            .select("query_id", "doc_id", distance.alias("distance")))
