"""Each document beside the one that follows it by id, without sorting the table as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_BITS = 8
PART_BITS = 10


def with_next(rows: DataFrame, value: str) -> DataFrame:
    """Append ``next``: ``value`` of the row with the next larger ``doc_id``; after the last comes the first.

    Ids are compared within stretches of 256 ids; only the first row of each
    stretch travels to the stretch before.  Rows without ``doc_id`` have no
    place in the order and are left out.  Rows that share an id follow one
    another by ``value``.
    """
    placed = rows.where(F.col("doc_id").isNotNull()).withColumn("part", F.shiftright("doc_id", GROUP_BITS))
    heads = placed.groupBy("part").agg(F.min("doc_id").alias("head")).withColumn("group", F.shiftright("part", PART_BITS))
    in_group = Window.partitionBy("group").orderBy("part")
    groups = heads.groupBy("group").agg(F.min("head").alias("group_head"))
    in_all = Window.orderBy("group")
    groups = groups.select("group", F.coalesce(
        F.lead("group_head").over(in_all), F.min("group_head").over(Window.partitionBy())).alias("group_next"))
    heads = (heads.withColumn("after", F.lead("head").over(in_group)).join(groups, "group")
             .select("part", F.coalesce("after", "group_next").alias("next_head")))
    in_part = Window.partitionBy("part").orderBy("doc_id", value)
    # Spark leaves out all but each task's first row of a stretch before it shuffles these values.
    firsts = (placed.withColumn("nth", F.row_number().over(in_part)).where("nth = 1")
              .select(F.col("doc_id").alias("next_head"), F.col(value).alias("first"))
              .join(heads, "next_head").select("part", "first"))
    return (placed.withColumn("next", F.lead(value).over(in_part)).withColumn("nth", F.row_number().over(in_part))
            .withColumn("is_last", F.lead(F.lit(1)).over(in_part).isNull())
            .join(firsts, "part", "left")
            .withColumn("next", F.when(F.col("is_last"), F.col("first")).otherwise(F.col("next")))
            .drop("first", "part", "is_last"))
