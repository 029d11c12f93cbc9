"""What first-arrival deduplication leaves out: every status a payment had, and how long it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.operators.dedup import PAYMENT_ARRIVAL

SLICE_SECONDS = 3600


def status_periods(standardized: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per payment and period of one status, numbered from 1 in arrival order.

    Neighbouring messages with the same status form a period; a status that
    returns starts a new one.  Copies of a message (same topic, partition and
    offset) count once.

    Messages are first folded into periods within each id and time slice.  Of a
    slice, only its first and last status, its number of periods and its first
    starts are then set beside those of the id's other slices, which tells where
    a period continues and what number it has.  So no task sorts all messages of
    an id, however often a client re-sends it.
    """
    c = F.col
    arrival = F.struct(*PAYMENT_ARRIVAL)
    in_slice = Window.partitionBy("txn_id", "slice").orderBy(*PAYMENT_ARRIVAL)
    messages = standardized.select("txn_id", "status", *PAYMENT_ARRIVAL,
                                   F.floor(F.unix_seconds("timestamp") / slice_seconds).alias("slice"))
    messages = messages.withColumns({
        "is_copy": arrival.eqNullSafe(F.lag(arrival).over(in_slice)),
        "starts": (~c("status").eqNullSafe(F.lag("status").over(in_slice))).cast("int")})
    parts = (messages.withColumn("nth", F.sum("starts").over(in_slice)).groupBy("txn_id", "slice", "nth")
             .agg(F.first("status").alias("status"), F.min("timestamp").alias("start"),
                  F.count_if(~c("is_copy")).alias("messages"))
             .withColumn("next_start", F.lead("start").over(Window.partitionBy("txn_id", "slice").orderBy("nth"))))

    by_slice = Window.partitionBy("txn_id").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("txn_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = (parts.groupBy("txn_id", "slice").agg(
        F.max("nth").alias("periods"), F.min_by("status", "nth").alias("first"), F.max_by("status", "nth").alias("last"),
        F.min("start").alias("start"), F.min_by("next_start", "nth").alias("second_start"))
        .withColumn("continues", F.coalesce(c("first") == F.lag("last").over(by_slice), F.lit(False)))
        .withColumn("new_start", F.when(c("continues"), c("second_start")).otherwise(c("start")))
        .select("txn_id", "slice",
                (F.coalesce(F.sum(c("periods") - c("continues").cast("int")).over(earlier), F.lit(0))
                 - c("continues").cast("int")).alias("before"),
                F.last("new_start", ignorenulls=True).over(later).alias("later_start")))
    return (parts.join(slices, ["txn_id", "slice"])
            .groupBy("txn_id", (c("before") + c("nth")).cast("long").alias("period"))
            .agg(F.first("status").alias("status"), F.min("start").alias("valid_from"),
                 F.max(F.coalesce("next_start", "later_start")).alias("valid_to"),
                 F.sum("messages").cast("long").alias("messages")))
