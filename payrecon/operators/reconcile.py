"""Matching payments with settlements and classifying each record.

One full outer equi-join on ``txn_id``.  Both inputs hold one row per id (they
are deduplicated), so the join has no hot keys; both sides come out of an
aggregation hash-partitioned on ``txn_id``, so Spark joins them without another
shuffle.  The outcome is an ordered ``CASE`` chain where the first match wins
and a comparison with NULL is false.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.operators.parse import time_literal

# Payment columns that are renamed in the reconciled record.
PAYMENT_RENAMES = {"txn_id": "upi_txn_id", "amount": "upi_trans_amount", "rrn": "upi_trans_rrn"}
SETTLEMENT_RENAMES = {"txn_id": "settlement_txn_id", "rrn": "settlement_rrn"}

RECONCILED_COLUMNS = [
    "upi_txn_id", "settlement_txn_id", "upi_trans_rrn", "settlement_rrn", "upi_trans_amount",
    "settlement_amount", "status", "settlement_status", "initiated_timestamp", "settlement_date",
    "settled_timestamp", "reconciliation", "flag",
]
MATCH_COLUMNS = RECONCILED_COLUMNS[:10]


def match_settlements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Full outer join on ``txn_id``; every other column of both sides is kept.

    Payment ``txn_id``, ``amount`` and ``rrn`` become ``upi_txn_id``,
    ``upi_trans_amount`` and ``upi_trans_rrn``; settlement ``txn_id`` and
    ``rrn`` become ``settlement_txn_id`` and ``settlement_rrn``.  Other columns
    keep their names; where both sides have one, the payment's wins and the
    settlement's gets a ``settlement_`` prefix.  ``ingested_time`` is the
    payment's ingestion time, else the settlement's, when either side has one.
    """
    p = payments.alias("p")
    s = settlements.alias("s")
    p_cols = payments.columns
    s_cols = settlements.columns
    out = []
    for c in p_cols:
        out.append(F.col(f"p.`{c}`").alias(PAYMENT_RENAMES.get(c, c)))
    taken = {PAYMENT_RENAMES.get(c, c) for c in p_cols}
    for c in s_cols:
        name = SETTLEMENT_RENAMES.get(c, c)
        if name in taken:
            name = f"settlement_{c}"
        out.append(F.col(f"s.`{c}`").alias(name))
    joined = p.join(s, F.col("p.txn_id") == F.col("s.txn_id"), "full_outer").select(*out)
    if "upi_bronze_ingestion_time" in joined.columns and "ingested_time" in joined.columns:
        joined = joined.withColumn("ingested_time",
                                   F.coalesce(F.col("upi_bronze_ingestion_time"), F.col("ingested_time")))
    return joined


def _outcome(aged_pair: Column, fresh_pair: Column, within_sla: Column, stale_unsettled: Column) -> Column:
    c = F.col
    paid = c("upi_txn_id").isNotNull()
    settled = c("settlement_txn_id").isNotNull()
    status, sstatus = c("status"), c("settlement_status")
    return (
        F.when(paid & settled & (status == "SUCCESS") & (sstatus == "SETTLED"), "RECONCILED")
        .when(paid & settled & (status == "PENDING") & (sstatus == "SETTLED"), "SETTLED RECONCILED")
        .when((status == "PENDING") & (sstatus == "PENDING") & aged_pair, "STALE PENDING")
        .when((status == "PENDING") & (sstatus == "PENDING") & fresh_pair, "PENDING")
        .when((status == "SUCCESS") & (sstatus == "PENDING"), "DISCREPANCY STATUS MISMATCH")
        .when((status == "SUCCESS") & ~settled, "DISCREPANCY UNSETTLED SUCCESS")
        .when((status == "PENDING") & ~settled & within_sla, "PENDING WITHIN SLA")
        .when((status == "PENDING") & ~settled & stale_unsettled, "DISCREPANCY STALE PENDING")
        .when(~paid & settled, "ORPHAN RECORD")
        .otherwise("UNKNOWN")
    )


def _due() -> Column:
    return F.date_add(F.col("initiated_timestamp"), 1)


def ageing_days(initiated: Column) -> list[Column]:
    """The days whose closing midnight is the first to age an unsettled payment differently.

    At the end of the day it was initiated a payment is past its settlement
    deadline, and at the end of the next it is stale.
    """
    return [F.to_date(initiated), F.date_add(initiated, 1)]


def elapsed_outcome(as_of: datetime | Column | None = None) -> Column:
    """Outcome with ageing by elapsed time: a payment is stale 24 hours after initiation."""
    now = time_literal(as_of)
    aged = F.col("initiated_timestamp") < now - F.expr("INTERVAL 1 DAY")
    today = F.to_date(now)
    return _outcome(aged, _due() >= F.col("settlement_date"), _due() > today, aged)


def calendar_outcome(as_of: datetime | None = None) -> Column:
    """Outcome with ageing by calendar day: a payment is due the day after initiation."""
    today = F.to_date(time_literal(as_of))
    due = _due()
    return _outcome(due < F.col("settlement_date"), due >= F.col("settlement_date"), due > today, due < today)


def flag_exceptions(df: DataFrame) -> DataFrame:
    """``flag`` 0 when the outcome contains RECONCILED, else 1."""
    return df.withColumn("flag", F.when(F.col("reconciliation").contains("RECONCILED"), 0).otherwise(1))


def classify_elapsed(joined: DataFrame, as_of: datetime | Column | None = None) -> DataFrame:
    """Reconciliation outcome (elapsed-time ageing) and flag for each joined record."""
    return flag_exceptions(joined.withColumn("reconciliation", elapsed_outcome(as_of)))


def classify_calendar(joined: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Reconciliation outcome (calendar-day ageing) and flag for each joined record."""
    return flag_exceptions(joined.withColumn("reconciliation", calendar_outcome(as_of)))
