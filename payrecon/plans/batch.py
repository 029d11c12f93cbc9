"""Batch compositions of the operators: bronze -> silver -> reconciled.

These take DataFrames and return DataFrames; nothing is written.  The jobs in
``payrecon.plans.jobs`` read the input tables, call these and write or return
the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.operators import dedup, parse, quality, reconcile


@dataclass
class PaymentTables:
    inflated: DataFrame
    valid: DataFrame
    quarantine: DataFrame
    standardized: DataFrame
    silver: DataFrame


@dataclass
class SettlementTables:
    typed: DataFrame
    valid: DataFrame
    quarantine: DataFrame
    silver: DataFrame


def payment_tables(messages: DataFrame, as_of: datetime | None = None,
                   processed_at: datetime | None = None, silver_columns: Sequence[str] | None = None) -> PaymentTables:
    """Parse, type, flag, validate, standardise and deduplicate payment messages.

    ``as_of`` is the processing time used for ``late_flag``; ``processed_at``
    stamps ``silver_processed_timestamp`` (the clock when None).  With
    ``silver_columns`` the silver payments have those, the id and the arrival
    columns only, and the deduplication shuffles no others.
    """
    inflated = parse.inflate_payments(messages, as_of)
    valid, quarantined = quality.split_payments(inflated)
    standardized = quality.standardize_payments(valid)
    arrived = standardized
    if silver_columns is not None:
        arrived = standardized.select(*dict.fromkeys(["txn_id", *silver_columns, *dedup.PAYMENT_ARRIVAL]))
    silver = parse.stamp_lineage(dedup.dedup_payments(arrived), "silver_processed_timestamp", processed_at)
    return PaymentTables(inflated, valid, quarantined, standardized, silver)


def settlement_tables(rows: DataFrame) -> SettlementTables:
    """Type and rescue, validate, standardise and deduplicate settlement lines."""
    typed = quality.rescue_settlement_fields(rows)
    valid = quality.valid_settlements(typed)
    quarantined = quality.quarantine_settlements(typed)
    silver = dedup.dedup_settlements(valid)
    return SettlementTables(typed, valid, quarantined, silver)


def joined_records(payment_silver: DataFrame, settlement_silver: DataFrame) -> DataFrame:
    """Full outer join of reconcilable payments with settlements."""
    return reconcile.match_settlements(quality.reconcilable_payments(payment_silver), settlement_silver)


def reconciled(payment_silver: DataFrame, settlement_silver: DataFrame, as_of: datetime | None = None,
               variant: str = "elapsed") -> DataFrame:
    """The reconciled records: every column of both sides, ``reconciliation`` and ``flag``."""
    joined = joined_records(payment_silver, settlement_silver)
    if variant == "elapsed":
        return reconcile.classify_elapsed(joined, as_of)
    if variant == "calendar":
        return reconcile.classify_calendar(joined, as_of)
    raise ValueError(f"unknown ageing variant {variant!r}")


def settlement_silver_columns(silver: DataFrame) -> DataFrame:
    """Settlement silver as stored: the six typed fields and the ingestion time."""
    cols = ["txn_id", "rrn", "settlement_amount", "settlement_status", "settlement_date", "settled_timestamp"]
    if "ingested_time" not in silver.columns:
        silver = silver.withColumn("ingested_time", F.current_timestamp())
    return silver.select(*cols, "ingested_time")
