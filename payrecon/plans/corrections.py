"""Silver tables put right afterwards: by later corrections, and by quarantined rows whose meaning is plain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions import decimal_from_text, minute_from_text, without_group_commas
from payrecon.operators import parse, quality
from payrecon.operators.daily import PAYMENT_SIDE, SETTLEMENT_SIDE
from payrecon.operators.dedup import (
    PAYMENT_ARRIVAL,
    SETTLEMENT_ARRIVAL,
    dedup_payments,
    first_and_last_arrival,
    first_arrival,
    last_arrival,
)
from payrecon.operators.reconcile import RECONCILED_COLUMNS
from payrecon.plans import batch, jobs
from payrecon.schemas import SETTLEMENT_FIELDS
from payrecon.sources import tables
from payrecon.sources.upsert import upsert_columns


def _typed_lines(rows: DataFrame) -> DataFrame:
    return quality.rescue_settlement_fields(rows.withColumn("raw", F.struct(*SETTLEMENT_FIELDS)))


def _distinct_lines(valid: DataFrame) -> DataFrame:
    """One line per id, file and line number: the one whose ``raw`` text sorts first."""
    line = F.struct(*[x for x in SETTLEMENT_SIDE if x != "txn_id"])
    return (valid.groupBy("txn_id", *SETTLEMENT_ARRIVAL).agg(F.min_by(line, "raw").alias("line"))
            .select("txn_id", *SETTLEMENT_ARRIVAL, "line.*"))


def last_settlements(rows: DataFrame) -> DataFrame:
    """The last valid line of each id."""
    lines = _distinct_lines(quality.valid_settlements(_typed_lines(rows)))
    return last_arrival(lines, "txn_id", SETTLEMENT_ARRIVAL).select(*SETTLEMENT_SIDE)


def repaired_payments(messages: DataFrame) -> DataFrame:
    """First arrivals among the payments that fail a rule as sent and pass all of them once repaired.

    Spaces around status, channel and type are dropped and their case is ignored,
    amounts may have commas between groups of three digits, and an initiation
    time may be written ``dd/MM/yyyy HH:mm``.
    """
    parsed = parse.parse_payments(messages).withColumns({"raw_amount": F.col("amount"), "raw_time": F.col("initiated_timestamp")})
    failed = parse.type_payments(parsed).where(~quality.all_hold(quality.payment_rules()))
    repaired = failed.withColumns({
        **{x: F.upper(F.trim(x)) for x in ("status", "channel", "txn_type")},
        "amount": decimal_from_text(without_group_commas("raw_amount")),
        "initiated_timestamp": F.coalesce("initiated_timestamp", minute_from_text("raw_time"))})
    valid = quality.standardize_payments(quality.valid_payments(repaired))
    return dedup_payments(valid.select(*dict.fromkeys([*PAYMENT_SIDE, *PAYMENT_ARRIVAL]))).select(*PAYMENT_SIDE)


def repaired_settlements(rows: DataFrame) -> DataFrame:
    """First arrivals among the settlement lines that pass the rules only once status and amount are repaired."""
    failed = _typed_lines(rows).where(~quality.all_hold(quality.settlement_rules()))
    repaired = failed.withColumns({"settlement_status": F.upper(F.trim("settlement_status")),
                                   "settlement_amount": decimal_from_text(without_group_commas("raw.settlement_amount"))})
    lines = _distinct_lines(quality.valid_settlements(repaired))
    return first_arrival(lines, "txn_id", SETTLEMENT_ARRIVAL).select(*SETTLEMENT_SIDE)


def _corrected(spark: SparkSession, path: str, first: DataFrame, last: DataFrame) -> DataFrame:
    """The silver table at ``path``, created from first arrivals and upserted with the last ones."""
    tables.create_once(first, path)
    tables.replace_table(upsert_columns(tables.read_table(spark, path), last, "txn_id", first.columns[1:]), path)
    return tables.read_table(spark, path)


def apply_late_corrections(spark: SparkSession, tables_dir: str, as_of: datetime = jobs.DEFAULT_AS_OF,
                           tables_root: str | None = None, time_zone: str = "UTC") -> DataFrame:
    """Let silver hold the last arrival of each id, reconcile again, and return the ids whose outcome that changes."""
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    root = tables_root or tables.lasting_workspace(spark, tables_dir, "corrections")
    rows = tables.input_table(spark, tables_dir, "settlement_rows")
    payments = batch.payment_tables(tables.input_table(spark, tables_dir, "payment_messages"), as_of)
    sent = payments.standardized.select(*dict.fromkeys([*PAYMENT_SIDE, *PAYMENT_ARRIVAL]))
    arrivals = jobs.stored(first_and_last_arrival(sent, "txn_id", PAYMENT_ARRIVAL, PAYMENT_SIDE), "payment-arrivals")
    first_paid, last_paid = (arrivals.select("txn_id", f"{which}.*").select(*PAYMENT_SIDE) for which in ("first", "last"))
    first_settled = jobs.stored(batch.settlement_tables(rows).silver.select(*SETTLEMENT_SIDE), "first-settlements")
    paid = _corrected(spark, f"{root}/payments_silver", first_paid, last_paid)
    settled = _corrected(spark, f"{root}/settlements_silver", first_settled, last_settlements(rows))
    after = batch.reconciled(paid, settled, as_of).select(*RECONCILED_COLUMNS)
    tables.refresh_table(after, f"{root}/reconciled")

    record_id = F.coalesce("upi_txn_id", "settlement_txn_id").alias("txn_id")
    before = batch.reconciled(first_paid, first_settled, as_of).select(record_id, F.col("reconciliation").alias("previous_outcome"))
    after = tables.read_table(spark, f"{root}/reconciled").select(record_id, F.col("reconciliation").alias("outcome"))
    changed = before.join(after, "txn_id", "full_outer").where(~F.col("previous_outcome").eqNullSafe(F.col("outcome")))
    return (changed.join(paid.select("txn_id", "status"), "txn_id", "left")
            .join(settled.select("txn_id", "settlement_status"), "txn_id", "left"))


def _released(spark: SparkSession, path: str, silver: DataFrame, repaired: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The silver table at ``path`` before and after it takes in the repaired rows of ids that it lacks, and these rows."""
    tables.create_once(silver, path)
    before = tables.read_table(spark, path)
    released = jobs.stored(repaired.join(before, "txn_id", "left_anti"), "released")
    tables.replace_table(before.unionByName(released), path)
    return before, tables.read_table(spark, path), released


def replay_quarantine(spark: SparkSession, tables_dir: str, as_of: datetime = jobs.DEFAULT_AS_OF, tables_root: str | None = None,
                      time_zone: str = "UTC") -> DataFrame:
    """Repair quarantined rows, add those of new ids to silver, reconcile again, and return the ids so released.

    A second call with the same ``tables_root`` releases nothing.
    """
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    root = tables_root or tables.new_workspace(spark, "quarantine-replay")
    messages = tables.input_table(spark, tables_dir, "payment_messages")
    rows = tables.input_table(spark, tables_dir, "settlement_rows")
    paid, all_paid, new_paid = _released(
        spark, f"{root}/payments_silver",
        batch.payment_tables(messages, as_of, silver_columns=PAYMENT_SIDE).silver.select(*PAYMENT_SIDE), repaired_payments(messages))
    settled, all_settled, new_settled = _released(
        spark, f"{root}/settlements_silver", batch.settlement_tables(rows).silver.select(*SETTLEMENT_SIDE), repaired_settlements(rows))
    tables.refresh_table(batch.reconciled(all_paid, all_settled, as_of).select(*RECONCILED_COLUMNS), f"{root}/reconciled")

    outcome = lambda records, name: records.select(F.coalesce("upi_txn_id", "settlement_txn_id").alias("txn_id"),
                                                   F.col("reconciliation").alias(name))
    released = (new_paid.select("txn_id", F.lit(True).alias("paid"))
                .join(new_settled.select("txn_id", F.lit(True).alias("settled")), "txn_id", "full_outer")
                .select("txn_id", F.coalesce("paid", F.lit(False)).alias("payment_released"),
                        F.coalesce("settled", F.lit(False)).alias("settlement_released")))
    return (released.join(outcome(batch.reconciled(paid, settled, as_of), "previous_outcome"), "txn_id", "left")
            .join(outcome(tables.read_table(spark, f"{root}/reconciled"), "outcome"), "txn_id", "left"))
