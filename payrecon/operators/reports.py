"""Operational reports over the reconciliation tables.

Audits of the inputs (repeats, offsets, files), of what validation and
deduplication removed, and summaries of reconciled records for the people who
chase exceptions.  All are grouped aggregations with map-side combining, so a
hot id, payee or file is reduced before the shuffle; joins are between tables
that hold one row per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.operators.dedup import PAYMENT_ARRIVAL, SETTLEMENT_ARRIVAL
from payrecon.operators.parse import time_literal


def daily_summary(reconciled: DataFrame) -> DataFrame:
    """Per day and outcome: records, flagged records and money on each side.

    A record's day is the date of its initiation, or of settlement when there is no payment.
    """
    c = F.col
    day = F.to_date(F.coalesce(F.when(c("upi_txn_id").isNotNull(), c("initiated_timestamp")),
                               c("settled_timestamp")))
    return (reconciled.withColumn("day", day).groupBy("day", "reconciliation").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(c("flag") == 1).alias("flagged"),
        F.sum("upi_trans_amount").alias("payment_amount"),
        F.sum("settlement_amount").alias("settlement_amount")))


def outcome_totals(reconciled: DataFrame) -> DataFrame:
    """Per outcome: records, payment money, settlement money and the outcome's flag."""
    return reconciled.groupBy("reconciliation").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("upi_trans_amount").alias("payment_amount"),
        F.sum("settlement_amount").alias("settlement_amount"),
        F.max("flag").alias("flag"))


def hourly_volume(silver: DataFrame) -> DataFrame:
    """Per initiation date, hour and status: payments, their value and how many were late."""
    return silver.groupBy("txn_date", "txn_hour", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
        F.count_if(F.col("late_flag") == 1).alias("late"))


def quarantine_reasons(payment_quarantine: DataFrame, settlement_quarantine: DataFrame) -> DataFrame:
    """Per source and rule: quarantined rows failing it, their distinct ids, rows failing only it."""
    def exploded(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "txn_id",
                         (F.size("failed_rules") == 1).alias("only"),
                         F.explode("failed_rules").alias("rule"))
    both = exploded(payment_quarantine, "payment").unionByName(exploded(settlement_quarantine, "settlement"))
    return both.groupBy("source", "rule").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("txn_id").alias("ids"),
        F.count_if("only").alias("only_rule"))


def exception_worklist(reconciled: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Every flagged record with its id, outcome, amount and age in hours at ``as_of``."""
    c = F.col
    since = F.coalesce(c("initiated_timestamp"), c("settled_timestamp"))
    age = (F.unix_micros(time_literal(as_of)) - F.unix_micros(since)) / F.lit(3_600_000_000.0)
    return reconciled.filter(c("flag") == 1).select(
        F.coalesce(c("upi_txn_id"), c("settlement_txn_id")).alias("txn_id"), "reconciliation",
        F.coalesce(c("upi_trans_amount"), c("settlement_amount")).alias("amount"),
        since.alias("since"), age.alias("age_hours"))


def pair_mismatches(reconciled: DataFrame) -> DataFrame:
    """Matched pairs whose amounts or reference numbers differ (NULL against a value differs)."""
    c = F.col
    amount_differs = ~c("upi_trans_amount").eqNullSafe(c("settlement_amount"))
    rrn_differs = ~c("upi_trans_rrn").eqNullSafe(c("settlement_rrn"))
    return (reconciled.filter(c("upi_txn_id").isNotNull() & c("settlement_txn_id").isNotNull()
                              & (amount_differs | rrn_differs))
            .select(c("upi_txn_id").alias("txn_id"), "reconciliation", "upi_trans_amount",
                    "settlement_amount",
                    (c("settlement_amount") - c("upi_trans_amount")).cast("decimal(11,2)").alias("amount_diff"),
                    rrn_differs.alias("rrn_differs")))


def status_losses(rows: DataFrame, key: str, status: str, order: tuple[str, ...],
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose later rows carry another status than the first arrival kept.

    Counted without a join back to the rows: rows are first counted per (key,
    status) with their first and last arrival, then per key the kept status is
    the status group that arrived first, and the rows that changed it are all
    rows less those carrying the kept status.
    """
    c = F.col
    ties = [x for x in rows.columns if x != key and x not in order]
    arrival = F.struct(*[c(x) for x in order], *[c(x) for x in ties])
    picked = [c(x) for x in extra]
    per_status = rows.groupBy(key, status).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(arrival.alias("a"), *picked)).alias("first"),
        F.max(F.struct(arrival.alias("a"), *picked)).alias("last"))
    per_key = per_status.groupBy(key).agg(
        F.min(F.struct(c("first"), c(status), c("n"))).alias("kept"),
        F.max(F.struct(c("last"), c(status))).alias("latest"),
        F.sum("n").alias("total"))
    return (per_key.withColumn("changes", c("total") - c("kept.n"))
            .filter(c("changes") > 0))


def status_update_losses(standardized: DataFrame) -> DataFrame:
    """Payments whose later valid messages carry another status than the kept first arrival."""
    c = F.col
    out = status_losses(standardized, "txn_id", "status", PAYMENT_ARRIVAL)
    return out.select("txn_id", c("kept.status").alias("kept_status"), c("latest.status").alias("last_status"),
                      (c("total") - 1).alias("later_messages"), "changes")


def settlement_correction_losses(valid: DataFrame) -> DataFrame:
    """Settlements whose later valid rows carry another status than the kept first arrival."""
    c = F.col
    out = status_losses(valid, "txn_id", "settlement_status", SETTLEMENT_ARRIVAL, extra=("source_file",))
    return out.select("txn_id", c("kept.settlement_status").alias("kept_status"),
                      c("latest.settlement_status").alias("last_status"),
                      (c("total") - 1).alias("later_rows"),
                      c("kept.first.source_file").alias("kept_file"),
                      c("latest.last.source_file").alias("last_file"))


def duplicate_messages(parsed: DataFrame) -> DataFrame:
    """Ids delivered in more than one message: counts, distinct deliveries, statuses and span.

    Copies of one delivery are reduced to a row first; a hot id then gathers
    only its distinct sets of statuses.
    """
    c = F.col
    deliveries = parsed.filter(c("txn_id").isNotNull()).groupBy("txn_id", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("status").alias("statuses"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    per_id = deliveries.groupBy("txn_id").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_messages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("statuses")))).alias("statuses"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return (per_id.filter(c("messages") >= 2)
            .select("txn_id", "messages", "distinct_messages",
                    (c("messages") - c("distinct_messages")).alias("exact_repeats"),
                    "statuses", "first_seen", "last_seen"))


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, repeats, offset range, gaps and time span."""
    c = F.col
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_seen"), F.max("t1").alias("last_seen"))
    return out.select(
        "topic", "partition", c("rows").cast("bigint").alias("rows"), "distinct_offsets",
        (c("rows") - c("distinct_offsets")).cast("bigint").alias("repeated_rows"), "min_offset", "max_offset",
        (c("max_offset") - c("min_offset") + 1 - c("distinct_offsets")).alias("gaps"),
        "first_seen", "last_seen")


def variant_differences(joined: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Records whose outcome differs between elapsed-time and calendar-day ageing.

    Both outcomes are computed side by side on the same joined records, so no
    second join is needed to line the two variants up.
    """
    from payrecon.operators.reconcile import calendar_outcome, elapsed_outcome

    c = F.col
    # Only the ageing rules of PENDING payments differ between the variants, so
    # other records are dropped first; the filter on the payment side turns the
    # full outer join into a left join fed by pending payments only.
    pending = joined.filter(c("status") == "PENDING")
    both = pending.select("*", elapsed_outcome(as_of).alias("elapsed_outcome"),
                          calendar_outcome(as_of).alias("calendar_outcome"))
    return (both.filter(c("elapsed_outcome") != c("calendar_outcome"))
            .select(F.coalesce(c("upi_txn_id"), c("settlement_txn_id")).alias("txn_id"),
                    "elapsed_outcome", "calendar_outcome", "status", "settlement_status",
                    "initiated_timestamp", "settlement_date"))


def payee_exceptions(reconciled: DataFrame) -> DataFrame:
    """Per payee address: reconciled payments, how many are flagged and their money."""
    c = F.col
    flagged = c("flag") == 1
    return (reconciled.filter(c("upi_txn_id").isNotNull()).groupBy("payee_vpa").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(flagged).alias("flagged"),
        F.sum(F.when(flagged, c("upi_trans_amount"))).alias("flagged_amount")))


def orphan_reasons(reconciled: DataFrame, silver: DataFrame, parsed: DataFrame) -> DataFrame:
    """Why each orphan settlement has no payment: failed, quarantined or no payment message."""
    c = F.col
    orphans = reconciled.filter(c("reconciliation") == "ORPHAN RECORD").select(
        "settlement_txn_id", "settlement_amount", "settled_timestamp")
    failed = silver.filter(c("status") == "FAILED").select(c("txn_id").alias("settlement_txn_id"),
                                                           F.lit(True).alias("_failed"))
    seen = (parsed.filter(c("txn_id").isNotNull()).groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("messages"))
            .withColumnRenamed("txn_id", "settlement_txn_id"))
    out = orphans.join(failed, "settlement_txn_id", "left").join(seen, "settlement_txn_id", "left")
    reason = (F.when(c("_failed"), "failed").when(c("messages") > 0, "quarantined").otherwise("no_payment"))
    return out.select("settlement_txn_id", reason.alias("reason"),
                      F.coalesce(c("messages"), F.lit(0)).cast("bigint").alias("messages"),
                      "settlement_amount", "settled_timestamp")


def settlement_file_audit(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """Per settlement file: lines, rescued, rejected, lines kept in silver and the line range."""
    from payrecon.operators.quality import all_hold, settlement_rules

    c = F.col
    files = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(c("_rescued_data").isNotNull()).alias("rescued"),
        F.count_if(~all_hold(settlement_rules())).alias("rejected"),
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    kept = silver.groupBy("source_file").agg(F.count_distinct("line_no").alias("kept"))
    return (files.join(kept, "source_file", "left")
            .select("source_file", "lines", "rescued", "rejected",
                    F.coalesce(c("kept"), F.lit(0)).cast("bigint").alias("kept"), "first_line", "last_line"))


def settlement_lag(reconciled: DataFrame) -> DataFrame:
    """Per settlement day: matched pairs and the hours from payment initiation to settlement.

    Only pairs with both times count.  ``over_day`` counts pairs settled more
    than 24 hours after initiation, the pending service level.
    """
    c = F.col
    pairs = reconciled.filter(c("upi_txn_id").isNotNull() & c("settlement_txn_id").isNotNull()
                              & c("initiated_timestamp").isNotNull() & c("settled_timestamp").isNotNull())
    lag = (F.unix_micros(c("settled_timestamp")) - F.unix_micros(c("initiated_timestamp"))) / F.lit(3_600_000_000.0)
    return (pairs.withColumn("lag_hours", lag).groupBy(F.to_date("settled_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"), F.count_if(c("lag_hours") > 24).alias("over_day"),
        F.count_if(c("lag_hours") < 0).alias("settled_before_initiated")))


def bank_pair_exceptions(reconciled: DataFrame) -> DataFrame:
    """Per payer bank and payee bank: reconciled payments, exceptions among them and their rate."""
    c = F.col
    return (reconciled.filter(c("upi_txn_id").isNotNull()).groupBy("payer_bank", "payee_bank").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(c("flag") == 1).alias("exceptions"))
        .withColumn("exception_rate", c("exceptions") / c("payments")))


# Age buckets of open exceptions, in hours since initiation (or settlement when unpaid).
AGE_BUCKETS = [(0, 24, "0-24h"), (24, 72, "1-3d"), (72, 168, "3-7d")]


def exception_aging(reconciled: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Flagged records per outcome and age bucket, with their money.

    Ages come from ``exception_worklist``; a record newer than ``as_of`` falls
    in ``future`` and one older than a week in ``>7d``.
    """
    c = F.col
    work = exception_worklist(reconciled, as_of)
    bucket = F.when(c("age_hours").isNull(), F.lit(None).cast("string")).when(c("age_hours") < 0, "future")
    for lo, hi, name in AGE_BUCKETS:
        bucket = bucket.when((c("age_hours") >= lo) & (c("age_hours") < hi), name)
    bucket = bucket.otherwise(">7d")
    return (work.withColumn("age_bucket", bucket).groupBy("reconciliation", "age_bucket").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount"),
        F.max("age_hours").alias("oldest_hours")))


# Pairs of one reference number that a task may make.
PAIRS_IN_A_TASK = 100_000


def recovered_pairs(reconciled: DataFrame, pairs_in_a_task: int = PAIRS_IN_A_TASK) -> DataFrame:
    """Unsettled payments beside the orphan settlements that carry the same reference number.

    A reference number may be on several rows of either side.  All their pairs
    are returned, marked ``ambiguous`` unless each row is in one pair only.  Where
    that makes many pairs, the payments are dealt into shares and each share
    meets all the settlements, so that one number may take many tasks.
    """
    c = F.col
    unsettled = reconciled.where("settlement_txn_id is null and upi_trans_rrn is not null").select(
        "upi_txn_id", c("upi_trans_rrn").alias("rrn"), "reconciliation", "upi_trans_amount")
    orphans = reconciled.where("reconciliation = 'ORPHAN RECORD' and settlement_rrn is not null").select(
        "settlement_txn_id", c("settlement_rrn").alias("rrn"), "settlement_status", "settlement_amount")
    shared = (unsettled.groupBy("rrn").agg(F.count("*").alias("payments"))
              .join(orphans.groupBy("rrn").agg(F.count("*").alias("settlements")), "rrn")
              .select("rrn", ((c("payments") > 1) | (c("settlements") > 1)).alias("ambiguous"),
                      F.least(c("payments"), F.floor(c("payments") * c("settlements") / pairs_in_a_task) + 1)
                      .cast("int").alias("shares")))
    dealt = unsettled.join(shared, "rrn").withColumn("share", F.pmod(F.hash("upi_txn_id"), "shares"))
    repeated = orphans.join(shared.select("rrn", "shares"), "rrn").withColumn(
        "share", F.explode(F.sequence(F.lit(0), c("shares") - 1))).drop("shares")
    return dealt.join(repeated, ["rrn", "share"]).select(
        "upi_txn_id", "settlement_txn_id", "rrn", "reconciliation", "settlement_status", "upi_trans_amount",
        "settlement_amount", (c("settlement_amount") - c("upi_trans_amount")).cast("decimal(11,2)").alias("amount_diff"),
        "ambiguous")


def bank_positions(reconciled: DataFrame) -> DataFrame:
    """Per settlement date and bank: settled payments it takes part in, money paid, received and owed net.

    A payment between two accounts of one bank counts once and leaves its net position as it is.
    """
    c = F.col
    amount, none = c("settlement_amount"), F.lit(0).cast("decimal(10,2)")
    entry = lambda bank, paid, received: F.struct(c(bank).alias("bank"), paid.alias("paid"), received.alias("received"))
    entries = F.when(c("payer_bank").eqNullSafe(c("payee_bank")), F.array(entry("payer_bank", amount, amount))).otherwise(
        F.array(entry("payer_bank", amount, none), entry("payee_bank", none, amount)))
    return (reconciled.where("upi_txn_id is not null and settlement_status = 'SETTLED'")
            .select("settlement_date", F.inline(entries)).groupBy("settlement_date", "bank")
            .agg(F.count("*").alias("payments"), F.sum("paid").cast("decimal(20,2)").alias("paid"),
                 F.sum("received").cast("decimal(20,2)").alias("received"))
            .withColumn("net_position", (c("received") - c("paid")).cast("decimal(21,2)")))


def payee_statements(reconciled: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Each payee's settled payments in order of settlement, with the running balance.

    Entries are numbered and summed within time slices, and the slices' totals
    are then added up per payee, so a payee with a large share of all payments
    is dealt over many tasks.
    """
    c = F.col
    entries = reconciled.where("upi_txn_id is not null and settlement_status = 'SETTLED'").select(
        "payee_vpa", c("upi_txn_id").alias("txn_id"), "settled_timestamp", c("settlement_amount").alias("amount"),
        F.floor(F.unix_seconds("settled_timestamp") / slice_seconds).alias("slice"))
    keys = ["payee_vpa", "slice"]
    so_far = Window.partitionBy(*keys).orderBy("settled_timestamp", "txn_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("payee_vpa").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(20,2)")
    before = entries.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("amount").alias("total")).select(
        c("payee_vpa").alias("payee"), c("slice").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("entries_before"),
        F.coalesce(F.sum("total").over(earlier), none).alias("balance_before"))
    numbered = entries.withColumns({"nth": F.row_number().over(so_far), "sum": F.sum("amount").over(so_far)})
    return numbered.join(before, c("payee_vpa").eqNullSafe(c("payee")) & (c("slice") == c("part"))).select(
        "payee_vpa", (c("entries_before") + c("nth")).cast("long").alias("entry"), "txn_id", "settled_timestamp", "amount",
        (c("balance_before") + c("sum")).cast("decimal(20,2)").alias("balance"))
