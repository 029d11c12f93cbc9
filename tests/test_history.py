"""Status periods, second-pass matching, bank positions and filled metrics, over small tables made up for the test."""

import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrecon.operators import reports
from payrecon.operators.dedup import dedup_payments
from payrecon.operators.history import status_periods
from payrecon.operators.reconcile import RECONCILED_COLUMNS
from payrecon.sources.upsert import fill_columns

START = datetime(2024, 1, 30, 9, 0, tzinfo=timezone.utc)
MESSAGE = "txn_id string, status string, timestamp timestamp, partition int, offset long, topic string"


def sent(statuses, txn_id="T", minutes=1):
    return [(txn_id, s, START + timedelta(minutes=i * minutes), 0, i, "payments") for i, s in enumerate(statuses)]


@pytest.mark.parametrize("slice_seconds", [60, 150, 3600, 10**7])
def test_a_status_that_returns_starts_a_new_period(spark, slice_seconds):
    rows = sent("PPSSSPFFFFPPPPPS") + sent("P", "ONCE")
    found = status_periods(spark.createDataFrame(rows + rows[2:9], MESSAGE), slice_seconds).where("txn_id = 'T'")
    minutes = lambda at: at and (at.replace(tzinfo=timezone.utc) - START) // timedelta(minutes=1)
    got = [(r.period, r.status, minutes(r.valid_from), minutes(r.valid_to), r.messages) for r in found.orderBy("period").collect()]
    assert got == [(1, "P", 0, 2, 2), (2, "S", 2, 5, 3), (3, "P", 5, 6, 1), (4, "F", 6, 10, 4), (5, "P", 10, 15, 5),
                   (6, "S", 15, None, 1)]


def test_a_payment_sent_all_month_is_spread_over_slices(spark):
    rows = spark.range(20_000).select(
        F.concat(F.lit("HOT"), F.floor(F.col("id") / 10**6)).alias("txn_id"), F.when(F.col("id") % 100 < 50, "PENDING").otherwise("FAILED").alias("status"),
        F.timestamp_seconds(F.col("id") * 120).alias("timestamp"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("payments").alias("topic"))
    found = status_periods(rows)
    assert found.count() == 400 and found.agg(F.sum("messages")).first()[0] == 20_000
    by_slice = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x][-1]
    assert re.search(r"hashpartitioning\(txn_id#\d+, slice#", by_slice), by_slice


def test_messages_of_two_topics_keep_the_same_survivor_whatever_is_selected(spark):
    rows = [(f"T{i}", s, START, 0, i, topic) for i in range(40) for s, topic in (("FAILED", "a"), ("SUCCESS", "b"))]
    table = spark.createDataFrame(rows, MESSAGE).withColumns({"rrn": F.concat("topic", "txn_id"), "amount": F.hash("rrn")})
    for columns in ([], ["rrn"], ["amount", "rrn"]):
        kept = dedup_payments(table.select("txn_id", "status", "timestamp", "partition", "offset", "topic", *columns))
        assert {r.status for r in kept.collect()} == {"FAILED"}


@pytest.mark.parametrize("pairs_in_a_task", [1, 100_000])
def test_payments_meet_every_orphan_with_their_reference_number(spark, pairs_in_a_task):
    record = lambda **given: tuple(given.get(x) for x in RECONCILED_COLUMNS)
    unsettled = lambda i, rrn: record(upi_txn_id=f"P{i}", upi_trans_rrn=rrn, reconciliation="UNKNOWN", upi_trans_amount=Decimal(i))
    orphan = lambda i, rrn: record(settlement_txn_id=f"S{i}", settlement_rrn=rrn, reconciliation="ORPHAN RECORD",
                                   settlement_amount=Decimal(2 * i))
    types = {"upi_trans_amount": "decimal(10,2)", "settlement_amount": "decimal(10,2)", "flag": "int", "settlement_date": "date"}
    schema = ", ".join(f"{x} {types.get(x, 'string')}" for x in RECONCILED_COLUMNS)
    rows = [unsettled(1, "one"), orphan(1, "one"), unsettled(2, None), orphan(2, None), unsettled(3, "alone")]
    rows += [unsettled(i, "shared") for i in range(10, 16)] + [orphan(i, "shared") for i in range(10, 14)]
    rows += [record(upi_txn_id="P9", settlement_txn_id="P9", upi_trans_rrn="one", settlement_rrn="one", reconciliation="RECONCILED")]
    found = reports.recovered_pairs(spark.createDataFrame(rows, schema), pairs_in_a_task).collect()
    want = {("P1", "S1", False)} | {(f"P{i}", f"S{j}", True) for i in range(10, 16) for j in range(10, 14)}
    assert Counter((r.upi_txn_id, r.settlement_txn_id, r.ambiguous) for r in found) == Counter(want)
    assert all(r.amount_diff == r.settlement_amount - r.upi_trans_amount for r in found)


def test_bank_positions_balance(spark):
    rows = [("a", "SETTLED", "2024-01-30", 10, "X", "Y"), ("b", "SETTLED", "2024-01-30", 5, "X", "X"),
            ("c", "SETTLED", None, 3, None, "Y"), ("d", "PENDING", None, 9, "X", "Y"), (None, "SETTLED", None, 9, None, None)]
    table = spark.createDataFrame(rows, "upi_txn_id string, settlement_status string, day string, amount int, payer_bank string, "
                                        "payee_bank string")
    table = table.withColumns({"settlement_date": F.to_date("day"), "settlement_amount": F.col("amount").cast("decimal(10,2)")})
    found = {(str(r.settlement_date), r.bank): (r.payments, r.paid, r.received, r.net_position)
             for r in reports.bank_positions(table).collect()}
    assert found == {("2024-01-30", "X"): (2, 15, 5, -10), ("2024-01-30", "Y"): (1, 0, 10, 10),
                     ("None", None): (1, 3, 0, -3), ("None", "Y"): (1, 0, 3, 3)}


def test_filling_keeps_known_values_and_changes_nothing_the_second_time(spark):
    table = spark.createDataFrame([("r1", 1, None), ("r2", None, None), ("r4", 4, 4)], "run_id string, a int, b int")
    found = spark.createDataFrame([("r1", 9), ("r2", 8), ("r3", 7)], "run_id string, a long")
    once = fill_columns(table, found, "run_id")
    assert {tuple(r) for r in once.collect()} == {("r1", 1, None), ("r2", 8, None), ("r3", 7, None), ("r4", 4, 4)}
    assert once.schema == table.schema and set(fill_columns(once, found, "run_id").collect()) == set(once.collect())
