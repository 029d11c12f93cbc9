"""Reconciliation outcomes on hand-made cases, with the clock fixed at 2024-01-30 12:00 UTC."""

from datetime import datetime, timezone

import pytest

from payrecon.plans import batch
from tests.rows import AS_OF, messages, payload, settlements

UTC = timezone.utc


def _run(spark, pays, sets, variant):
    p = batch.payment_tables(messages(spark, pays), AS_OF)
    s = batch.settlement_tables(settlements(spark, sets))
    rec = batch.reconciled(p.silver, s.silver, AS_OF, variant)
    return {(r.upi_txn_id or r.settlement_txn_id): (r.reconciliation, r.flag) for r in rec.collect()}


CASES = [
    # id, payment status, initiated, settlement status or None, settlement date, elapsed, calendar
    ("SUCCESS_SETTLED", "SUCCESS", "2024-01-30T10:00:00Z", "SETTLED", "2024-01-30", "RECONCILED", "RECONCILED"),
    ("PENDING_SETTLED", "PENDING", "2024-01-30T10:00:00Z", "SETTLED", "2024-01-30", "SETTLED RECONCILED",
     "SETTLED RECONCILED"),
    ("PENDING_STALE", "PENDING", "2024-01-28T10:00:00Z", "PENDING", "2024-01-30", "STALE PENDING", "STALE PENDING"),
    ("PENDING_WITHIN", "PENDING", "2024-01-30T10:00:00Z", "PENDING", "2024-01-30", "PENDING", "PENDING"),
    ("SUCCESS_PENDING", "SUCCESS", "2024-01-30T10:00:00Z", "PENDING", "2024-01-30", "DISCREPANCY STATUS MISMATCH",
     "DISCREPANCY STATUS MISMATCH"),
    ("SUCCESS_UNSETTLED", "SUCCESS", "2024-01-30T10:00:00Z", None, None, "DISCREPANCY UNSETTLED SUCCESS",
     "DISCREPANCY UNSETTLED SUCCESS"),
    ("PENDING_UNSETTLED_SLA", "PENDING", "2024-01-30T10:00:00Z", None, None, "PENDING WITHIN SLA",
     "PENDING WITHIN SLA"),
    ("PENDING_UNSETTLED_STALE", "PENDING", "2024-01-28T10:00:00Z", None, None, "DISCREPANCY STALE PENDING",
     "DISCREPANCY STALE PENDING"),
    ("YESTERDAY_EVENING", "PENDING", "2024-01-29T18:00:00Z", None, None, "UNKNOWN", "UNKNOWN"),
    ("YESTERDAY_MORNING", "PENDING", "2024-01-29T06:00:00Z", None, None, "DISCREPANCY STALE PENDING", "UNKNOWN"),
    ("OLD_PENDING_PAIR", "PENDING", "2024-01-20T10:00:00Z", "PENDING", "2024-01-20", "STALE PENDING", "PENDING"),
    ("PAIR_NULL_DATE", "PENDING", "2024-01-30T10:00:00Z", "PENDING", None, "UNKNOWN", "UNKNOWN"),
    ("PAIR_LATE_DATE", "PENDING", "2024-01-30T10:00:00Z", "PENDING", "2024-02-05", "UNKNOWN", "STALE PENDING"),
]


@pytest.mark.parametrize("variant", ["elapsed", "calendar"])
def test_outcomes(spark, variant):
    pays = [payload(txn_id=c[0], rrn="R" + c[0], status=c[1], initiated=c[2], code="00") for c in CASES]
    pays.append(payload(txn_id="FAILED_PAY", status="FAILED"))
    sets = [{"txn_id": c[0], "rrn": "R" + c[0], "settlement_status": c[3], "settlement_date": c[4]}
            for c in CASES if c[3] is not None]
    sets.append({"txn_id": "ORPHAN"})
    sets.append({"txn_id": "FAILED_PAY"})
    got = _run(spark, pays, sets, variant)
    for c in CASES:
        want = c[5] if variant == "elapsed" else c[6]
        assert got[c[0]][0] == want, c[0]
        assert got[c[0]][1] == (0 if "RECONCILED" in want else 1)
    assert got["ORPHAN"] == ("ORPHAN RECORD", 1)
    assert got["FAILED_PAY"] == ("ORPHAN RECORD", 1)
    assert len(got) == len(CASES) + 2


def test_amounts_and_references_are_not_compared(spark):
    got = _run(spark, [payload(txn_id="A", amount=10.0, rrn="R1")],
               [{"txn_id": "A", "settlement_amount": "99.00", "rrn": "R2"}], "elapsed")
    assert got["A"] == ("RECONCILED", 0)


def test_join_rows_law(spark):
    pays = [payload(txn_id=f"P{i}") for i in range(5)] + [payload(txn_id="P0", status="PENDING")]
    sets = [{"txn_id": f"P{i}"} for i in range(3, 8)]
    p = batch.payment_tables(messages(spark, pays), AS_OF)
    s = batch.settlement_tables(settlements(spark, sets))
    joined = batch.joined_records(p.silver, s.silver)
    matched = joined.filter("upi_txn_id IS NOT NULL AND settlement_txn_id IS NOT NULL").count()
    assert joined.count() == p.silver.count() + s.silver.count() - matched
    assert joined.filter("upi_txn_id <> settlement_txn_id").count() == 0
