"""Repaired quarantine rows and later corrections, over small tables made up for the test."""

from payrecon.plans import corrections
from payrecon.sources import tables
from tests.rows import AS_OF, messages, payload, settlements


def inputs(spark, sent, lines):
    folder = tables.new_workspace(spark, "test-inputs")
    messages(spark, sent).write.parquet(f"{folder}/payment_messages.parquet")
    settlements(spark, lines).write.parquet(f"{folder}/settlement_rows.parquet")
    return folder


def test_plain_faults_are_repaired_once_and_others_stay_out(spark):
    folder = inputs(spark, [
        payload(txn_id="KEPT"), payload(txn_id="KEPT", status=" failed"), payload(txn_id="SPACE", status=" success ", channel="app"),
        payload(txn_id="COMMA", amount="1,204.50"), payload(txn_id="WRONG", amount="12,50"), payload(txn_id="WORD", status="DONE"),
        payload(txn_id="SLASH", initiated="30/01/2024 10:15"), payload(txn_id="NODAY", initiated="31/02/2024 10:15"),
        payload(txn_id="LOST", status="Failed ")],
        [{"txn_id": "SPACE", "settlement_status": "settled "}, {"txn_id": "COMMA", "settlement_amount": "1204,50"},
         {"txn_id": "KEPT"}])
    root = tables.new_workspace(spark, "test-replay")
    found = {r.txn_id: tuple(r)[1:] for r in corrections.replay_quarantine(spark, folder, AS_OF, root).collect()}
    unsettled = "DISCREPANCY UNSETTLED SUCCESS"
    assert found == {"SPACE": (True, True, None, "RECONCILED"), "COMMA": (True, False, None, unsettled),
                     "SLASH": (True, False, None, unsettled), "LOST": (True, False, None, None)}
    assert corrections.replay_quarantine(spark, folder, AS_OF, root).count() == 0
    silver = {r.txn_id: r.status for r in tables.read_table(spark, f"{root}/payments_silver").collect()}
    assert silver == {"KEPT": "SUCCESS", "SPACE": "SUCCESS", "COMMA": "SUCCESS", "SLASH": "SUCCESS", "LOST": "FAILED"}


def test_the_last_arrival_decides_the_outcome(spark):
    folder = inputs(spark, [payload(txn_id="FAILS", status="PENDING"), payload(txn_id="FAILS", status="FAILED"), payload(txn_id="ONCE"),
                            payload(txn_id="PAID")], [{"txn_id": "PAID", "settlement_status": "PENDING"}, {"txn_id": "PAID"}])
    found = {tuple(r) for r in corrections.apply_late_corrections(spark, folder, AS_OF).collect()}
    assert found == {("FAILS", "PENDING WITHIN SLA", None, "FAILED", None),
                     ("PAID", "DISCREPANCY STATUS MISMATCH", "RECONCILED", "SUCCESS", "SETTLED")}
