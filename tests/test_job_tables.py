"""Jobs called twice on the same tables folder, over small input tables made up for the test."""

import re
from datetime import datetime, timezone

from payrecon.plans import jobs
from payrecon.sources import tables
from tests.rows import messages, payload, settlements

AS_OF = datetime(2024, 1, 31, 12, 0, tzinfo=timezone.utc)


def _inputs(spark, statuses):
    root = tables.new_workspace(spark, "test-inputs")
    sent = [payload(txn_id=f"T{i}", status=s, amount=i + 1) for i, s in enumerate(statuses)]
    messages(spark, [*sent, "not json"]).write.parquet(f"{root}/payment_messages.parquet")
    settlements(spark, [{"txn_id": "T0"}, {"txn_id": None}]).write.parquet(f"{root}/settlement_rows.parquet")
    return root


def test_reconciled_table_is_overwritten(spark):
    root = tables.new_workspace(spark, "test-reconciled")
    for statuses in (["SUCCESS", "SUCCESS"], ["PENDING"]):
        jobs.reconcile_elapsed(spark, _inputs(spark, statuses), AS_OF, tables_root=root)
    found = tables.read_table(spark, f"{root}/reconciled").collect()
    assert [(r.upi_txn_id, r.upi_trans_rrn, r.reconciliation) for r in found] == [("T0", "R1", "SETTLED RECONCILED")]


def test_quarantine_tables_are_appended_to(spark):
    root = tables.new_workspace(spark, "test-quarantine")
    inputs = _inputs(spark, ["SUCCESS"])
    for calls in (1, 2):
        assert jobs.quarantine_payments(spark, inputs, tables_root=root).count() == calls
        assert jobs.quarantine_settlements(spark, inputs, tables_root=root).count() == calls


def test_run_metrics_are_upserted(spark, data_dir):
    root = tables.new_workspace(spark, "test-run-metrics")
    first = jobs.record_run_metrics(spark, f"{data_dir}/sf0.001", tables_root=root)
    again = jobs.record_run_metrics(spark, f"{data_dir}/sf0.001", tables_root=root)
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    assert tables.read_table(spark, f"{root}/run_metrics").count() == first.count() > 0


def test_outcome_totals_shuffle_only_what_they_need(spark):
    plan = jobs.reconciliation_outcome_totals(spark, _inputs(spark, ["SUCCESS"]), AS_OF)._jdf.queryExecution() \
        .optimizedPlan().toString()
    kept = next(line for line in plan.splitlines() if "min_by" in line and "initiated_timestamp" in line)
    assert not re.search("payee_vpa|payer_vpa|payer_bank|payee_bank|channel", kept), kept
