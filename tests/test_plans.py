"""Physical plans: no Python UDFs, pushdown and pruning at the scan, no extra shuffle before the join."""

import re

import pytest

from payrecon.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["reconciliation_outcome_totals", "status_update_losses", "duplicate_message_report",
                                  "payee_exception_totals", "detect_run_anomalies", "record_run_metrics",
                                  "settlement_file_audit", "variant_outcome_diff"])
def test_no_python_in_batch_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_reconciliation_shuffles_each_side_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs._reconciled(spark, f"{data_dir}/sf0.001", jobs.DEFAULT_AS_OF)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+),", plan)
    on_id = [e for e in exchanges if e.startswith("txn_id")]
    # One shuffle per side, on txn_id, reused by the join; any other exchange
    # spreads a single-split input over the task slots before parsing.
    assert len(on_id) == 2, plan
    assert len(exchanges) - len(on_id) <= 2, plan
    assert "SortMergeJoin" in plan
    assert "Window" not in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(jobs.partition_offset_audit(spark, f"{data_dir}/sf0.001"))
    assert "key:binary" not in plan and "value:binary" not in plan


def test_json_is_parsed_once_per_row(spark, data_dir):
    plan = jobs._reconciled(spark, f"{data_dir}/sf0.001", jobs.DEFAULT_AS_OF)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("json_tuple") == 1
    assert "from_json" not in plan


BATCH_JOBS = [
    "decode_payment_envelope", "parse_payment_payload", "type_payment_fields", "validate_payments",
    "quarantine_payments", "standardize_payments", "dedup_payments_batch", "reconcilable_payments",
    "rescue_settlement_fields", "validate_settlements", "quarantine_settlements", "dedup_settlements_batch",
    "match_settlements", "reconcile_elapsed", "reconcile_calendar", "reconciliation_outcome_totals",
    "orphan_settlement_report", "settlement_file_audit", "daily_reconciliation_summary", "hourly_payment_volume",
    "quarantine_reason_summary", "exception_worklist", "pair_mismatch_report", "status_update_losses",
    "settlement_correction_losses", "duplicate_message_report", "partition_offset_audit", "variant_outcome_diff",
    "payee_exception_totals", "settlement_lag_summary", "bank_pair_exception_rates", "exception_aging_buckets",
    "flow_row_counts", "flow_time_bounds", "layer_durations", "latest_update_events", "update_outcomes",
    "assign_messages_to_runs", "stream_row_counts", "late_drop_counts", "score_runs", "detect_run_anomalies",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_single_partition_exchange(spark, data_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in plan, plan
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.dedup_payments_batch(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = plan.find("partial_min_by")
    exchange = plan.find("Exchange hashpartitioning(txn_id")
    # The plan string lists operators top-down, so the map-side partial
    # aggregate appears below (after) the exchange on txn_id.
    assert partial > exchange > 0, plan
    assert "Window" not in plan
