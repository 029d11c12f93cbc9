"""Every batch job against an independent DuckDB statement of what it returns."""

import pytest

from payrecon.plans import corrections, daily, jobs
from payrecon.plans import daily_sql as D
from payrecon.plans import oracle_sql as O
from payrecon.sources.tables import new_workspace
from tests.compare import compare, duck

CASES = {
    "decode_payment_envelope": O.DECODED_ENVELOPE_SQL,
    "parse_payment_payload": O.PARSED_PAYLOAD_SQL,
    "type_payment_fields": O.TYPED_PAYMENTS_SQL,
    "add_payment_time_parts": O.PAYMENT_TIME_PARTS_SQL,
    "flag_late_payments": O.LATE_FLAGS_SQL,
    "validate_payments": O.VALID_PAYMENTS_SQL,
    "quarantine_payments": O.QUARANTINED_PAYMENTS_SQL,
    "standardize_payments": O.STANDARDIZED_PAYMENTS_SQL,
    "dedup_payments_batch": O.FIRST_ARRIVAL_PAYMENTS_SQL,
    "reconcilable_payments": O.RECONCILABLE_PAYMENTS_SQL,
    "rescue_settlement_fields": O.RESCUED_SETTLEMENTS_SQL,
    "validate_settlements": O.VALID_SETTLEMENTS_SQL,
    "quarantine_settlements": O.QUARANTINED_SETTLEMENTS_SQL,
    "dedup_settlements_batch": O.FIRST_ARRIVAL_SETTLEMENTS_SQL,
    "match_settlements": O.MATCHED_RECORDS_SQL,
    "reconcile_elapsed": O.RECONCILED_ELAPSED_SQL,
    "reconcile_calendar": O.RECONCILED_CALENDAR_SQL,
    "reconciliation_outcome_totals": O.OUTCOME_TOTALS_SQL,
    "run_quality_counts": O.RUN_QUALITY_COUNTS_SQL,
    "run_outcome_counts": O.RUN_OUTCOME_COUNTS_SQL,
    "orphan_settlement_report": O.ORPHAN_REASONS_SQL,
    "settlement_file_audit": O.SETTLEMENT_FILE_AUDIT_SQL,
    "daily_reconciliation_summary": O.DAILY_SUMMARY_SQL,
    "hourly_payment_volume": O.HOURLY_VOLUME_SQL,
    "quarantine_reason_summary": O.QUARANTINE_REASONS_SQL,
    "exception_worklist": O.EXCEPTION_WORKLIST_SQL,
    "pair_mismatch_report": O.PAIR_MISMATCHES_SQL,
    "status_update_losses": O.STATUS_UPDATE_LOSSES_SQL,
    "settlement_correction_losses": O.SETTLEMENT_CORRECTION_LOSSES_SQL,
    "duplicate_message_report": O.DUPLICATE_MESSAGES_SQL,
    "partition_offset_audit": O.PARTITION_OFFSETS_SQL,
    "variant_outcome_diff": O.VARIANT_DIFFERENCES_SQL,
    "payee_exception_totals": O.PAYEE_EXCEPTIONS_SQL,
    "settlement_lag_summary": O.SETTLEMENT_LAG_SQL,
    "bank_pair_exception_rates": O.BANK_PAIR_EXCEPTIONS_SQL,
    "exception_aging_buckets": O.EXCEPTION_AGING_SQL,
    "flow_row_counts": O.FLOW_ROW_COUNTS_SQL,
    "flow_time_bounds": O.FLOW_TIME_BOUNDS_SQL,
    "layer_durations": O.LAYER_DURATIONS_SQL,
    "latest_update_events": O.LATEST_UPDATE_EVENTS_SQL,
    "update_outcomes": O.UPDATE_OUTCOMES_SQL,
    "assign_messages_to_runs": O.ASSIGNED_MESSAGES_SQL,
    "record_run_metrics": O.RUN_MEASUREMENTS_SQL,
    "upsert_run_metrics": O.UPSERTED_RUN_METRICS_SQL,
    "stream_row_counts": O.STREAM_ROW_COUNTS_SQL,
    "record_stream_run_metrics": O.STREAM_RUN_METRICS_SQL,
    "late_drop_counts": O.LATE_DROP_COUNTS_SQL,
    "freeze_baseline": O.BASELINE_STATISTICS_SQL,
    "score_runs": O.SCORED_RUNS_SQL,
    "detect_run_anomalies": O.RUN_ANOMALIES_SQL,
    "latest_run_anomalies": O.LATEST_RUN_ANOMALIES_SQL,
}
JSON_COLUMNS = {"rescue_settlement_fields": ("_rescued_data",), "quarantine_settlements": ("_rescued_data",)}


NEWER = {
    jobs.payment_status_history: D.STATUS_PERIODS_SQL,
    jobs.recover_unmatched_pairs: D.RECOVERED_PAIRS_SQL,
    jobs.bank_net_positions: D.BANK_POSITIONS_SQL,
    jobs.payee_settlement_statements: D.PAYEE_STATEMENTS_SQL,
    corrections.apply_late_corrections: D.LATE_CORRECTIONS_SQL,
    corrections.replay_quarantine: D.RELEASED_ROWS_SQL,
    jobs.run_metric_backfill: D.METRIC_BACKFILL_SQL,
    daily.record_daily_run_metrics: D.DAILY_RUN_METRICS_SQL,
    daily.reconciliation_rollforward: D.OUTCOME_TRANSITIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", NEWER, ids=lambda job: job.__name__)
def test_history_and_daily_jobs_match_sql(spark, data_dir, folder, job):
    ok, message = compare(job(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}"), NEWER[job])
    assert ok, message


@pytest.mark.parametrize("job", [jobs.run_metric_backfill, daily.record_daily_run_metrics, corrections.apply_late_corrections],
                         ids=lambda job: job.__name__)
def test_a_second_call_on_the_same_tables_changes_nothing(spark, data_dir, job):
    root, tables_dir = new_workspace(spark, "test-twice"), f"{data_dir}/sf0.001"
    first = set(job(spark, tables_dir, tables_root=root).collect())
    assert set(job(spark, tables_dir, tables_root=root).collect()) == first


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    result = getattr(jobs, name)(spark, tables_dir)
    ok, message = compare(result, duck(tables_dir), CASES[name], json_cols=JSON_COLUMNS.get(name, ()))
    assert ok, message


@pytest.mark.parametrize("name", ["reconcile_elapsed", "quarantine_payments", "record_run_metrics",
                                  "detect_run_anomalies", "settlement_file_audit"])
def test_job_matches_sql_at_larger_scale(spark, data_dir, name):
    tables_dir = f"{data_dir}/sf0.01"
    ok, message = compare(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), CASES[name])
    assert ok, message


def test_anomaly_payloads_and_summary_agree_with_rows(spark, data_dir):
    import json

    tables_dir = f"{data_dir}/sf0.001"
    rows = jobs.detect_run_anomalies(spark, tables_dir).collect()
    payloads = {r.run_id: r for r in jobs.anomaly_payloads(spark, tables_dir).collect()}
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    assert set(payloads) == set(by_run)
    for run_id, hits in by_run.items():
        doc = json.loads(payloads[run_id].payload)
        assert payloads[run_id].n_anomalies == len(hits)
        assert set(doc) == {h.metric for h in hits}
        for h in hits:
            entry = doc[h.metric]
            for field in ("value", "zscore", "mean", "stddev", "threshold"):
                v = getattr(h, field)
                if v is None:
                    assert field not in entry
                else:
                    assert entry[field] == pytest.approx(v)
    ok, message = compare(jobs.summarize_run_anomalies(spark, tables_dir).drop("summary"), duck(tables_dir),
                          O.SUMMARY_LAYERS_SQL)
    assert ok, message
    for r in jobs.summarize_run_anomalies(spark, tables_dir).collect():
        assert all(m in r.summary for m in r.metrics)
        if r.first_layer is not None:
            assert r.first_layer in r.summary
