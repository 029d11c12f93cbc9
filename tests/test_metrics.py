import json
from datetime import datetime, timedelta, timezone

import pytest

from payrecon.operators import metrics
from payrecon.plans.jobs import apply_run_updates
from payrecon.schemas import RUN_METRICS_SCHEMA
from payrecon.sources import tables
from payrecon.sources.upsert import upsert_columns

UTC = timezone.utc
T0 = datetime(2024, 3, 1, 0, 0, tzinfo=UTC)
EVENT_SCHEMA = ("id string, timestamp timestamp, event_type string, level string, message string, "
                "origin struct<pipeline_id string, pipeline_name string, update_id string, flow_name string>, "
                "details string")


def _progress(rows=None):
    m = {} if rows is None else {"num_output_rows": rows}
    return json.dumps({"flow_progress": {"status": "RUNNING", "metrics": m}})


def _events(spark):
    # Two made-up updates of one pipeline: U1 complete, U2 without gold and with missing row counts.
    ev = [
        ("e1", T0, "create_update", "INFO", "", ("P", "p", "U1", None), '{"create_update":{}}'),
        ("e2", T0 + timedelta(seconds=10), "flow_progress", "INFO", "", ("P", "p", "U1", "payments_bronze"), _progress(20)),
        ("e3", T0 + timedelta(seconds=30), "flow_progress", "INFO", "", ("P", "p", "U1", "lake.recon.payments_bronze"), _progress(5)),
        ("e4", T0 + timedelta(seconds=40), "flow_progress", "INFO", "", ("P", "p", "U1", "settlements_bronze"), _progress(7)),
        ("e5", T0 + timedelta(seconds=50), "flow_progress", "INFO", "", ("P", "p", "U1", "payments_quarantine"), _progress(5)),
        ("e6", T0 + timedelta(seconds=90), "flow_progress", "INFO", "", ("P", "p", "U1", "payments_silver"), _progress(None)),
        ("e7", T0 + timedelta(seconds=100), "flow_progress", "INFO", "", ("P", "p", "U1", "reconciled"), _progress(3)),
        ("e8", T0 + timedelta(seconds=101), "flow_progress", "INFO", "", ("P", "p", "U1", "reconciled"), '{"flow_progress":{"status":"COMPLETED"}}'),
        ("e9", T0 + timedelta(seconds=102), "update_progress", "INFO", "", ("P", "p", "U1", None), '{"update_progress":{"state":"COMPLETED"}}'),
        ("f1", T0 + timedelta(hours=12), "create_update", "INFO", "", ("P", "p", "U2", None), '{"create_update":{}}'),
        ("f2", T0 + timedelta(hours=12, seconds=5), "flow_progress", "INFO", "", ("P", "p", "U2", "payments_bronze"), _progress("n/a")),
        ("f3", T0 + timedelta(hours=12, seconds=6), "cluster_resources", "WARN", "", ("P", "p", "U2", None), "{}"),
        ("f4", T0 + timedelta(hours=12, seconds=7), "update_progress", "ERROR", "", ("P", "p", "U2", None), '{"update_progress":{"state":"FAILED"}}'),
        ("g1", T0, "flow_progress", "INFO", "", ("P", "p", "U3", "payments_bronze"), _progress(1)),
    ]
    return spark.createDataFrame(ev, EVENT_SCHEMA)


def test_flow_counts_merge_qualified_names(spark):
    got = {(r.update_id, r.flow): (r.events, r.rows, r.events_without_rows)
           for r in metrics.flow_row_counts(_events(spark)).collect()}
    assert got[("U1", "payments_bronze")] == (2, 25, 0)
    assert got[("U1", "payments_silver")] == (1, 0, 1)
    assert got[("U1", "reconciled")] == (2, 3, 1)
    assert got[("U2", "payments_bronze")] == (1, 0, 1)


def test_run_measurements(spark):
    got = {r.run_id: r for r in metrics.run_metrics_from_events(_events(spark)).collect()}
    assert set(got) == {"U1", "U2"}
    u1, u2 = got["U1"], got["U2"]
    assert (u1.txn_bronze_count, u1.settlement_bronze_count, u1.txn_silver_reject_count, u1.gold_count) == (25, 7, 5, 3)
    assert u1.txn_rejection_rate == pytest.approx(0.2)
    assert u1.bronze_duration == pytest.approx(30.0)
    assert u1.silver_duration == pytest.approx(40.0)
    assert u1.gold_duration == pytest.approx(1.0)
    assert u1.total_duration == pytest.approx(71.0)
    assert u2.txn_bronze_count == 0 and u2.txn_rejection_rate == 0.0
    assert u2.silver_duration is None and u2.gold_duration is None
    assert u2.bronze_duration == 0.0 and u2.total_duration == 0.0


def test_update_outcomes_and_latest(spark):
    out = {r.update_id: r for r in metrics.update_outcomes(_events(spark)).collect()}
    assert out["U1"].final_state == "COMPLETED" and out["U2"].final_state == "FAILED"
    assert (out["U2"].warnings, out["U2"].errors, out["U2"].events) == (1, 1, 4)
    assert out["U3"].started is None
    latest = metrics.latest_update_events(_events(spark)).collect()
    assert {r.id for r in latest} == {"f2"} and latest[0].rows is None


def test_assign_to_runs_strict_bounds(spark):
    bounds = spark.createDataFrame([("A", T0, T0 + timedelta(hours=3)), ("B", T0 + timedelta(hours=2), T0 + timedelta(hours=2))],
                                   "update_id string, run_start timestamp, run_end timestamp")
    times = [T0, T0 + timedelta(minutes=1), T0 + timedelta(hours=2), T0 + timedelta(hours=2), T0 + timedelta(hours=3)]
    rows = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    got = {r.update_id: r.messages for r in metrics.assign_to_runs(rows, bounds, bucket_seconds=600).collect()}
    assert got == {"A": 3, "B": 0}


def test_stream_counts_dedupe_records_and_skip_unknown_sinks(spark):
    schema = ("job_run_id string, query_id string, query_run_id string, name string, batch_id long, timestamp timestamp, "
              "batch_duration_ms long, num_input_rows long, sources array<struct<description string, start_offset string, "
              "end_offset string, num_input_rows long, input_rows_per_second double>>, sink struct<description string, "
              "num_output_rows long>, state_operators array<struct<operator_name string, num_rows_total long, "
              "num_rows_updated long, num_rows_dropped_by_watermark long>>, watermark string")
    src = [("s", "0", "5", 5, 1.0)]
    rec = [
        ("J", "q", "r1", "dedup_query", 0, T0, 100, 5, src, ("t", 5), [("d", 5, 5, 2)], "2024-03-01T00:00:00Z"),
        ("J", "q", "r1", "dedup_query", 0, T0, 100, 5, src, ("t", 5), [("d", 5, 5, 2)], "2024-03-01T00:00:00Z"),
        ("J", "q", "r1", "dedup_query", 1, T0, 300, 0, [], ("t", -1), [("d", 5, 0, None)], None),
        ("J", "b", "r2", "bronze_s3_unload", 0, T0, 50, 4, [("f", "0", "4", 4, 1.0)], ("t", -1), [], None),
    ]
    df = spark.createDataFrame(rec, schema)
    got = {r.name: r for r in metrics.stream_row_counts(df).collect()}
    d = got["dedup_query"]
    assert (d.batches, d.source_rows, d.input_rows, d.output_rows, d.unknown_output_batches, d.max_batch_ms) == (2, 5, 5, 5, 1, 300)
    assert got["bronze_s3_unload"].output_rows is None
    drops = {r.name: r for r in metrics.late_drop_counts(df).collect()}
    assert set(drops) == {"dedup_query"} and drops["dedup_query"].dropped == 2
    run = metrics.stream_run_metrics(df).first()
    assert (run.txn_silver_count, run.settlement_bronze_count, run.settlement_rejection_rate) == (5, 4, 0.0)


def test_upsert_sets_only_named_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([("r1", "P", T0, 1, 2), ("r2", "P", T0, 3, 4)],
                                   "run_id string, pipeline_id string, run_date timestamp, a long, b long")
    updates = spark.createDataFrame([("r2", "Q", T0 + timedelta(days=1), 30), ("r3", "Q", T0, 50)],
                                    "run_id string, pipeline_id string, run_date timestamp, a long")
    once = upsert_columns(target, updates, "run_id", ["a"], insert_only=["pipeline_id", "run_date"])
    twice = upsert_columns(once, updates, "run_id", ["a"], insert_only=["pipeline_id", "run_date"])
    got = {r.run_id: r for r in once.collect()}
    assert (got["r1"].a, got["r1"].b) == (1, 2)
    assert (got["r2"].pipeline_id, got["r2"].run_date, got["r2"].a, got["r2"].b) == ("P", T0.replace(tzinfo=None), 30, 4)
    assert (got["r3"].pipeline_id, got["r3"].a, got["r3"].b) == ("Q", 50, None)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_versioned_table_upsert_twice(spark):
    path = f"{tables.new_workspace(spark, 'test-upsert')}/run_metrics"
    assert tables.create_once(spark.createDataFrame([], RUN_METRICS_SCHEMA), path)
    assert not tables.create_once(spark.createDataFrame([], RUN_METRICS_SCHEMA), path)
    updates = metrics.run_metrics_from_events(_events(spark))
    first = apply_run_updates(spark, path, updates)
    second = apply_run_updates(spark, path, updates)
    assert first.count() == 2
    assert sorted(first.collect()) == sorted(second.collect())


def test_per_run_counts_and_consolidation(spark):
    bronze = spark.createDataFrame([("r1", '{"a":"x"}'), ("r1", None), ("r2", None)],
                                   "run_id string, _rescued_data string")
    q = spark.createDataFrame([("r1",), ("r1",), ("r2",)], "run_id string")
    counts = metrics.rescued_counts(bronze).join(metrics.reject_counts(q, "settlement_silver_rejected_count"), "run_id")
    got = {r.run_id: (r.settlement_rescued_count, r.settlement_silver_rejected_count) for r in counts.collect()}
    assert got == {"r1": (1, 2), "r2": (0, 1)}
    rates = metrics.rejection_rate(spark.createDataFrame([("r1", 2, 4), ("r2", 0, 0)], "run_id string, rej long, n long"),
                                   "rej", "n", "rate")
    assert {r.run_id: r.rate for r in rates.collect()} == {"r1": 0.5, "r2": 0.0}
    long = spark.createDataFrame([("r1", "gold_count", 5.0, T0), ("r1", "gold_count", 7.0, T0 + timedelta(minutes=1)),
                                  ("r2", "txn_bronze_count", 3.0, T0)],
                                 "run_id string, metric string, value double, measured_at timestamp")
    wide = {r.run_id: r for r in metrics.consolidate_measurements(long, ["txn_bronze_count", "gold_count"]).collect()}
    assert (wide["r1"].gold_count, wide["r1"].txn_bronze_count, wide["r2"].txn_bronze_count) == (7.0, None, 3.0)
