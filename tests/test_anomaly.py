from datetime import datetime, timedelta, timezone

import pytest

from payrecon.operators import anomaly
from payrecon.schemas import RUN_METRICS_SCHEMA, RUN_METRICS

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _runs(spark, rows):
    out = []
    for i, (pipeline, values) in enumerate(rows):
        full = {m: None for m in RUN_METRICS}
        full.update(values)
        out.append((f"r{i:03d}", pipeline, T0 + timedelta(hours=12 * i),
                    *[int(full[m]) if full[m] is not None and m.endswith("count") else full[m] for m in RUN_METRICS]))
    return spark.createDataFrame(out, RUN_METRICS_SCHEMA)


def _detect(spark, runs, n=50):
    stats = anomaly.baseline_statistics(anomaly.baseline_runs(runs, n))
    return anomaly.detect_anomalies(anomaly.score_runs(runs, stats, keep_statistics=True))


def test_constant_and_single_run_baselines_give_null_z(spark):
    runs = _runs(spark, [("A", {"txn_bronze_count": 20})] * 3 + [("B", {"txn_bronze_count": 20})])
    stats = anomaly.baseline_statistics(anomaly.baseline_runs(runs))
    scored = anomaly.score_runs(runs, stats).collect()
    assert all(r.txn_bronze_count_zscore is None for r in scored)


def test_rules(spark):
    base = [("A", {"txn_bronze_count": 100 + (i % 3), "settlement_bronze_count": 50 + (i % 2),
                   "orphan_record_count": 0, "txn_rejection_rate": 0.01 * (i % 2)}) for i in range(10)]
    tail = [("A", {"txn_bronze_count": 5, "settlement_bronze_count": 51, "orphan_record_count": 0,
                   "txn_rejection_rate": None})]
    runs = _runs(spark, base + tail)
    got = {(r.run_id, r.metric): r for r in _detect(spark, runs, n=10).collect()}
    last = "r010"
    assert got[(last, "txn_bronze_count")].rule == "zscore"
    assert got[(last, "txn_bronze_count")].mean == pytest.approx(100.9)
    assert got[(last, "orphan_record_count")].rule == "threshold"
    assert got[(last, "orphan_record_count")].threshold == 0.0
    assert (last, "txn_rejection_rate") not in got
    assert (last, "settlement_bronze_count") not in got


def test_low_volume_when_not_scored(spark):
    runs = _runs(spark, [("A", {"settlement_bronze_count": 3})])
    got = {(r.metric, r.rule) for r in _detect(spark, runs).collect()}
    assert ("settlement_bronze_count", "low_volume") in got


def test_baseline_takes_first_runs_by_date(spark):
    runs = _runs(spark, [("A", {"txn_bronze_count": i}) for i in range(60)])
    snap = anomaly.baseline_runs(runs, 50)
    assert snap.count() == 50
    assert snap.agg({"txn_bronze_count": "max"}).first()[0] == 49


def test_summary_names_first_layer(spark):
    rows = spark.createDataFrame(
        [("r1", "P", T0, "gold_duration", "zscore", 1.0, 3.0, 0.0, 1.0, None),
         ("r1", "P", T0, "txn_silver_count", "zscore", 1.0, 3.0, 0.0, 1.0, None),
         ("r2", "P", T0, "total_duration", "zscore", 1.0, 3.0, 0.0, 1.0, None)],
        "run_id string, pipeline_id string, run_date timestamp, metric string, rule string, value double, "
        "zscore double, mean double, stddev double, threshold double")
    got = {r.run_id: r for r in anomaly.summarize_anomalies(rows).collect()}
    assert got["r1"].first_layer == "silver" and got["r1"].metrics == ["gold_duration", "txn_silver_count"]
    assert got["r2"].first_layer is None and "total_duration" in got["r2"].summary


def test_single_rules_agree_with_combined_detection(spark):
    base = [("A", {"txn_bronze_count": 100 + (i % 3), "settlement_bronze_count": 5 + (i % 2),
                   "orphan_record_count": i % 2}) for i in range(10)]
    runs = _runs(spark, base + [("A", {"txn_bronze_count": 3, "settlement_bronze_count": 5,
                                       "orphan_record_count": 1})])
    stats = anomaly.baseline_statistics(anomaly.baseline_runs(runs, 10))
    scored = anomaly.score_runs(runs, stats, keep_statistics=True)
    combined = {(r.run_id, r.metric, r.rule) for r in anomaly.detect_anomalies(scored).collect()}
    z = {(r.run_id, r.metric, r.rule) for r in anomaly.zscore_anomalies(scored).collect()}
    t = {(r.run_id, r.metric, r.rule) for r in anomaly.threshold_anomalies(scored).collect()}
    low = {(r.run_id, r.metric, r.rule) for r in anomaly.low_volume_anomalies(scored).collect()}
    shadowed = {(run, m, "low_volume") for (run, m, _) in z}
    assert combined == z | t | (low - shadowed)
    assert ("r010", "txn_bronze_count", "zscore") in combined
    assert ("r010", "txn_bronze_count", "low_volume") in low


def test_moments_and_thresholds_match_combined_statistics(spark):
    runs = _runs(spark, [("A", {"txn_bronze_count": i, "orphan_record_count": i % 3}) for i in range(8)])
    snap = anomaly.baseline_runs(runs)
    combined = anomaly.baseline_statistics(snap).first()
    moments = anomaly.baseline_moments(snap).first()
    thresholds = anomaly.baseline_thresholds(snap).first()
    assert moments.txn_bronze_count_mean == combined.txn_bronze_count_mean == 3.5
    assert moments.txn_bronze_count_stddev == pytest.approx(combined.txn_bronze_count_stddev)
    assert thresholds.orphan_record_count_threshold == combined.orphan_record_count_threshold == 2.0
