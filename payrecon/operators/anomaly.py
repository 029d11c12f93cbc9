"""Frozen baseline, z-scores and anomaly rules over the run metrics table.

The baseline of a pipeline is its first runs; its statistics are one row per
pipeline.  Scoring joins each run to its pipeline's row (one row per pipeline,
so adaptive execution broadcasts it from its measured size).  Anomalies are
produced per run as a projection: every monitored metric yields at most one
candidate, unpacked with ``inline`` and filtered, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.schemas import (
    BASELINE_RUNS,
    DENSE_METRICS,
    LAYERS,
    METRIC_LAYERS,
    RARE_METRICS,
    RUN_METRICS,
    VOLUME_FLOOR,
    VOLUME_METRICS,
    ZSCORE_LIMIT,
)

ANOMALY_COLUMNS = ["run_id", "pipeline_id", "run_date", "metric", "rule", "value", "zscore",
                   "mean", "stddev", "threshold"]


def baseline_runs(run_metrics: DataFrame, n: int = BASELINE_RUNS) -> DataFrame:
    """Each pipeline's first ``n`` runs by run date, ties to the smaller run id."""
    order = Window.partitionBy("pipeline_id").orderBy("run_date", "run_id")
    return (run_metrics.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") <= n).drop("_rank"))


def _moments(metrics: list[str]) -> list[Column]:
    out = []
    for m in metrics:
        v = F.col(m).cast("double")
        out += [F.avg(v).alias(f"{m}_mean"), F.stddev_samp(v).alias(f"{m}_stddev")]
    return out


def _thresholds(metrics: list[str]) -> list[Column]:
    return [F.max(F.col(m).cast("double")).alias(f"{m}_threshold") for m in metrics]


def baseline_moments(snapshot: DataFrame, metrics: list[str] = DENSE_METRICS) -> DataFrame:
    """Per pipeline: mean and sample standard deviation of each metric (NULL with fewer than two values)."""
    return snapshot.groupBy("pipeline_id").agg(*_moments(metrics))


def baseline_thresholds(snapshot: DataFrame, metrics: list[str] = RARE_METRICS) -> DataFrame:
    """Per pipeline: the maximum of each metric over the baseline."""
    return snapshot.groupBy("pipeline_id").agg(*_thresholds(metrics))


def baseline_statistics(snapshot: DataFrame) -> DataFrame:
    """Per pipeline: moments of the dense metrics and thresholds of the rare ones, in one aggregation."""
    return snapshot.groupBy("pipeline_id").agg(*_moments(DENSE_METRICS), *_thresholds(RARE_METRICS))


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """``(value - mean) / stddev``; NULL when any is NULL or the deviation is 0."""
    return F.when(stddev != 0, (value.cast("double") - mean) / stddev)


def attach_baseline(run_metrics: DataFrame, statistics: DataFrame) -> DataFrame:
    """Every run with its pipeline's baseline statistics row (one row per pipeline, so it is broadcast)."""
    return run_metrics.join(statistics, "pipeline_id", "left")


def zscores(with_baseline: DataFrame) -> DataFrame:
    """Add ``<m>_zscore`` for each dense metric of runs carrying their baseline statistics."""
    return with_baseline.withColumns({
        f"{m}_zscore": zscore(F.col(m), F.col(f"{m}_mean"), F.col(f"{m}_stddev")) for m in DENSE_METRICS})


def score_runs(run_metrics: DataFrame, statistics: DataFrame, keep_statistics: bool = False) -> DataFrame:
    """Every run with its metrics and the z-scores of the dense metrics against its pipeline."""
    scored = zscores(attach_baseline(run_metrics, statistics))
    keep = [c for c in statistics.columns if c != "pipeline_id"] if keep_statistics else []
    return scored.select("run_id", "pipeline_id", "run_date", *RUN_METRICS,
                         *[f"{m}_zscore" for m in DENSE_METRICS], *keep)


def _candidate(metric: str) -> Column:
    c = F.col
    value = c(metric).cast("double")
    null_d = F.lit(None).cast("double")
    if metric in DENSE_METRICS:
        z = c(f"{metric}_zscore")
        z_hit = F.coalesce(F.abs(z) > ZSCORE_LIMIT, F.lit(False))
        rule = F.when(z_hit, F.lit("zscore"))
        if metric in VOLUME_METRICS:
            rule = rule.when(F.coalesce(value < VOLUME_FLOOR, F.lit(False)), F.lit("low_volume"))
        is_z = rule == "zscore"
        return F.struct(
            F.lit(metric).alias("metric"), rule.alias("rule"), value.alias("value"),
            F.when(is_z, z).alias("zscore"), F.when(is_z, c(f"{metric}_mean")).alias("mean"),
            F.when(is_z, c(f"{metric}_stddev")).alias("stddev"), null_d.alias("threshold"))
    threshold = c(f"{metric}_threshold")
    hit = F.coalesce(value >= threshold, F.lit(False))
    return F.struct(
        F.lit(metric).alias("metric"), F.when(hit, F.lit("threshold")).alias("rule"), value.alias("value"),
        null_d.alias("zscore"), null_d.alias("mean"), null_d.alias("stddev"), threshold.alias("threshold"))


def detect_anomalies(scored_with_statistics: DataFrame) -> DataFrame:
    """One row per run and flagged metric: low-volume, z-score and threshold hits.

    Input is ``score_runs(..., keep_statistics=True)``.  A bronze count that is
    both low and off by z-score is reported once, as a z-score hit.
    """
    metrics = DENSE_METRICS + RARE_METRICS
    return (scored_with_statistics
            .select("run_id", "pipeline_id", "run_date",
                    F.inline(F.array(*[_candidate(m) for m in metrics])))
            .filter(F.col("rule").isNotNull())
            .select(*ANOMALY_COLUMNS))


def _one_rule(scored_with_statistics: DataFrame, rule: str, metrics: list[str]) -> DataFrame:
    c = F.col
    null_d = F.lit(None).cast("double")
    cands = []
    for m in metrics:
        value = c(m).cast("double")
        if rule == "zscore":
            z = c(f"{m}_zscore")
            hit = F.coalesce(F.abs(z) > ZSCORE_LIMIT, F.lit(False))
            cand = (z, c(f"{m}_mean"), c(f"{m}_stddev"), null_d)
        elif rule == "threshold":
            hit = F.coalesce(value >= c(f"{m}_threshold"), F.lit(False))
            cand = (null_d, null_d, null_d, c(f"{m}_threshold"))
        else:
            hit = F.coalesce(value < VOLUME_FLOOR, F.lit(False))
            cand = (null_d, null_d, null_d, null_d)
        cands.append(F.struct(F.lit(m).alias("metric"), F.when(hit, F.lit(rule)).alias("rule"),
                              value.alias("value"), cand[0].alias("zscore"), cand[1].alias("mean"),
                              cand[2].alias("stddev"), cand[3].alias("threshold")))
    return (scored_with_statistics.select("run_id", "pipeline_id", "run_date", F.inline(F.array(*cands)))
            .filter(F.col("rule").isNotNull()).select(*ANOMALY_COLUMNS))


def zscore_anomalies(scored_with_statistics: DataFrame) -> DataFrame:
    """Dense metrics whose |z| exceeds the limit."""
    return _one_rule(scored_with_statistics, "zscore", DENSE_METRICS)


def threshold_anomalies(scored_with_statistics: DataFrame) -> DataFrame:
    """Rare metrics at or above their baseline maximum."""
    return _one_rule(scored_with_statistics, "threshold", RARE_METRICS)


def low_volume_anomalies(scored_with_statistics: DataFrame) -> DataFrame:
    """Bronze counts below the volume floor."""
    return _one_rule(scored_with_statistics, "low_volume", VOLUME_METRICS)


def anomaly_payloads(anomalies: DataFrame) -> DataFrame:
    """One JSON document per run: flagged metric -> its non-NULL value, zscore, mean, stddev, threshold."""
    entry = F.struct("value", "zscore", "mean", "stddev", "threshold")
    return (anomalies.groupBy("run_id", "pipeline_id", "run_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_anomalies"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct("metric", entry)))).alias("payload")))


def _metric_layer(metric: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, layer in METRIC_LAYERS.items():
        if layer is not None:
            out = F.when(metric == name, layer).otherwise(out)
    return out


def _layer_rank(layer: Column) -> Column:
    out = F.lit(None).cast("int")
    for i, name in enumerate(LAYERS):
        out = F.when(layer == name, i).otherwise(out)
    return out


def summarize_anomalies(anomalies: DataFrame) -> DataFrame:
    """Per run with anomalies: the first diverging layer, sorted flagged metrics and a short text."""
    c = F.col
    tagged = anomalies.withColumn("layer", _metric_layer(c("metric")))
    per_run = tagged.groupBy("run_id").agg(
        F.min_by(c("layer"), _layer_rank(c("layer"))).alias("first_layer"),
        F.sort_array(F.collect_list("metric")).alias("metrics"),
        F.sort_array(F.collect_list(F.concat_ws(
            " ", c("metric"), F.concat(F.lit("("), c("rule"), F.lit(")"))))).alias("_items"))
    summary = F.format_string(
        "Run %s: first divergence in the %s layer; flagged %d metric(s): %s.",
        c("run_id"), F.coalesce(c("first_layer"), F.lit("no single")), F.size("metrics"),
        F.array_join("_items", ", "))
    return per_run.select("run_id", "first_layer", "metrics", summary.alias("summary"))


def newest_runs(run_metrics: DataFrame) -> DataFrame:
    """Each pipeline's newest run: latest run date, ties to the greatest run id."""
    return (run_metrics.groupBy("pipeline_id")
            .agg(F.max(F.struct("run_date", "run_id")).alias("_newest"))
            .select(F.col("_newest.run_id").alias("run_id")))


def latest_run_anomalies(run_metrics: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The anomaly rows of each pipeline's newest run."""
    return anomalies.join(newest_runs(run_metrics), "run_id", "left_semi")
