"""The scheduled job: a pipeline update, run metrics of the newest update, anomalies of the newest run.

Three tasks in order, each reading what the previous one wrote:

1. a triggered pipeline run (``payrecon.streaming.cycle.run_incremental``);
2. measurements of this update, from the event log that it wrote, and of the
   newest updates of other pipelines, upserted into the run metrics table;
3. the frozen baseline (created on the first run only), z-scores of every run
   and the anomalies of each pipeline's newest run.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import anomaly, metrics
from payrecon.schemas import RUN_METRICS_SCHEMA
from payrecon.sources import tables
from payrecon.sources.upsert import upsert_columns
from payrecon.streaming.cycle import Inputs, PipelineLayout, run_incremental
from payrecon.streaming.events import read_events


def record_newest_updates(spark: SparkSession, events: DataFrame, run_metrics_path: str,
                          history: DataFrame | None = None) -> DataFrame:
    """Upsert the measurements of each pipeline's newest update; returns the table afterwards."""
    if history is not None:
        tables.create_once(history.select(*RUN_METRICS_SCHEMA.fieldNames()), run_metrics_path)
    else:
        tables.create_once(spark.createDataFrame([], RUN_METRICS_SCHEMA), run_metrics_path)
    newest = metrics.latest_updates(events).select(F.col("update_id").alias("run_id"))
    updates = metrics.run_metrics_from_events(events).join(newest, "run_id", "left_semi")
    metric_cols = [c for c in updates.columns if c not in ("run_id", "pipeline_id", "run_date")]
    merged = upsert_columns(tables.read_table(spark, run_metrics_path), updates, "run_id", metric_cols,
                            insert_only=["pipeline_id", "run_date"])
    tables.replace_table(merged, run_metrics_path)
    return tables.read_table(spark, run_metrics_path)


def newest_run_anomalies(spark: SparkSession, run_metrics: DataFrame, baseline_root: str) -> DataFrame:
    """Freeze the baseline once under ``baseline_root``, score all runs, keep the newest runs' anomalies."""
    tables.create_once(anomaly.baseline_runs(run_metrics), f"{baseline_root}/baseline_snapshot")
    snapshot = tables.read_table(spark, f"{baseline_root}/baseline_snapshot")
    tables.create_once(anomaly.baseline_statistics(snapshot), f"{baseline_root}/baseline_statistics")
    stats = tables.read_table(spark, f"{baseline_root}/baseline_statistics")
    found = anomaly.detect_anomalies(anomaly.score_runs(run_metrics, stats, keep_statistics=True))
    return anomaly.latest_run_anomalies(run_metrics, found)


def scheduled_run(spark: SparkSession, inputs: Inputs, layout: PipelineLayout, events: DataFrame,
                  history: DataFrame | None = None, as_of: datetime | None = None) -> DataFrame:
    """Run the three tasks and return the anomalies of each pipeline's newest run.

    ``events`` are logs of other pipelines, measured beside the update just made.
    """
    run_incremental(spark, inputs, layout, as_of)
    events = events.unionByName(read_events(spark, layout.table("events")))
    table = record_newest_updates(spark, events, layout.table("run_metrics"), history)
    return newest_run_anomalies(spark, table, layout.table("baseline"))


def logged_updates(spark: SparkSession, inputs: Inputs, layout: PipelineLayout, updates: int = 2,
                   as_of: datetime | None = None) -> DataFrame:
    """Run ``updates`` pipeline updates and return what each says in its event log that its flows have written.

    After each update its run metrics are derived from that log and upserted
    into the pipeline's run metrics table.
    """
    ids = []
    for _ in range(updates):
        ids.append((len(ids) + 1, f"update-{uuid.uuid4().hex[:12]}"))
        run_incremental(spark, inputs, layout, as_of, job_run_id=ids[-1][1])
        record_newest_updates(spark, read_events(spark, layout.table("events")), layout.table("run_metrics"))
    events = read_events(spark, layout.table("events"))
    numbers = spark.createDataFrame(ids, "update_number int, update_id string")
    return (metrics.flow_row_counts(events).join(metrics.flow_time_bounds(events), ["update_id", "flow"]).join(numbers, "update_id")
            .select("update_number", "flow", F.col("rows").alias("num_output_rows"), F.col("first_time").alias("first_event"),
                    F.col("last_time").alias("last_event")))
