"""Run measurements from the pipeline event log and from streaming progress.

Everything is grouped by run (pipeline update or job run), so one job measures
any number of runs with partial aggregation before the shuffle; nothing is
collected to the driver.  Counts that no event reports are 0, and rates divide
with a 0 result for an empty divisor.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions import flow_of, json_long
from payrecon.schemas import FLOW_COUNT_METRICS, FLOW_LAYERS, LAYERS, STREAM_COUNT_METRICS

ROWS_PATH = "$.flow_progress.metrics.num_output_rows"


def seconds_between(first: Column, last: Column) -> Column:
    """``last - first`` in seconds with microsecond precision."""
    return (F.unix_micros(last) - F.unix_micros(first)) / F.lit(1_000_000.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0 when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def progress_events(events: DataFrame, named_only: bool = True) -> DataFrame:
    """``flow_progress`` events with ``update_id``, ``flow`` and reported ``rows`` (NULL when absent).

    Events without a flow name count for no flow and are left out with ``named_only``.
    """
    named = F.col("origin.flow_name").isNotNull() if named_only else F.lit(True)
    return (events.filter((F.col("event_type") == "flow_progress") & named)
            .select("id", F.col("origin.pipeline_id").alias("pipeline_id"),
                    F.col("origin.update_id").alias("update_id"), "timestamp",
                    flow_of("origin.flow_name").alias("flow"),
                    json_long("details", ROWS_PATH).alias("rows")))


def flow_row_counts(events: DataFrame) -> DataFrame:
    """Per update and flow: progress events, rows reported written, events without a row count."""
    return (progress_events(events).groupBy("update_id", "flow").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("rows").isNull()).alias("events_without_rows")))


def flow_time_bounds(events: DataFrame) -> DataFrame:
    """Per update and flow: first and last progress time and the seconds between them."""
    return (progress_events(events).groupBy("update_id", "flow")
            .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .withColumn("seconds", seconds_between(F.col("first_time"), F.col("last_time"))))


def _layer_of(flow: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, layer in FLOW_LAYERS.items():
        out = F.when(flow == name, layer).otherwise(out)
    return out


def _total(parts: list[Column]) -> Column:
    any_set = None
    total = None
    for p in parts:
        any_set = p.isNotNull() if any_set is None else any_set | p.isNotNull()
        total = F.coalesce(p, F.lit(0.0)) if total is None else total + F.coalesce(p, F.lit(0.0))
    return F.when(any_set, total)


def update_measurements(events: DataFrame) -> DataFrame:
    """One row per update having a ``create_update`` event, with flow counts and layer durations.

    Columns: ``update_id``, ``pipeline_id``, ``run_date`` (earliest create_update),
    the six flow counts of the run metrics table, ``txn_rejection_rate`` and the
    bronze, silver, gold and total durations in seconds.  A single aggregation
    over the log computes all of them.
    """
    c = F.col
    ev = events.select(
        c("origin.update_id").alias("update_id"), c("origin.pipeline_id").alias("pipeline_id"),
        "event_type", "timestamp",
        F.when(c("origin.flow_name").isNotNull() & (c("event_type") == "flow_progress"),
               flow_of("origin.flow_name")).alias("flow"),
        json_long("details", ROWS_PATH).alias("rows"))
    ev = ev.withColumn("layer", _layer_of(c("flow")))
    created = c("event_type") == "create_update"
    aggs = [
        F.min(F.when(created, c("timestamp"))).alias("run_date"),
        F.min_by(c("pipeline_id"), F.when(created, c("timestamp"))).alias("pipeline_id"),
    ]
    for metric, flow in FLOW_COUNT_METRICS.items():
        aggs.append(F.coalesce(F.sum(F.when(c("flow") == flow, c("rows"))), F.lit(0)).cast("bigint").alias(metric))
    for layer in LAYERS:
        in_layer = c("layer") == layer
        aggs.append(seconds_between(F.min(F.when(in_layer, c("timestamp"))),
                                    F.max(F.when(in_layer, c("timestamp")))).alias(f"{layer}_duration"))
    out = ev.groupBy("update_id").agg(*aggs).filter(c("run_date").isNotNull())
    return out.withColumns({
        "txn_rejection_rate": ratio(c("txn_silver_reject_count"), c("txn_bronze_count")),
        "total_duration": _total([c(f"{layer}_duration") for layer in LAYERS]),
    })


def layer_durations(events: DataFrame) -> DataFrame:
    """Per update with a create_update event: seconds per layer and their sum (not wall time)."""
    return update_measurements(events).select(
        "update_id", "bronze_duration", "silver_duration", "gold_duration", "total_duration")


def run_metrics_from_events(events: DataFrame) -> DataFrame:
    """Run-metric rows derived from the event log: ``run_id`` is the update id."""
    m = update_measurements(events)
    return m.select(
        F.col("update_id").alias("run_id"), "pipeline_id", "run_date",
        *FLOW_COUNT_METRICS.keys(), "txn_rejection_rate",
        "bronze_duration", "silver_duration", "gold_duration", "total_duration")


def latest_updates(events: DataFrame) -> DataFrame:
    """Each pipeline's newest update: latest create_update, ties to the greatest update id."""
    created = events.filter(F.col("event_type") == "create_update").select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"), "timestamp")
    return (created.groupBy("pipeline_id")
            .agg(F.max(F.struct("timestamp", "update_id")).alias("_newest"))
            .select("pipeline_id", F.col("_newest.update_id").alias("update_id")))


def latest_update_events(events: DataFrame) -> DataFrame:
    """The flow progress events of each pipeline's newest update.

    The newest-update side holds one row per pipeline, so the semi join is
    turned into a broadcast by adaptive execution from its measured size.
    """
    newest = latest_updates(events).select("update_id")
    return (progress_events(events, named_only=False).join(newest, "update_id", "left_semi")
            .select("id", "pipeline_id", "update_id", "timestamp", "flow", "rows"))


def update_outcomes(events: DataFrame) -> DataFrame:
    """Per update: start, end, final state and event, warning and error counts."""
    c = F.col
    progress = c("event_type") == "update_progress"
    ev = events.select(
        c("origin.update_id").alias("update_id"), c("origin.pipeline_id").alias("pipeline_id"),
        "id", "event_type", "level", "timestamp",
        F.when(progress, F.get_json_object("details", "$.update_progress.state")).alias("state"))
    return ev.groupBy("update_id").agg(
        F.max("pipeline_id").alias("pipeline_id"),
        F.min(F.when(c("event_type") == "create_update", c("timestamp"))).alias("started"),
        F.max(F.when(progress, c("timestamp"))).alias("ended"),
        F.max(F.when(progress, F.struct("timestamp", "id", "state"))).getField("state").alias("final_state"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(c("level") == "WARN").alias("warnings"),
        F.count_if(c("level") == "ERROR").alias("errors"))


def unique_progress(progress: DataFrame) -> DataFrame:
    """Progress records with repeats of one (query_run_id, batch_id) counted once."""
    return progress.dropDuplicates(["query_run_id", "batch_id"])


def _source_rows() -> Column:
    return F.coalesce(F.get(F.col("sources"), 0).getField("num_input_rows"), F.lit(0))


def stream_row_counts(progress: DataFrame) -> DataFrame:
    """Per job run and query: batches and source, input and known output rows."""
    c = F.col
    out_rows = c("sink.num_output_rows")
    return (unique_progress(progress).groupBy("job_run_id", "name").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.sum(_source_rows()).cast("bigint").alias("source_rows"),
        F.sum("num_input_rows").cast("bigint").alias("input_rows"),
        F.sum(F.when(out_rows >= 0, out_rows)).cast("bigint").alias("output_rows"),
        F.count_if(out_rows == -1).alias("unknown_output_batches"),
        F.max("batch_duration_ms").alias("max_batch_ms")))


def stream_run_metrics(progress: DataFrame) -> DataFrame:
    """Run counts of the streaming-query pipeline, from the source rows of its queries.

    These count rows read by each query, not rows written.
    """
    c = F.col
    aggs = [F.min("timestamp").alias("run_date")]
    for metric, name in STREAM_COUNT_METRICS.items():
        aggs.append(F.coalesce(F.sum(F.when(c("name") == name, _source_rows())), F.lit(0))
                    .cast("bigint").alias(metric))
    out = unique_progress(progress).groupBy(c("job_run_id").alias("run_id")).agg(*aggs)
    return out.withColumn("settlement_rejection_rate",
                          ratio(c("settlement_silver_rejected_count"), c("settlement_bronze_count")))


def stream_backfill(progress: DataFrame) -> DataFrame:
    """What the progress records of past job runs tell about the metrics of those runs.

    Counts are those of ``stream_run_metrics``.  Rejected payments are the rows
    that the quarantine query wrote, unknown if any of its batches does not say.
    A layer's duration runs from its first to its last record.
    """
    c = F.col
    records = unique_progress(progress)
    written, rejected = c("sink.num_output_rows"), c("name") == "quarantine_query"
    in_bronze = F.coalesce(c("name").isin("transactions_bronze", "bronze_s3_unload"), F.lit(False))
    seconds = lambda layer: ((F.unix_micros(F.max(F.when(layer, c("timestamp"))))
                              - F.unix_micros(F.min(F.when(layer, c("timestamp"))))) / 1e6)
    more = records.groupBy(c("job_run_id").alias("run_id")).agg(
        F.when(F.count_if(rejected & F.coalesce(written < 0, F.lit(True))) == 0,
               F.coalesce(F.sum(F.when(rejected, written)), F.lit(0))).alias("txn_silver_reject_count"),
        seconds(in_bronze).alias("bronze_duration"), seconds(~in_bronze).alias("silver_duration"))
    counts = stream_run_metrics(progress).select("run_id", "run_date", "txn_bronze_count", "settlement_bronze_count",
                                                 "txn_silver_count", "settlement_silver_count")
    rate = c("txn_silver_reject_count") / F.nullif("txn_bronze_count", F.lit(0))
    return counts.join(more, "run_id").withColumns({
        "txn_rejection_rate": F.when(c("txn_bronze_count") == 0, 0.0).otherwise(rate),
        "total_duration": F.coalesce(c("bronze_duration") + c("silver_duration"), "bronze_duration", "silver_duration")})


def late_drop_counts(progress: DataFrame) -> DataFrame:
    """Per job run and stateful query: rows dropped behind the watermark, batches, last watermark."""
    c = F.col
    dropped = F.aggregate(c("state_operators"), F.lit(0).cast("bigint"),
                          lambda acc, op: acc + F.coalesce(op.getField("num_rows_dropped_by_watermark"),
                                                           F.lit(0).cast("bigint")))
    return (unique_progress(progress).groupBy("job_run_id", "name").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.sum(dropped).cast("bigint").alias("dropped"),
        F.max("watermark").alias("max_watermark"),
        F.max(F.size("state_operators") > 0).alias("_stateful"))
        .filter(c("_stateful")).drop("_stateful")
        .select("job_run_id", "name", "batches", "dropped", "max_watermark"))


def quality_counts(payments_typed: DataFrame, settlements_typed: DataFrame, run_id: str) -> DataFrame:
    """Bronze, rescued and rejected counts and rejection rates of one run that drains both inputs."""
    from payrecon.operators.quality import all_hold, payment_rules, settlement_rules

    c = F.col
    pay = payments_typed.agg(
        F.count(F.lit(1)).alias("txn_bronze_count"),
        F.count_if(~all_hold(payment_rules())).alias("txn_silver_reject_count")).withColumn("run_id", F.lit(run_id))
    st = settlements_typed.agg(
        F.count(F.lit(1)).alias("settlement_bronze_count"),
        F.count_if(c("_rescued_data").isNotNull()).alias("settlement_rescued_count"),
        F.count_if(~all_hold(settlement_rules())).alias("settlement_silver_rejected_count"),
    ).withColumn("run_id", F.lit(run_id))
    return pay.join(st, "run_id").select(
        "run_id", "txn_bronze_count", "txn_silver_reject_count",
        ratio(c("txn_silver_reject_count"), c("txn_bronze_count")).alias("txn_rejection_rate"),
        "settlement_bronze_count", "settlement_rescued_count", "settlement_silver_rejected_count",
        ratio(c("settlement_silver_rejected_count"), c("settlement_bronze_count")).alias("settlement_rejection_rate"))


def outcome_counts(reconciled: DataFrame, run_id: str) -> DataFrame:
    """Gold count, unsettled successes, stale unsettled pendings, orphans and the discrepancy rate.

    The rate leaves out status mismatches and stale pending pairs, though their flag is 1.
    """
    c = F.col
    r = c("reconciliation")
    out = reconciled.agg(
        F.count(F.lit(1)).alias("gold_count"),
        F.count_if(r == "DISCREPANCY UNSETTLED SUCCESS").alias("gold_discrep_unsettled_success_count"),
        F.count_if(r == "DISCREPANCY STALE PENDING").alias("gold_discrep_stale_pending_count"),
        F.count_if(r == "ORPHAN RECORD").alias("orphan_record_count"))
    return out.select(
        F.lit(run_id).alias("run_id"), "*",
        ratio(c("gold_discrep_unsettled_success_count") + c("gold_discrep_stale_pending_count")
              + c("orphan_record_count"), c("gold_count")).alias("discrepancy_rate"))


def assign_to_runs(rows: DataFrame, bounds: DataFrame, time_col: str = "timestamp",
                   bucket_seconds: int = 3600) -> DataFrame:
    """Count rows whose time lies strictly inside each run's (run_start, run_end) window.

    A range join done as an equi-join: each window is listed once for every
    ``bucket_seconds`` bucket it touches, each row gets the bucket of its time,
    and the two meet on the bucket number before the strict bounds are tested.
    Work is proportional to rows times overlapping windows, not rows times all
    windows.  Rows are counted per exact time before they meet the windows, so
    a busy hour sends one row per distinct time to its bucket.  ``bounds`` has
    ``update_id``, ``run_start`` and ``run_end``; every update is returned, with
    0 when no row falls inside.
    """
    c = F.col
    width = F.lit(bucket_seconds)
    windows = bounds.select(
        "update_id", "run_start", "run_end",
        F.explode(F.sequence(F.floor(F.unix_seconds(c("run_start")) / width),
                             F.floor(F.unix_seconds(c("run_end")) / width))).alias("bucket"))
    times = (rows.select(c(time_col).alias("t")).filter(c("t").isNotNull())
             .groupBy("t").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("bucket", F.floor(F.unix_seconds(c("t")) / width)))
    hits = (times.join(windows, "bucket")
            .filter((c("t") > c("run_start")) & (c("t") < c("run_end")))
            .groupBy("update_id").agg(F.sum("n").alias("messages")))
    return (bounds.join(hits, "update_id", "left")
            .select("update_id", "run_start", "run_end",
                    F.coalesce(c("messages"), F.lit(0)).cast("bigint").alias("messages")))


def settlement_windows(events: DataFrame) -> DataFrame:
    """Each update's settlement bronze flow window as (update_id, run_start, run_end)."""
    return (flow_time_bounds(events).filter(F.col("flow") == "settlements_bronze")
            .select("update_id", F.col("first_time").alias("run_start"), F.col("last_time").alias("run_end")))


def rescued_counts(settlement_bronze: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Settlement bronze rows per run whose ``_rescued_data`` is set."""
    return settlement_bronze.groupBy(run_col).agg(
        F.count_if(F.col("_rescued_data").isNotNull()).alias("settlement_rescued_count"))


def reject_counts(quarantine: DataFrame, metric: str, run_col: str = "run_id") -> DataFrame:
    """Quarantined rows per run, named ``metric``."""
    return quarantine.groupBy(run_col).agg(F.count(F.lit(1)).alias(metric))


def rejection_rate(counts: DataFrame, rejected: str, bronze: str, name: str) -> DataFrame:
    """Add ``name`` = rejected / bronze rows, 0 when there are no bronze rows."""
    return counts.withColumn(name, ratio(F.col(rejected), F.col(bronze)))


def consolidate_measurements(long: DataFrame, metrics: list[str], run_col: str = "run_id") -> DataFrame:
    """Long measurements (run, ``metric``, ``value``) to one wide row per run.

    The metric names are given, so the pivot needs no pass to discover them;
    a metric measured twice for a run keeps its latest ``measured_at`` value
    when that column exists, else its largest value.
    """
    c = F.col
    if "measured_at" in long.columns:
        value = F.max_by(c("value"), c("measured_at"))
    else:
        value = F.max(c("value"))
    return long.groupBy(run_col).pivot("metric", metrics).agg(value)
