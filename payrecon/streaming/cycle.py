"""One triggered run of the pipeline: drain new input through bronze and silver, then reconcile.

Every streaming query runs with ``trigger(availableNow=True)``: it processes
what is new since its checkpoint and stops by itself, and each stage is
awaited before the next starts, so a downstream query never races its
upstream.  After the silver tables are complete, the reconciled table is
rebuilt from them as a batch.  The progress of every query (rows read,
written, dropped behind the watermark) is appended to a progress table, which
the run-metric jobs read; no table records the dropped rows otherwise.  Every
run also appends its own events to the ``events`` table of its pipeline, failed
runs included.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from payrecon.operators import quality, reconcile
from payrecon.plans import batch
from payrecon.sources import tables
from payrecon.sources.topic import read_message_stream, read_topic
from payrecon.streaming import queries as Q
from payrecon.streaming.dedup import batch_log
from payrecon.streaming.events import UpdateLog

PROGRESS_SCHEMA = T.StructType([
    T.StructField("job_run_id", T.StringType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("query_run_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("batch_duration_ms", T.LongType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("sources", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("start_offset", T.StringType()),
        T.StructField("end_offset", T.StringType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType())]))),
    T.StructField("sink", T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("num_output_rows", T.LongType())])),
    T.StructField("state_operators", T.ArrayType(T.StructType([
        T.StructField("operator_name", T.StringType()),
        T.StructField("num_rows_total", T.LongType()),
        T.StructField("num_rows_updated", T.LongType()),
        T.StructField("num_rows_dropped_by_watermark", T.LongType())]))),
    T.StructField("watermark", T.StringType()),
])


RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started", T.TimestampType()),
    T.StructField("finished", T.TimestampType()),
])


# Which versions of the silver tables' logs a version of the reconciled table was made from.
MADE_FROM_SCHEMA = "reconciled long, payments long, settlements long"

# Name of the count that plain appends observe.
WRITTEN = "written"

#: More micro-batches than one triggered run can have.
KEPT_PROGRESS = 10_000_000


@dataclass
class PipelineLayout:
    """Where one pipeline keeps its tables and checkpoints, under a shared root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


@dataclass
class Inputs:
    """Where new input comes from: a Kafka topic (options) or replayed message files, and settlement files."""

    settlement_landing: str
    message_files: str | None = None
    kafka_options: dict[str, str] | None = None
    max_files_per_trigger: int | None = None

    def messages(self, spark: SparkSession) -> DataFrame:
        if self.kafka_options is not None:
            return read_topic(spark, self.kafka_options)
        return read_message_stream(spark, self.message_files, self.max_files_per_trigger)


def _offset_text(value) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def _instant_text(micros: int | None) -> str | None:
    """Microseconds since 1970 as Spark writes a watermark."""
    if micros is None:
        return None
    at = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
    return at.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def progress_time(progress: StreamingQueryProgress) -> datetime:
    return datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00"))


def written_rows(spark: SparkSession, progress: StreamingQueryProgress, table: str) -> int:
    """The rows that a micro-batch added to ``table``.

    Plain appends observe them on the way.  Other queries write a folder for
    each micro-batch, whose files say how many rows they hold.
    """
    observed = progress.observedMetrics.get(WRITTEN)
    if observed is not None:
        return observed.rows
    folder = f"{table}/{Q.batch_folder(progress['id'], progress['batchId'])}"
    # A folder without any row may hold no file that tells a schema.
    return spark.read.schema("folder string").parquet(folder).count() if tables.path_exists(spark, f"{folder}/_SUCCESS") else 0


def progress_rows(job_run_id: str, query: StreamingQuery, drops: dict[str, Row] | None = None) -> list[tuple]:
    """The query's micro-batch progress records as rows of ``PROGRESS_SCHEMA``.

    ``drops`` holds the log rows, by micro-batch folder, of a query that drops
    late rows itself.
    """
    out = []
    for p in query.recentProgress:
        sources = [(s.get("description"), _offset_text(s.get("startOffset")), _offset_text(s.get("endOffset")),
                    s.get("numInputRows"), s.get("inputRowsPerSecond")) for s in p.get("sources", [])]
        sink = p.get("sink") or {}
        state = [(o.get("operatorName"), o.get("numRowsTotal"), o.get("numRowsUpdated"),
                  o.get("numRowsDroppedByWatermark")) for o in p.get("stateOperators", [])]
        watermark = (p.get("eventTime") or {}).get("watermark")
        dropped = (drops or {}).get(Q.batch_folder(p["id"], p["batchId"]))
        if dropped is not None:
            state.append(("first_arrival", None, None, dropped.late_rows))
            watermark = _instant_text(dropped.watermark_us)
        out.append((job_run_id, p.get("id"), p.get("runId"), p.get("name"), p.get("batchId"), progress_time(p),
                    (p.get("durationMs") or {}).get("triggerExecution"), p.get("numInputRows"), sources,
                    (sink.get("description"), sink.get("numOutputRows")), state, watermark))
    return out


def run_incremental(spark: SparkSession, inputs: Inputs, layout: PipelineLayout,
                    as_of: datetime | None = None, job_run_id: str | None = None) -> dict[str, str]:
    """Run bronze, silver and gold once over the input that is new since the last run.

    Returns the table paths.  A run with no new input appends nothing and
    rebuilds the same reconciled table.
    """
    job_run_id = job_run_id or f"run-{uuid.uuid4().hex[:12]}"
    log = UpdateLog(layout.root, job_run_id)
    try:
        paths = _run_stages(spark, inputs, layout, as_of, job_run_id, log)
        log.ended("COMPLETED")
        return paths | {"events": layout.table("events")}
    except Exception:
        log.ended("FAILED")
        raise
    finally:
        log.append_to(spark, layout.table("events"))


def _run_stages(spark: SparkSession, inputs: Inputs, layout: PipelineLayout, as_of: datetime | None,
                job_run_id: str, log: UpdateLog) -> dict[str, str]:
    progress: list[tuple] = []
    # A query forgets all but its last 100 progress records unless told to keep more.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(KEPT_PROGRESS))

    def start(df: DataFrame, table: str, name: str) -> StreamingQuery:
        counted = df.observe(WRITTEN, F.count(F.lit(1)).alias("rows"))
        return Q.append_stream(counted, layout.table(table), layout.checkpoint(table), name)

    def await_all(*queries: StreamingQuery) -> None:
        # Independent queries run side by side; a stage starts only after the
        # stages it reads from have finished.
        for q in queries:
            q.awaitTermination()
        for q in queries:
            drops = {r.folder: r for r in batch_log(spark, layout.table(q.name), len(q.recentProgress)).collect()}
            progress.extend(progress_rows(job_run_id, q, drops))
            for p in q.recentProgress:
                log.wrote(q.name, written_rows(spark, p, layout.table(q.name)), progress_time(p))
            log.completed(q.name)

    # A query without input writes nothing, yet the next stage reads its table.
    for table in ("payments_bronze", "settlements_bronze", "payments_inflated", "payments_silver", "settlements_silver"):
        tables.make_folder(spark, layout.table(table))

    started = datetime.now(timezone.utc)
    pay_bronze = Q.payment_bronze(inputs.messages(spark), job_run_id)
    await_all(
        start(pay_bronze, "payments_bronze", "payments_bronze"),
        Q.settlement_bronze_stream(spark, inputs.settlement_landing, layout.table("settlements_bronze"),
                                   layout.checkpoint("settlements_bronze"),
                                   max_files_per_trigger=inputs.max_files_per_trigger, run_id=job_run_id))

    inflated = Q.payment_inflated(Q.read_table_stream(spark, layout.table("payments_bronze"), pay_bronze.schema),
                                  as_of)

    def inflated_stream() -> DataFrame:
        return Q.read_table_stream(spark, layout.table("payments_inflated"), inflated.schema)

    def settlement_stream() -> DataFrame:
        return Q.read_appended_stream(spark, layout.table("settlements_bronze"), Q.SETTLEMENT_BRONZE_SCHEMA)

    # Settlements need no parsed payments, so their silver fills the slots that the parse leaves idle.
    await_all(
        start(inflated, "payments_inflated", "payments_inflated"),
        Q.settlement_silver_stream(quality.valid_settlements(settlement_stream()), layout.table("settlements_silver"),
                                   layout.checkpoint("settlements_silver")),
        start(Q.settlement_quarantine(settlement_stream(), job_run_id), "settlements_quarantine",
              "settlements_quarantine"))
    await_all(
        start(Q.payment_quarantine(inflated_stream(), job_run_id), "payments_quarantine", "payments_quarantine"),
        Q.payment_silver_stream(quality.standardize_payments(quality.valid_payments(inflated_stream())),
                                layout.table("payments_silver"), layout.checkpoint("payments_silver")))

    payments = Q.read_payment_silver(spark, layout.table("payments_silver"))
    settlements = Q.read_settlement_silver(spark, layout.table("settlements_silver"))
    version = _refresh_reconciled(spark, layout, payments, settlements, as_of)
    log.wrote("reconciled", spark.read.parquet(version).count())
    log.completed("reconciled")
    # The reconciled table is versioned: read it with payrecon.sources.tables.read_table.

    if progress:
        tables.append_table(spark.createDataFrame(progress, PROGRESS_SCHEMA), layout.table("stream_progress"))
    tables.append_table(spark.createDataFrame([(job_run_id, started, datetime.now(timezone.utc))], RUNS_SCHEMA),
                        layout.table("runs"))
    return {name: layout.table(name) for name in (
        "payments_bronze", "settlements_bronze", "payments_inflated", "payments_quarantine", "payments_silver",
        "settlements_silver", "settlements_quarantine", "reconciled", "stream_progress", "runs")}


def _refresh_reconciled(spark: SparkSession, layout: PipelineLayout, payments: DataFrame, settlements: DataFrame,
                        as_of: datetime | None) -> str:
    """Rewrite the reconciled table and return the path of its new version.

    If neither silver table has grown since the newest version was made, its
    records are still matched rightly; they only age, so they are classified
    anew without another join.
    """
    path, memory = layout.table("reconciled"), layout.table("reconciled_from")
    newest = lambda table: next(iter(tables.newest_versions(spark, table)), 0)
    silver = tuple(newest(f"{layout.table(name)}_batches") for name in ("payments_silver", "settlements_silver"))
    made_from = tables.read_table(spark, memory).first() if tables.table_exists(spark, memory) else None
    if made_from is not None and tuple(made_from) == (newest(path), *silver):
        records = reconcile.classify_elapsed(tables.read_table(spark, path).drop("reconciliation", "flag"), as_of)
    else:
        records = batch.reconciled(payments, settlements, as_of)
    version = tables.refresh_table(records, path)
    tables.replace_table(spark.createDataFrame([(newest(path), *silver)], MADE_FROM_SCHEMA).coalesce(1), memory)
    return version


def run_counts(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """Per run of this pipeline: bronze, rescued and rejected row counts and the rejection rates.

    Counted from the rows each run wrote to its own tables, so a run with no
    input reports zeros.
    """
    from payrecon.operators import metrics

    runs = spark.read.schema(RUNS_SCHEMA).parquet(layout.table("runs")).select("run_id").distinct()
    pay_bronze = spark.read.parquet(layout.table("payments_bronze"))
    st_bronze = Q.read_appended(spark, layout.table("settlements_bronze"), Q.SETTLEMENT_BRONZE_SCHEMA)
    parts = [
        metrics.reject_counts(pay_bronze, "txn_bronze_count"),
        metrics.reject_counts(st_bronze, "settlement_bronze_count"),
        metrics.rescued_counts(st_bronze),
        metrics.reject_counts(spark.read.parquet(layout.table("payments_quarantine")), "txn_silver_reject_count"),
        metrics.reject_counts(spark.read.parquet(layout.table("settlements_quarantine")),
                              "settlement_silver_rejected_count"),
    ]
    out = runs
    for part in parts:
        out = out.join(part, "run_id", "left")
    counts = ["txn_bronze_count", "settlement_bronze_count", "settlement_rescued_count", "txn_silver_reject_count",
              "settlement_silver_rejected_count"]
    out = out.fillna(0, subset=counts)
    out = metrics.rejection_rate(out, "txn_silver_reject_count", "txn_bronze_count", "txn_rejection_rate")
    return metrics.rejection_rate(out, "settlement_silver_rejected_count", "settlement_bronze_count",
                                  "settlement_rejection_rate")
