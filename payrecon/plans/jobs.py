"""Jobs over a folder of input tables, one per report or table the workload produces.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  ``tables_dir`` holds ``payment_messages``, ``settlement_rows``,
``pipeline_events``, ``run_metrics`` and ``stream_progress`` as
``<name>.parquet``.  Jobs that maintain tables keep them under ``tables_root``:
calling one again there appends to, overwrites or upserts the same table.
Without it they start in a fresh folder of the shared workspace (the session's
checkpoint directory).  They return the table, read back.

Every job sets the session time zone it is given (UTC by default), because
dates and hours of payments are rendered in it.  ``DEFAULT_AS_OF`` is the
processing time used when none is given; pinning it makes reruns over the same
tables return the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import anomaly, history, metrics, parse, quality, reports
from payrecon.operators.reconcile import MATCH_COLUMNS, RECONCILED_COLUMNS
from payrecon.plans import batch
from payrecon.schemas import PAYMENT_FIELDS, RUN_METRICS_SCHEMA, SETTLEMENT_FIELDS
from payrecon.sources import tables
from payrecon.sources.files import export_csv, read_csv_folder
from payrecon.sources.topic import encode_keyed_json, read_message_files
from payrecon.sources.upsert import fill_columns, upsert_columns

DEFAULT_AS_OF = datetime(2024, 3, 30, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_RUN_ID = "run-0001"

PARSED_COLUMNS = PAYMENT_FIELDS + ["key", "topic", "partition", "offset", "timestamp", "timestampType"]
SILVER_COLUMNS = PAYMENT_FIELDS + ["key", "topic", "partition", "offset", "timestamp", "timestampType",
                                   "late_flag", "txn_date", "txn_hour", "silver_processed_timestamp"]
VALIDATED_COLUMNS = ["txn_id", "rrn", "amount", "status", "channel", "txn_type", "npci_response_code",
                     "initiated_timestamp", "partition", "offset"]
OUTCOME_INPUTS = ["amount", "status", "initiated_timestamp"]
SETTLEMENT_TYPED_COLUMNS = SETTLEMENT_FIELDS + ["_rescued_data", "source_file", "line_no"]
SETTLEMENT_VALID_COLUMNS = SETTLEMENT_FIELDS + ["source_file", "line_no"]


def _start(spark: SparkSession, time_zone: str) -> None:
    spark.conf.set("spark.sql.session.timeZone", time_zone)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.input_table(spark, tables_dir, "payment_messages")


def _settlement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.input_table(spark, tables_dir, "settlement_rows")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.input_table(spark, tables_dir, "pipeline_events")


def _progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.input_table(spark, tables_dir, "stream_progress")


def _run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.input_table(spark, tables_dir, "run_metrics")


def _payments(spark, tables_dir, as_of, silver_columns=None) -> batch.PaymentTables:
    return batch.payment_tables(_messages(spark, tables_dir), as_of, silver_columns=silver_columns)


def _settlements(spark, tables_dir) -> batch.SettlementTables:
    return batch.settlement_tables(_settlement_rows(spark, tables_dir))


def _reconciled(spark, tables_dir, as_of, variant="elapsed", also=()) -> DataFrame:
    """Reconciled records with the payment columns that outcomes need and those in ``also``."""
    pay = _payments(spark, tables_dir, as_of, [*OUTCOME_INPUTS, *also])
    st = _settlements(spark, tables_dir)
    return batch.reconciled(pay.silver, st.silver, as_of, variant)


# ---------------------------------------------------------------- payments


def decode_payment_envelope(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                            as_of: datetime = DEFAULT_AS_OF, time_zone: str = "UTC") -> DataFrame:
    """Message key and value as text, the envelope, the run id and the ingestion time."""
    _start(spark, time_zone)
    return parse.stamp_lineage(parse.decode_envelope(_messages(spark, tables_dir)), "ingestion_time",
                               as_of, run_id)


def parse_payment_payload(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """The twelve payload fields as text beside the text envelope, one row per message."""
    _start(spark, time_zone)
    return parse.parse_payments(_messages(spark, tables_dir)).select(*PARSED_COLUMNS)


def type_payment_fields(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Parsed payments with amount as decimal(10,2) and initiation time as a timestamp."""
    _start(spark, time_zone)
    return parse.type_payments(parse.parse_payments(_messages(spark, tables_dir))).select(*PARSED_COLUMNS)


def add_payment_time_parts(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Initiation date and hour of each payment message, as text."""
    _start(spark, time_zone)
    typed = parse.type_payments(parse.parse_payments(_messages(spark, tables_dir)))
    return parse.add_time_parts(typed).select("txn_id", "partition", "offset", "initiated_timestamp",
                                              "txn_date", "txn_hour")


def flag_late_payments(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       grace_seconds: int = 120, time_zone: str = "UTC") -> DataFrame:
    """``late_flag`` of each payment message against ``as_of`` minus the grace."""
    _start(spark, time_zone)
    typed = parse.type_payments(parse.parse_payments(_messages(spark, tables_dir)))
    return parse.flag_late(typed, as_of, grace_seconds).select("txn_id", "partition", "offset",
                                                               "initiated_timestamp", "late_flag")


def validate_payments(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Payment messages passing all six payment rules."""
    _start(spark, time_zone)
    typed = parse.type_payments(parse.parse_payments(_messages(spark, tables_dir)))
    return quality.valid_payments(typed).select(*VALIDATED_COLUMNS)


def quarantine_payments(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                        time_zone: str = "UTC") -> DataFrame:
    """Payment messages failing any rule, with the failed rule names, appended to the quarantine table."""
    _start(spark, time_zone)
    typed = parse.type_payments(parse.parse_payments(_messages(spark, tables_dir)))
    out = quality.quarantine_payments(typed).select(*VALIDATED_COLUMNS, "failed_rules")
    path = f"{tables_root or tables.new_workspace(spark, 'payment-quarantine')}/payments_quarantine"
    tables.append_table(out, path)
    return spark.read.parquet(path)


def standardize_payments(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Valid payments with enums upper-cased and payment addresses lower-cased."""
    _start(spark, time_zone)
    pay = _payments(spark, tables_dir, None)
    return pay.standardized.select("txn_id", "rrn", "payer_vpa", "payee_vpa", "amount", "txn_type", "channel",
                                   "status", "npci_response_code", "initiated_timestamp", "partition",
                                   "offset", "timestamp")


def dedup_payments_batch(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """The first-arriving standardised valid message of each transaction id."""
    _start(spark, time_zone)
    pay = _payments(spark, tables_dir, None)
    return pay.silver.select("txn_id", "rrn", "amount", "status", "npci_response_code", "initiated_timestamp",
                             "partition", "offset", "timestamp")


def build_payment_silver(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         time_zone: str = "UTC") -> DataFrame:
    """Write the parsed, silver and quarantine payment tables; return the silver table.

    The parsed table is written once and both outputs read it, so the JSON is
    parsed a single time and a lost executor only repeats reading that table.
    """
    _start(spark, time_zone)
    root = tables.new_workspace(spark, "payment-silver")
    inflated = parse.inflate_payments(_messages(spark, tables_dir), as_of)
    inflated = inflated.withColumn("upi_bronze_ingestion_time", F.current_timestamp())
    tables.append_table(inflated, f"{root}/payments_inflated")
    stored = spark.read.parquet(f"{root}/payments_inflated")
    valid, quarantined = quality.split_payments(stored)
    tables.append_table(quarantined, f"{root}/payments_quarantine")
    silver = batch.parse.stamp_lineage(
        batch.dedup.dedup_payments(quality.standardize_payments(valid)), "silver_processed_timestamp")
    tables.append_table(silver.select(*SILVER_COLUMNS), f"{root}/payments_silver")
    return spark.read.parquet(f"{root}/payments_silver")


def reconcilable_payments(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          time_zone: str = "UTC") -> DataFrame:
    """Silver payments with status PENDING or SUCCESS."""
    _start(spark, time_zone)
    silver = _payments(spark, tables_dir, as_of).silver
    return quality.reconcilable_payments(silver).select("txn_id", "rrn", "amount", "status",
                                                        "initiated_timestamp", "txn_date")


# ---------------------------------------------------------------- settlements


def rescue_settlement_fields(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Settlement lines typed, with fields that do not parse kept as rescued JSON text."""
    _start(spark, time_zone)
    return _settlements(spark, tables_dir).typed.select(*SETTLEMENT_TYPED_COLUMNS)


def validate_settlements(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Settlement lines passing the settlement rules, status upper-cased."""
    _start(spark, time_zone)
    return _settlements(spark, tables_dir).valid.select(*SETTLEMENT_VALID_COLUMNS)


def quarantine_settlements(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                           time_zone: str = "UTC") -> DataFrame:
    """Settlement lines failing any rule, with rescued text and failed rules, appended to quarantine."""
    _start(spark, time_zone)
    out = _settlements(spark, tables_dir).quarantine.select(*SETTLEMENT_TYPED_COLUMNS, "failed_rules")
    path = f"{tables_root or tables.new_workspace(spark, 'settlement-quarantine')}/settlements_quarantine"
    tables.append_table(out, path)
    return spark.read.parquet(path)


def dedup_settlements_batch(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """The first-arriving valid line of each settlement transaction id."""
    _start(spark, time_zone)
    return _settlements(spark, tables_dir).silver.select(*SETTLEMENT_VALID_COLUMNS)


def build_settlement_silver(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Write the settlement silver and quarantine tables; return the silver table."""
    _start(spark, time_zone)
    root = tables.new_workspace(spark, "settlement-silver")
    typed = quality.rescue_settlement_fields(_settlement_rows(spark, tables_dir))
    typed = typed.withColumn("ingested_time", F.current_timestamp())
    tables.append_table(typed, f"{root}/settlements_bronze")
    stored = spark.read.parquet(f"{root}/settlements_bronze")
    tables.append_table(quality.quarantine_settlements(stored), f"{root}/settlements_quarantine")
    silver = batch.dedup.dedup_settlements(quality.valid_settlements(stored))
    tables.append_table(batch.settlement_silver_columns(silver), f"{root}/settlements_silver")
    return spark.read.parquet(f"{root}/settlements_silver")


# ---------------------------------------------------------------- reconciliation


def match_settlements(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      time_zone: str = "UTC") -> DataFrame:
    """Full outer join of reconcilable payments with silver settlements on txn_id."""
    _start(spark, time_zone)
    pay = _payments(spark, tables_dir, as_of, [*OUTCOME_INPUTS, "rrn"])
    st = _settlements(spark, tables_dir)
    return batch.joined_records(pay.silver, st.silver).select(*MATCH_COLUMNS)


def _refresh_reconciled(spark: SparkSession, df: DataFrame, job: str, tables_root: str | None) -> DataFrame:
    path = f"{tables_root or tables.new_workspace(spark, job)}/reconciled"
    tables.refresh_table(df, path)
    return tables.read_table(spark, path)


def reconcile_elapsed(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      tables_root: str | None = None,
                      time_zone: str = "UTC") -> DataFrame:
    """Reconciled records with elapsed-time ageing; overwrites the reconciled table."""
    _start(spark, time_zone)
    rec = _reconciled(spark, tables_dir, as_of, "elapsed", ["rrn"]).select(*RECONCILED_COLUMNS)
    return _refresh_reconciled(spark, rec, "reconcile-elapsed", tables_root)


def reconcile_calendar(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       tables_root: str | None = None,
                       time_zone: str = "UTC") -> DataFrame:
    """Reconciled records with calendar-day ageing; overwrites its reconciled table."""
    _start(spark, time_zone)
    rec = _reconciled(spark, tables_dir, as_of, "calendar", ["rrn"]).select(*RECONCILED_COLUMNS)
    return _refresh_reconciled(spark, rec, "reconcile-calendar", tables_root)


def reconciliation_outcome_totals(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                  time_zone: str = "UTC") -> DataFrame:
    """Records and money on each side per reconciliation outcome."""
    _start(spark, time_zone)
    return reports.outcome_totals(_reconciled(spark, tables_dir, as_of))


def run_quality_counts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                       time_zone: str = "UTC") -> DataFrame:
    """Bronze, rescued and rejected counts and rejection rates of one run over both whole inputs."""
    _start(spark, time_zone)
    typed = parse.type_payments(parse.parse_payments(_messages(spark, tables_dir)))
    st = quality.rescue_settlement_fields(_settlement_rows(spark, tables_dir))
    return metrics.quality_counts(typed, st, run_id)


def run_outcome_counts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                       as_of: datetime = DEFAULT_AS_OF, time_zone: str = "UTC") -> DataFrame:
    """Gold count, discrepancy counts and discrepancy rate of one run's reconciled table."""
    _start(spark, time_zone)
    return metrics.outcome_counts(_reconciled(spark, tables_dir, as_of), run_id)


# ---------------------------------------------------------------- reports


def orphan_settlement_report(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             time_zone: str = "UTC") -> DataFrame:
    """Why each orphan settlement has no payment: failed, quarantined or never sent."""
    _start(spark, time_zone)
    pay = _payments(spark, tables_dir, as_of)
    st = _settlements(spark, tables_dir)
    rec = batch.reconciled(pay.silver, st.silver, as_of)
    parsed = parse.parse_payments(_messages(spark, tables_dir))
    return reports.orphan_reasons(rec, pay.silver, parsed)


def settlement_file_audit(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per settlement file: lines, rescued, rejected and kept lines, and the line range."""
    _start(spark, time_zone)
    st = _settlements(spark, tables_dir)
    return reports.settlement_file_audit(st.typed, st.silver)


def daily_reconciliation_summary(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                 time_zone: str = "UTC") -> DataFrame:
    """Per day and outcome: records, flagged records and money on each side."""
    _start(spark, time_zone)
    return reports.daily_summary(_reconciled(spark, tables_dir, as_of))


def hourly_payment_volume(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          time_zone: str = "UTC") -> DataFrame:
    """Per initiation date, hour and status: silver payments, value and late ones."""
    _start(spark, time_zone)
    return reports.hourly_volume(
        _payments(spark, tables_dir, as_of, ["txn_date", "txn_hour", "status", "amount", "late_flag"]).silver)


def quarantine_reason_summary(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Quarantined payment and settlement rows per failed rule, with distinct ids."""
    _start(spark, time_zone)
    return reports.quarantine_reasons(_payments(spark, tables_dir, None).quarantine,
                                      _settlements(spark, tables_dir).quarantine)


def exception_worklist(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       time_zone: str = "UTC") -> DataFrame:
    """Flagged reconciled records with their age in hours at the processing time."""
    _start(spark, time_zone)
    return reports.exception_worklist(_reconciled(spark, tables_dir, as_of, also=["rrn"]), as_of)


def pair_mismatch_report(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         time_zone: str = "UTC") -> DataFrame:
    """Matched pairs whose amounts or reference numbers differ."""
    _start(spark, time_zone)
    return reports.pair_mismatches(_reconciled(spark, tables_dir, as_of, also=["rrn"]))


def status_update_losses(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Payments whose later valid messages changed the status that deduplication kept."""
    _start(spark, time_zone)
    return reports.status_update_losses(_payments(spark, tables_dir, None).standardized)


def settlement_correction_losses(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Settlements whose later valid lines changed the status that deduplication kept."""
    _start(spark, time_zone)
    return reports.settlement_correction_losses(_settlements(spark, tables_dir).valid)


def payment_status_history(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Every period of one status of each payment, with its bounds and number of messages."""
    _start(spark, time_zone)
    return history.status_periods(_payments(spark, tables_dir, None).standardized)


def recover_unmatched_pairs(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                            time_zone: str = "UTC") -> DataFrame:
    """Unsettled payments with the orphan settlements that carry their reference number under another id."""
    _start(spark, time_zone)
    unmatched = _reconciled(spark, tables_dir, as_of, also=["rrn"]).where("upi_txn_id is null or settlement_txn_id is null")
    return reports.recovered_pairs(stored(unmatched.select(*RECONCILED_COLUMNS), "unmatched"))


def bank_net_positions(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       time_zone: str = "UTC") -> DataFrame:
    """Per settlement date and bank: money paid, received and owed net for settled payments."""
    _start(spark, time_zone)
    return reports.bank_positions(_reconciled(spark, tables_dir, as_of, also=["payer_bank", "payee_bank"]))


def payee_settlement_statements(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                time_zone: str = "UTC") -> DataFrame:
    """Every payee's settled payments in order of settlement, with the balance after each."""
    _start(spark, time_zone)
    return reports.payee_statements(_reconciled(spark, tables_dir, as_of, also=["payee_vpa"]))


def duplicate_message_report(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Transaction ids delivered in more than one message, with repeats, statuses and span."""
    _start(spark, time_zone)
    return reports.duplicate_messages(parse.parse_payments(_messages(spark, tables_dir)))


def partition_offset_audit(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per topic partition: offset range, gaps and repeated deliveries."""
    _start(spark, time_zone)
    return reports.partition_offsets(_messages(spark, tables_dir))


def variant_outcome_diff(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         time_zone: str = "UTC") -> DataFrame:
    """Records whose outcome differs between elapsed-time and calendar-day ageing."""
    _start(spark, time_zone)
    pay = _payments(spark, tables_dir, as_of, OUTCOME_INPUTS)
    st = _settlements(spark, tables_dir)
    return reports.variant_differences(batch.joined_records(pay.silver, st.silver), as_of)


def payee_exception_totals(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           time_zone: str = "UTC") -> DataFrame:
    """Per payee address: reconciled payments, flagged ones and flagged money."""
    _start(spark, time_zone)
    return reports.payee_exceptions(_reconciled(spark, tables_dir, as_of, also=["payee_vpa"]))


# ---------------------------------------------------------------- run metrics


def flow_row_counts(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per update and flow: progress events and rows they report written."""
    _start(spark, time_zone)
    return metrics.flow_row_counts(_events(spark, tables_dir))


def flow_time_bounds(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per update and flow: first and last progress time."""
    _start(spark, time_zone)
    return metrics.flow_time_bounds(_events(spark, tables_dir))


def layer_durations(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per update: seconds spent in each layer and their sum."""
    _start(spark, time_zone)
    return metrics.layer_durations(_events(spark, tables_dir))


def latest_update_events(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """The flow progress events of each pipeline's newest update."""
    _start(spark, time_zone)
    return metrics.latest_update_events(_events(spark, tables_dir))


def update_outcomes(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per update: start, end, final state and event counts by level."""
    _start(spark, time_zone)
    return metrics.update_outcomes(_events(spark, tables_dir))


def assign_messages_to_runs(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Payment messages per update whose settlement-flow window strictly contains their time."""
    _start(spark, time_zone)
    windows = metrics.settlement_windows(_events(spark, tables_dir))
    return metrics.assign_to_runs(_messages(spark, tables_dir), windows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for results that are used more than once."""
    path = f"{tables.new_workspace(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_run_updates(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Upsert run-metric updates into the versioned table at ``path`` and return the new version.

    Matched runs get the update's metric columns; ``pipeline_id`` and
    ``run_date`` are set only when a run is inserted.
    """
    metric_cols = [c for c in updates.columns if c not in ("run_id", "pipeline_id", "run_date")]
    merged = upsert_columns(tables.read_table(spark, path), updates, "run_id", metric_cols,
                            insert_only=[c for c in ("pipeline_id", "run_date") if c in updates.columns])
    tables.replace_table(merged, path)
    return tables.read_table(spark, path)


def record_run_metrics(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                       time_zone: str = "UTC") -> DataFrame:
    """Derive each update's counts, rejection rate and durations and upsert them into run metrics.

    The run metrics table is created empty when absent; the rows returned are
    the upserted runs with the columns this job sets.
    """
    _start(spark, time_zone)
    updates = stored(metrics.run_metrics_from_events(_events(spark, tables_dir)), "run-updates")
    path = f"{tables_root or tables.new_workspace(spark, 'run-metrics')}/run_metrics"
    tables.create_once(spark.createDataFrame([], RUN_METRICS_SCHEMA), path)
    table = apply_run_updates(spark, path, updates)
    return table.join(updates.select("run_id"), "run_id", "left_semi").select(*updates.columns)


def upsert_run_metrics(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                       time_zone: str = "UTC") -> DataFrame:
    """The run metrics table after upserting the event-log measurements into it.

    The stored table starts as a copy of the given run metrics history.
    """
    _start(spark, time_zone)
    updates = stored(metrics.run_metrics_from_events(_events(spark, tables_dir)), "run-updates")
    path = f"{tables_root or tables.new_workspace(spark, 'run-metrics')}/run_metrics"
    tables.create_once(_run_metrics(spark, tables_dir).select(*RUN_METRICS_SCHEMA.fieldNames()), path)
    return apply_run_updates(spark, path, updates)


def stream_row_counts(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per job run and streaming query: batches and source, input and output rows."""
    _start(spark, time_zone)
    return metrics.stream_row_counts(_progress(spark, tables_dir))


def record_stream_run_metrics(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                              time_zone: str = "UTC") -> DataFrame:
    """Run counts of the streaming-query pipeline from its progress records, upserted by run id."""
    _start(spark, time_zone)
    updates = stored(metrics.stream_run_metrics(_progress(spark, tables_dir)), "run-updates")
    path = f"{tables_root or tables.new_workspace(spark, 'stream-run-metrics')}/run_metrics"
    tables.create_once(spark.createDataFrame([], updates.schema), path)
    table = apply_run_updates(spark, path, updates)
    return table.join(updates.select("run_id"), "run_id", "left_semi").select(*updates.columns)


def run_metric_backfill(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                        time_zone: str = "UTC") -> DataFrame:
    """The run metrics table with its gaps filled, and missing runs added, from stored streaming progress.

    The stored table starts as a copy of the given run metrics history.
    """
    _start(spark, time_zone)
    path = f"{tables_root or tables.lasting_workspace(spark, tables_dir, 'metric-backfill')}/run_metrics"
    tables.create_once(_run_metrics(spark, tables_dir).select(*RUN_METRICS_SCHEMA.fieldNames()), path)
    found = metrics.stream_backfill(_progress(spark, tables_dir)).withColumn("pipeline_id", F.lit("stream-backfill"))
    tables.replace_table(fill_columns(tables.read_table(spark, path), found, "run_id"), path)
    return tables.read_table(spark, path)


def late_drop_counts(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per job run and stateful query: rows discarded behind the watermark."""
    _start(spark, time_zone)
    return metrics.late_drop_counts(_progress(spark, tables_dir))


# ---------------------------------------------------------------- baseline and anomalies


def _frozen(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(run metrics, baseline statistics), freezing the baseline under ``root`` once."""
    runs = _run_metrics(spark, tables_dir)
    root = root or tables.new_workspace(spark, "baseline")
    tables.create_once(anomaly.baseline_runs(runs), f"{root}/baseline_snapshot")
    snapshot = tables.read_table(spark, f"{root}/baseline_snapshot")
    tables.create_once(anomaly.baseline_statistics(snapshot), f"{root}/baseline_statistics")
    return runs, tables.read_table(spark, f"{root}/baseline_statistics")


def freeze_baseline(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
                    time_zone: str = "UTC") -> DataFrame:
    """Freeze each pipeline's first 50 runs and their statistics, only if not frozen yet."""
    _start(spark, time_zone)
    return _frozen(spark, tables_dir, baseline_root)[1]


def score_runs(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
               time_zone: str = "UTC") -> DataFrame:
    """Every run with the z-scores of its dense metrics against its pipeline's baseline."""
    _start(spark, time_zone)
    runs, stats = _frozen(spark, tables_dir, baseline_root)
    return anomaly.score_runs(runs, stats)


def _anomalies(spark, tables_dir, baseline_root) -> tuple[DataFrame, DataFrame]:
    runs, stats = _frozen(spark, tables_dir, baseline_root)
    return runs, anomaly.detect_anomalies(anomaly.score_runs(runs, stats, keep_statistics=True))


def detect_run_anomalies(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
                         time_zone: str = "UTC") -> DataFrame:
    """Every run's low-volume, z-score and threshold hits, one row per run and metric."""
    _start(spark, time_zone)
    return _anomalies(spark, tables_dir, baseline_root)[1]


def anomaly_payloads(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
                     time_zone: str = "UTC") -> DataFrame:
    """One JSON anomaly document per run with anomalies."""
    _start(spark, time_zone)
    return anomaly.anomaly_payloads(_anomalies(spark, tables_dir, baseline_root)[1])


def summarize_run_anomalies(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
                            time_zone: str = "UTC") -> DataFrame:
    """Per run with anomalies: first diverging layer, flagged metrics and a short summary."""
    _start(spark, time_zone)
    return anomaly.summarize_anomalies(_anomalies(spark, tables_dir, baseline_root)[1])


def latest_run_anomalies(spark: SparkSession, tables_dir: str, baseline_root: str | None = None,
                         time_zone: str = "UTC") -> DataFrame:
    """The anomalies of each pipeline's newest run."""
    _start(spark, time_zone)
    runs, found = _anomalies(spark, tables_dir, baseline_root)
    return anomaly.latest_run_anomalies(runs, found)


# ---------------------------------------------------------------- sinks


def replay_payments_to_topic(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Parsed payments as keyed JSON messages, written to a message file sink and read back."""
    _start(spark, time_zone)
    parsed = parse.parse_payments(_messages(spark, tables_dir))
    out = encode_keyed_json(parsed, "txn_id", PAYMENT_FIELDS)
    path = f"{tables.new_workspace(spark, 'replay')}/payments_topic"
    out.write.mode("errorifexists").parquet(path)
    return read_message_files(spark, path).select(F.col("key").cast("string"), F.col("value").cast("string"))


def export_settlement_csv(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Settlement lines written as CSV files with a header into a fresh folder, and read back."""
    _start(spark, time_zone)
    path = f"{tables.new_workspace(spark, 'export')}/settlements_csv"
    export_csv(_settlement_rows(spark, tables_dir), path, SETTLEMENT_FIELDS)
    return read_csv_folder(spark, path, SETTLEMENT_FIELDS)


def settlement_lag_summary(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           time_zone: str = "UTC") -> DataFrame:
    """Per settlement day: matched pairs and their initiation-to-settlement lag in hours."""
    _start(spark, time_zone)
    return reports.settlement_lag(_reconciled(spark, tables_dir, as_of))


def bank_pair_exception_rates(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              time_zone: str = "UTC") -> DataFrame:
    """Per payer and payee bank: reconciled payments, exceptions and the exception rate."""
    _start(spark, time_zone)
    return reports.bank_pair_exceptions(_reconciled(spark, tables_dir, as_of, also=["payer_bank", "payee_bank"]))


def exception_aging_buckets(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                            time_zone: str = "UTC") -> DataFrame:
    """Flagged reconciled records per outcome and age bucket, with their money and the oldest age."""
    _start(spark, time_zone)
    return reports.exception_aging(_reconciled(spark, tables_dir, as_of), as_of)
