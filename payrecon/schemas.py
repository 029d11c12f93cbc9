"""Schemas, field lists, rule names and metric lists of the workload.

The values here define the data model and must stay exactly as they are for
results to be right: the payload field names, the allowed enum values, the
validation rule names and the monitored metric lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve payment payload fields, in payload order.
PAYMENT_FIELDS = [
    "txn_id", "rrn", "payer_vpa", "payee_vpa", "payer_bank", "payee_bank",
    "amount", "txn_type", "channel", "status", "npci_response_code",
    "initiated_timestamp",
]

# Payload parsed as text; typing happens afterwards so bad values never fail a job.
PAYMENT_PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYMENT_FIELDS])

# Message envelope as delivered by the topic.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# The six settlement CSV columns, in file order.
SETTLEMENT_FIELDS = [
    "txn_id", "rrn", "settlement_amount", "settlement_status", "settlement_date",
    "settled_timestamp",
]
SETTLEMENT_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SETTLEMENT_FIELDS])

# Allowed enum values (checked before standardisation, so case matters except where upper() is applied).
PAYMENT_STATUSES = ["SUCCESS", "FAILED", "PENDING"]
PAYMENT_CHANNELS = ["APP", "QR", "COLLECT"]
PAYMENT_TYPES = ["P2P", "P2M"]
SETTLEMENT_STATUSES = ["SETTLED", "PENDING"]
RECONCILABLE_STATUSES = ["PENDING", "SUCCESS"]

# Validation rule names, in ascending text order (the order failed_rules lists them).
PAYMENT_RULES = [
    "amount_range", "channel_value", "required_fields", "response_code",
    "status_value", "type_value",
]
SETTLEMENT_RULES = ["amount_range", "required_fields", "status_value"]

# Upper bound (exclusive) of a valid amount; the lower bound 0 is exclusive too.
MAX_AMOUNT = 100000

# Reconciliation outcomes, in rule order.
OUTCOMES = [
    "RECONCILED", "SETTLED RECONCILED", "STALE PENDING", "PENDING",
    "DISCREPANCY STATUS MISMATCH", "DISCREPANCY UNSETTLED SUCCESS",
    "PENDING WITHIN SLA", "DISCREPANCY STALE PENDING", "ORPHAN RECORD", "UNKNOWN",
]

# Pipeline flows and the layer each belongs to.
FLOW_LAYERS = {
    "payments_bronze": "bronze",
    "settlements_bronze": "bronze",
    "payments_inflated": "silver",
    "payments_quarantine": "silver",
    "payments_silver": "silver",
    "settlements_silver": "silver",
    "settlements_quarantine": "silver",
    "reconciled": "gold",
}
LAYERS = ["bronze", "silver", "gold"]

# Run-metric count columns and the flow whose written rows feed them.
FLOW_COUNT_METRICS = {
    "txn_bronze_count": "payments_bronze",
    "settlement_bronze_count": "settlements_bronze",
    "txn_silver_count": "payments_silver",
    "txn_silver_reject_count": "payments_quarantine",
    "settlement_silver_count": "settlements_silver",
    "gold_count": "reconciled",
}

# Run counts of the streaming-query pipeline and the query whose source rows feed each.
STREAM_COUNT_METRICS = {
    "txn_bronze_count": "transactions_bronze",
    "settlement_bronze_count": "bronze_s3_unload",
    "txn_silver_count": "dedup_query",
    "settlement_silver_count": "settlement_silver_query_dedup",
    "settlement_silver_rejected_count": "settlement_quarantine_query",
}

# Columns of the run metrics table.
RUN_METRIC_LONGS = [
    "txn_bronze_count", "settlement_bronze_count", "settlement_rescued_count",
    "txn_silver_count", "txn_silver_reject_count", "settlement_silver_count", "gold_count",
    "gold_discrep_unsettled_success_count", "gold_discrep_stale_pending_count",
    "orphan_record_count",
]
RUN_METRIC_DOUBLES = [
    "txn_rejection_rate", "discrepancy_rate", "bronze_duration", "silver_duration",
    "gold_duration", "total_duration",
]
RUN_METRICS = RUN_METRIC_LONGS + RUN_METRIC_DOUBLES
RUN_METRICS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType(), True),
     T.StructField("pipeline_id", T.StringType(), True),
     T.StructField("run_date", T.TimestampType(), True)]
    + [T.StructField(m, T.LongType(), True) for m in RUN_METRIC_LONGS]
    + [T.StructField(m, T.DoubleType(), True) for m in RUN_METRIC_DOUBLES]
)

# Monitored metrics: dense ones are scored by z-score, rare ones against the baseline maximum.
DENSE_METRICS = [
    "txn_bronze_count", "settlement_bronze_count", "txn_silver_count",
    "settlement_silver_count", "bronze_duration", "silver_duration", "gold_duration",
    "total_duration",
]
RARE_METRICS = [
    "settlement_rescued_count", "txn_silver_reject_count", "txn_rejection_rate",
    "gold_discrep_unsettled_success_count", "gold_discrep_stale_pending_count",
    "orphan_record_count", "discrepancy_rate",
]
VOLUME_METRICS = ["txn_bronze_count", "settlement_bronze_count"]

# Anomaly rule parameters: |z| limit, low-volume floor and baseline size.
ZSCORE_LIMIT = 1.8
VOLUME_FLOOR = 10
BASELINE_RUNS = 50

# Layer of each monitored metric, used to name the first layer that diverges.
METRIC_LAYERS = {
    "txn_bronze_count": "bronze",
    "settlement_bronze_count": "bronze",
    "bronze_duration": "bronze",
    "settlement_rescued_count": "bronze",
    "txn_silver_count": "silver",
    "settlement_silver_count": "silver",
    "silver_duration": "silver",
    "txn_silver_reject_count": "silver",
    "txn_rejection_rate": "silver",
    "gold_duration": "gold",
    "gold_discrep_unsettled_success_count": "gold",
    "gold_discrep_stale_pending_count": "gold",
    "orphan_record_count": "gold",
    "discrepancy_rate": "gold",
    "total_duration": None,
}
