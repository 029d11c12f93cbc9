"""Independent SQL statements of what the jobs in ``payrecon.plans.jobs`` return.

Written for DuckDB over the input tables registered as views under their own
names, with the jobs' default parameters (processing time 2024-03-30 12:00:00
UTC, run id ``run-0001``).  Tests run both and compare the rows.  Timestamps
come out as naive UTC.  The statements share common table expressions for the
payment and settlement chains.
"""

from __future__ import annotations

# Shapes accepted by the strict text parsers (RE2 syntax, whole-string match).
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

AS_OF = "TIMESTAMP '2024-03-30 12:00:00'"
TODAY = "DATE '2024-03-30'"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_TIMESTAMP}') THEN timezone('UTC', TRY_CAST("
            f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} ELSE {col} || 'Z' END"
            f" AS TIMESTAMPTZ)) END")


def _dec(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_NUMBER}') THEN TRY_CAST(trim({col}) AS DECIMAL(10,2)) END"


_FIELDS = ["txn_id", "rrn", "payer_vpa", "payee_vpa", "payer_bank", "payee_bank", "amount", "txn_type",
           "channel", "status", "npci_response_code", "initiated_timestamp"]
_ENV = 'key, topic, "partition", "offset", "timestamp", timestampType'

PAYMENT_CTES = f"""
msg AS (
  SELECT CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
         topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
  FROM payment_messages),
parsed AS (
  SELECT {", ".join(f"json_extract_string(doc, '$.{f}') AS {f}" for f in _FIELDS)},
         {_ENV}
  FROM (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS doc
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS valid_json FROM msg))),
typed AS (
  SELECT txn_id, rrn, payer_vpa, payee_vpa, payer_bank, payee_bank, {_dec("amount")} AS amount,
         txn_type, channel, status, npci_response_code, {_ts("initiated_timestamp")} AS initiated_timestamp,
         {_ENV}
  FROM parsed),
ruled AS (
  SELECT *,
    (txn_id IS NOT NULL AND rrn IS NOT NULL AND amount IS NOT NULL AND initiated_timestamp IS NOT NULL) AS r_required,
    coalesce(status = 'PENDING' OR npci_response_code IS NOT NULL, false) AS r_response,
    coalesce(amount > 0 AND amount < 100000, false) AS r_amount,
    coalesce(upper(status) IN ('SUCCESS', 'FAILED', 'PENDING'), false) AS r_status,
    coalesce(channel IN ('APP', 'QR', 'COLLECT'), false) AS r_channel,
    coalesce(txn_type IN ('P2P', 'P2M'), false) AS r_type
  FROM typed),
checked AS (
  SELECT *, r_required AND r_response AND r_amount AND r_status AND r_channel AND r_type AS is_valid,
    list_filter([CASE WHEN NOT r_amount THEN 'amount_range' END, CASE WHEN NOT r_channel THEN 'channel_value' END,
                 CASE WHEN NOT r_required THEN 'required_fields' END, CASE WHEN NOT r_response THEN 'response_code' END,
                 CASE WHEN NOT r_status THEN 'status_value' END, CASE WHEN NOT r_type THEN 'type_value' END],
                lambda x: x IS NOT NULL) AS failed_rules
  FROM ruled),
standardized AS (
  SELECT txn_id, rrn, lower(payer_vpa) AS payer_vpa, lower(payee_vpa) AS payee_vpa, payer_bank, payee_bank,
         amount, upper(txn_type) AS txn_type, upper(channel) AS channel, upper(status) AS status,
         npci_response_code, initiated_timestamp, {_ENV},
         CASE WHEN initiated_timestamp < {AS_OF} - INTERVAL 2 MINUTE THEN 1 ELSE 0 END AS late_flag,
         strftime(initiated_timestamp, '%Y-%m-%d') AS txn_date, strftime(initiated_timestamp, '%H') AS txn_hour
  FROM checked WHERE is_valid),
pay_silver AS (
  SELECT * FROM standardized
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY "timestamp", "partition", "offset",
    rrn NULLS FIRST, payer_vpa NULLS FIRST, payee_vpa NULLS FIRST, payer_bank NULLS FIRST, payee_bank NULLS FIRST,
    amount NULLS FIRST, txn_type NULLS FIRST, channel NULLS FIRST, status NULLS FIRST,
    npci_response_code NULLS FIRST, initiated_timestamp NULLS FIRST, key NULLS FIRST, topic NULLS FIRST,
    timestampType NULLS FIRST) = 1)"""

SETTLEMENT_CTES = f"""
st_typed AS (
  SELECT txn_id, rrn, {_dec("settlement_amount")} AS settlement_amount, settlement_status,
         CASE WHEN regexp_full_match(settlement_date, '{_DATE}') THEN TRY_CAST(settlement_date AS DATE) END
           AS settlement_date,
         {_ts("settled_timestamp")} AS settled_timestamp,
         settlement_amount AS raw_amount, settlement_date AS raw_date, settled_timestamp AS raw_ts,
         source_file, line_no
  FROM settlement_rows),
st_rescued AS (
  SELECT * EXCLUDE (raw_amount, raw_date, raw_ts),
    CASE WHEN a_bad OR d_bad OR t_bad THEN '{{' || concat_ws(',',
        CASE WHEN a_bad THEN '"settlement_amount":' || to_json(raw_amount) END,
        CASE WHEN d_bad THEN '"settlement_date":' || to_json(raw_date) END,
        CASE WHEN t_bad THEN '"settled_timestamp":' || to_json(raw_ts) END) || '}}' END AS _rescued_data
  FROM (SELECT *, raw_amount IS NOT NULL AND settlement_amount IS NULL AS a_bad,
               raw_date IS NOT NULL AND settlement_date IS NULL AS d_bad,
               raw_ts IS NOT NULL AND settled_timestamp IS NULL AS t_bad FROM st_typed)),
st_ruled AS (
  SELECT *,
    (txn_id IS NOT NULL AND rrn IS NOT NULL AND settlement_amount IS NOT NULL AND settled_timestamp IS NOT NULL)
      AS r_required,
    coalesce(settlement_amount > 0 AND settlement_amount < 100000, false) AS r_amount,
    coalesce(upper(settlement_status) IN ('SETTLED', 'PENDING'), false) AS r_status
  FROM st_rescued),
st_checked AS (
  SELECT *, r_required AND r_amount AND r_status AS is_valid,
    list_filter([CASE WHEN NOT r_amount THEN 'amount_range' END, CASE WHEN NOT r_required THEN 'required_fields' END,
                 CASE WHEN NOT r_status THEN 'status_value' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM st_ruled),
st_valid AS (
  SELECT txn_id, rrn, settlement_amount, upper(settlement_status) AS settlement_status, settlement_date,
         settled_timestamp, source_file, line_no
  FROM st_checked WHERE is_valid),
st_silver AS (
  SELECT * FROM st_valid
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, line_no, rrn NULLS FIRST,
    settlement_amount NULLS FIRST, settlement_status NULLS FIRST, settlement_date NULLS FIRST,
    settled_timestamp NULLS FIRST) = 1)"""


def _outcome(aged_pair: str, fresh_pair: str, within_sla: str, stale: str) -> str:
    return f"""CASE
      WHEN upi_txn_id IS NOT NULL AND settlement_txn_id IS NOT NULL AND status = 'SUCCESS'
           AND settlement_status = 'SETTLED' THEN 'RECONCILED'
      WHEN upi_txn_id IS NOT NULL AND settlement_txn_id IS NOT NULL AND status = 'PENDING'
           AND settlement_status = 'SETTLED' THEN 'SETTLED RECONCILED'
      WHEN status = 'PENDING' AND settlement_status = 'PENDING' AND {aged_pair} THEN 'STALE PENDING'
      WHEN status = 'PENDING' AND settlement_status = 'PENDING' AND {fresh_pair} THEN 'PENDING'
      WHEN status = 'SUCCESS' AND settlement_status = 'PENDING' THEN 'DISCREPANCY STATUS MISMATCH'
      WHEN status = 'SUCCESS' AND settlement_txn_id IS NULL THEN 'DISCREPANCY UNSETTLED SUCCESS'
      WHEN status = 'PENDING' AND settlement_txn_id IS NULL AND {within_sla} THEN 'PENDING WITHIN SLA'
      WHEN status = 'PENDING' AND settlement_txn_id IS NULL AND {stale} THEN 'DISCREPANCY STALE PENDING'
      WHEN upi_txn_id IS NULL AND settlement_txn_id IS NOT NULL THEN 'ORPHAN RECORD'
      ELSE 'UNKNOWN' END"""


_DUE = "(CAST(initiated_timestamp AS DATE) + 1)"
_AGED = f"initiated_timestamp < {AS_OF} - INTERVAL 1 DAY"
ELAPSED_OUTCOME = _outcome(_AGED, f"{_DUE} >= settlement_date", f"{_DUE} > {TODAY}", _AGED)
CALENDAR_OUTCOME = _outcome(f"{_DUE} < settlement_date", f"{_DUE} >= settlement_date", f"{_DUE} > {TODAY}",
                            f"{_DUE} < {TODAY}")

RECONCILE_CTES = f"""{PAYMENT_CTES},
{SETTLEMENT_CTES},
joined AS (
  SELECT p.txn_id AS upi_txn_id, s.txn_id AS settlement_txn_id, p.rrn AS upi_trans_rrn, s.rrn AS settlement_rrn,
         p.amount AS upi_trans_amount, s.settlement_amount, p.status, s.settlement_status, p.initiated_timestamp,
         s.settlement_date, s.settled_timestamp, p.payee_vpa, p.payer_bank, p.payee_bank
  FROM (SELECT * FROM pay_silver WHERE status IN ('PENDING', 'SUCCESS')) p
  FULL OUTER JOIN st_silver s ON p.txn_id = s.txn_id),
rec AS (
  SELECT *, CASE WHEN reconciliation LIKE '%RECONCILED%' THEN 0 ELSE 1 END AS flag
  FROM (SELECT *, {ELAPSED_OUTCOME} AS reconciliation FROM joined))"""

_REC_COLS = ("upi_txn_id, settlement_txn_id, upi_trans_rrn, settlement_rrn, upi_trans_amount, settlement_amount, "
             "status, settlement_status, initiated_timestamp, settlement_date, settled_timestamp, reconciliation, flag")
_VALIDATED = 'txn_id, rrn, amount, status, channel, txn_type, npci_response_code, initiated_timestamp, "partition", "offset"'

PARSED_PAYLOAD_SQL = f"WITH {PAYMENT_CTES} SELECT {', '.join(_FIELDS)}, {_ENV} FROM parsed"
TYPED_PAYMENTS_SQL = f"WITH {PAYMENT_CTES} SELECT {', '.join(_FIELDS)}, {_ENV} FROM typed"
DECODED_ENVELOPE_SQL = (f"WITH {PAYMENT_CTES} SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\", "
                        f"timestampType, 'run-0001' AS run_id, {AS_OF} AS ingestion_time FROM msg")
PAYMENT_TIME_PARTS_SQL = (f"WITH {PAYMENT_CTES} SELECT txn_id, \"partition\", \"offset\", initiated_timestamp, "
                          "strftime(initiated_timestamp, '%Y-%m-%d') AS txn_date, "
                          "strftime(initiated_timestamp, '%H') AS txn_hour FROM typed")
LATE_FLAGS_SQL = (f"WITH {PAYMENT_CTES} SELECT txn_id, \"partition\", \"offset\", initiated_timestamp, "
                  f"CASE WHEN initiated_timestamp < {AS_OF} - INTERVAL 2 MINUTE THEN 1 ELSE 0 END AS late_flag "
                  "FROM typed")
VALID_PAYMENTS_SQL = f"WITH {PAYMENT_CTES} SELECT {_VALIDATED} FROM checked WHERE is_valid"
QUARANTINED_PAYMENTS_SQL = f"WITH {PAYMENT_CTES} SELECT {_VALIDATED}, failed_rules FROM checked WHERE NOT is_valid"
STANDARDIZED_PAYMENTS_SQL = (f"WITH {PAYMENT_CTES} SELECT txn_id, rrn, payer_vpa, payee_vpa, amount, txn_type, "
                             "channel, status, npci_response_code, initiated_timestamp, \"partition\", \"offset\", "
                             "\"timestamp\" FROM standardized")
FIRST_ARRIVAL_PAYMENTS_SQL = (f"WITH {PAYMENT_CTES} SELECT txn_id, rrn, amount, status, npci_response_code, "
                              "initiated_timestamp, \"partition\", \"offset\", \"timestamp\" FROM pay_silver")
RECONCILABLE_PAYMENTS_SQL = (f"WITH {PAYMENT_CTES} SELECT txn_id, rrn, amount, status, initiated_timestamp, txn_date "
                             "FROM pay_silver WHERE status IN ('PENDING', 'SUCCESS')")
RESCUED_SETTLEMENTS_SQL = (f"WITH {SETTLEMENT_CTES} SELECT txn_id, rrn, settlement_amount, settlement_status, "
                           "settlement_date, settled_timestamp, _rescued_data, source_file, line_no FROM st_rescued")
VALID_SETTLEMENTS_SQL = f"WITH {SETTLEMENT_CTES} SELECT * FROM st_valid"
QUARANTINED_SETTLEMENTS_SQL = (f"WITH {SETTLEMENT_CTES} SELECT txn_id, rrn, settlement_amount, settlement_status, "
                               "settlement_date, settled_timestamp, _rescued_data, source_file, line_no, failed_rules "
                               "FROM st_checked WHERE NOT is_valid")
FIRST_ARRIVAL_SETTLEMENTS_SQL = f"WITH {SETTLEMENT_CTES} SELECT * FROM st_silver"
MATCHED_RECORDS_SQL = (f"WITH {RECONCILE_CTES} SELECT upi_txn_id, settlement_txn_id, upi_trans_rrn, settlement_rrn, "
                       "upi_trans_amount, settlement_amount, status, settlement_status, initiated_timestamp, "
                       "settlement_date FROM joined")
RECONCILED_ELAPSED_SQL = f"WITH {RECONCILE_CTES} SELECT {_REC_COLS} FROM rec"
RECONCILED_CALENDAR_SQL = (f"WITH {RECONCILE_CTES} SELECT {_REC_COLS} FROM (SELECT *, "
                           "CASE WHEN reconciliation LIKE '%RECONCILED%' THEN 0 ELSE 1 END AS flag "
                           f"FROM (SELECT *, {CALENDAR_OUTCOME} AS reconciliation FROM joined))")
OUTCOME_TOTALS_SQL = (f"WITH {RECONCILE_CTES} SELECT reconciliation, count(*) AS n, "
                      "CAST(sum(upi_trans_amount) AS DECIMAL(20,2)) AS payment_amount, "
                      "CAST(sum(settlement_amount) AS DECIMAL(20,2)) AS settlement_amount, max(flag) AS flag "
                      "FROM rec GROUP BY reconciliation")
RUN_QUALITY_COUNTS_SQL = f"""WITH {PAYMENT_CTES}, {SETTLEMENT_CTES},
p AS (SELECT count(*) AS txn_bronze_count, count(*) FILTER (WHERE NOT is_valid) AS txn_silver_reject_count FROM checked),
s AS (SELECT count(*) AS settlement_bronze_count, count(_rescued_data) AS settlement_rescued_count,
             count(*) FILTER (WHERE NOT is_valid) AS settlement_silver_rejected_count FROM st_checked)
SELECT 'run-0001' AS run_id, txn_bronze_count, txn_silver_reject_count,
       coalesce(txn_silver_reject_count / nullif(txn_bronze_count, 0), 0.0) AS txn_rejection_rate,
       settlement_bronze_count, settlement_rescued_count, settlement_silver_rejected_count,
       coalesce(settlement_silver_rejected_count / nullif(settlement_bronze_count, 0), 0.0) AS settlement_rejection_rate
FROM p, s"""
RUN_OUTCOME_COUNTS_SQL = f"""WITH {RECONCILE_CTES},
c AS (SELECT count(*) AS gold_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY UNSETTLED SUCCESS') AS gold_discrep_unsettled_success_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY STALE PENDING') AS gold_discrep_stale_pending_count,
             count(*) FILTER (WHERE reconciliation = 'ORPHAN RECORD') AS orphan_record_count FROM rec)
SELECT 'run-0001' AS run_id, *, coalesce((gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count
       + orphan_record_count) / nullif(gold_count, 0), 0.0) AS discrepancy_rate FROM c"""
ORPHAN_REASONS_SQL = f"""WITH {RECONCILE_CTES}
SELECT r.settlement_txn_id,
       CASE WHEN f.txn_id IS NOT NULL THEN 'failed' WHEN coalesce(m.n, 0) > 0 THEN 'quarantined' ELSE 'no_payment' END
         AS reason,
       coalesce(m.n, 0) AS messages, r.settlement_amount, r.settled_timestamp
FROM rec r
LEFT JOIN (SELECT txn_id FROM pay_silver WHERE status = 'FAILED') f ON f.txn_id = r.settlement_txn_id
LEFT JOIN (SELECT txn_id, count(*) AS n FROM parsed WHERE txn_id IS NOT NULL GROUP BY txn_id) m
  ON m.txn_id = r.settlement_txn_id
WHERE r.reconciliation = 'ORPHAN RECORD'"""
SETTLEMENT_FILE_AUDIT_SQL = f"""WITH {SETTLEMENT_CTES}
SELECT c.source_file, count(*) AS lines, count(_rescued_data) AS rescued, count(*) FILTER (WHERE NOT is_valid) AS rejected,
       coalesce(max(k.kept), 0) AS kept, min(c.line_no) AS first_line, max(c.line_no) AS last_line
FROM st_checked c LEFT JOIN (SELECT source_file, count(DISTINCT line_no) AS kept FROM st_silver GROUP BY source_file) k
  ON k.source_file = c.source_file
GROUP BY c.source_file"""
DAILY_SUMMARY_SQL = f"""WITH {RECONCILE_CTES}
SELECT CAST(CASE WHEN upi_txn_id IS NOT NULL THEN initiated_timestamp ELSE settled_timestamp END AS DATE) AS day,
       reconciliation, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS flagged,
       CAST(sum(upi_trans_amount) AS DECIMAL(20,2)) AS payment_amount,
       CAST(sum(settlement_amount) AS DECIMAL(20,2)) AS settlement_amount
FROM rec GROUP BY ALL"""
HOURLY_VOLUME_SQL = f"""WITH {PAYMENT_CTES}
SELECT txn_date, txn_hour, status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE late_flag = 1) AS late
FROM pay_silver GROUP BY ALL"""
QUARANTINE_REASONS_SQL = f"""WITH {PAYMENT_CTES}, {SETTLEMENT_CTES},
q AS (SELECT 'payment' AS source, txn_id, failed_rules FROM checked WHERE NOT is_valid
      UNION ALL SELECT 'settlement', txn_id, failed_rules FROM st_checked WHERE NOT is_valid),
e AS (SELECT source, txn_id, len(failed_rules) = 1 AS single, unnest(failed_rules) AS rule FROM q)
SELECT source, rule, count(*) AS rows, count(DISTINCT txn_id) AS ids, count(*) FILTER (WHERE single) AS only_rule
FROM e GROUP BY ALL"""
EXCEPTION_WORKLIST_SQL = f"""WITH {RECONCILE_CTES}
SELECT coalesce(upi_txn_id, settlement_txn_id) AS txn_id, reconciliation,
       coalesce(upi_trans_amount, settlement_amount) AS amount,
       coalesce(initiated_timestamp, settled_timestamp) AS since,
       (epoch_us({AS_OF}) - epoch_us(coalesce(initiated_timestamp, settled_timestamp))) / 3600000000.0 AS age_hours
FROM rec WHERE flag = 1"""
PAIR_MISMATCHES_SQL = f"""WITH {RECONCILE_CTES}
SELECT upi_txn_id AS txn_id, reconciliation, upi_trans_amount, settlement_amount,
       CAST(settlement_amount - upi_trans_amount AS DECIMAL(11,2)) AS amount_diff,
       upi_trans_rrn IS DISTINCT FROM settlement_rrn AS rrn_differs
FROM rec
WHERE upi_txn_id IS NOT NULL AND settlement_txn_id IS NOT NULL
  AND (upi_trans_amount IS DISTINCT FROM settlement_amount OR upi_trans_rrn IS DISTINCT FROM settlement_rrn)"""
STATUS_UPDATE_LOSSES_SQL = f"""WITH {PAYMENT_CTES},
o AS (SELECT txn_id, status,
             row_number() OVER (PARTITION BY txn_id ORDER BY "timestamp", "partition", "offset",
               rrn NULLS FIRST, payer_vpa NULLS FIRST, payee_vpa NULLS FIRST, payer_bank NULLS FIRST,
               payee_bank NULLS FIRST, amount NULLS FIRST, txn_type NULLS FIRST, channel NULLS FIRST,
               status NULLS FIRST, npci_response_code NULLS FIRST, initiated_timestamp NULLS FIRST,
               key NULLS FIRST, topic NULLS FIRST, timestampType NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY txn_id) AS total FROM standardized),
k AS (SELECT txn_id, status AS kept_status FROM o WHERE rn = 1),
l AS (SELECT txn_id, status AS last_status, total FROM o WHERE rn = total)
SELECT k.txn_id, kept_status, last_status, total - 1 AS later_messages,
       (SELECT count(*) FROM o WHERE o.txn_id = k.txn_id AND o.status <> k.kept_status) AS changes
FROM k JOIN l USING (txn_id)
WHERE EXISTS (SELECT 1 FROM o WHERE o.txn_id = k.txn_id AND o.status <> k.kept_status)"""
SETTLEMENT_CORRECTION_LOSSES_SQL = f"""WITH {SETTLEMENT_CTES},
o AS (SELECT txn_id, settlement_status, source_file,
             row_number() OVER (PARTITION BY txn_id ORDER BY source_file, line_no, rrn NULLS FIRST,
               settlement_amount NULLS FIRST, settlement_status NULLS FIRST, settlement_date NULLS FIRST,
               settled_timestamp NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY txn_id) AS total FROM st_valid),
k AS (SELECT txn_id, settlement_status AS kept_status, source_file AS kept_file FROM o WHERE rn = 1),
l AS (SELECT txn_id, settlement_status AS last_status, source_file AS last_file, total FROM o WHERE rn = total)
SELECT k.txn_id, kept_status, last_status, total - 1 AS later_rows, kept_file, last_file
FROM k JOIN l USING (txn_id)
WHERE EXISTS (SELECT 1 FROM o WHERE o.txn_id = k.txn_id AND o.settlement_status <> k.kept_status)"""
DUPLICATE_MESSAGES_SQL = f"""WITH {PAYMENT_CTES}
SELECT txn_id, count(*) AS messages, count(DISTINCT (topic, "partition", "offset")) AS distinct_messages,
       count(*) - count(DISTINCT (topic, "partition", "offset")) AS exact_repeats,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM parsed WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) >= 2"""
PARTITION_OFFSETS_SQL = """SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen
FROM payment_messages GROUP BY ALL"""
VARIANT_DIFFERENCES_SQL = f"""WITH {RECONCILE_CTES}
SELECT * FROM (SELECT coalesce(upi_txn_id, settlement_txn_id) AS txn_id, {ELAPSED_OUTCOME} AS elapsed_outcome,
       {CALENDAR_OUTCOME} AS calendar_outcome, status, settlement_status, initiated_timestamp, settlement_date
       FROM joined) WHERE elapsed_outcome <> calendar_outcome"""
PAYEE_EXCEPTIONS_SQL = f"""WITH {RECONCILE_CTES}
SELECT payee_vpa, count(*) AS payments, count(*) FILTER (WHERE flag = 1) AS flagged,
       CAST(sum(upi_trans_amount) FILTER (WHERE flag = 1) AS DECIMAL(20,2)) AS flagged_amount
FROM rec WHERE upi_txn_id IS NOT NULL GROUP BY payee_vpa"""

SETTLEMENT_LAG_SQL = f"""WITH {RECONCILE_CTES},
p AS (SELECT CAST(settled_timestamp AS DATE) AS day,
             (epoch_us(settled_timestamp) - epoch_us(initiated_timestamp)) / 3600000000.0 AS lag_hours
      FROM rec WHERE upi_txn_id IS NOT NULL AND settlement_txn_id IS NOT NULL
        AND initiated_timestamp IS NOT NULL AND settled_timestamp IS NOT NULL)
SELECT day, count(*) AS pairs, avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 24) AS over_day,
       count(*) FILTER (WHERE lag_hours < 0) AS settled_before_initiated
FROM p GROUP BY day"""
BANK_PAIR_EXCEPTIONS_SQL = f"""WITH {RECONCILE_CTES}
SELECT payer_bank, payee_bank, count(*) AS payments, count(*) FILTER (WHERE flag = 1) AS exceptions,
       count(*) FILTER (WHERE flag = 1) / count(*) AS exception_rate
FROM rec WHERE upi_txn_id IS NOT NULL GROUP BY ALL"""

EXCEPTION_AGING_SQL = f"""WITH {RECONCILE_CTES},
w AS (SELECT reconciliation, coalesce(upi_trans_amount, settlement_amount) AS amount,
             (epoch_us({AS_OF}) - epoch_us(coalesce(initiated_timestamp, settled_timestamp))) / 3600000000.0
               AS age_hours
      FROM rec WHERE flag = 1)
SELECT reconciliation,
       CASE WHEN age_hours IS NULL THEN NULL WHEN age_hours < 0 THEN 'future' WHEN age_hours < 24 THEN '0-24h'
            WHEN age_hours < 72 THEN '1-3d' WHEN age_hours < 168 THEN '3-7d' ELSE '>7d' END AS age_bucket,
       count(*) AS records, CAST(sum(amount) AS DECIMAL(20,2)) AS amount, max(age_hours) AS oldest_hours
FROM w GROUP BY ALL"""

# ------------------------------------------------------------------ event log and progress

EVENT_CTES = """
ev AS (
  SELECT id, origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, timezone('UTC', "timestamp") AS ts,
         event_type, level, details,
         CASE WHEN origin.flow_name IS NOT NULL THEN string_split(origin.flow_name, '.')[-1] END AS flow,
         TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS rows
  FROM pipeline_events),
prog AS (SELECT * FROM ev WHERE event_type = 'flow_progress' AND flow IS NOT NULL),
layered AS (
  SELECT *, CASE WHEN flow IN ('payments_bronze', 'settlements_bronze') THEN 'bronze'
                 WHEN flow IN ('payments_inflated', 'payments_quarantine', 'payments_silver', 'settlements_silver',
                               'settlements_quarantine') THEN 'silver'
                 WHEN flow = 'reconciled' THEN 'gold' END AS layer
  FROM prog),
created AS (
  SELECT update_id, min(ts) AS run_date, arg_min(pipeline_id, ts) AS pipeline_id
  FROM ev WHERE event_type = 'create_update' GROUP BY update_id),
durations AS (
  SELECT c.update_id,
    (epoch_us(max(ts) FILTER (WHERE layer = 'bronze')) - epoch_us(min(ts) FILTER (WHERE layer = 'bronze'))) / 1e6
      AS bronze_duration,
    (epoch_us(max(ts) FILTER (WHERE layer = 'silver')) - epoch_us(min(ts) FILTER (WHERE layer = 'silver'))) / 1e6
      AS silver_duration,
    (epoch_us(max(ts) FILTER (WHERE layer = 'gold')) - epoch_us(min(ts) FILTER (WHERE layer = 'gold'))) / 1e6
      AS gold_duration
  FROM created c LEFT JOIN layered l ON l.update_id = c.update_id GROUP BY c.update_id),
counts AS (
  SELECT c.update_id,
    coalesce(sum(rows) FILTER (WHERE flow = 'payments_bronze'), 0) AS txn_bronze_count,
    coalesce(sum(rows) FILTER (WHERE flow = 'settlements_bronze'), 0) AS settlement_bronze_count,
    coalesce(sum(rows) FILTER (WHERE flow = 'payments_silver'), 0) AS txn_silver_count,
    coalesce(sum(rows) FILTER (WHERE flow = 'payments_quarantine'), 0) AS txn_silver_reject_count,
    coalesce(sum(rows) FILTER (WHERE flow = 'settlements_silver'), 0) AS settlement_silver_count,
    coalesce(sum(rows) FILTER (WHERE flow = 'reconciled'), 0) AS gold_count
  FROM created c LEFT JOIN prog p ON p.update_id = c.update_id GROUP BY c.update_id),
measured AS (
  SELECT c.update_id AS run_id, c.pipeline_id, c.run_date,
    CAST(txn_bronze_count AS BIGINT) AS txn_bronze_count, CAST(settlement_bronze_count AS BIGINT) AS settlement_bronze_count,
    CAST(txn_silver_count AS BIGINT) AS txn_silver_count, CAST(txn_silver_reject_count AS BIGINT) AS txn_silver_reject_count,
    CAST(settlement_silver_count AS BIGINT) AS settlement_silver_count, CAST(gold_count AS BIGINT) AS gold_count,
    coalesce(txn_silver_reject_count / nullif(txn_bronze_count, 0), 0.0) AS txn_rejection_rate,
    bronze_duration, silver_duration, gold_duration,
    CASE WHEN coalesce(bronze_duration, silver_duration, gold_duration) IS NOT NULL
         THEN coalesce(bronze_duration, 0) + coalesce(silver_duration, 0) + coalesce(gold_duration, 0) END
      AS total_duration
  FROM created c JOIN counts USING (update_id) JOIN durations USING (update_id))"""

FLOW_ROW_COUNTS_SQL = f"""WITH {EVENT_CTES}
SELECT update_id, flow, count(*) AS events, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE rows IS NULL) AS events_without_rows
FROM prog GROUP BY ALL"""
FLOW_TIME_BOUNDS_SQL = f"""WITH {EVENT_CTES}
SELECT update_id, flow, min(ts) AS first_time, max(ts) AS last_time,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
FROM prog GROUP BY ALL"""
LAYER_DURATIONS_SQL = (f"WITH {EVENT_CTES} SELECT run_id AS update_id, bronze_duration, silver_duration, "
                       "gold_duration, total_duration FROM measured")
RUN_MEASUREMENTS_SQL = f"WITH {EVENT_CTES} SELECT * FROM measured"
LATEST_UPDATE_EVENTS_SQL = f"""WITH {EVENT_CTES},
newest AS (SELECT pipeline_id, arg_max(update_id, (ts, update_id)) AS update_id
           FROM ev WHERE event_type = 'create_update' GROUP BY pipeline_id)
SELECT id, p.pipeline_id, p.update_id, ts AS "timestamp", flow, rows
FROM ev p WHERE event_type = 'flow_progress' AND update_id IN (SELECT update_id FROM newest)"""
UPDATE_OUTCOMES_SQL = f"""WITH {EVENT_CTES}
SELECT update_id, max(pipeline_id) AS pipeline_id,
       min(ts) FILTER (WHERE event_type = 'create_update') AS started,
       max(ts) FILTER (WHERE event_type = 'update_progress') AS ended,
       arg_max_null(json_extract_string(details, '$.update_progress.state'), (ts, id))
         FILTER (WHERE event_type = 'update_progress') AS final_state,
       count(*) AS events, count(*) FILTER (WHERE level = 'WARN') AS warnings,
       count(*) FILTER (WHERE level = 'ERROR') AS errors
FROM ev GROUP BY update_id"""
ASSIGNED_MESSAGES_SQL = f"""WITH {EVENT_CTES},
w AS (SELECT update_id, min(ts) AS run_start, max(ts) AS run_end FROM prog WHERE flow = 'settlements_bronze'
      GROUP BY update_id)
SELECT w.update_id, w.run_start, w.run_end,
       (SELECT count(*) FROM payment_messages m
         WHERE timezone('UTC', m."timestamp") > w.run_start AND timezone('UTC', m."timestamp") < w.run_end) AS messages
FROM w"""
UPSERTED_RUN_METRICS_SQL = f"""WITH {EVENT_CTES},
t AS (SELECT * REPLACE (timezone('UTC', run_date) AS run_date) FROM run_metrics)
SELECT coalesce(t.run_id, u.run_id) AS run_id,
       CASE WHEN t.run_id IS NOT NULL THEN t.pipeline_id ELSE u.pipeline_id END AS pipeline_id,
       CASE WHEN t.run_id IS NOT NULL THEN t.run_date ELSE u.run_date END AS run_date,
       CASE WHEN u.run_id IS NOT NULL THEN u.txn_bronze_count ELSE t.txn_bronze_count END AS txn_bronze_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.settlement_bronze_count ELSE t.settlement_bronze_count END AS settlement_bronze_count,
       t.settlement_rescued_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.txn_silver_count ELSE t.txn_silver_count END AS txn_silver_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.txn_silver_reject_count ELSE t.txn_silver_reject_count END AS txn_silver_reject_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.settlement_silver_count ELSE t.settlement_silver_count END AS settlement_silver_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.gold_count ELSE t.gold_count END AS gold_count,
       t.gold_discrep_unsettled_success_count, t.gold_discrep_stale_pending_count, t.orphan_record_count,
       CASE WHEN u.run_id IS NOT NULL THEN u.txn_rejection_rate ELSE t.txn_rejection_rate END AS txn_rejection_rate,
       t.discrepancy_rate,
       CASE WHEN u.run_id IS NOT NULL THEN u.bronze_duration ELSE t.bronze_duration END AS bronze_duration,
       CASE WHEN u.run_id IS NOT NULL THEN u.silver_duration ELSE t.silver_duration END AS silver_duration,
       CASE WHEN u.run_id IS NOT NULL THEN u.gold_duration ELSE t.gold_duration END AS gold_duration,
       CASE WHEN u.run_id IS NOT NULL THEN u.total_duration ELSE t.total_duration END AS total_duration
FROM t FULL OUTER JOIN measured u ON t.run_id = u.run_id"""

PROGRESS_CTES = """
pr AS (SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp"),
              coalesce(sources[1].num_input_rows, 0) AS source_rows
       FROM stream_progress
       QUALIFY row_number() OVER (PARTITION BY query_run_id, batch_id ORDER BY job_run_id) = 1)"""
STREAM_ROW_COUNTS_SQL = f"""WITH {PROGRESS_CTES}
SELECT job_run_id, name, count(DISTINCT batch_id) AS batches, CAST(sum(source_rows) AS BIGINT) AS source_rows,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows,
       CAST(sum(sink.num_output_rows) FILTER (WHERE sink.num_output_rows >= 0) AS BIGINT) AS output_rows,
       count(*) FILTER (WHERE sink.num_output_rows = -1) AS unknown_output_batches,
       max(batch_duration_ms) AS max_batch_ms
FROM pr GROUP BY ALL"""
STREAM_RUN_METRICS_SQL = f"""WITH {PROGRESS_CTES},
r AS (SELECT job_run_id AS run_id, min("timestamp") AS run_date,
  CAST(coalesce(sum(source_rows) FILTER (WHERE name = 'transactions_bronze'), 0) AS BIGINT) AS txn_bronze_count,
  CAST(coalesce(sum(source_rows) FILTER (WHERE name = 'bronze_s3_unload'), 0) AS BIGINT) AS settlement_bronze_count,
  CAST(coalesce(sum(source_rows) FILTER (WHERE name = 'dedup_query'), 0) AS BIGINT) AS txn_silver_count,
  CAST(coalesce(sum(source_rows) FILTER (WHERE name = 'settlement_silver_query_dedup'), 0) AS BIGINT)
    AS settlement_silver_count,
  CAST(coalesce(sum(source_rows) FILTER (WHERE name = 'settlement_quarantine_query'), 0) AS BIGINT)
    AS settlement_silver_rejected_count
  FROM pr GROUP BY job_run_id)
SELECT *, coalesce(settlement_silver_rejected_count / nullif(settlement_bronze_count, 0), 0.0)
  AS settlement_rejection_rate FROM r"""
LATE_DROP_COUNTS_SQL = f"""WITH {PROGRESS_CTES}
SELECT job_run_id, name, count(DISTINCT batch_id) AS batches,
       CAST(sum(coalesce(list_sum(list_transform(state_operators,
            lambda x: coalesce(x.num_rows_dropped_by_watermark, 0))), 0)) AS BIGINT) AS dropped,
       max(watermark) AS max_watermark
FROM pr GROUP BY ALL HAVING bool_or(len(state_operators) > 0)"""

# ------------------------------------------------------------------ baseline and anomalies

_DENSE = ["txn_bronze_count", "settlement_bronze_count", "txn_silver_count", "settlement_silver_count",
          "bronze_duration", "silver_duration", "gold_duration", "total_duration"]
_RARE = ["settlement_rescued_count", "txn_silver_reject_count", "txn_rejection_rate",
         "gold_discrep_unsettled_success_count", "gold_discrep_stale_pending_count", "orphan_record_count",
         "discrepancy_rate"]
_ALL_METRICS = ("txn_bronze_count, settlement_bronze_count, settlement_rescued_count, txn_silver_count, "
                "txn_silver_reject_count, settlement_silver_count, gold_count, gold_discrep_unsettled_success_count, "
                "gold_discrep_stale_pending_count, orphan_record_count, txn_rejection_rate, discrepancy_rate, "
                "bronze_duration, silver_duration, gold_duration, total_duration")

BASELINE_CTES = f"""
runs AS (SELECT * REPLACE (timezone('UTC', run_date) AS run_date) FROM run_metrics),
snapshot AS (SELECT * FROM runs
             QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY run_date, run_id) <= 50),
stats AS (SELECT pipeline_id,
  {", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}_mean, stddev_samp(CAST({m} AS DOUBLE)) AS {m}_stddev" for m in _DENSE)},
  {", ".join(f"CAST(max({m}) AS DOUBLE) AS {m}_threshold" for m in _RARE)}
  FROM snapshot GROUP BY pipeline_id),
scored AS (SELECT r.run_id, r.pipeline_id, r.run_date, {", ".join(f"r.{m}" for m in _ALL_METRICS.split(", "))},
  {", ".join(f"CASE WHEN s.{m}_stddev <> 0 THEN (CAST(r.{m} AS DOUBLE) - s.{m}_mean) / s.{m}_stddev END AS {m}_zscore" for m in _DENSE)},
  {", ".join(f"s.{m}_mean, s.{m}_stddev" for m in _DENSE)}, {", ".join(f"s.{m}_threshold" for m in _RARE)}
  FROM runs r LEFT JOIN stats s USING (pipeline_id)),
cand AS (
  {" UNION ALL ".join(
      f"SELECT run_id, pipeline_id, run_date, '{m}' AS metric, "
      f"CASE WHEN abs({m}_zscore) > 1.8 THEN 'zscore' "
      + (f"WHEN {m} < 10 THEN 'low_volume' " if m in ("txn_bronze_count", "settlement_bronze_count") else "")
      + f"END AS rule, CAST({m} AS DOUBLE) AS value, {m}_zscore AS zscore, {m}_mean AS mean, {m}_stddev AS stddev, "
      f"CAST(NULL AS DOUBLE) AS threshold FROM scored" for m in _DENSE)}
  UNION ALL
  {" UNION ALL ".join(
      f"SELECT run_id, pipeline_id, run_date, '{m}', CASE WHEN CAST({m} AS DOUBLE) >= {m}_threshold THEN 'threshold' END, "
      f"CAST({m} AS DOUBLE), NULL, NULL, NULL, {m}_threshold FROM scored" for m in _RARE)}),
anomalies AS (
  SELECT run_id, pipeline_id, run_date, metric, rule, value,
         CASE WHEN rule = 'zscore' THEN zscore END AS zscore, CASE WHEN rule = 'zscore' THEN mean END AS mean,
         CASE WHEN rule = 'zscore' THEN stddev END AS stddev, threshold
  FROM cand WHERE rule IS NOT NULL)"""

BASELINE_STATISTICS_SQL = f"WITH {BASELINE_CTES} SELECT * FROM stats"
SCORED_RUNS_SQL = (f"WITH {BASELINE_CTES} SELECT run_id, pipeline_id, run_date, {_ALL_METRICS}, "
                   + ", ".join(f"{m}_zscore" for m in _DENSE) + " FROM scored")
RUN_ANOMALIES_SQL = f"WITH {BASELINE_CTES} SELECT * FROM anomalies"
LATEST_RUN_ANOMALIES_SQL = f"""WITH {BASELINE_CTES},
newest AS (SELECT arg_max(run_id, (run_date, run_id)) AS run_id FROM runs GROUP BY pipeline_id)
SELECT * FROM anomalies WHERE run_id IN (SELECT run_id FROM newest)"""
SUMMARY_LAYERS_SQL = f"""WITH {BASELINE_CTES},
tagged AS (SELECT *, CASE
    WHEN metric IN ('txn_bronze_count', 'settlement_bronze_count', 'bronze_duration', 'settlement_rescued_count') THEN 0
    WHEN metric IN ('txn_silver_count', 'settlement_silver_count', 'silver_duration', 'txn_silver_reject_count',
                    'txn_rejection_rate') THEN 1
    WHEN metric = 'total_duration' THEN NULL ELSE 2 END AS layer_rank FROM anomalies)
SELECT run_id, ['bronze', 'silver', 'gold'][min(layer_rank) + 1] AS first_layer, list_sort(list(metric)) AS metrics
FROM tagged GROUP BY run_id"""
