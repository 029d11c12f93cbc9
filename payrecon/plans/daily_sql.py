"""Independent SQL statements of the jobs in ``payrecon.plans.daily`` and of the newer reports, for DuckDB.

The daily runs are rebuilt here one by one: every run deduplicates, joins and
classifies all rows that arrived until then.  See ``payrecon.plans.oracle_sql``
for the common table expressions.
"""

from __future__ import annotations

from payrecon.plans.oracle_sql import _DUE, _REC_COLS, PAYMENT_CTES, PROGRESS_CTES, RECONCILE_CTES, STREAM_RUN_METRICS_SQL
from payrecon.plans.oracle_sql import _dec, _outcome, _ts

_FILE_DAY = """coalesce(list_filter(list_transform(regexp_extract_all(source_file, '_([0-9]{8})_', 1),
  lambda d: CAST(try_strptime(d, '%Y%m%d') AS DATE)), lambda d: d IS NOT NULL)[1], DATE '1970-01-01')"""
_MESSAGE_DAY = 'CAST("timestamp" AS DATE)'
_STALE = "initiated_timestamp < CAST(run_day AS TIMESTAMP)"

DAILY_CTES = f"""{RECONCILE_CTES},
runs AS (SELECT DISTINCT run_day FROM (SELECT {_MESSAGE_DAY} AS run_day FROM msg
                                       UNION ALL SELECT {_FILE_DAY} FROM settlement_rows)),
day_payments AS (
  SELECT * FROM runs JOIN standardized ON {_MESSAGE_DAY} <= run_day
  QUALIFY row_number() OVER (PARTITION BY run_day, txn_id ORDER BY "timestamp", "partition", "offset", topic) = 1),
day_settlements AS (
  SELECT * FROM runs JOIN st_valid ON {_FILE_DAY} <= run_day
  QUALIFY row_number() OVER (PARTITION BY run_day, txn_id ORDER BY source_file, line_no, rrn NULLS FIRST,
    settlement_amount NULLS FIRST, settlement_status NULLS FIRST, settlement_date NULLS FIRST,
    settled_timestamp NULLS FIRST) = 1),
day_joined AS (
  SELECT coalesce(p.run_day, s.run_day) AS run_day, p.txn_id AS upi_txn_id, s.txn_id AS settlement_txn_id,
         p.rrn AS upi_trans_rrn, s.rrn AS settlement_rrn, p.amount AS upi_trans_amount, s.settlement_amount, p.status,
         s.settlement_status, p.initiated_timestamp, s.settlement_date, s.settled_timestamp
  FROM (SELECT * FROM day_payments WHERE status IN ('PENDING', 'SUCCESS')) p
  FULL OUTER JOIN day_settlements s ON p.txn_id = s.txn_id AND p.run_day = s.run_day),
day_rec AS (
  SELECT *, CASE WHEN reconciliation LIKE '%RECONCILED%' THEN 0 ELSE 1 END AS flag,
         coalesce(upi_txn_id, settlement_txn_id) AS txn_id, dense_rank() OVER (ORDER BY run_day) AS run_no
  FROM (SELECT *, {_outcome(_STALE, f"{_DUE} >= settlement_date", f"{_DUE} > run_day + 1", _STALE)} AS reconciliation
        FROM day_joined)),
day_steps AS (
  SELECT now.*, ago.txn_id IS NULL AS is_new, ago.reconciliation AS previous_outcome,
         ago.txn_id IS NULL OR {" OR ".join(f"now.{x.strip()} IS DISTINCT FROM ago.{x.strip()}" for x in _REC_COLS.split(","))}
           AS is_changed
  FROM day_rec now LEFT JOIN day_rec ago ON ago.txn_id = now.txn_id AND ago.run_no = now.run_no - 1)"""

DAILY_RUN_METRICS_SQL = f"""WITH {DAILY_CTES},
m AS (SELECT {_MESSAGE_DAY} AS run_day, count(*) AS txn_bronze_count,
             count(*) FILTER (WHERE NOT is_valid) AS txn_silver_reject_count FROM checked GROUP BY 1),
ms AS (SELECT {_MESSAGE_DAY} AS run_day, count(*) AS txn_silver_count FROM pay_silver GROUP BY 1),
s AS (SELECT {_FILE_DAY} AS run_day, count(*) AS settlement_bronze_count, count(_rescued_data) AS settlement_rescued_count,
             count(*) FILTER (WHERE NOT is_valid) AS settlement_silver_rejected_count FROM st_checked GROUP BY 1),
ss AS (SELECT {_FILE_DAY} AS run_day, count(*) AS settlement_silver_count FROM st_silver GROUP BY 1),
g AS (SELECT run_day, count(*) AS gold_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY UNSETTLED SUCCESS') AS gold_discrep_unsettled_success_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY STALE PENDING') AS gold_discrep_stale_pending_count,
             count(*) FILTER (WHERE reconciliation = 'ORPHAN RECORD') AS orphan_record_count FROM day_rec GROUP BY 1),
t AS (SELECT * REPLACE ({", ".join(f"coalesce({x}, 0) AS {x}" for x in (
    "txn_bronze_count", "txn_silver_reject_count", "txn_silver_count", "settlement_bronze_count", "settlement_rescued_count",
    "settlement_silver_rejected_count", "settlement_silver_count", "gold_count", "gold_discrep_unsettled_success_count",
    "gold_discrep_stale_pending_count", "orphan_record_count"))})
      FROM runs LEFT JOIN m USING (run_day) LEFT JOIN ms USING (run_day) LEFT JOIN s USING (run_day)
      LEFT JOIN ss USING (run_day) LEFT JOIN g USING (run_day))
SELECT strftime(run_day, '%Y-%m-%d') AS run_id, CAST(run_day + 1 AS TIMESTAMP) AS run_date, * EXCLUDE (run_day),
       coalesce(txn_silver_reject_count / nullif(txn_bronze_count, 0), 0.0) AS txn_rejection_rate,
       coalesce(settlement_silver_rejected_count / nullif(settlement_bronze_count, 0), 0.0) AS settlement_rejection_rate,
       coalesce((gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count + orphan_record_count)
                / nullif(gold_count, 0), 0.0) AS discrepancy_rate
FROM t"""

OUTCOME_TRANSITIONS_SQL = f"""WITH {DAILY_CTES}
SELECT strftime(run_day, '%Y-%m-%d') AS run_id, previous_outcome, reconciliation AS outcome, count(*) AS n,
       CAST(sum(upi_trans_amount) AS DECIMAL(20,2)) AS payment_amount,
       CAST(sum(settlement_amount) AS DECIMAL(20,2)) AS settlement_amount
FROM day_steps GROUP BY ALL"""

RECORD_CHANGES_SQL = f"""WITH {DAILY_CTES}
SELECT strftime(run_day, '%Y-%m-%d') AS run_id, txn_id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
       previous_outcome, {_REC_COLS}
FROM day_steps WHERE is_changed"""

OUTCOMES_BY_RUN_SQL = f"""WITH {DAILY_CTES},
r AS (SELECT coalesce({_MESSAGE_DAY}, {_FILE_DAY}) AS run_day, reconciliation
      FROM rec LEFT JOIN pay_silver p ON p.txn_id = upi_txn_id
      LEFT JOIN st_silver s ON s.txn_id = settlement_txn_id AND upi_txn_id IS NULL),
c AS (SELECT run_day, count(reconciliation) AS run_gold_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY UNSETTLED SUCCESS') AS gold_discrep_unsettled_success_count,
             count(*) FILTER (WHERE reconciliation = 'DISCREPANCY STALE PENDING') AS gold_discrep_stale_pending_count,
             count(*) FILTER (WHERE reconciliation = 'ORPHAN RECORD') AS orphan_record_count
      FROM runs LEFT JOIN r USING (run_day) GROUP BY 1)
SELECT strftime(run_day, '%Y-%m-%d') AS run_id, * EXCLUDE (run_day),
       coalesce((gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count + orphan_record_count)
                / nullif(run_gold_count, 0), 0.0) AS discrepancy_rate FROM c"""

STATUS_PERIODS_SQL = f"""WITH {PAYMENT_CTES},
m AS (SELECT DISTINCT txn_id, "timestamp", "partition", "offset", topic, status FROM standardized),
o AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w IS DISTINCT FROM status AS starts FROM m
      WINDOW w AS (PARTITION BY txn_id ORDER BY "timestamp", "partition", "offset", topic)),
p AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY txn_id ORDER BY n) AS period FROM o),
g AS (SELECT txn_id, period, any_value(status) AS status, min("timestamp") AS valid_from, count(*) AS messages
      FROM p GROUP BY txn_id, period)
SELECT *, lead(valid_from) OVER (PARTITION BY txn_id ORDER BY period) AS valid_to FROM g"""

RECOVERED_PAIRS_SQL = f"""WITH {RECONCILE_CTES}
SELECT p.upi_txn_id, s.settlement_txn_id, s.settlement_rrn AS rrn, p.reconciliation, s.settlement_status,
       p.upi_trans_amount, s.settlement_amount, s.settlement_amount - p.upi_trans_amount AS amount_diff,
       count(*) OVER (PARTITION BY p.upi_txn_id) > 1 OR count(*) OVER (PARTITION BY s.settlement_txn_id) > 1 AS ambiguous
FROM rec p JOIN rec s ON p.upi_trans_rrn = s.settlement_rrn
WHERE p.settlement_txn_id IS NULL AND s.reconciliation = 'ORPHAN RECORD'"""

BANK_POSITIONS_SQL = f"""WITH {RECONCILE_CTES},
d AS (SELECT upi_txn_id, settlement_date, settlement_amount, payer_bank, payee_bank FROM rec
      WHERE upi_txn_id IS NOT NULL AND settlement_status = 'SETTLED'),
e AS (SELECT upi_txn_id, settlement_date, payer_bank AS bank, settlement_amount AS paid, 0 AS received FROM d
      UNION ALL SELECT upi_txn_id, settlement_date, payee_bank, 0, settlement_amount FROM d)
SELECT settlement_date, bank, count(DISTINCT upi_txn_id) AS payments, sum(paid) AS paid, sum(received) AS received,
       sum(received) - sum(paid) AS net_position
FROM e GROUP BY settlement_date, bank"""

PAYEE_STATEMENTS_SQL = f"""WITH {RECONCILE_CTES}
SELECT payee_vpa, row_number() OVER w AS entry, upi_txn_id AS txn_id, settled_timestamp, settlement_amount AS amount,
       sum(settlement_amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
FROM rec WHERE upi_txn_id IS NOT NULL AND settlement_status = 'SETTLED'
WINDOW w AS (PARTITION BY payee_vpa ORDER BY settled_timestamp, upi_txn_id)"""

_CORRECTED = RECONCILE_CTES[RECONCILE_CTES.index("joined AS"):].replace("joined", "new_joined").replace(
    "rec AS", "new_rec AS").replace("pay_silver", "last_payments").replace("st_silver", "last_settlements")
LATE_CORRECTIONS_SQL = f"""WITH {RECONCILE_CTES},
last_payments AS (
  SELECT * FROM standardized
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) = 1),
raw_lines AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.txn_id, v.source_file, v.line_no ORDER BY r.rrn NULLS FIRST,
      r.settlement_amount NULLS FIRST, r.settlement_status NULLS FIRST, r.settlement_date NULLS FIRST,
      r.settled_timestamp NULLS FIRST) AS nth
  FROM st_valid v JOIN settlement_rows r ON r.txn_id = v.txn_id AND r.source_file = v.source_file AND r.line_no = v.line_no
    AND r.rrn = v.rrn AND upper(r.settlement_status) = v.settlement_status AND {_dec("r.settlement_amount")} = v.settlement_amount
    AND {_ts("r.settled_timestamp")} = v.settled_timestamp),
last_settlements AS (
  SELECT * FROM raw_lines WHERE nth = 1
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file DESC, line_no DESC) = 1),
{_CORRECTED},
ids AS (SELECT txn_id FROM last_payments UNION SELECT txn_id FROM last_settlements)
SELECT txn_id, old.reconciliation AS previous_outcome, new.reconciliation AS outcome, p.status, s.settlement_status
FROM ids LEFT JOIN rec old ON coalesce(old.upi_txn_id, old.settlement_txn_id) = txn_id
LEFT JOIN new_rec new ON coalesce(new.upi_txn_id, new.settlement_txn_id) = txn_id
LEFT JOIN last_payments p USING (txn_id) LEFT JOIN last_settlements s USING (txn_id)
WHERE old.reconciliation IS DISTINCT FROM new.reconciliation"""

_GROUPED = r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?"


def _ungrouped(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_GROUPED}') THEN replace({col}, ',', '') ELSE {col} END"


RELEASED_ROWS_SQL = f"""WITH {RECONCILE_CTES},
fixed AS (
  SELECT p.* REPLACE (upper(trim(p.status)) AS status, upper(trim(p.channel)) AS channel, upper(trim(p.txn_type)) AS txn_type,
      {_dec("(" + _ungrouped("p.amount") + ")")} AS amount,
      coalesce({_ts("p.initiated_timestamp")}, CASE WHEN regexp_full_match(p.initiated_timestamp, '../../.... ..:..')
        THEN try_strptime(p.initiated_timestamp, '%d/%m/%Y %H:%M') END) AS initiated_timestamp)
  FROM parsed p LEFT JOIN (SELECT DISTINCT topic, "partition", "offset" FROM checked WHERE is_valid) v USING (topic, "partition", "offset")
  WHERE v.topic IS NULL),
new_paid AS (
  SELECT * FROM fixed
  WHERE rrn IS NOT NULL AND initiated_timestamp IS NOT NULL AND (status = 'PENDING' OR npci_response_code IS NOT NULL)
    AND amount > 0 AND amount < 100000 AND status IN ('SUCCESS', 'FAILED', 'PENDING') AND channel IN ('APP', 'QR', 'COLLECT')
    AND txn_type IN ('P2P', 'P2M') AND txn_id IS NOT NULL AND txn_id NOT IN (SELECT txn_id FROM pay_silver)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY "timestamp", "partition", "offset", topic) = 1),
st_fixed AS (
  SELECT txn_id, rrn, {_dec("(" + _ungrouped("settlement_amount") + ")")} AS settlement_amount,
         upper(trim(settlement_status)) AS settlement_status,
         CASE WHEN regexp_full_match(settlement_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(settlement_date AS DATE) END
           AS settlement_date, {_ts("settled_timestamp")} AS settled_timestamp, source_file, line_no,
         row_number() OVER (ORDER BY rrn NULLS FIRST, settlement_rows.settlement_amount NULLS FIRST,
           settlement_rows.settlement_status NULLS FIRST, settlement_rows.settlement_date NULLS FIRST,
           settlement_rows.settled_timestamp NULLS FIRST) AS place
  FROM settlement_rows),
new_settled AS (
  SELECT * FROM st_fixed
  WHERE txn_id IS NOT NULL AND rrn IS NOT NULL AND settled_timestamp IS NOT NULL AND settlement_amount > 0
    AND settlement_amount < 100000 AND settlement_status IN ('SETTLED', 'PENDING') AND txn_id NOT IN (SELECT txn_id FROM st_silver)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, line_no, place) = 1),
last_payments AS (SELECT txn_id, rrn, amount, status, initiated_timestamp, payee_vpa, payer_bank, payee_bank FROM pay_silver
  UNION ALL SELECT txn_id, rrn, amount, status, initiated_timestamp, payee_vpa, payer_bank, payee_bank FROM new_paid),
last_settlements AS (SELECT txn_id, rrn, settlement_amount, settlement_status, settlement_date, settled_timestamp FROM st_silver
  UNION ALL SELECT txn_id, rrn, settlement_amount, settlement_status, settlement_date, settled_timestamp FROM new_settled),
{_CORRECTED}
SELECT txn_id, txn_id IN (SELECT txn_id FROM new_paid) AS payment_released,
       txn_id IN (SELECT txn_id FROM new_settled) AS settlement_released, old.reconciliation AS previous_outcome,
       new.reconciliation AS outcome
FROM (SELECT txn_id FROM new_paid UNION SELECT txn_id FROM new_settled)
LEFT JOIN rec old ON coalesce(old.upi_txn_id, old.settlement_txn_id) = txn_id
LEFT JOIN new_rec new ON coalesce(new.upi_txn_id, new.settlement_txn_id) = txn_id"""

_FILLED = ["run_date", "txn_bronze_count", "settlement_bronze_count", "txn_silver_count", "settlement_silver_count",
           "txn_silver_reject_count", "txn_rejection_rate", "bronze_duration", "silver_duration", "total_duration"]
METRIC_BACKFILL_SQL = f"""WITH counts AS ({STREAM_RUN_METRICS_SQL}), {PROGRESS_CTES},
x AS (SELECT job_run_id AS run_id,
             sum(CASE WHEN name = 'quarantine_query' THEN sink.num_output_rows ELSE 0 END) AS rejected,
             bool_or(name = 'quarantine_query' AND coalesce(sink.num_output_rows < 0, true)) AS unknown,
             epoch_us(max("timestamp") FILTER (WHERE b)) - epoch_us(min("timestamp") FILTER (WHERE b)) AS bronze,
             epoch_us(max("timestamp") FILTER (WHERE NOT b)) - epoch_us(min("timestamp") FILTER (WHERE NOT b)) AS silver
      FROM (SELECT *, coalesce(name IN ('transactions_bronze', 'bronze_s3_unload'), false) AS b FROM pr) GROUP BY job_run_id),
f AS (SELECT c.* EXCLUDE (settlement_silver_rejected_count, settlement_rejection_rate),
             CASE WHEN NOT unknown THEN rejected END AS txn_silver_reject_count,
             CASE WHEN txn_bronze_count = 0 THEN 0 WHEN NOT unknown THEN rejected / txn_bronze_count END AS txn_rejection_rate,
             bronze / 1e6 AS bronze_duration, silver / 1e6 AS silver_duration,
             CASE WHEN bronze IS NOT NULL OR silver IS NOT NULL THEN (coalesce(bronze, 0) + coalesce(silver, 0)) / 1e6 END
               AS total_duration
      FROM counts c JOIN x USING (run_id))
SELECT coalesce(r.run_id, f.run_id) AS run_id, coalesce(r.pipeline_id, 'stream-backfill') AS pipeline_id,
       {", ".join(f"coalesce(r.{x}, f.{x}) AS {x}" for x in _FILLED)},
       r.* EXCLUDE (run_id, pipeline_id, {", ".join(_FILLED)})
FROM run_metrics r FULL JOIN f ON f.run_id = r.run_id"""
