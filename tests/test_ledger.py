"""The lasting reconciled table and the daily runs, over input that grows from call to call."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from payrecon.operators import daily as D
from payrecon.operators.reconcile import RECONCILED_COLUMNS
from payrecon.plans import daily, daily_sql
from payrecon.plans.ledger import Ledger, maintain_reconciled_table
from payrecon.sources import tables
from tests.compare import compare
from tests.rows import messages, payload, settlements


def stored_input(spark, payments, lines):
    folder = tables.new_workspace(spark, "test-inputs")
    payments.write.parquet(f"{folder}/payment_messages.parquet")
    lines.write.parquet(f"{folder}/settlement_rows.parquet")
    return folder


def views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("payment_messages", "settlement_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


def bag(rows):
    return Counter(tuple(row) for row in rows.collect())


@pytest.fixture(scope="module")
def corrected(spark):
    """Made-up feeds in which payments age, fail first, arrive late, and settlements are replaced by an earlier file name."""
    pay = messages(spark, [
        payload(txn_id="AGES", status="PENDING", initiated="2024-01-30T08:00:00Z"),
        payload(txn_id="MIDNIGHT", status="PENDING", initiated="2024-01-31T00:00:00Z"),
        payload(txn_id="FAILS", status="FAILED"), payload(txn_id="FAILS"), payload(txn_id="PAID"),
        payload(txn_id="PAID", status="FAILED"), payload(txn_id="LATE", initiated="2024-02-09T08:00:00Z", status="PENDING")])
    pay = pay.withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(F.element_at(
        F.array(*map(F.lit, (0, 0, 0, 1, 0, 2, 4))), F.col("offset").cast("int") + 1)))
    lines = [settlements(spark, [{"txn_id": t, "settlement_amount": a, "settlement_status": s}], f"in/{name}.csv") for t, a, s, name in (
        ("PAID", "100.00", "PENDING", "b_20240130_x"), ("PAID", "100.00", "SETTLED", "a_20240202_x"), ("PAID", "9", "SETTLED", "c_20240204_x"),
        ("FAILS", "7.00", "SETTLED", "b_20240131_x"), ("NONE", "8.00", "SETTLED", "undated"), ("AGES", "1.00", "PENDING", "b_20240205_x"))]
    rows = lines[0]
    for more in lines[1:]:
        rows = rows.union(more)
    return pay, rows


def test_runs_equal_those_rebuilt_day_by_day(spark, corrected):
    folder = stored_input(spark, *corrected)
    for job, sql in ((daily.record_daily_run_metrics, daily_sql.DAILY_RUN_METRICS_SQL),
                     (daily.reconciliation_rollforward, daily_sql.OUTCOME_TRANSITIONS_SQL),
                     (daily.outcomes_by_ingesting_run, daily_sql.OUTCOMES_BY_RUN_SQL),
                     (maintain_reconciled_table, daily_sql.RECORD_CHANGES_SQL)):
        ok, message = compare(job(spark, folder), views(folder), sql)
        assert ok, f"{job.__name__}: {message}"


def grown(corrected, spark, data_dir, name):
    """The feeds by their first days only, and then with more and more of the others."""
    pay, rows = corrected if name == "made up" else (
        spark.read.parquet(f"{data_dir}/{name}/{table}.parquet") for table in ("payment_messages", "settlement_rows"))
    ends = ("2024-01-30", "2024-01-31", "2024-02-03", "2024-12-31") if name == "made up" else ("2024-03-02", "2024-03-20", "2024-12-31")
    return [(pay.where(D.message_day() <= end), rows.where(D.file_day() <= end)) for end in ends]


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_changes_taken_in_step_by_step_equal_those_of_one_call(spark, data_dir, corrected, name):
    root = tables.new_workspace(spark, "test-ledger")
    for inputs in grown(corrected, spark, data_dir, name):
        folder = stored_input(spark, *inputs)
        log = bag(maintain_reconciled_table(spark, folder, root))
        ok, message = compare(maintain_reconciled_table(spark, folder, root), views(folder), daily_sql.RECORD_CHANGES_SQL)
        assert ok and sum(log.values()), message
    last = f"WITH {daily_sql.DAILY_CTES} SELECT * FROM day_rec WHERE run_no = (SELECT max(run_no) FROM day_rec)"
    ok, message = compare(Ledger(spark, root).records().select(*RECONCILED_COLUMNS), views(folder), last)
    assert ok, message


def test_a_call_without_new_days_reads_no_sides(spark, corrected, monkeypatch):
    root, folder = tables.new_workspace(spark, "test-ledger"), stored_input(spark, *corrected)
    first = bag(maintain_reconciled_table(spark, folder, root))
    read = []
    monkeypatch.setattr(Ledger, "_known_sides", lambda self, ids: read.append(ids))
    assert bag(maintain_reconciled_table(spark, folder, root)) == first and not read


def test_empty_feeds(spark, corrected):
    folder = stored_input(spark, *[x.limit(0) for x in corrected])
    assert maintain_reconciled_table(spark, folder).count() == 0
    assert daily.record_daily_run_metrics(spark, folder).count() == 0
    assert daily.reconciliation_rollforward(spark, folder).count() == 0
    assert daily.outcomes_by_ingesting_run(spark, folder).count() == 0
