"""Streaming runs on made-up message files and settlement CSV files landing between runs."""

import os
import uuid
from datetime import datetime, timedelta, timezone

from payrecon.plans import batch
from payrecon.sources import tables
from payrecon.streaming import cycle, queries
from payrecon.streaming.dedup import append_first_arrivals, batch_log, read_first_arrivals
from tests.rows import messages, payload

UTC = timezone.utc
AS_OF = datetime(2024, 1, 31, 12, 0, tzinfo=UTC)
HEADER = "txn_id,rrn,settlement_amount,settlement_status,settlement_date,settled_timestamp\n"


def _land_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


def _land_messages(spark, folder, values, start):
    messages(spark, values, start=start).write.parquet(f"{folder}/m-{uuid.uuid4().hex[:8]}")


def test_incremental_runs_resume_and_drop_late_rows(spark):
    root = tables.new_workspace(spark, "test-stream")
    msgs, landing = f"{root}/in/messages", f"{root}/in/settlements"
    os.makedirs(landing, exist_ok=True)
    layout = cycle.PipelineLayout(f"{root}/pipeline")
    inputs = cycle.Inputs(settlement_landing=landing, message_files=msgs)
    t1 = datetime(2024, 1, 30, 10, 0, tzinfo=UTC)
    _land_messages(spark, msgs, [
        payload(txn_id="A", status="PENDING", code=None, initiated="2024-01-30T10:00:00Z"),
        payload(txn_id="A", status="SUCCESS", initiated="2024-01-30T10:00:00Z"),
        payload(txn_id="B", initiated="2024-01-30T10:05:00Z"),
        payload(txn_id="C", amount="x"),
    ], t1)
    _land_csv(landing, "s_0001.csv", ["A,RA,100.00,SETTLED,2024-01-30,2024-01-30T11:00:00Z",
                                      'B,RB,"1,000.00",SETTLED,2024-01-30,2024-01-30T11:00:00Z',
                                      "Z,RZ,5.00,PENDING,2024-01-30,2024-01-30T11:00:00Z"])
    cycle.run_incremental(spark, inputs, layout, AS_OF, job_run_id="r1")
    silver = {r.txn_id: r for r in queries.read_appended(spark, layout.table("payments_silver")).collect()}
    assert set(silver) == {"A", "B"} and silver["A"].status == "PENDING"
    assert spark.read.parquet(layout.table("payments_quarantine")).count() == 1
    assert spark.read.parquet(layout.table("payments_bronze")).count() == 4

    # Second run: A again (still in state), a row far behind the watermark, a new id, a new file.
    _land_messages(spark, msgs, [
        payload(txn_id="A", initiated="2024-01-30T11:00:00Z"),
        payload(txn_id="D", initiated="2024-01-30T12:00:00Z"),
        payload(txn_id="OLD", initiated="2024-01-28T12:00:00Z"),
    ], t1 + timedelta(hours=3))
    _land_csv(landing, "s_0002.csv", ["D,RD,7.00,SETTLED,2024-01-30,2024-01-30T12:30:00Z"])
    cycle.run_incremental(spark, inputs, layout, AS_OF, job_run_id="r2")
    silver = {r.txn_id for r in queries.read_appended(spark, layout.table("payments_silver")).collect()}
    assert silver == {"A", "B", "D"}
    assert spark.read.parquet(layout.table("payments_bronze")).count() == 7
    rec = {(r.upi_txn_id or r.settlement_txn_id): r.reconciliation
           for r in tables.read_table(spark, layout.table("reconciled")).collect()}
    assert rec["A"] == "SETTLED RECONCILED" and rec["D"] == "RECONCILED"
    assert rec["B"] == "DISCREPANCY UNSETTLED SUCCESS" and rec["Z"] == "ORPHAN RECORD"

    progress = spark.read.parquet(layout.table("stream_progress"))
    drops = progress.filter("name = 'payments_silver' AND job_run_id = 'r2'").selectExpr(
        "aggregate(state_operators, 0L, (a, o) -> a + coalesce(o.num_rows_dropped_by_watermark, 0L)) AS d")
    assert sum(r.d for r in drops.collect()) == 1
    marks = progress.filter("name = 'payments_silver' AND job_run_id = 'r2'").select("watermark").distinct()
    assert [r.watermark for r in marks.collect()] == ["2024-01-30T09:45:00.000Z"]

    # Third run with no new input adds nothing and keeps the reconciled rows.
    before = sorted(map(tuple, tables.read_table(spark, layout.table("reconciled")).drop("ingested_time",
                    "upi_bronze_ingestion_time", "silver_processed_timestamp").collect()), key=str)
    cycle.run_incremental(spark, inputs, layout, AS_OF, job_run_id="r3")
    assert spark.read.parquet(layout.table("payments_bronze")).count() == 7
    after = sorted(map(tuple, tables.read_table(spark, layout.table("reconciled")).drop("ingested_time",
                   "upi_bronze_ingestion_time", "silver_processed_timestamp").collect()), key=str)
    assert before == after

    counts = {r.run_id: r for r in cycle.run_counts(spark, layout).collect()}
    assert set(counts) == {"r1", "r2", "r3"}
    assert (counts["r1"].txn_bronze_count, counts["r1"].txn_silver_reject_count) == (4, 1)
    assert counts["r1"].settlement_bronze_count == 3 and counts["r1"].settlement_rescued_count == 1
    assert counts["r1"].settlement_silver_rejected_count == 1
    assert counts["r2"].txn_bronze_count == 3 and counts["r2"].settlement_bronze_count == 1
    assert (counts["r3"].txn_bronze_count, counts["r3"].txn_rejection_rate) == (0, 0.0)


def test_single_batch_run_equals_batch_job(spark):
    root = tables.new_workspace(spark, "test-stream-batch")
    msgs, landing = f"{root}/in/messages", f"{root}/in/settlements"
    values = [payload(txn_id=f"T{i % 7}", status=("PENDING" if i % 3 else "SUCCESS"), code="00",
                      initiated=f"2024-01-30T0{i % 10}:00:00Z") for i in range(40)]
    _land_messages(spark, msgs, values, datetime(2024, 1, 30, 10, 0, tzinfo=UTC))
    _land_csv(landing, "a.csv", [f"T{i},R,10.00,{'PENDING' if i % 2 else 'SETTLED'},2024-01-30,"
                                 f"2024-01-30T11:00:00Z" for i in range(5)])
    _land_csv(landing, "a_r1.csv", [f"T{i},R,10.00,SETTLED,2024-01-30,2024-01-30T12:00:00Z" for i in range(5)])
    layout = cycle.PipelineLayout(f"{root}/pipeline")
    paths = cycle.run_incremental(spark, cycle.Inputs(settlement_landing=landing, message_files=msgs), layout, AS_OF)
    streamed = tables.read_table(spark, paths["reconciled"]).select("upi_txn_id", "settlement_txn_id", "status",
                                                              "settlement_status", "reconciliation")
    p = batch.payment_tables(spark.read.option("recursiveFileLookup", "true").parquet(msgs), AS_OF)
    from payrecon.sources.files import read_csv_folder
    from pyspark.sql import functions as F
    rows = read_csv_folder(spark, landing, ["txn_id", "rrn", "settlement_amount", "settlement_status",
                                            "settlement_date", "settled_timestamp"])
    rows = rows.withColumn("source_file", F.col("_metadata.file_name")).withColumn("line_no", F.lit(0))
    s = batch.settlement_tables(rows)
    expected = batch.reconciled(p.silver, s.silver, AS_OF).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_run_without_any_settlement_file(spark):
    root = tables.new_workspace(spark, "test-no-settlements")
    os.makedirs(f"{root}/settlements")
    _land_messages(spark, f"{root}/messages", [payload(txn_id="A")], datetime(2024, 1, 30, 10, 0, tzinfo=UTC))
    inputs = cycle.Inputs(settlement_landing=f"{root}/settlements", message_files=f"{root}/messages")
    paths = cycle.run_incremental(spark, inputs, cycle.PipelineLayout(f"{root}/pipeline"), AS_OF)
    found = tables.read_table(spark, paths["reconciled"]).collect()
    assert [(r.upi_txn_id, r.reconciliation) for r in found] == [("A", "DISCREPANCY UNSETTLED SUCCESS")]


def test_new_checkpoint_on_an_old_settlement_table_loses_no_file(spark):
    root = tables.new_workspace(spark, "test-checkpoint")
    table = f"{root}/bronze"
    for run in ("first", "second"):
        _land_csv(f"{root}/{run}", "s.csv", [f"{run},R,1.00,SETTLED,2024-01-30,2024-01-30T11:00:00Z"])
        queries.settlement_bronze_stream(spark, f"{root}/{run}", table, f"{root}/checkpoint-{run}").awaitTermination()
    rows = queries.read_appended(spark, table, queries.SETTLEMENT_BRONZE_SCHEMA).collect()
    assert sorted(r.txn_id for r in rows) == ["first", "second"]


def test_stream_dedup_does_not_depend_on_the_session_time_zone(spark):
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        root = tables.new_workspace(spark, "test-zone")
        rows = spark.sql("SELECT id % 2 AS id, timestamp_seconds(1706608800 + id) AS at FROM range(6)")
        rows.write.parquet(f"{root}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{root}/in")
        queries.first_arrival_stream(stream, f"{root}/out", f"{root}/checkpoint", "zone", "id", "at", 1200,
                                     ["at"]).awaitTermination()
        found = queries.read_appended(spark, f"{root}/out").selectExpr("id", "unix_seconds(at) AS at").collect()
        assert sorted(map(tuple, found)) == [(0, 1706608800), (1, 1706608801)]


def test_first_arrivals_over_batches_and_a_replay(spark):
    path = f"{tables.new_workspace(spark, 'test-first')}/silver"

    def add(folder, *rows):
        batch = spark.createDataFrame(rows, "id string, minute long, n long").selectExpr(
            "id", "timestamp_seconds(1706608800 + 60 * minute) AS at", "n")
        append_first_arrivals(batch, path, folder, "id", "at", 20 * 60, ["n"])
        return sorted((r.id, r.n) for r in queries.read_appended(spark, path).collect())

    first = [("a", 1), ("b", 3), ("none", 4)]
    assert add("q/b0", ("a", 0, 2), ("a", 1, 1), ("b", 30, 3), ("none", None, 4)) == first
    # The watermark is now at minute 10: "late" lies on it, and "a" is remembered until it reaches minute 21.
    again = [("a", 25, 5), ("late", 10, 6), ("c", 41, 7), ("b", 45, 8)]
    assert add("q/b1", *again) == sorted([*first, ("c", 7)])
    assert add("q/b1", *again) == sorted([*first, ("c", 7)])
    # At minute 25 "a" is forgotten, "b" is not.
    assert add("q/b2", ("a", 46, 9), ("b", 46, 10)) == sorted([*first, ("c", 7), ("a", 9)])
    assert {r.folder: r.late_rows for r in batch_log(spark, path).collect()} == {"q/b0": 0, "q/b1": 1, "q/b2": 0}
    # An old micro-batch replayed after newer ones adds nothing, and the first folder is no longer needed.
    assert add("q/b0", ("new", 60, 11)) == sorted([*first, ("c", 7), ("a", 9)])
    assert add("q/b3", ("d", 90, 12)) == sorted([*first, ("c", 7), ("a", 9), ("d", 12)])
    assert add("q/b4", ("e", 91, 13)) == sorted([*first, ("c", 7), ("a", 9), ("d", 12), ("e", 13)])
    last = batch_log(spark, path, newest=1).first()
    assert (last.folder, set(last.remembered), last.done) == ("q/b4", {"q/b3", "q/b4"}, {"q": "b4"})


def test_tables_of_first_arrivals_join_without_a_shuffle(spark):
    root = tables.new_workspace(spark, "test-it's-hashed")
    rows = spark.range(40).selectExpr("CAST(id AS string) AS id", "timestamp_seconds(1706608800 + id) AS at", "id AS n")
    for batch, part in (("q/b0", "n < 20"), ("q/b1", "n >= 20"), ("q/b2", "n > 99")):
        append_first_arrivals(rows.where(part), f"{root}/left", batch, "id", "at", 20 * 60, ["n"])
        append_first_arrivals(rows.where(f"({part}) AND n % 2 = 0"), f"{root}/right", batch, "id", "at", 20 * 60, ["n"])
    left, right = (read_first_arrivals(spark, f"{root}/{side}", rows.schema, "id") for side in ("left", "right"))
    joined = left.join(right.select("id", (right.n * 2).alias("twice")), "id", "full_outer")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.n, r.twice) for r in joined.collect()) == [(n, None if n % 2 else 2 * n) for n in range(40)]


def test_a_failed_write_does_not_block_the_next_version(spark):
    path = f"{tables.new_workspace(spark, 'test-versions')}/table"
    tables.replace_table(spark.range(1), path)
    tables.make_folder(spark, tables.version_path(path, 2))
    assert tables.read_table(spark, path).count() == 1
    tables.replace_table(spark.range(3), path)
    assert tables.read_table(spark, path).count() == 3 and tables.newest_versions(spark, path, None) == [3, 1]


def test_a_run_without_new_rows_ages_the_reconciled_records_without_a_join(spark, monkeypatch):
    root = tables.new_workspace(spark, "test-aging")
    _land_messages(spark, f"{root}/messages", [payload(txn_id="A", status="PENDING", code=None, initiated="2024-01-31T10:00:00Z")],
                   datetime(2024, 1, 31, 10, 0, tzinfo=UTC))
    _land_csv(f"{root}/settlements", "s.csv", ["Z,RZ,5.00,PENDING,2024-01-30,2024-01-30T11:00:00Z"])
    inputs = cycle.Inputs(settlement_landing=f"{root}/settlements", message_files=f"{root}/messages")
    layout, joins, join = cycle.PipelineLayout(f"{root}/pipeline"), [], batch.reconciled
    monkeypatch.setattr(batch, "reconciled", lambda *args: joins.append(1) or join(*args))

    def outcomes(as_of):
        paths = cycle.run_incremental(spark, inputs, layout, as_of)
        return {r.upi_txn_id or r.settlement_txn_id: r.reconciliation for r in tables.read_table(spark, paths["reconciled"]).collect()}

    assert outcomes(AS_OF) == {"A": "PENDING WITHIN SLA", "Z": "ORPHAN RECORD"} and len(joins) == 1
    assert outcomes(AS_OF + timedelta(days=3)) == {"A": "DISCREPANCY STALE PENDING", "Z": "ORPHAN RECORD"} and len(joins) == 1
    _land_csv(f"{root}/settlements", "t.csv", ["A,RA,100.00,SETTLED,2024-01-31,2024-01-31T11:00:00Z"])
    assert outcomes(AS_OF) == {"A": "SETTLED RECONCILED", "Z": "ORPHAN RECORD"} and len(joins) == 2
