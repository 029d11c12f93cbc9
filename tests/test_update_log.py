"""The event log that pipeline updates write, over message and settlement files made up for the test."""

import os

import pytest

from payrecon.operators import metrics
from payrecon.plans.scheduled import logged_updates, scheduled_run
from payrecon.schemas import FLOW_LAYERS
from payrecon.sources import tables
from payrecon.streaming import cycle
from payrecon.streaming.events import EVENT_SCHEMA, read_events
from tests.rows import AS_OF, messages, payload

HEADER = "txn_id,rrn,settlement_amount,settlement_status,settlement_date,settled_timestamp\n"


@pytest.fixture
def pipeline(spark):
    root = tables.new_workspace(spark, "test-updates")
    landing = f"{root}/in/settlements"
    os.makedirs(landing)
    with open(f"{landing}/s_0001.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "A,RA,100.00,SETTLED,2024-01-30,2024-01-30T11:00:00Z\n" + "B,RB,x,SETTLED,2024-01-30,2024-01-30T11:00:00Z\n"
                + "Z,RZ,5.00,SETTLED,2024-01-30,2024-01-30T11:00:00Z\n")
    sent = [payload(txn_id="A"), payload(txn_id="A"), payload(txn_id="B"), payload(txn_id="F", status="FAILED"), "not json"]
    messages(spark, sent).write.parquet(f"{root}/in/messages/m-0001")
    return cycle.Inputs(settlement_landing=landing, message_files=f"{root}/in/messages"), cycle.PipelineLayout(f"{root}/pipeline")


def test_every_flow_logs_the_rows_it_wrote(spark, pipeline):
    rows = logged_updates(spark, *pipeline, as_of=AS_OF).collect()
    first = {"payments_bronze": 5, "payments_inflated": 5, "payments_quarantine": 1, "payments_silver": 3, "settlements_bronze": 3,
             "settlements_quarantine": 1, "settlements_silver": 2, "reconciled": 3}
    assert set(first) == set(FLOW_LAYERS)
    assert {r.flow: r.num_output_rows for r in rows if r.update_number == 1} == first
    assert {r.flow: r.num_output_rows for r in rows if r.update_number == 2} == dict.fromkeys(first, 0) | {"reconciled": 3}
    assert all(r.first_event <= r.last_event for r in rows)
    recorded = tables.read_table(spark, pipeline[1].table("run_metrics")).collect()
    assert sorted(r.txn_bronze_count for r in recorded) == [0, 5] and {r.gold_count for r in recorded} == {3}


def test_the_scheduled_job_measures_its_own_update(spark, pipeline):
    inputs, layout = pipeline
    scheduled_run(spark, inputs, layout, spark.createDataFrame([], EVENT_SCHEMA), as_of=AS_OF).collect()
    own = tables.read_table(spark, layout.table("run_metrics")).first()
    assert (own.txn_bronze_count, own.txn_silver_reject_count, own.gold_count) == (5, 1, 3)


def test_a_failed_update_is_logged(spark, pipeline, monkeypatch):
    monkeypatch.setattr(cycle.tables, "refresh_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cycle.run_incremental(spark, *pipeline, AS_OF, job_run_id="bad")
    outcome = metrics.update_outcomes(read_events(spark, pipeline[1].table("events"))).first()
    assert (outcome.update_id, outcome.final_state, outcome.errors) == ("bad", "FAILED", 1)
