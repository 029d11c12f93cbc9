"""Reports on small hand-written rows with results worked out by hand."""

from datetime import timedelta

from payrecon.operators import parse, reports
from tests.rows import messages, payload


def test_duplicate_messages_tell_repeated_deliveries_from_new_messages(spark):
    sent = messages(spark, [payload(txn_id="A", status="SUCCESS"), payload(txn_id="A", status="PENDING"),
                            payload(txn_id="B"), payload(txn_id="C", status=None), payload(txn_id=None),
                            payload(txn_id=None), None, "not json"])
    again = sent.where("offset in (1, 3)")
    found = {r.txn_id: r for r in reports.duplicate_messages(parse.parse_payments(sent.union(again))).collect()}
    counts = {k: (r.messages, r.distinct_messages, r.exact_repeats, r.statuses) for k, r in found.items()}
    assert counts == {"A": (3, 2, 1, ["PENDING", "SUCCESS"]), "C": (2, 1, 1, [])}
    assert found["A"].last_seen - found["A"].first_seen == timedelta(seconds=1)
    assert found["C"].last_seen == found["C"].first_seen
