from decimal import Decimal

from payrecon.operators import parse, quality
from tests.rows import messages, payload, settlements


def _typed(spark, values):
    return parse.type_payments(parse.parse_payments(messages(spark, values)))


def test_payment_rules_and_failed_rule_names(spark):
    values = [
        payload(amount=0), payload(amount=0.01), payload(amount=99999.99), payload(amount=100000),
        payload(amount="x"), "{broken",
        payload(status="success"), payload(channel="app"),
        payload(status="PENDING", code=None), payload(status="pending", code=None),
        payload(status=None), payload(channel=None), payload(txn_type=None), payload(amount=None),
        payload(status=" SUCCESS"),
    ]
    typed = _typed(spark, values)
    valid = {r.offset for r in quality.valid_payments(typed).collect()}
    q = {r.offset: r.failed_rules for r in quality.quarantine_payments(typed).collect()}
    assert valid == {1, 2, 6, 8}
    assert set(q) == set(range(len(values))) - valid
    assert q[0] == ["amount_range"] and q[3] == ["amount_range"]
    assert q[4] == ["amount_range", "required_fields"]
    assert q[5] == ["amount_range", "channel_value", "required_fields", "response_code", "status_value",
                    "type_value"]
    assert q[7] == ["channel_value"]
    assert q[9] == ["response_code"]
    assert q[10] == ["status_value"]
    assert q[11] == ["channel_value"] and q[12] == ["type_value"]
    assert q[13] == ["amount_range", "required_fields"]
    assert q[14] == ["status_value"]


def test_standardize_is_idempotent(spark):
    typed = _typed(spark, [payload(status="success", payer="ZÖE@QPAY", payee="Shop@UPI", txn_type="P2M")])
    once = quality.standardize_payments(quality.valid_payments(typed))
    twice = quality.standardize_payments(once)
    r = once.first()
    assert (r.status, r.payer_vpa, r.payee_vpa, r.txn_type) == ("SUCCESS", "zöe@qpay", "shop@upi", "P2M")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_settlement_rescue_and_rules(spark):
    rows = settlements(spark, [
        {"settlement_amount": "INVALID_AMOUNT"},
        {"settlement_amount": "1,204.50"},
        {"settlement_amount": " 88.10", "settlement_status": "settled"},
        {"settlement_date": "2024-02-30"},
        {"settled_timestamp": "NOT_A_TIME", "settlement_date": "15-03-2024"},
        {"settlement_status": "REJECTED"},
        {"settlement_status": None},
        {"txn_id": None, "settlement_amount": None},
    ])
    typed = quality.rescue_settlement_fields(rows)
    got = {r.line_no: r for r in typed.collect()}
    import json
    assert json.loads(got[2]._rescued_data) == {"settlement_amount": "INVALID_AMOUNT"}
    assert got[4].settlement_amount == Decimal("88.10") and got[4]._rescued_data is None
    assert json.loads(got[6]._rescued_data) == {"settlement_date": "15-03-2024",
                                                "settled_timestamp": "NOT_A_TIME"}
    assert got[9]._rescued_data is None
    valid = {r.line_no: r for r in quality.valid_settlements(typed).collect()}
    assert set(valid) == {4, 5}
    assert valid[4].settlement_status == "SETTLED" and valid[5].settlement_date is None
    q = {r.line_no: r for r in quality.quarantine_settlements(typed).collect()}
    assert set(q) == {2, 3, 6, 7, 8, 9}
    assert q[6].failed_rules == ["required_fields"]
    assert q[7].failed_rules == ["status_value"] and q[8].failed_rules == ["status_value"]
    assert q[9].failed_rules == ["amount_range", "required_fields"]
    assert q[2]._rescued_data is not None


def test_reconcilable_view_is_queryable(spark):
    from payrecon.plans import batch
    from tests.rows import AS_OF

    silver = batch.payment_tables(messages(spark, [payload(txn_id="A"), payload(txn_id="B", status="FAILED"),
                                                   payload(txn_id="C", status="PENDING")]), AS_OF).silver
    quality.register_reconcilable_view(silver, "reconcilable_test_view")
    ids = {r.txn_id for r in spark.sql("SELECT txn_id FROM reconcilable_test_view").collect()}
    assert ids == {"A", "C"}
