"""Small input tables built by tests.  All ids, addresses and amounts here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from payrecon.schemas import ENVELOPE_SCHEMA, SETTLEMENT_FIELDS

UTC = timezone.utc
AS_OF = datetime(2024, 1, 30, 12, 0, 0, tzinfo=UTC)


def payload(txn_id="T1", rrn="R1", amount=100.0, status="SUCCESS", channel="APP", txn_type="P2P",
            code="00", initiated="2024-01-30T10:00:00Z", payer="Payer@UPI", payee="Shop@upi", **extra):
    doc = {"txn_id": txn_id, "rrn": rrn, "payer_vpa": payer, "payee_vpa": payee, "payer_bank": "B1",
           "payee_bank": "B2", "amount": amount, "txn_type": txn_type, "channel": channel, "status": status,
           "npci_response_code": code, "initiated_timestamp": initiated}
    doc.update(extra)
    return json.dumps(doc)


def messages(spark, values, start=datetime(2024, 1, 30, 9, 0, tzinfo=UTC)):
    """Message envelopes with offsets and broker times rising in list order.

    ``values`` holds payload text, raw bytes or None (a tombstone).
    """
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = None
        if isinstance(v, str):
            try:
                key = (json.loads(v).get("txn_id") or "").encode("utf-8")
            except (ValueError, AttributeError):
                key = None
        rows.append((key, raw, "payments", 0, i, start.replace(second=i % 60, minute=i // 60), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def settlements(spark, rows, source_file="incoming/s_0001.csv"):
    """Settlement text rows (dicts of the six fields); line numbers start at 2 after the header."""
    out = []
    for i, r in enumerate(rows):
        full = {"txn_id": "T1", "rrn": "R1", "settlement_amount": "100.00", "settlement_status": "SETTLED",
                "settlement_date": "2024-01-30", "settled_timestamp": "2024-01-30T11:00:00Z"}
        full.update(r)
        out.append(tuple(full[c] for c in SETTLEMENT_FIELDS) + (r.get("source_file", source_file), i + 2))
    schema = ", ".join(f"{c} string" for c in SETTLEMENT_FIELDS) + ", source_file string, line_no int"
    return spark.createDataFrame(out, schema)
