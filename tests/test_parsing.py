from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrecon.functions import text as patterns
from payrecon.functions import date_from_text, decimal_from_text, timestamp_from_text, utf8_text
from payrecon.operators import parse
from tests.rows import AS_OF, messages, payload


@pytest.mark.parametrize("text,expected", [
    ("12.345", Decimal("12.35")), ("1e3", Decimal("1000.00")), ("-250.00", Decimal("-250.00")),
    (" 88.10", Decimal("88.10")), ("x", None), ("", None), ("NaN", None), ("12,50", None), ("INR 40", None),
    ("123456789", None), ("99999999.99", Decimal("99999999.99")), ("1.005", Decimal("1.01")), (None, None),
    ("1,204.50", None), ("INVALID_AMOUNT", None),
])
def test_decimal_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(decimal_from_text("s").alias("d")).first().d
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01T02:36:07+05:30", "2024-02-29 21:06:07"),
    ("2024-03-01T10:00:00Z", "2024-03-01 10:00:00"),
    ("2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00.123+05:30", "2024-03-01 04:30:00.123000"),
    ("12/03/2024 10:15", None), ("2024-03-01T25:00:00Z", None), ("2024-02-30T10:00:00", None),
    ("NOT_A_TIME", None), ("2024-03-01", None), (None, None),
])
def test_timestamp_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(timestamp_from_text("s").alias("t")).first().t
    assert (None if got is None else str(got)) == expected


def test_timestamp_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    df = spark.createDataFrame([("2024-03-01 10:00:00",)], "s string")
    micros = df.select(F.unix_micros(timestamp_from_text("s")).alias("u")).first().u
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1709287200 * 1_000_000


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", "2024-02-29"), ("2024-02-30", None), ("15-03-2024", None), ("2024/03/07", None),
    ("2024-3-1", None),
])
def test_date_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(date_from_text("s").alias("d")).first().d
    assert (None if got is None else got.isoformat()) == expected


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ab\xffc"),), (bytearray("zö".encode()),), (None,)], "b binary")
    assert [r.s for r in df.select(utf8_text("b").alias("s")).collect()] == ["ab�c", "zö", None]


def test_payload_parsing_keeps_every_row(spark):
    values = [
        payload(),
        payload(amount="12.50", payer="ZÖE@QPAY", remark="x" * 5000),
        '{"txn_id": "T3", "rrn": ',                # truncated
        "[1, 2]",                                  # not an object
        None,                                      # tombstone
        '{"txn_id": "T4", "Status": "SUCCESS", "amount": {"v": 1}, "status": true}',
    ]
    out = parse.parse_payments(messages(spark, values)).orderBy("offset").collect()
    assert len(out) == 6
    assert out[0].amount == "100.0" and out[0].status == "SUCCESS"
    assert out[1].amount == "12.50" and out[1].payer_vpa == "ZÖE@QPAY"
    assert all(getattr(out[i], f) is None for i in (2, 3, 4) for f in ("txn_id", "amount", "status"))
    assert out[5].status == "true" and out[5].amount == '{"v":1}'
    assert out[4].key is None and out[0].key == "T1"


def test_late_flag_boundaries(spark):
    values = [payload(initiated="2024-01-30T11:58:00Z"), payload(initiated="2024-01-30T11:57:59Z"),
              payload(initiated=None), payload(initiated="2024-01-30T13:00:00Z")]
    typed = parse.type_payments(parse.parse_payments(messages(spark, values)))
    flags = [r.late_flag for r in parse.flag_late(typed, AS_OF).orderBy("offset").collect()]
    assert flags == [0, 1, 0, 0]


def test_time_parts_are_utc_text(spark):
    typed = parse.type_payments(parse.parse_payments(messages(spark, [payload(initiated="2024-03-01T02:36:07+05:30"),
                                                                      payload(initiated="bad")])))
    rows = parse.add_time_parts(typed).orderBy("offset").collect()
    assert (rows[0].txn_date, rows[0].txn_hour) == ("2024-02-29", "21")
    assert (rows[1].txn_date, rows[1].txn_hour) == (None, None)


def test_a_final_line_break_makes_text_invalid(spark):
    row = spark.range(1).select(decimal_from_text(F.lit("12.50\n")).alias("number")).first()
    assert spark.range(1).where(F.lit("2024-01-30\n").rlike(patterns.DATE_PATTERN)).count() == 0
    assert spark.range(1).where(F.lit("2024-01-30T10:00:00Z\n").rlike(patterns.TIMESTAMP_PATTERN)).count() == 0
    assert row.number is None


@pytest.mark.parametrize("text,amount", [
    ("{'amount': 1}", None), ('{"amount": 1} x', None), ('{"amount": 1}}', None), ('{"amount": 1}, null', None),
    ('{"amount": 1} {"amount": 2}', None), ('[{"amount": 1}]', None), ('{"amount": 1', None), ("", None), (None, None),
    ('{"amount": 0.12345678901234567890}', "0.1234567890123456789"), ('{"amount": 12345678901234567890}', "12345678901234567890"),
    ('{"amount": "a\'b", "more": {"x": [1, "}"]}}', "a'b"), ('{"amount": null}', None), (' {"amount": 5}\n', "5"),
])
def test_payloads_are_parsed_strictly_and_numbers_keep_their_value(spark, text, amount):
    # A valid payload comes first, as a row must not take over the values of the one before.
    rows = parse.parse_payments(messages(spark, [payload(amount=77), text]).coalesce(1)).orderBy("offset").collect()
    assert [r.amount for r in rows] == ["77", amount]
