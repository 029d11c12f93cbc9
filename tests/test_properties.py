"""Properties: parsers against plain Python versions, and laws over the tables."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from payrecon.functions import decimal_from_text
from payrecon.plans import batch, jobs
from payrecon.sources import tables

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not NUMBER.fullmatch(s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("100000000") else None


number_text = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,10}(\.[0-9]{1,4})?([eE][+-]?[0-9])? ?\Z"),
    st.text(alphabet="0123456789.,eE+- xINR", max_size=8),
    st.none(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_decimal_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(decimal_from_text("s").alias("d")).collect()]
    assert got == [python_decimal(t) for t in texts]


def test_laws_over_tables(spark, data_dir):
    d = f"{data_dir}/odd"
    msgs = tables.input_table(spark, d, "payment_messages")
    pay = batch.payment_tables(msgs, jobs.DEFAULT_AS_OF)
    assert pay.valid.count() + pay.quarantine.count() == msgs.count()
    assert pay.quarantine.filter("size(failed_rules) = 0").count() == 0
    st_rows = tables.input_table(spark, d, "settlement_rows")
    sts = batch.settlement_tables(st_rows)
    assert sts.valid.count() + sts.quarantine.count() == st_rows.count()
    assert pay.silver.count() == pay.silver.select("txn_id").distinct().count()
    assert pay.silver.count() == pay.standardized.select("txn_id").distinct().count()
    rec = batch.reconciled(pay.silver, sts.silver, jobs.DEFAULT_AS_OF)
    assert rec.filter("reconciliation IS NULL").count() == 0
    q = jobs.run_quality_counts(spark, d).first()
    o = jobs.run_outcome_counts(spark, d).first()
    assert 0 <= q.txn_rejection_rate <= 1 and 0 <= q.settlement_rejection_rate <= 1
    assert 0 <= o.discrepancy_rate <= 1 and o.gold_count == rec.count()
    totals = jobs.reconciliation_outcome_totals(spark, d).collect()
    assert sum(r.n for r in totals) == rec.count()


def test_frozen_baseline_stays_frozen(spark, data_dir):
    root = tables.new_workspace(spark, "test-baseline")
    first = sorted(map(tuple, jobs.freeze_baseline(spark, f"{data_dir}/sf0.001", baseline_root=root).collect()))
    again = sorted(map(tuple, jobs.freeze_baseline(spark, f"{data_dir}/odd", baseline_root=root).collect()))
    assert first == again


TIMESTAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")


def python_timestamp(text):
    from datetime import datetime, timezone

    if text is None or not TIMESTAMP.fullmatch(text):
        return None
    try:
        value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).replace(tzinfo=None)


timestamp_text = st.one_of(
    st.from_regex(r"\A2024-0[1-9]-[0-3][0-9][T ][0-2][0-9]:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
                  r"(Z|[+-]0[0-9]:[03]0)?\Z"),
    st.from_regex(r"\A[0-9]{2}/[0-9]{2}/2024 [0-9]{2}:[0-9]{2}\Z"),
    st.none(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(timestamp_text, min_size=1, max_size=40))
def test_timestamp_parser_matches_python(spark, texts):
    from payrecon.functions import timestamp_from_text

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(timestamp_from_text("s").alias("t")).collect()]
    assert got == [python_timestamp(t) for t in texts]
