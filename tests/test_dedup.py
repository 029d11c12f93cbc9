from pyspark.sql import functions as F

from payrecon.operators.dedup import (
    dedup_payments,
    dedup_settlements,
    first_and_last_arrival,
    first_arrival,
    last_arrival,
)
from payrecon.plans import batch
from tests.rows import AS_OF, messages, payload, settlements


def test_first_arrival_keeps_the_first_message_even_when_later_ones_change_status(spark):
    values = [payload(txn_id="A", status="PENDING", code=None), payload(txn_id="A", status="SUCCESS"),
              payload(txn_id="B"), payload(txn_id="B")]
    silver = batch.payment_tables(messages(spark, values), AS_OF).silver
    rows = {r.txn_id: r for r in silver.collect()}
    assert rows["A"].status == "PENDING" and rows["A"].offset == 0
    assert rows["B"].offset == 2


def test_hot_key_and_idempotence(spark):
    # One id holds most rows, as a retrying client produces.
    values = [payload(txn_id="HOT", amount=1.0 + i) for i in range(300)] + [payload(txn_id=f"K{i}") for i in range(50)]
    std = batch.payment_tables(messages(spark, values), AS_OF).standardized.repartition(16)
    once = dedup_payments(std)
    twice = dedup_payments(once)
    assert once.count() == 51
    assert once.filter(F.col("txn_id") == "HOT").first().amount == 1
    assert sorted(once.collect()) == sorted(twice.collect())


def test_ties_collapse_identical_repeats(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z")], "k string, o int, v string")
    out = sorted(first_arrival(df, "k", ["o"]).collect())
    assert [tuple(r) for r in out] == [("a", 1, "x"), ("b", 5, "z")]


def test_settlement_dedup_orders_by_file_then_line(spark):
    a = settlements(spark, [{"txn_id": "S", "settlement_status": "PENDING"}], source_file="incoming/b.csv")
    b = settlements(spark, [{"txn_id": "S", "settlement_status": "SETTLED"}], source_file="incoming/a_r1.csv")
    c = settlements(spark, [{"txn_id": " S"}], source_file="incoming/c.csv")
    valid = batch.settlement_tables(a.unionByName(b).unionByName(c)).valid
    rows = {r.txn_id: r for r in dedup_settlements(valid).collect()}
    assert rows["S"].source_file == "incoming/a_r1.csv"
    assert " S" in rows


def test_first_and_last_arrival_in_one_pass(spark):
    rows = spark.createDataFrame([("a", 2, "y", 1), ("a", 1, "x", 2), ("a", 3, None, 3), ("b", 1, "z", 4), (None, 5, "n", 5)],
                                 "id string, at int, value string, n int")
    both = first_and_last_arrival(rows, "id", ["at"], ["id", "value", "n"])
    for which, alone in (("first", first_arrival), ("last", last_arrival)):
        found = both.select("id", f"{which}.*").collect()
        assert sorted(map(tuple, found), key=str) == sorted(map(tuple, alone(rows, "id", ["at"]).drop("at").collect()), key=str)
