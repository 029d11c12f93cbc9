"""The join that keeps rows of hot keys in place returns what a plain join returns."""

from payrecon.llm import hot_keys


def test_hot_and_other_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 3)
    held = {1: 50, 2: 3, 3: 2, 4: 40, 5: 1}
    rows = spark.createDataFrame([(key, i) for key, n in held.items() for i in range(n)] + [(6, 0), (None, 0)], "k long, i int")
    lookup = spark.createDataFrame([(key, n, str(key)) for key, n in held.items() if key != 3], "k long, held long, name string")
    found = hot_keys.join_counted(rows, lookup, "k", sum(held.values()))
    assert found.columns == ["k", "i", "name"]
    assert sorted(map(tuple, found.collect())) == sorted(
        (key, i, str(key)) for key, n in held.items() if key != 3 for i in range(n))
