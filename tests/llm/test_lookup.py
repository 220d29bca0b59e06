"""Skew-proof lookup against a plain left join."""

from __future__ import annotations

from berth.llm.lookup import lookup


def test_lookup_equals_left_join(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}", "x") for i in range(300)] + [(None, "hot", "n"), (5, None, "n")], "id int, k string, extra string")
    table = spark.createDataFrame([("hot", 1), ("k0", 2), ("unused", 3)], "k string, v int")
    got = lookup(rows, table, "k", "id", ways=8)
    expected = rows.join(table, "k", "left")
    assert sorted(got.columns) == sorted(expected.columns)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, got.select(*expected.columns).collect())) == sorted(map(key, expected.collect()))
    assert lookup(rows.limit(0), table, "k", "id").count() == 0
