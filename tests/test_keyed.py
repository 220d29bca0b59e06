"""Rows are replaced by key in published tables, and files without such keys stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from berth.session import fresh_database
from berth.sinks import keyed
from berth.sinks import tables as sinks


def _table(spark, keys, value, by_range=8):
    rows = keys.select(F.col("id"), F.lit(value).alias("value"), (F.col("id") % 2).cast("string").alias("kind"))
    return rows.repartitionByRange(by_range, "id")


def _rows(df):
    return sorted(((r.id, r.value, r.kind) for r in df.collect()), key=str)


def test_only_files_with_changed_keys_are_rewritten(spark, monkeypatch):
    name = f"{fresh_database(spark, 'keyed')}.rows"
    first = _table(spark, spark.range(800), "old").unionByName(spark.createDataFrame([(None, "old", "1")], "id long, value string, kind string"))
    sinks.publish_table(first, name, ["kind"], properties={"berth.note": "it's kept"})
    expected = {(i, "old", str(i % 2)) for i in range(800)} | {(None, "old", "1")}
    earlier = spark.table(name)  # a reader that started before

    def change(low, high, value):
        changed = spark.range(low, high)
        replaced = keyed.replace_keys(_table(spark, changed.where("id % 5 > 0"), value, 1), name, F.col("id"), changed)
        for row in [r for r in expected if r[0] is not None and low <= r[0] < high]:
            expected.remove(row)
        expected.update((i, value, str(i % 2)) for i in range(low, high) if i % 5)
        assert _rows(spark.table(name)) == sorted(expected, key=str)
        return replaced

    # Eight ranges in two folders each: twenty neighbouring keys are in one range or two.
    assert 2 <= change(10, 30, "new") <= 4
    rewritten = spark.table(sinks.current_version(spark, name)[1]).count()
    assert rewritten < 250 and earlier.count() == 801
    assert change(20, 40, "newer") >= 2
    assert change(5000, 5010, "added") == 0
    assert sinks.superseded_versions(spark, name).count() == 0  # all are still shown
    assert sinks.table_properties(spark, name)["berth.note"] == "it's kept"
    sinks.compact_table(spark, name, ["kind"])
    assert _rows(spark.table(name)) == sorted(expected, key=str)
    assert sinks.superseded_versions(spark, name).count() == 4
    change(0, 10, "again")
    monkeypatch.setattr(keyed, "MOST_PARTS", 2)
    assert change(100, 110, "whole") is None
    assert len(sinks.shown_parts(spark, name)) == 1
    monkeypatch.setattr(keyed, "MOST_REPLACED", 1)
    assert change(0, 800, "many") is None


def test_replaced_files_are_not_read(spark):
    name = f"{fresh_database(spark, 'keyed')}.rows"
    sinks.publish_table(_table(spark, spark.range(800), "old"), name)
    before = sinks.current_version(spark, name)[1]
    keyed.replace_keys(_table(spark, spark.range(5), "new", 1), name, F.col("id"), spark.range(5))
    replaced = sinks.shown_parts(spark, name)[before]
    assert len(replaced) == 1
    read = spark.table(before).where(~F.col("_metadata.file_path").isin(replaced)).select("id")
    assert len(read.collect()) == 700
    scan = read._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numFiles").value() == 7
