"""Jobs stopped part-way and started again end with every row exactly once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from berth.plans import loads
from berth.session import fresh_database
from berth.sinks import tables as sinks
from berth.sources import tables

SCHEMA = "k string, v int, p string"


class Stopped(RuntimeError):
    pass


def _stop_when_writing(monkeypatch, module, name, table_suffix):
    real = getattr(module, name)

    def stop(df, table, *args, **kwargs):
        if table.endswith(table_suffix):
            raise Stopped(f"stopped before writing {table}")
        return real(df, table, *args, **kwargs)

    monkeypatch.setattr(module, name, stop)
    return real


def test_append_repeats_a_batch_stopped_before_its_ledger(spark, monkeypatch):
    db = fresh_database(spark, "restart")
    rows = spark.createDataFrame([("f1", 1, "1"), ("f1", 2, "2"), ("f2", 3, "1")], SCHEMA)
    real = _stop_when_writing(monkeypatch, sinks, "overwrite_partitions", ".ledger")
    with pytest.raises(Stopped):
        sinks.append_new_units(rows, f"{db}.x", ["k"], f"{db}.ledger", ["p"])
    assert spark.table(f"{db}.x").count() == 3
    monkeypatch.setattr(sinks, "overwrite_partitions", real)
    assert sinks.append_new_units(rows, f"{db}.x", ["k"], f"{db}.ledger", ["p"]) == 1
    assert sinks.append_new_units(rows, f"{db}.x", ["k"], f"{db}.ledger", ["p"]) is None
    assert sorted(tuple(r)[:3] for r in spark.table(f"{db}.x").collect()) == sorted(tuple(r) for r in rows.collect())


def test_incremental_ingest_stopped_before_ledger(spark, sf0001, monkeypatch):
    db = fresh_database(spark, "restart")
    staged = spark.read.parquet(f"{sf0001}/manifest_rows.parquet")
    arrivals = spark.read.parquet(f"{sf0001}/file_arrivals.parquet")
    real = _stop_when_writing(monkeypatch, sinks, "overwrite_partitions", ".ledger")
    with pytest.raises(Stopped):
        loads.ingest_new_files(staged, arrivals, f"{db}.t", f"{db}.ledger", arrived_before="2025-01-01 00:00:00")
    monkeypatch.setattr(sinks, "overwrite_partitions", real)
    loads.ingest_new_files(staged, arrivals, f"{db}.t", f"{db}.ledger", arrived_before="2025-01-01 00:00:00")
    loads.ingest_new_files(staged, arrivals, f"{db}.t", f"{db}.ledger")
    loads.ingest_new_files(staged, arrivals, f"{db}.t", f"{db}.ledger")
    notified = staged.join(arrivals.select(F.col("file_name").alias("source_file")).distinct(), "source_file")
    assert spark.table(f"{db}.t").count() == notified.count()
    expected = loads.typed_for_load(notified).withColumn("Pclass", F.nullif("Pclass", F.lit("")))
    got = spark.table(f"{db}.t").drop("load_batch")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_redelivery_stopped_before_ledger(spark, monkeypatch):
    db = fresh_database(spark, "restart")
    schema = "f string, n int, at timestamp_ntz"
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame([("a", 1, t0), ("b", 1, t0)], schema)
    sinks.replace_units(first, f"{db}.x", ["f"], "at", f"{db}.ledger", buckets=4)
    second = spark.createDataFrame([("a", 7, t1), ("a", 8, t1)], schema)
    # Stop right after the data overwrite: the ledger append never happens.
    real_overwrite = sinks.overwrite_partitions

    def overwrite_then_stop(df, table, *args, **kwargs):
        real_overwrite(df, table, *args, **kwargs)
        raise Stopped("stopped after the data write")

    monkeypatch.setattr(sinks, "overwrite_partitions", overwrite_then_stop)
    with pytest.raises(Stopped):
        sinks.replace_units(second, f"{db}.x", ["f"], "at", f"{db}.ledger", buckets=4)
    monkeypatch.setattr(sinks, "overwrite_partitions", real_overwrite)
    sinks.replace_units(second, f"{db}.x", ["f"], "at", f"{db}.ledger", buckets=4)
    got = sorted((r.f, r.n, r.at) for r in spark.table(f"{db}.x").collect())
    assert got == [("a", 7, t1), ("a", 8, t1), ("b", 1, t0)]


def test_ingest_never_touches_loaded_files(spark, sf0001):
    """A later file of the same day, cleared staging and repeated notifications leave loaded rows as they are."""
    db = fresh_database(spark, "restart")
    template = spark.read.parquet(f"{sf0001}/manifest_rows.parquet").limit(1)

    def staged(**rows):  # made-up files with so many rows
        return template.drop("source_file", "line_no").crossJoin(
            spark.createDataFrame([(f, i) for f, n in rows.items() for i in range(n)], "source_file string, line_no long")
        ).select(template.columns)

    def told(*notifications):
        return spark.createDataFrame([(f, dt.datetime(2025, 3, d)) for f, d in notifications], "file_name string, arrived_at timestamp_ntz")

    def load(files, notifications):
        loads.ingest_new_files(files, notifications, f"{db}.t", f"{db}.ledger")
        return {r.source_file: r[1] for r in spark.table(f"{db}.t").groupBy("source_file").count().collect()}

    assert load(staged(a=5, b=3), told(("a", 4))) == {"a": 5}
    assert load(staged(b=3), told(("a", 4), ("b", 4))) == {"a": 5, "b": 3}
    assert load(staged(a=5, b=3, c=2), told(("a", 4), ("a", 1), ("b", 4), ("b", 2), ("c", 1), ("c", 5))) == {"a": 5, "b": 3, "c": 2}
    assert {r.source_file: r.n_rows for r in spark.table(f"{db}.ledger").collect()} == {"a": 5, "b": 3, "c": 2}


def test_redelivery_without_rows_and_other_bucket_count(spark):
    db = fresh_database(spark, "restart")
    schema = "f string, n int, at timestamp_ntz"
    t0, t1, t2 = (dt.datetime(2025, m, 1) for m in (1, 2, 3))
    names = [f"u{i}" for i in range(20)]
    load = lambda rows, units, buckets: sinks.replace_units(
        spark.createDataFrame(rows, schema), f"{db}.x", ["f"], "at", f"{db}.ledger", buckets, units=spark.createDataFrame(units, "f string, at timestamp_ntz")
    )
    load([(f, 0, t0) for f in names], [(f, t0) for f in names], 4)
    load([(f, 1, t1) for f in names], [(f, t1) for f in names], 7)
    assert sorted((r.f, r.n) for r in spark.table(f"{db}.x").collect()) == sorted((f, 1) for f in names)
    load([], [(f, t2) for f in names[1:]], 4)  # delivered again with nothing but a header
    assert [(r.f, r.n) for r in spark.table(f"{db}.x").collect()] == [("u0", 1)]
    failing = spark.createDataFrame([("u0", 1, t1)], schema).withColumn("n", F.raise_error(F.lit("read although nothing is new")).cast("int"))
    assert sinks.replace_units(failing, f"{db}.x", ["f"], "at", f"{db}.ledger", units=spark.createDataFrame([("u0", t1)], "f string, at timestamp_ntz")) == 0


def test_failed_publish_keeps_previous_version(spark):
    name = f"{fresh_database(spark, 'restart')}.x"
    sinks.publish_table(spark.createDataFrame([("a", 1, "1")], SCHEMA), name, ["p"])
    failing = spark.createDataFrame([("b", 2, "2")], SCHEMA).withColumn(
        "v", F.when(F.col("v") > 0, F.raise_error(F.lit("stopped mid-write"))).cast("int")
    )
    with pytest.raises(Exception):
        sinks.publish_table(failing, name, ["p"])
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1, "1")]


def test_refused_strict_load_leaves_its_target(spark, sf0001):
    table = f"{fresh_database(spark, 'strict')}.passengers"
    staged = tables.staged_rows(spark, sf0001)
    sound = staged.filter("Survived IN ('0', '1') AND Age IS NULL AND Fare RLIKE '^[0-9]+[.][0-9]+$'")
    before = sorted(map(str, loads.strict_load(sound, table).table.collect()))
    with pytest.raises(loads.BadValuesError) as refused:
        loads.strict_load(staged, table)
    assert refused.value.report.count() > 0
    assert sorted(map(str, spark.table(table).collect())) == before != []
