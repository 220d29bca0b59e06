"""A named table kept up to date over several runs, whatever the order in which events arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from berth.plans.sync import sync_passengers
from berth.session import fresh_database
from berth.sinks import tables as sinks
from berth.sources import tables


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_any_split_into_runs_gives_the_same_table(spark, sf0001):
    warehouse = tables.warehouse_rows(spark, sf0001)
    staged, changes = tables.staged_rows(spark, sf0001), tables.passenger_changes(spark, sf0001)
    database = fresh_database(spark, "sync")
    once, split = f"{database}.once", f"{database}.split"
    sinks.replace_table(warehouse, once, ["Pclass"])
    sinks.publish_table(warehouse, split, ["Pclass"])
    assert sync_passengers(once, staged, changes)
    # The newer half comes first.
    middle = changes.agg(F.percentile_approx(F.col("changed_at").cast("timestamp").cast("long"), 0.5)).first()[0]
    late = F.col("changed_at").cast("timestamp").cast("long") > middle
    reader = spark.table(split)  # a scan planned before the first run
    assert sync_passengers(split, staged.filter("line_no % 2 = 0"), changes.filter(late))
    assert not _same(spark.table(once), spark.table(split))
    assert reader.count() == warehouse.count()
    assert sync_passengers(split, staged.filter("line_no % 2 = 1"), changes.filter(~late))
    assert _same(spark.table(once), spark.table(split))
    assert not sync_passengers(split, staged, changes)


def test_run_stopped_before_the_table_is_written_is_made_good(spark, sf0001, monkeypatch):
    staged, changes = tables.staged_rows(spark, sf0001), tables.passenger_changes(spark, sf0001)
    database = fresh_database(spark, "sync")
    for name in ("whole", "stopped"):
        sinks.replace_table(tables.warehouse_rows(spark, sf0001), f"{database}.{name}", ["Pclass"])
    sync_passengers(f"{database}.whole", staged, changes)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as failing:
        failing.setattr(sinks, "rewrite_table", stop)
        try:
            sync_passengers(f"{database}.stopped", staged, changes)
        except InterruptedError:
            pass
    assert sync_passengers(f"{database}.stopped", staged.limit(0), changes.limit(0))
    assert _same(spark.table(f"{database}.whole"), spark.table(f"{database}.stopped"))


def test_events_of_a_single_run_are_written_once(spark, sf0001, monkeypatch):
    database = fresh_database(spark, "sync")
    staged, changes = tables.staged_rows(spark, sf0001), tables.passenger_changes(spark, sf0001)
    sinks.publish_table(tables.warehouse_rows(spark, sf0001), f"{database}.passengers", ["Pclass"])
    monkeypatch.setattr("berth.plans.sync.stored", lambda rows, purpose: pytest.fail(f"{purpose} are written once more"))
    assert sync_passengers(f"{database}.passengers", staged, changes)
    # A later run reads the log that it adds to.
    assert not sync_passengers(f"{database}.passengers", staged, changes)
