"""Physical plans: no Python evaluation, no shuffle in the default load, pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import functions as F
from berth.plans import loads, staging
from berth.session import fresh_database
from berth.sinks import tables as sinks
from berth.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_load_has_no_exchange_or_python(spark, sf0001):
    staged = tables.staged_rows(spark, sf0001)
    plan = _plan(loads.typed_for_load(staged))
    assert "Exchange" not in plan and "Python" not in plan


def test_pruned_read_uses_partition_filter(spark, sf0001):
    df = loads.partition_pruned_read(spark, sf0001)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(Pclass" in plan and "(Pclass#" in plan


def test_column_pruning_on_counts(spark, sf0001):
    plan = _plan(staging.row_count(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_filter_pushdown(spark, sf0001):
    df = tables.staged_rows(spark, sf0001).filter(F.col("landed_at") >= "2026-07-01").select("Pclass")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in plan
    assert "ReadSchema: struct<Pclass:string,landed_at:timestamp_ntz>" in plan


def test_preview_uses_partial_group_limit(spark, sf0001):
    plan = _plan(staging.partition_preview_rows(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_rows_of_new_units_are_found_without_a_shuffle(spark, monkeypatch):
    database = fresh_database(spark, "units")
    rows = spark.range(1000).selectExpr("concat('file', id % 10) AS unit", "id")
    written = []
    write = sinks.overwrite_partitions
    monkeypatch.setattr(sinks, "overwrite_partitions", lambda df, *rest: (written.append(_plan(df)), write(df, *rest))[1])
    with sinks._session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if the keys were many
        assert sinks.append_new_units(rows, f"{database}.rows", ["unit"], f"{database}.ledger") == 1
    assert "BroadcastHashJoin" in written[0] and "SortMergeJoin" not in written[0]
