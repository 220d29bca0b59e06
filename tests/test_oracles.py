"""Every query that has a DuckDB statement of its result must equal it at sf0.01."""

from __future__ import annotations

import pytest

from berth.plans import export, groups, loads, staging
from berth.plans.oracles import oracle_queries
from oracle import compare

QUERIES = {
    **{name: getattr(staging, name) for name in staging.__all__},
    "rename_columns": staging.rename_columns_query,
    "replace_column": staging.replace_column_query,
    "staged_rows_to_partitioned_table": loads.staged_rows_to_partitioned_table,
    "written_partition_profile": loads.written_partition_profile,
    "partition_pruned_read": loads.partition_pruned_read,
    "load_run_summary": loads.load_run_summary,
    "bad_value_quarantine": loads.bad_value_quarantine,
    "strict_typed_load": loads.strict_typed_load,
    "voyage_partitioned_write": loads.voyage_partitioned_write,
    "raw_archive_by_landing_date": loads.raw_archive_by_landing_date,
    "restartable_full_refresh": loads.restartable_full_refresh,
    "passenger_changes_merge": loads.passenger_changes_merge,
    "manifest_upsert_into_warehouse": loads.manifest_upsert_into_warehouse,
    "voyage_manifest_export": export.voyage_manifest_export,
    "passenger_history": loads.passenger_history,
    "incremental_file_ingest": loads.incremental_file_ingest,
    "travel_group_components": groups.travel_group_components,
}


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_equals_oracle(spark, sf001, name):
    ok, message = compare(QUERIES[name](spark, sf001), sf001, oracle_queries()[name])
    assert ok, message


@pytest.mark.parametrize("name", ["staged_rows_to_partitioned_table", "table_snapshot_diff", "passenger_changes_merge", "passenger_history", "voyage_manifest_export", "column_profile"])
def test_query_equals_oracle_on_odd_rows(spark, odd, name):
    ok, message = compare(QUERIES[name](spark, odd), odd, oracle_queries()[name])
    assert ok, message
