"""DuckDB statements of what each query returns, by query name."""

from __future__ import annotations

from berth.plans import staging_sql as s


def oracle_queries() -> dict[str, str]:
    return {
        "row_count": s.ROW_COUNT_SQL,
        "partition_profile": s.PARTITION_PROFILE_SQL,
        "head_row": s.HEAD_ROW_SQL,
        "cast_int": s.CAST_INT_SQL,
        "cast_double": s.CAST_DOUBLE_SQL,
        "rename_columns": s.RENAME_COLUMNS_SQL,
        "replace_column": s.REPLACE_COLUMN_SQL,
        "column_profile": s.COLUMN_PROFILE_SQL,
        "cast_failure_report": s.CAST_FAILURE_REPORT_SQL,
        "partition_value_audit": s.PARTITION_VALUE_AUDIT_SQL,
        "file_row_counts": s.FILE_ROW_COUNTS_SQL,
        "late_file_report": s.LATE_FILE_REPORT_SQL,
        "survival_by_class": s.SURVIVAL_BY_CLASS_SQL,
        "duplicate_row_removal": s.DUPLICATE_ROW_REMOVAL_SQL,
        "latest_row_per_passenger": s.LATEST_ROW_PER_PASSENGER_SQL,
        "partition_preview_rows": s.PARTITION_PREVIEW_ROWS_SQL,
        "change_feed_compaction": s.CHANGE_FEED_COMPACTION_SQL,
        "table_snapshot_diff": s.TABLE_SNAPSHOT_DIFF_SQL,
        "duplicate_delivery_detection": s.DUPLICATE_DELIVERY_DETECTION_SQL,
        "declared_count_reconciliation": s.DECLARED_COUNT_RECONCILIATION_SQL,
        "orphan_file_report": s.ORPHAN_FILE_REPORT_SQL,
        "staged_rows_to_partitioned_table": s.STAGED_ROWS_TO_PARTITIONED_TABLE_SQL,
        "written_partition_profile": s.WRITTEN_PARTITION_PROFILE_SQL,
        "partition_pruned_read": s.PARTITION_PRUNED_READ_SQL,
        "load_run_summary": s.LOAD_RUN_SUMMARY_SQL,
        "bad_value_quarantine": s.BAD_VALUE_QUARANTINE_SQL,
        "strict_typed_load": s.STRICT_TYPED_LOAD_SQL,
        "passenger_changes_merge": s.PASSENGER_CHANGES_MERGE_SQL,
        "voyage_manifest_export": s.VOYAGE_MANIFEST_EXPORT_SQL,
        "passenger_history": s.PASSENGER_HISTORY_SQL,
        "manifest_upsert_into_warehouse": s.MANIFEST_UPSERT_INTO_WAREHOUSE_SQL,
        "raw_archive_by_landing_date": s.RAW_ARCHIVE_BY_LANDING_DATE_SQL,
        "restartable_full_refresh": s.STAGED_ROWS_TO_PARTITIONED_TABLE_SQL,
        "voyage_partitioned_write": s.VOYAGE_PARTITIONED_WRITE_SQL,
        "incremental_file_ingest": s.INCREMENTAL_FILE_INGEST_SQL,
        "voyage_load_latency": s.VOYAGE_LOAD_LATENCY_SQL,
    }
