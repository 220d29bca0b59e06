"""Read-only reports and transformations over the staging and warehouse tables.

Every function takes a session and the folder holding the deployment's
Parquet tables, and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.casts import to_double, to_int
from berth.operators import audit, merge, profiling, quality
from berth.operators.columns import rename_columns, replace_column, type_staged_rows
from berth.operators.latest import drop_copies
from berth.schema import RAW_COLUMNS, ROW_IDENTITY, TYPED_CASTS
from berth.sources import tables

# Columns a staging-table profile covers: the file path and the fourteen text fields.
PROFILED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("line_no", "landed_at")]

# Order that makes previews and the log row repeatable: landing time, file, line.
LANDING_ORDER = ["landed_at", "source_file", "line_no"]


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staged rows, copies and rows with NULLs included."""
    return profiling.row_count(tables.staged_rows(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of staged rows over 8 execution partitions chosen by ``line_no mod 8``."""
    staged = tables.staged_rows(spark, tables_dir)
    return profiling.partition_profile(staged, 8, F.pmod(F.col("line_no"), F.lit(8)).cast("int"))


def head_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First typed staged row by landing time, file and line, for a log preview."""
    typed = type_staged_rows(tables.staged_rows(spark, tables_dir), partition_last=False)
    return profiling.first_rows(typed, LANDING_ORDER, 1)


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome flag of every staged row as a lenient 32-bit integer."""
    staged = tables.staged_rows(spark, tables_dir)
    return staged.select("source_file", "line_no", "landed_at", to_int("Survived").alias("Survived"))


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and fare of every staged row as lenient doubles."""
    staged = tables.staged_rows(spark, tables_dir)
    return staged.select(
        "source_file", "line_no", "landed_at", to_double("Age").alias("Age"), to_double("Fare").alias("Fare")
    )


def rename_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with the family-count columns renamed; a missing source name is ignored."""
    staged = tables.staged_rows(spark, tables_dir)
    return rename_columns(
        staged,
        {
            "Siblings_Spouses_Aboard": "SibSp",
            "parents_children_aboard": "Parch",
            "Cabin Number": "CabinNo",
        },
    )


def replace_column_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with Age replaced in place by its lenient double."""
    return replace_column(tables.staged_rows(spark, tables_dir), "Age", to_double)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL, blank, distinct and length profile of every staged text column."""
    return profiling.column_profile(tables.staged_rows(spark, tables_dir), PROFILED_COLUMNS)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile: exact NULL counts, approximate distinct counts per text column."""
    return profiling.approx_column_profile(tables.staged_rows(spark, tables_dir), PROFILED_COLUMNS)


def approx_distinct_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct booking numbers per voyage (sketches merge map-side)."""
    staged = tables.staged_rows(spark, tables_dir)
    return staged.groupBy("Voyage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("PassengerId", 0.01).alias("approx_passengers"),
    )


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of finite fares per ticket class."""
    fares = tables.staged_rows(spark, tables_dir).select("Pclass", to_double("Fare").alias("Fare"))
    finite = fares.filter(
        F.col("Fare").isNotNull() & ~F.isnan("Fare") & (F.abs(F.col("Fare")) != F.lit(float("inf")))
    )
    return finite.groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("n_fares"),
        F.percentile_approx("Fare", [0.5, 0.9], 10000).alias("q"),
    ).select(
        "Pclass", "n_fares", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")
    )


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converted column: how many staged values are missing, convert or fail."""
    return quality.conversion_report(tables.staged_rows(spark, tables_dir), TYPED_CASTS)


def partition_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket-class value with its row count, flagged when unexpected."""
    return audit.partition_value_audit(tables.staged_rows(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct lines and rows per class contributed by each staged file."""
    return audit.file_row_counts(tables.staged_rows(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files that landed more than 30 days after departure."""
    return audit.late_files(tables.staged_rows(spark, tables_dir), 30)


def survival_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival share per ticket class and sex over distinct typed staged rows."""
    staged = tables.staged_rows(spark, tables_dir).select(*ROW_IDENTITY, "Pclass", "Sex", "Survived")
    distinct_rows = drop_copies(staged, ROW_IDENTITY)
    survived = to_int("Survived")
    return (
        distinct_rows.groupBy("Pclass", "Sex")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(survived.isin(0, 1), 1)).alias("n_known"),
            F.count(F.when(survived == 1, 1)).alias("n_survived"),
        )
        .withColumn(
            "survival_rate",
            F.when(F.col("n_known") > 0, F.col("n_survived") / F.col("n_known")),
        )
    )


def duplicate_row_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each staged row; rows equal in file, line and landing time are copies."""
    return drop_copies(tables.staged_rows(spark, tables_dir), ROW_IDENTITY)


def latest_row_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current typed staged row of each normalised booking number."""
    typed = type_staged_rows(tables.staged_rows(spark, tables_dir))
    latest = merge.latest_staged_per_passenger(typed)
    return latest.select(
        "PassengerId",
        "source_file",
        "line_no",
        "landed_at",
        *[c for c in typed.columns if c not in ("PassengerId", "source_file", "line_no", "landed_at")],
    )


def partition_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five typed rows of each raw ticket-class value, in landing order."""
    typed = type_staged_rows(tables.staged_rows(spark, tables_dir))
    ranked = profiling.top_n_per_group(typed, ["Pclass"], [F.col(c) for c in LANDING_ORDER], 5)
    return ranked.select("Pclass", F.col("rank").cast("int"), *[c for c in typed.columns if c != "Pclass"])


def change_feed_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest booking-system change of each passenger, deletes included."""
    return merge.compact_changes(tables.passenger_changes(spark, tables_dir))


# Columns compared when diffing the warehouse against the latest staged rows.
DIFF_COLUMNS = [
    "Voyage", "Departure", "Survived", "Name", "Sex", "Age", "SibSp",
    "Parch", "Ticket", "Fare", "Cabin", "Embarked", "Pclass",
]


def table_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed, changed or same per booking number: warehouse vs latest staged row."""
    typed = type_staged_rows(tables.staged_rows(spark, tables_dir))
    typed = typed.select("PassengerId", "landed_at", "source_file", "line_no", merge.fingerprint(typed, DIFF_COLUMNS).alias("image"))
    new = merge.latest_staged_per_passenger(typed).withColumnRenamed("PassengerId", "_key")
    old = merge.keyed_rows(tables.warehouse_rows(spark, tables_dir)).filter(F.col("_key").isNotNull())
    return merge.snapshot_diff(old.select("_key", merge.fingerprint(old, DIFF_COLUMNS).alias("image")), new)


def duplicate_delivery_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications whose content (checksum) was delivered before."""
    return audit.duplicate_deliveries(tables.file_arrivals(spark, tables_dir))


def declared_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against staged row counts for every notified landed file."""
    return audit.declared_count_reconciliation(
        tables.file_arrivals(spark, tables_dir), tables.staged_rows(spark, tables_dir)
    )


def orphan_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files never notified, and notifications for files in no landing folder."""
    return audit.orphan_files(
        tables.staged_rows(spark, tables_dir),
        tables.manifest_lines(spark, tables_dir),
        tables.file_arrivals(spark, tables_dir),
    )


__all__ = [
    "row_count", "partition_profile", "head_row", "cast_int", "cast_double",
    "rename_columns_query", "replace_column_query", "column_profile", "approx_column_profile",
    "approx_distinct_passengers", "approx_fare_quantiles", "cast_failure_report",
    "partition_value_audit", "file_row_counts", "late_file_report", "survival_by_class",
    "duplicate_row_removal", "latest_row_per_passenger", "partition_preview_rows",
    "change_feed_compaction", "table_snapshot_diff", "duplicate_delivery_detection",
    "declared_count_reconciliation", "orphan_file_report", "voyage_load_latency",
]


def voyage_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier service report: how long after departure each voyage's manifests landed."""
    return audit.voyage_load_latency(tables.staged_rows(spark, tables_dir), 30)
