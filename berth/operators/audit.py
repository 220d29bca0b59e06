"""File-level load audits over staged rows and landing notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.schema import EXPECTED_CLASSES


def partition_value_audit(staged: DataFrame, column: str = "Pclass") -> DataFrame:
    """Every raw partition value (NULL included) with its row count and whether it is expected."""
    return (
        staged.groupBy(F.col(column).alias(column))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn(
            "expected",
            F.coalesce(F.col(column).isin(*EXPECTED_CLASSES), F.lit(False)),
        )
    )


def file_row_counts(staged: DataFrame) -> DataFrame:
    """Rows, distinct lines and rows per ticket class contributed by each staged file."""
    klass = F.col("Pclass")
    return staged.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("line_no").alias("n_distinct_rows"),
        *[
            F.count(F.when(klass == F.lit(k), 1)).alias(f"n_class_{k}")
            for k in EXPECTED_CLASSES
        ],
        F.count(F.when(~F.coalesce(klass.isin(*EXPECTED_CLASSES), F.lit(False)), 1)).alias(
            "n_class_other"
        ),
    )


def valid_iso_date(c) -> F.Column:
    """The date of a strict YYYY-MM-DD text, or NULL when it is not a real calendar date."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def late_files(staged: DataFrame, min_days_late: int = 30) -> DataFrame:
    """Staged files that landed more than ``min_days_late`` days after their voyage departed.

    A file's departure is the earliest valid Departure among its rows; whole
    days are counted from 00:00 UTC of that date to the landing time.
    """
    per_file = staged.groupBy("source_file", "landed_at").agg(
        F.min(valid_iso_date(F.col("Departure"))).alias("departure")
    )
    return (
        per_file.filter(F.col("departure").isNotNull())
        .withColumn("days_late", F.datediff(F.to_date("landed_at"), F.col("departure")).cast("int"))
        .filter(F.col("days_late") > F.lit(min_days_late))
        .select("source_file", "landed_at", "departure", "days_late")
    )


def duplicate_deliveries(arrivals: DataFrame) -> DataFrame:
    """Mark notifications whose checksum was already delivered earlier.

    The original of a checksum is its earliest notification (ties by the
    smaller id). One aggregate row per checksum is joined back, so a checksum
    shared by many notifications is never gathered in one task.
    """
    originals = arrivals.groupBy("checksum").agg(
        F.min(F.struct("arrived_at", "arrival_id")).getField("arrival_id").alias("original_arrival_id")
    )
    return (
        arrivals.select("arrival_id", "file_name", "checksum")
        .join(originals, on="checksum", how="left")
        .select(
            "arrival_id",
            "file_name",
            "checksum",
            "original_arrival_id",
            (F.col("original_arrival_id") != F.col("arrival_id")).alias("is_duplicate"),
        )
    )


def declared_count_reconciliation(
    arrivals: DataFrame, staged: DataFrame, folder_prefix: str = "landing/"
) -> DataFrame:
    """Declared row count of each landed file (latest notification) against rows staged from it."""
    declared = (
        arrivals.filter(F.col("file_name").startswith(folder_prefix))
        .groupBy("file_name")
        .agg(
            F.max(F.struct("arrived_at", "arrival_id", "declared_rows"))
            .getField("declared_rows")
            .alias("declared_rows")
        )
    )
    staged_counts = (
        staged.filter(F.col("source_file").startswith(folder_prefix))
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.countDistinct("line_no").alias("staged_rows"))
    )
    joined = declared.join(staged_counts, on="file_name", how="left").withColumn(
        "staged_rows", F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "file_name",
        "declared_rows",
        "staged_rows",
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("staged_rows") == 0, F.lit("missing"))
        .when(F.col("staged_rows") == F.col("declared_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def orphan_files(staged: DataFrame, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Files without a notification, and notifications whose file is in no landing folder."""
    files = (
        staged.select(F.col("source_file").alias("file_name"))
        .unionByName(lines.select("file_name"))
        .distinct()
    )
    notified = arrivals.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_notifications"))
    no_notification = files.join(notified, on="file_name", how="left_anti").select(
        "file_name", F.lit("no_notification").alias("kind"), F.lit(0).cast("bigint").alias("n_notifications")
    )
    no_file = notified.join(files, on="file_name", how="left_anti").select(
        "file_name", F.lit("no_file").alias("kind"), "n_notifications"
    )
    return no_notification.unionByName(no_file)


def voyage_load_latency(staged: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per voyage: departure, first and last landing, and how many rows landed late.

    The departure is the earliest valid Departure date among the voyage's
    rows. A row is late when it landed more than ``late_after_days`` whole
    days after 00:00 of that date. Voyages without a valid departure keep
    NULL latency figures. Rows are read once and counted per voyage and landing
    day, so what is left of a large voyage is one row per day.
    """
    days = (
        staged.filter(F.col("Voyage").isNotNull())
        .groupBy("Voyage", F.to_date("landed_at").alias("landed_on"))
        .agg(
            F.min(valid_iso_date(F.col("Departure"))).alias("departure"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    voyages = days.groupBy("Voyage").agg(
        F.min("departure").alias("departure"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.collect_list(F.struct("landed_on", "n_rows")).alias("days"),
    )
    late = F.filter("days", lambda d: F.datediff(d["landed_on"], F.col("departure")) > late_after_days)
    return voyages.select(
        "Voyage",
        "departure",
        "n_rows",
        "first_landed_at",
        "last_landed_at",
        F.datediff(F.to_date("first_landed_at"), F.col("departure")).alias("first_days_after"),
        F.datediff(F.to_date("last_landed_at"), F.col("departure")).alias("last_days_after"),
        F.when(
            F.col("departure").isNotNull(),
            F.aggregate(late, F.lit(0).cast("bigint"), lambda total, d: total + d["n_rows"]),
        ).alias("n_late_rows"),
    )
