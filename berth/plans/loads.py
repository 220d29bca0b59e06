"""Load jobs that write warehouse tables from the staging table.

The core job types the staged rows (two renames, three lenient casts,
Pclass last) and overwrites a table partitioned by Pclass. It reads the
input once: counts for the run log are observed during the write, not
recomputed. The partitioned write does not shuffle; each task writes its
own files per class value.

The functions taking (session, tables folder) write into a fresh database
under the shared folder and return the written table as read back through
the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from berth.functions.casts import convert, is_blank
from berth.functions.keys import wall_clock
from berth.operators import history, merge, quality
from berth.operators.columns import col, move_last, type_staged_rows
from berth.schema import ROW_IDENTITY, TYPED_CASTS, TYPED_COLUMNS, TYPED_RENAMES, WAREHOUSE_COLUMNS
from berth.session import fresh_database, stored
from berth.sinks import tables as sinks
from berth.sources import tables


#: Tasks that a write by voyage is dealt to at least, so that a voyage with a tenth of all rows gets several.
LEAST_VOYAGE_TASKS = 32
#: Keeps files of manifest rows, which take some hundred bytes each, well below 256 MiB.
ROWS_PER_FILE = 500_000


@dataclass
class LoadResult:
    table: DataFrame
    metrics: dict


class BadValuesError(ValueError):
    """Raised by a strict load; ``report`` lists every bad value (one row per cell)."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def typed_for_load(staged: DataFrame, partition_by: str = "Pclass") -> DataFrame:
    """Staged rows typed and laid out as the partitioned warehouse stores them."""
    return move_last(type_staged_rows(staged, partition_last=False), partition_by)


def load_typed_table(
    staged: DataFrame,
    table: str,
    partition_by: str = "Pclass",
    rebalance: bool = False,
    publish: bool = False,
) -> LoadResult:
    """Type staged rows and overwrite ``table`` partitioned by ``partition_by``.

    Rows read and rows holding a bad value are observed by the write job
    itself. With ``publish`` the table is refreshed through ``publish_table``
    (readers never see it missing or partial).
    """
    observation = Observation(f"typed_load_{uuid.uuid4().hex[:8]}")
    converted = staged.select(
        *[col(c) for c in staged.columns],
        *[convert(col(c), t).alias(f"_typed_{c}") for c, t in TYPED_CASTS.items()],
    )
    bad = F.lit(False)
    for c in TYPED_CASTS:
        bad = bad | (~is_blank(col(c)) & F.col(f"_typed_{c}").isNull())
    observed = converted.withColumn("_bad", bad.cast("int")).observe(
        observation,
        F.count(F.lit(1)).alias("n_rows_read"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("n_rows_bad"),
    )
    renamed = [TYPED_RENAMES.get(c, c) for c in staged.columns]
    typed = observed.select(
        *[
            (F.col(f"_typed_{c}") if c in TYPED_CASTS else col(c)).alias(name)
            for c, name in zip(staged.columns, renamed)
        ]
    )
    typed = move_last(typed, partition_by)
    if publish:
        written = sinks.publish_table(typed, table, [partition_by], rebalance=rebalance)
    else:
        written = sinks.replace_table(typed, table, [partition_by], rebalance=rebalance)
    return LoadResult(written, {k: int(v or 0) for k, v in observation.get.items()})


def _target(spark: SparkSession, purpose: str, name: str = "passengers") -> str:
    return f"{fresh_database(spark, purpose)}.{name}"


def staged_rows_to_partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the whole staging table and overwrite a table partitioned by Pclass."""
    table = _target(spark, "typed_load")
    return load_typed_table(tables.staged_rows(spark, tables_dir), table).table


def written_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per Pclass partition of the freshly written typed table."""
    written = staged_rows_to_partitioned_table(spark, tables_dir)
    return written.groupBy("Pclass").agg(F.count(F.lit(1)).alias("n_rows"))


def partition_pruned_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back class '1' of the typed table; only that partition's files are scanned."""
    written = staged_rows_to_partitioned_table(spark, tables_dir)
    return written.filter(F.col("Pclass") == F.lit("1"))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line run log of a typed load: rows read, bad, written, partitions, input files.

    Read and bad counts come from the write job; the others are read from two
    columns of the written table, whose rows are first counted per partition and file.
    """
    table = _target(spark, "load_summary")
    result = load_typed_table(tables.staged_rows(spark, tables_dir), table)
    per_file = result.table.groupBy("Pclass", "source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    written = per_file.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows_written"),
        F.countDistinct(F.coalesce(F.col("Pclass"), F.lit("\u0000null"))).alias("n_partitions"),
        F.countDistinct("source_file").alias("n_input_files"),
    )
    return written.select(
        F.lit(result.metrics["n_rows_read"]).cast("bigint").alias("n_rows_read"),
        F.lit(result.metrics["n_rows_bad"]).cast("bigint").alias("n_rows_bad"),
        F.col("n_rows_written").cast("bigint"),
        F.col("n_partitions").cast("bigint"),
        F.col("n_input_files").cast("bigint"),
    )


def quarantine_bad_rows(staged: DataFrame, quarantine_table: str, typed_table: str) -> LoadResult:
    """Write rows with bad values, raw and with their bad column names, to a quarantine
    table; type the remaining rows into the partitioned table."""
    flagged = quality.flag_bad_rows(staged, TYPED_CASTS)
    is_bad = F.size("bad_columns") > 0
    sinks.replace_table(flagged.filter(is_bad), quarantine_table)
    clean = flagged.filter(~is_bad).drop("bad_columns")
    return load_typed_table(clean, typed_table)


def bad_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined staged rows: lineage and the names of their bad columns."""
    database = fresh_database(spark, "quarantine")
    quarantine = f"{database}.bad_rows"
    quarantine_bad_rows(tables.staged_rows(spark, tables_dir), quarantine, f"{database}.passengers")
    return spark.table(quarantine).select("source_file", "line_no", "landed_at", "bad_columns")


def strict_load(staged: DataFrame, table: str, partition_by: str = "Pclass") -> LoadResult:
    """Typed load that refuses bad text: raises ``BadValuesError`` before touching ``table``.

    The check stops at the first bad value it finds; the error carries the
    full list of bad values as a lazy DataFrame.
    """
    bad_values = quality.bad_values(staged, TYPED_CASTS, ROW_IDENTITY)
    first = bad_values.limit(1).collect()
    if first:
        r = first[0]
        raise BadValuesError(
            f"bad {r.column_name} value {r.raw_value!r} in {r.source_file} line {r.line_no}",
            bad_values.dropDuplicates([*ROW_IDENTITY, "column_name"]),
        )
    return load_typed_table(staged, table, partition_by)


def strict_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table when every value converts; otherwise the list of bad values."""
    table = _target(spark, "strict_load")
    try:
        return strict_load(tables.staged_rows(spark, tables_dir), table).table
    except BadValuesError as failure:
        return failure.report


def voyage_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged rows written partitioned by Voyage: few files for most, several for a large voyage."""
    typed = move_last(type_staged_rows(tables.staged_rows(spark, tables_dir), partition_last=False), "Voyage")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), LEAST_VOYAGE_TASKS)
    dealt = sinks.deal_by_value(typed, ["Voyage"], ROW_IDENTITY, tasks)
    return sinks.replace_table(dealt, _target(spark, "by_voyage"), ["Voyage"], rows_per_file=ROWS_PER_FILE)


def archive_by_landing_date(staged: DataFrame, table: str, dates: DataFrame | None = None) -> DataFrame:
    """Write staged rows into a raw archive partitioned by landing date.

    Only the dates present in the rows written are replaced, so reloading a
    date never touches other dates and never duplicates its own rows.
    ``dates`` (a one-column DataFrame of ``landing_date``) restricts the load.
    """
    rows = staged.withColumn("landing_date", F.to_date("landed_at"))
    if dates is not None:
        rows = rows.join(dates.select("landing_date").distinct(), "landing_date", "left_semi")
    return sinks.overwrite_partitions(
        rows.select(*staged.columns, "landing_date"), table, ["landing_date"], rebalance=True
    )


def raw_archive_by_landing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every staged row by landing date, then reload the most recent year's dates."""
    table = _target(spark, "raw_archive", "manifest_archive")
    staged = tables.staged_rows(spark, tables_dir)
    archive_by_landing_date(staged, table)
    last_date = staged.agg(F.max(F.to_date("landed_at"))).first()[0]
    recent = staged.select(F.to_date("landed_at").alias("landing_date")).filter(
        F.col("landing_date") > F.date_sub(F.lit(last_date), 365)
    )
    return archive_by_landing_date(staged, table, recent)


def restartable_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed full refresh published atomically."""
    table = _target(spark, "atomic_refresh")
    return load_typed_table(tables.staged_rows(spark, tables_dir), table, publish=True).table.select(*TYPED_COLUMNS)


def passenger_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the compacted booking change feed to the warehouse table and republish it."""
    table = _target(spark, "changes_merge")
    latest = merge.compact_changes(tables.passenger_changes(spark, tables_dir))
    merged = merge.apply_changes(tables.warehouse_rows(spark, tables_dir), latest)
    return sinks.publish_table(merged, table, ["Pclass"]).select(*WAREHOUSE_COLUMNS)


def manifest_upsert_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest typed staged row of each passenger into the warehouse table."""
    table = _target(spark, "manifest_upsert")
    typed = type_staged_rows(tables.staged_rows(spark, tables_dir))
    latest = merge.latest_staged_per_passenger(typed)
    merged = merge.upsert_latest(tables.warehouse_rows(spark, tables_dir), latest)
    return sinks.publish_table(merged, table, ["Pclass"]).select(*WAREHOUSE_COLUMNS)


def passenger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every state of every passenger's warehouse row, with the time in which it held, as a table."""
    versions = history.row_versions(tables.warehouse_rows(spark, tables_dir), tables.passenger_changes(spark, tables_dir))
    return sinks.replace_table(versions, _target(spark, "history", "passenger_history"))


def ingest_new_files(
    staged: DataFrame,
    arrivals: DataFrame,
    table: str,
    ledger: str,
    arrived_before: str | None = None,
    partition_by: str = "Pclass",
) -> int | None:
    """Append the typed rows of notified files that the ledger does not list; returns the run's batch number.

    Only these files are read and written: every run has a batch number of its
    own and never touches rows of earlier ones, whatever has become of their
    staging rows or notifications since. A run stopped before its ledger entry is
    repeated under the same number and replaces its partial output. With
    ``arrived_before`` (a UTC time) a run takes only files notified before it.
    Returns None when nothing was new.
    """
    if arrived_before is not None:
        arrivals = arrivals.filter(F.col("arrived_at") < wall_clock(arrived_before))
    notified = arrivals.select(F.col("file_name").alias("source_file")).distinct()
    files = staged.select("source_file").distinct().join(notified, "source_file")
    return sinks.append_new_units(typed_for_load(staged), table, ["source_file"], ledger, [partition_by], units=files)


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load notified manifest files in two runs, in the order in which they arrived."""
    database = fresh_database(spark, "incremental")
    table, ledger = f"{database}.passengers", f"{database}.loaded_files"
    staged = tables.staged_rows(spark, tables_dir)
    arrivals = tables.file_arrivals(spark, tables_dir)
    ingest_new_files(staged, arrivals, table, ledger, arrived_before="2025-07-01 00:00:00")
    ingest_new_files(staged, arrivals, table, ledger)
    return spark.table(table).select(*TYPED_COLUMNS)


def load_within_partition_limit(
    staged: DataFrame, table: str, expected: Sequence[str] = ("1", "2", "3"), partition_by: str = "Pclass"
) -> DataFrame:
    """Load the typed table unless that would create more partitions than the expected classes and one for null.

    Returns the offending values (``partition_by``, n_rows) of a refused load,
    which leaves the target as it was, and no rows when the table was written.
    An empty value and null are the same partition.
    """
    value = F.nullif(F.col(partition_by), F.lit("")).alias(partition_by)
    values = stored(staged.groupBy(value).agg(F.count(F.lit(1)).alias("n_rows")), "partition-values")
    refused = values.count() > len(expected) + 1
    if not refused:
        load_typed_table(staged, table)
    return values.filter(F.lit(refused) & ~F.col(partition_by).isin(*expected))


def partition_explosion_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket classes for which the partitioned load of all staged rows is refused."""
    return load_within_partition_limit(tables.staged_rows(spark, tables_dir), _target(spark, "guarded"))


def warehouse_batch(typed: DataFrame) -> DataFrame:
    """Typed staged rows in the warehouse layout, loaded_at being the landing time."""
    return typed.withColumn("loaded_at", F.col("landed_at")).select(*WAREHOUSE_COLUMNS)


def refresh_partitions(batch: DataFrame, table: str, partition_by: str = "Pclass") -> DataFrame:
    """Overwrite only the partitions of ``table`` that ``batch`` has rows for."""
    return sinks.overwrite_partitions(batch, table, [partition_by])
