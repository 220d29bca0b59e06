"""Catalog table writers.

* ``replace_table``: create or replace a table entirely (rows, schema, layout).
* ``overwrite_partitions``: replace only the partitions present in the new rows.
* ``write_batch``: idempotent append; a batch lives in its own partitions, so
  writing the same batch again replaces it instead of adding it twice.
* ``publish_table``: restart-safe full refresh. The new rows go to a new
  physical table and a view under the public name is switched to it in one
  catalog operation, so readers see the old table or the new one, never a
  missing or half-written one.
* ``compact_table``: rewrite each partition into few files of a target size.
* ``rewrite_table``: replace the rows of an existing table in place; the rewrite of an
  ordinary table that was stopped is finished by the next ``finish_rewrite``.
* ``superseded_versions``: list the physical tables a published name no
  longer points at, with their sizes, as input to a retention decision.
* ``append_new_units``: append the rows of units (deliveries, files) that a
  ledger does not list yet, one idempotent batch per run.
* ``replace_units``: load new versions of units so that only each unit's
  latest version stays, rewriting only the hash buckets they fall in.

Partitioned writes do not shuffle by default: each task writes its own files
for the partition values it holds (one scan, no exchange). ``rebalance=True``
asks adaptive execution to cluster rows by the partition columns while
splitting oversized partitions, which gives fewer files without sending a
hot value to one task.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.session import ensure_database, new_scratch_path, quote_table, split_table_name, stored

VERSION_PROPERTY = "berth.version"
#: Earlier physical tables that a published name still shows, each with its files that are replaced.
PARTS_PROPERTY = f"{VERSION_PROPERTY}.parts"
BUCKETS_PROPERTY = "berth.unit_buckets"
#: Keys of new units that are sent to every task at most; rows of more units are found by a shuffle.
SENT_UNITS = 1_000_000
#: Partition values whose files a task keeps open when it writes a new version or some partitions, so that it needn't hold and sort its rows.
OPEN_FILES = 16
REWRITE_PROPERTY = "berth.rewrite"


def _validate_partitioning(df: DataFrame, partition_by: Sequence[str]) -> None:
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns are missing: {missing}")
    if partition_by and len(set(partition_by)) == len(df.columns):
        raise ValueError("cannot partition by every column; no data column would remain")


def _writer(df: DataFrame, partition_by: Sequence[str], rebalance: bool, fmt: str, rows_per_file: int = 0):
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    rebalance: bool = False,
    rows_per_file: int = 0,
) -> DataFrame:
    """Create ``table`` or replace it entirely with ``df``; returns the table as read back.

    The database is created when missing. The old table is dropped before the
    new files are written, as ``saveAsTable`` does; use ``publish_table`` when
    readers must never see the table missing. ``rows_per_file`` bounds the size of
    files (0: no bound).
    """
    spark = df.sparkSession
    _validate_partitioning(df, partition_by)
    ensure_database(spark, table)
    _writer(df, partition_by, rebalance, fmt, rows_per_file).mode("overwrite").saveAsTable(table)
    return spark.table(table)


def deal_by_value(df: DataFrame, partition_by: Sequence[str], identity: Sequence[str], tasks: int) -> DataFrame:
    """Deal rows to ``tasks`` tasks of nearly equal size, sorted by partition value.

    Rare values share a task. A value with more rows than a task takes is
    continued in the next tasks, its rows being told apart by ``identity``; a
    partitioned write then stores it as several files of bounded size.
    """
    return df.repartitionByRange(
        tasks, *[F.col(f"`{c}`") for c in partition_by], F.xxhash64(*[F.col(f"`{c}`") for c in identity])
    )


def overwrite_partitions(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    rebalance: bool = False,
) -> DataFrame:
    """Replace only the partitions of ``table`` that occur in ``df``.

    Partitions without new rows keep their files. A missing table is created
    with ``df``'s layout.
    """
    spark = df.sparkSession
    _validate_partitioning(df, partition_by)
    if not spark.catalog.tableExists(table):
        return replace_table(df, table, partition_by, fmt, rebalance)
    target_columns = spark.table(table).columns
    if sorted(target_columns) != sorted(df.columns):
        raise ValueError(f"columns differ from {table}: {df.columns} vs {target_columns}")
    ordered = df.select(*[F.col(f"`{c}`") for c in target_columns])
    if rebalance:
        ordered = ordered.hint("rebalance", *partition_by)
    with (
        _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
        _session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)),
    ):
        ordered.write.mode("overwrite").insertInto(table)
    return spark.table(table)


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of one write, then restore it.

    File-source ``insertInto`` takes the partition overwrite mode only from
    the session, not from writer options.
    """
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_batch(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    batch_column: str,
    batch_id: int,
    fmt: str = "parquet",
) -> DataFrame:
    """Append ``df`` as batch ``batch_id``; writing the same batch again replaces it.

    The batch number becomes the innermost partition column, so a retried or
    restarted batch overwrites exactly its own partitions.
    """
    tagged = df.withColumn(batch_column, F.lit(int(batch_id)).cast("bigint"))
    return overwrite_partitions(tagged, table, [*partition_by, batch_column], fmt)


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(table)}").collect()}


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ('{key}' = '{value}')")


def rewrite_table(df: DataFrame, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace all rows of an existing table in place; name, schema, layout and properties stay.

    ``df`` may read the table itself. A published name gets a new version: the rows are
    written once, beside the old files, and readers see all old rows or all new ones.
    The files of an ordinary table can't be switched at once, as the catalog keeps a
    place for each partition: its rows are first written to the shared folder, the table
    notes where until it holds them, and readers may meanwhile see it incomplete.
    ``properties`` are set with the switch or after the last row.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    rows = df.select(*[F.col(f"`{c}`") for c in columns])
    if is_published(spark, table):
        _, physical = current_version(spark, table)
        layout = [c.name for c in spark.catalog.listColumns(physical) if c.isPartition]
        kept = {k: v for k, v in table_properties(spark, table).items() if k.startswith("berth.")}
        publish_table(rows, table, layout, properties={**kept, **(properties or {})})
        return
    path = new_scratch_path(spark, "rewrite")
    rows.write.parquet(path)
    set_table_property(spark, table, REWRITE_PROPERTY, path)
    finish_rewrite(spark, table)
    for key, value in (properties or {}).items():
        set_table_property(spark, table, key, value)


def finish_rewrite(spark: SparkSession, table: str) -> None:
    """Complete a rewrite that was stopped after its rows had been written; else do nothing."""
    path = table_properties(spark, table).get(REWRITE_PROPERTY)
    if path:
        rows = spark.read.schema(spark.table(table).schema).parquet(path)
        with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            rows.write.insertInto(table, overwrite=True)
        set_table_property(spark, table, REWRITE_PROPERTY, "")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"{table} has no storage location")


def current_version(spark: SparkSession, name: str) -> tuple[int, str | None]:
    """Version number and physical table behind a published name (0 and None if unpublished)."""
    if not spark.catalog.tableExists(name):
        return 0, None
    database, short = split_table_name(name)
    entry = spark.catalog.getTable(f"{database}.{short}" if database else short)
    if entry.tableType != "VIEW":
        raise ValueError(f"{name} is a table, not a published view; publish under a new name")
    props = table_properties(spark, name)
    version = int(props.get(VERSION_PROPERTY, "0"))
    physical = props.get(f"{VERSION_PROPERTY}.table")
    return version, physical


def publish_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    rebalance: bool = False,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full refresh that readers never see missing or half written.

    The rows are written to a new physical table ``<name>__v<N>_<token>``;
    only after that write has committed does ``<name>`` (a view) switch to it,
    in a single catalog update. A run stopped before the switch leaves the
    previous version published; running again writes a fresh version. Old
    versions stay in place for readers that are still scanning them; dropping
    them is a retention decision left to the operator. ``properties`` belong to the
    published name and change together with its rows.
    """
    physical = write_version(df, name, partition_by, fmt, rebalance)
    return show_version(df.sparkSession, name, physical, properties=properties)


def write_version(
    df: DataFrame, name: str, partition_by: Sequence[str], fmt: str = "parquet", rebalance: bool = False
) -> str:
    """Write the next physical table of a published name, which doesn't show it yet; returns the table's name."""
    spark = df.sparkSession
    _validate_partitioning(df, partition_by)
    ensure_database(spark, name)
    version, _ = current_version(spark, name)
    database, short = split_table_name(name)
    physical_short = f"{short}__v{version + 1}_{uuid.uuid4().hex[:8]}"
    physical = f"{database}.{physical_short}" if database else physical_short
    with _session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        _writer(df, partition_by, rebalance, fmt).mode("errorifexists").saveAsTable(physical)
    return physical


def show_version(
    spark: SparkSession,
    name: str,
    physical: str,
    parts: Mapping[str, Sequence[str]] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Let a published name show a newly written table, in one catalog update.

    ``parts`` are earlier tables whose rows it shows too, without the files listed for
    each.
    """
    version, _ = current_version(spark, name)
    own = {
        **(properties or {}),
        VERSION_PROPERTY: str(version + 1),
        f"{VERSION_PROPERTY}.table": physical,
        PARTS_PROPERTY: json.dumps(parts or {}),
    }
    listed = ", ".join(f"'{key}' = {_literal(value)}" for key, value in own.items())
    columns = ", ".join(f"`{c}`" for c in spark.table(physical).columns)
    shown = [f"SELECT {columns} FROM {quote_table(physical)}"]
    for part, replaced in (parts or {}).items():
        without = f" WHERE _metadata.file_path NOT IN ({', '.join(map(_literal, replaced))})" if replaced else ""
        shown.append(f"SELECT {columns} FROM {quote_table(part)}{without}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table(name)} TBLPROPERTIES ({listed}) AS {' UNION ALL '.join(shown)}")
    return spark.table(name)


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def shown_parts(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """The physical tables that a published name shows, latest first, each with its files that are replaced."""
    _, physical = current_version(spark, name)
    return {physical: [], **json.loads(table_properties(spark, name).get(PARTS_PROPERTY) or "{}")}


def superseded_versions(spark: SparkSession, name: str) -> DataFrame:
    """Physical versions of a published name that it no longer shows.

    One row per version: ``version``, ``table``, ``n_rows`` (from the footers of
    its files), ``bytes`` and ``n_files`` (from a file listing). Nothing is
    dropped: whether a version may go depends on readers and audits outside this
    library.
    """
    shown = {split_table_name(p)[1].lower() for p in shown_parts(spark, name)} if current_version(spark, name)[1] else set()
    database, short = split_table_name(name)
    pattern = re.compile(rf"^{re.escape(short.lower())}__v(\d+)_[0-9a-f]{{8}}$")
    sizes = []
    for entry in spark.catalog.listTables(database):
        match = pattern.match(entry.name.lower())
        if not match or entry.name.lower() in shown:
            continue
        physical = f"{database}.{entry.name}" if database else entry.name
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = listing.load(table_location(spark, physical)).agg(
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"), F.count("length").alias("n_files")
        )
        rows = spark.table(quote_table(physical)).agg(F.count(F.lit(1)).alias("n_rows"))
        sizes.append(
            rows.join(files).select(  # one row each
                F.lit(int(match.group(1))).alias("version"), F.lit(physical).alias("table"), "n_rows", "bytes", "n_files"
            )
        )
    if not sizes:
        return spark.createDataFrame([], "version int, table string, n_rows bigint, bytes bigint, n_files bigint")
    out = sizes[0]
    for more in sizes[1:]:
        out = out.unionByName(more)
    return out


def is_published(spark: SparkSession, name: str) -> bool:
    database, short = split_table_name(name)
    return spark.catalog.getTable(f"{database}.{short}" if database else short).tableType == "VIEW"


def partition_sizes(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bytes and data files per partition value of a file-based table, from file metadata."""
    files = df.select(
        *[F.col(f"`{c}`") for c in partition_by],
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).dropDuplicates(["file_path"])
    return files.groupBy(*partition_by).agg(
        F.sum("file_size").alias("bytes"), F.count("*").alias("n_files")
    )


def compact_table(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    target_file_bytes: int = 128 * 1024 * 1024,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite every partition of ``name`` into about bytes/target files.

    Each partition value gets ``ceil(bytes / target)`` hash buckets; rows are
    shuffled by (partition value, bucket), so every bucket is written by one
    task as one file. Rows are unchanged. A published name gets a new version, so
    its readers see either the old files or the new ones; an ordinary table is
    first copied to the shared folder and then overwritten partition by partition.
    """
    published = is_published(spark, name)
    source = spark.table(name)
    parts = [partition_sizes(spark.table(p), partition_by) for p in (shown_parts(spark, name) if published else [name])]
    sizes = reduce(DataFrame.unionByName, parts).groupBy(*partition_by).agg(F.sum("bytes").alias("bytes")).withColumn(
        "n_buckets",
        F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))).cast("int"),
    )
    sizes = stored(sizes, "partition-sizes")
    total_buckets = sizes.agg(F.sum("n_buckets")).first()[0] or 1
    if not published:
        source = stored(source, "compaction")
    data_columns = [c for c in source.columns]
    buckets = sizes.select(
        *[F.col(f"`{c}`").alias(f"_part_{i}") for i, c in enumerate(partition_by)], "n_buckets"
    )
    bucketed = (
        source.join(
            buckets,
            on=[source[f"`{c}`"].eqNullSafe(buckets[f"_part_{i}"]) for i, c in enumerate(partition_by)],
            how="left",
        )
        .select(
            *[source[f"`{c}`"] for c in data_columns],
            F.pmod(F.xxhash64(*[source[f"`{c}`"] for c in data_columns]), F.col("n_buckets")).alias(
                "_bucket"
            ),
        )
    )
    compacted = bucketed.repartition(
        int(math.ceil(total_buckets)), *[F.col(f"`{c}`") for c in partition_by], F.col("_bucket")
    ).drop("_bucket")
    if published:
        return publish_table(compacted, name, partition_by, fmt)
    return overwrite_partitions(compacted, name, partition_by, fmt)


def append_new_units(
    rows: DataFrame | Callable[[DataFrame], DataFrame],
    table: str,
    unit_keys: Sequence[str],
    ledger: str,
    partition_by: Sequence[str] = (),
    batch_column: str = "load_batch",
    units: DataFrame | None = None,
) -> int | None:
    """Append the rows of units (e.g. deliveries) that the ledger does not list yet.

    ``units`` lists candidate units cheaply (e.g. from file listings); by
    default they are the distinct unit keys of ``rows``. With ``units``, ``rows`` can
    be a function that makes the rows of the new units, given their keys, so that
    nothing is read or parsed for the others. The run's batch
    number is one more than the ledger's greatest; the new rows go to
    partitions (``partition_by``, batch) by dynamic overwrite, then the
    ledger records each new unit with its row count, read back from the
    written batch partitions. A run stopped before the ledger write is
    repeated with the same batch number and replaces its partial output, so
    no unit is ever appended twice. Returns the batch number, or None when
    nothing was new.
    """
    keys = list(unit_keys)
    pending = (units if units is not None else rows).select(*keys).distinct()
    spark = pending.sparkSession
    batch = 1
    if spark.catalog.tableExists(ledger):
        done = spark.table(ledger)
        pending = pending.join(done.select(*keys), keys, "left_anti")
        batch = (done.agg(F.max(batch_column)).first()[0] or 0) + 1
    pending = pending.checkpoint(eager=True)
    n_pending = pending.count()
    if not n_pending:
        return None
    sent = F.broadcast(pending) if n_pending <= SENT_UNITS else pending
    new_rows = rows(pending) if callable(rows) else rows.join(sent, keys, "left_semi")
    new_rows = new_rows.withColumn(batch_column, F.lit(batch).cast("bigint"))
    overwrite_partitions(new_rows, table, [*partition_by, batch_column])
    written = spark.table(table).filter(F.col(batch_column) == F.lit(batch))
    counts = written.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    ledger_rows = pending.join(counts, keys, "left").select(
        *keys,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(batch).cast("bigint").alias(batch_column),
    )
    overwrite_partitions(ledger_rows, ledger, [batch_column])
    return batch


def replace_units(
    rows: DataFrame | Callable[[DataFrame], DataFrame],
    table: str,
    unit_keys: Sequence[str],
    version_column: str,
    ledger: str,
    buckets: int = 64,
    bucket_column: str = "unit_bucket",
    units: DataFrame | None = None,
) -> int:
    """Load new versions of units so that only each unit's latest version stays.

    ``unit_keys`` name a unit (e.g. a file name) and ``version_column`` orders
    its versions (e.g. landing time). ``units`` lists all versions cheaply, also
    those without rows, whose unit then has none; by default they are taken from
    ``rows``. With ``units``, ``rows`` can be a function that makes the rows of the new
    versions, given their keys. The table is partitioned into hash buckets of the unit key, whose
    number is kept with the table (``buckets`` counts when it is created). A run
    rewrites only the buckets its units fall in, and drops those left without
    rows. The combined rows are written to the shared folder before the
    overwrite, so the table is never read and written by the same job. The ledger
    of loaded versions is written last; a rerun after a stop recomputes the same
    buckets. Without new versions, ``rows`` are not even computed. Returns the
    number of versions loaded.
    """
    keys = list(unit_keys)
    version = [*keys, version_column]
    every = (units if units is not None else rows).select(*version).distinct()
    spark = every.sparkSession
    versions = every
    if spark.catalog.tableExists(ledger):
        versions = versions.join(spark.table(ledger).select(*version), version, "left_anti")
    versions = stored(versions, "new-versions")
    n_versions = versions.count()
    if n_versions == 0:
        return 0
    exists = spark.catalog.tableExists(table)
    if exists:
        buckets = int(table_properties(spark, table).get(BUCKETS_PROPERTY, buckets))
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")
    touched = versions.select(bucket.alias(bucket_column)).distinct()
    # What is known of a touched unit: versions now loaded, and those whose rows the table holds.
    new_rows = rows(versions) if callable(rows) else rows.join(versions, version, "left_semi")
    combined = new_rows.withColumn(bucket_column, bucket)
    known = versions
    if exists:
        existing = spark.table(table)
        kept = existing.join(touched, bucket_column, "left_semi").join(versions, version, "left_anti")
        combined = kept.unionByName(combined.select(*existing.columns))
        known = known.unionByName(kept.select(*version).distinct())
    if spark.catalog.tableExists(ledger):
        known = known.unionByName(spark.table(ledger).select(*version))
    newest = known.groupBy(*keys).agg(F.max(version_column).alias(version_column))
    result = stored(combined.join(newest, version, "left_semi"), "unit-rows")
    overwrite_partitions(result, table, [bucket_column])
    if exists:
        emptied = touched.join(result.select(bucket_column).distinct(), bucket_column, "left_anti")
        for row in emptied.collect():  # no more than there are buckets
            spark.sql(f"ALTER TABLE {quote_table(table)} DROP IF EXISTS PARTITION ({bucket_column} = {row[0]})")
    else:
        set_table_property(spark, table, BUCKETS_PROPERTY, str(buckets))
    ledger_rows = versions.withColumn("loaded", F.lit(True))
    if spark.catalog.tableExists(ledger):
        ledger_rows.write.mode("append").insertInto(ledger)
    else:
        replace_table(ledger_rows, ledger)
    return n_versions
