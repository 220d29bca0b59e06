"""Session, shared-folder and catalog helpers.

Jobs never pick a machine-local folder on their own: scratch tables,
checkpoints and versioned tables live under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when a session has no such folder
(a laptop, a unit test) is a fresh local one created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def get_session(
    master: str | None = None,
    app_name: str = "berth",
    warehouse_dir: str | None = None,
    metastore_uri: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session bound to a warehouse and, optionally, a Hive metastore."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # State of streams that never forget a row outgrows an executor's memory.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if metastore_uri:
        builder = builder.config("spark.hive.metastore.uris", metastore_uri).enableHiveSupport()
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    When a session on a single machine names none, a fresh local folder is
    created and set as the checkpoint folder. On a cluster, whose executors
    couldn't see such a folder, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/berth/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage like a checkpoint, but computes the rows once and keeps
    them in columns, so later steps read only what they need.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database stored under the shared folder.

    A table folder left behind by an earlier session makes ``saveAsTable``
    fail even in overwrite mode, so each run writes into its own database.
    """
    safe = re.sub(r"[^a-z0-9_]", "_", prefix.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def split_table_name(table: str) -> tuple[str | None, str]:
    """Split ``db.table`` into its parts; backticks are removed."""
    parts = [p.strip("`") for p in table.split(".")]
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name when it is missing."""
    database, _ = split_table_name(table)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")


def quote_table(table: str) -> str:
    """A table name of one to three parts with each part quoted."""
    return _quoted(".".join(p for p in split_table_name(table) if p))


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
