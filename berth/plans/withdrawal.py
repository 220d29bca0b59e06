"""A warehouse table from which wrongly sent files can be taken back.

Beside the published table lie the rows that it held before any file was loaded
(``<table>__before``) and a log of withdrawn and restored files (``<table>__files``).
With the staged rows these say what each passenger's row has to be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.keys import passenger_key
from berth.operators.columns import type_staged_rows
from berth.operators.latest import latest_per_key
from berth.operators.merge import latest_staged_per_passenger, rows_of_other_keys, upsert_latest
from berth.plans.staging import declared_count_reconciliation
from berth.schema import WAREHOUSE_COLUMNS
from berth.session import fresh_database, stored
from berth.sinks import tables as sinks
from berth.sources import tables


def load_revocably(before: DataFrame, staged: DataFrame, table: str) -> DataFrame:
    """Publish ``table``: the rows of ``before``, each passenger's latest staged row replacing theirs."""
    kept = sinks.replace_table(before, f"{table}__before")
    latest = latest_staged_per_passenger(type_staged_rows(staged))
    return sinks.publish_table(upsert_latest(kept, latest), table, ["Pclass"])


def withdraw_files(table: str, staged: DataFrame, files: DataFrame, withdrawn: bool = True) -> DataFrame:
    """Make ``table`` what it would be had ``files`` (source_file) never been loaded; returns the new table.

    With ``withdrawn=False`` the files count again. ``staged`` holds the rows of all
    files loaded so far. Only passengers of ``files`` are worked out anew: each gets the
    best row of the remaining files or, without one, the rows from before any load.
    The files are logged first, so after a stop the same call completes the work.
    """
    spark = staged.sparkSession
    log = f"{table}__files"
    step = 1
    if spark.catalog.tableExists(log):
        step = (spark.table(log).agg(F.max("step")).first()[0] or 0) + 1
    named = files.select("source_file").distinct().withColumn("withdrawn", F.lit(withdrawn))
    sinks.write_batch(named, log, [], "step", step)
    named = spark.table(log).filter(F.col("step") == F.lit(step))
    key = passenger_key("PassengerId")
    passengers = staged.join(named, "source_file", "left_semi").select(key.alias("_passenger")).dropna().distinct()
    passengers = stored(passengers, "withdrawal")
    if passengers.isEmpty():
        return spark.table(table)
    out = latest_per_key(spark.table(log), "source_file", ["step"]).filter("withdrawn").select("source_file")
    remaining = staged.join(out, "source_file", "left_anti").join(passengers, key == F.col("_passenger"), "left_semi")
    latest = latest_staged_per_passenger(type_staged_rows(remaining))
    earlier = spark.table(f"{table}__before").join(passengers, key == F.col("_passenger"), "left_semi")
    others = rows_of_other_keys(spark.table(table), key, passengers)
    return sinks.publish_table(others.unionByName(upsert_latest(earlier, latest)), table, ["Pclass"])


def file_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all staged files, then withdraw those whose row count differs from the declared one."""
    table = f"{fresh_database(spark, 'withdrawal')}.passengers"
    staged = tables.staged_rows(spark, tables_dir)
    load_revocably(tables.warehouse_rows(spark, tables_dir), staged, table)
    wrong = declared_count_reconciliation(spark, tables_dir).filter(F.col("status") == "mismatch")
    return withdraw_files(table, staged, wrong.select(F.col("file_name").alias("source_file"))).select(*WAREHOUSE_COLUMNS)
