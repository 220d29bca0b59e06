"""Profiles of the growing staging table from summaries that are stored with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.keys import wall_clock
from berth.operators import summaries
from berth.plans.staging import PROFILED_COLUMNS
from berth.session import fresh_database
from berth.sinks import tables as sinks
from berth.sources import tables

NUMBER_COLUMNS = ["Age", "Fare"]


def summarise_new_rows(staged: DataFrame, store: str) -> int | None:
    """Summarise the rows landed after those that ``store`` covers; returns the load's number.

    The store gets one row per landing month and column. Only new rows are read: the
    condition on ``landed_at`` reaches the scan. A load must bring all rows of its landing times.
    A load that was stopped left nothing in the store and is simply repeated. Returns
    None when nothing was new.
    """
    spark = staged.sparkSession
    load = 1
    if spark.catalog.tableExists(store):
        last = spark.table(store).agg(F.max("load").alias("load"), F.max("newest").alias("newest")).first()
        if last.load is not None:
            staged = staged.filter(F.col("landed_at") > F.lit(last.newest).cast("timestamp_ntz"))
            load = last.load + 1
    if staged.isEmpty():
        return None
    month = F.trunc("landed_at", "MM")
    new = summaries.profile_summaries(staged, "landed_at", month, PROFILED_COLUMNS, NUMBER_COLUMNS)
    sinks.write_batch(new, store, [], "load", load)
    return load


def running_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every staged text column at the end of each landing month, from two loads' stored summaries."""
    store = f"{fresh_database(spark, 'profiles')}.column_summaries"
    staged = tables.staged_rows(spark, tables_dir)
    summarise_new_rows(staged.filter(F.col("landed_at") < wall_clock("2025-07-01 00:00:00")), store)
    summarise_new_rows(staged, store)
    return summaries.running_profile(spark.table(store)).withColumnRenamed("period", "month")


def frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that about 1% of the staged rows or more hold, per text column, with estimated row counts."""
    return summaries.frequent_values(
        summaries.frequency_summaries(tables.staged_rows(spark, tables_dir), PROFILED_COLUMNS)
    )
