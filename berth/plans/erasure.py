"""Erasing passengers from every stored table once the time for keeping their data has passed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.keys import passenger_key
from berth.operators.merge import rows_of_other_keys
from berth.session import fresh_database, split_table_name, stored
from berth.sinks import tables as sinks
from berth.sources import tables

ERASED_PROPERTY = "berth.erased_run"


def valid_day(text: Column) -> Column:
    """``text`` as a date if it is a day written YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def _short(table: str) -> str:
    return split_table_name(table)[1]


def erase_expired_passengers(spark: SparkSession, names: Sequence[str], before: str, log: str) -> DataFrame:
    """Remove all rows of passengers whose last departure in any of the tables lies before the day ``before``.

    The tables need PassengerId and Departure. A passenger without a valid departure
    stays. What is to be removed is first noted in ``log`` (PassengerId, table_name,
    n_rows, run), so a run that was stopped is finished by the next one, even where the
    departures that decided it are gone already. Tables are overwritten in place: no
    file with an erased row is left in them. Published names are refused, as their
    earlier versions would keep the rows. Returns this run's part of the log.
    """
    published = [t for t in names if sinks.is_published(spark, t)]
    if published:
        raise ValueError(f"earlier versions of {published} would keep erased rows")
    _erase_noted(spark, names, log)
    key = passenger_key("PassengerId").alias("PassengerId")
    held = [
        spark.table(t)
        .groupBy(key)
        .agg(F.max(valid_day(F.col("Departure"))).alias("last_departure"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("table_name", F.lit(_short(t)))
        for t in names
    ]
    passengers = stored(reduce(DataFrame.unionByName, held).filter("PassengerId IS NOT NULL"), "held-passengers")
    last = passengers.groupBy("PassengerId").agg(F.max("last_departure").alias("last_departure"))
    expired = last.filter(F.col("last_departure") < F.lit(before).cast("date")).select("PassengerId")
    report = passengers.join(expired, "PassengerId").select("PassengerId", "table_name", "n_rows")
    run = 1
    if spark.catalog.tableExists(log):
        run = (spark.table(log).agg(F.max("run")).first()[0] or 0) + 1
    sinks.write_batch(report, log, [], "run", run)
    _erase_noted(spark, names, log)
    return spark.table(log).filter(F.col("run") == F.lit(run)).drop("run")


def _erase_noted(spark: SparkSession, names: Sequence[str], log: str) -> None:
    """Remove the rows that runs have noted in ``log`` and not yet erased."""
    for table in names:
        sinks.finish_rewrite(spark, table)
    if not spark.catalog.tableExists(log):
        return
    erased = int(sinks.table_properties(spark, log).get(ERASED_PROPERTY, 0))
    noted = spark.table(log).filter(F.col("run") > F.lit(erased))
    last = noted.agg(F.max("run")).first()[0]
    if last is None:
        return
    for table in names:
        keys = noted.filter(F.col("table_name") == F.lit(_short(table))).select("PassengerId").distinct()
        if not keys.isEmpty():
            sinks.rewrite_table(rows_of_other_keys(spark.table(table), passenger_key("PassengerId"), keys), table)
    sinks.set_table_property(spark, log, ERASED_PROPERTY, str(last))


def passenger_retention_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase passengers last seen before 2025 from stored copies of the three tables that hold them."""
    database = fresh_database(spark, "erasure")
    names = [f"{database}.{name}" for name in ("manifest_rows", "passenger_table", "passenger_changes")]
    for name in names:
        sinks.replace_table(tables.read_table(spark, tables_dir, _short(name)), name)
    return erase_expired_passengers(spark, names, "2025-01-01", f"{database}.erased_passengers")
