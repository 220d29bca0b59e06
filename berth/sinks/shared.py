"""Loads that may overlap in time and yet put every unit into the table exactly once.

A unit is what arrives together, such as a delivery. A run writes the rows of the units it
finds missing to partitions of its own, which the catalog doesn't know yet. Then it
tries to add its units to the table's commit log. If another run has committed some of
them since, the run starts again with what is left. Only then are the partitions added to
the catalog, all in one update, so readers see each load whole or not at all.

A run stopped before its commit leaves nothing that anyone reads; one stopped after
it is completed by the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from berth.session import ensure_database, quote_table, stored
from berth.sinks.commits import CommitLog
from berth.sinks.tables import _session_conf, set_table_property, table_location, table_properties

LOAD_COLUMN = "load_id"
PUBLISHED_PROPERTY = "berth.published"


def create_shared_table(spark: SparkSession, table: str, schema: StructType, partition_by: str) -> None:
    """Create an empty table for overlapping loads unless it exists, partitioned by the load and ``partition_by``."""
    ensure_database(spark, table)
    fields = [f for f in schema if f.name != partition_by] + [schema[partition_by]]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    columns.insert(-1, f"{LOAD_COLUMN} string")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({', '.join(columns)}) USING parquet PARTITIONED BY ({LOAD_COLUMN}, `{partition_by}`)"
    )


def _literal(value: str | None) -> str:
    """An SQL string of any characters."""
    return "null" if value is None else "'" + "".join(c if c.isalnum() and c.isascii() else f"\\U{ord(c):08x}" for c in value) + "'"


class SharedTable:
    """A table made by ``create_shared_table``, with its commit log and its lists of loaded units."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self.spark, self.table = spark, table
        self.location = table_location(spark, table)
        self.partition_by = next(r.col_name for r in reversed(spark.sql(f"DESCRIBE {quote_table(table)}").collect()) if r.col_name)
        self.log = CommitLog(spark, f"{self.location}/_commits")

    def committed(self, units: DataFrame, entries: dict[int, dict]) -> DataFrame:
        """Those of ``units`` that the loads in ``entries`` have put into the table."""
        if not entries:
            return units.limit(0)
        paths = [self._units(e["load"]) for e in entries.values()]
        return units.join(self.spark.read.schema(units.schema).parquet(*paths), units.columns, "left_semi")

    def _units(self, load: str) -> str:
        return f"{self.location}/_commits/units/{load}"

    def publish(self, entries: dict[int, dict]) -> None:
        """Add the partitions of committed loads to the catalog, where they are missing."""
        done = int(table_properties(self.spark, self.table).get(PUBLISHED_PROPERTY, 0))
        for number, entry in entries.items():
            if number <= done:
                continue
            rows = self.spark.read.schema(f"`{self.partition_by}` string").parquet(f"{self.location}/{LOAD_COLUMN}={entry['load']}")
            values = [r[0] for r in rows.distinct().collect()]  # as many as the load has partitions
            parts = " ".join(f"PARTITION ({LOAD_COLUMN} = '{entry['load']}', `{self.partition_by}` = {_literal(v)})" for v in values)
            if parts:
                with _session_conf(self.spark, "spark.sql.addPartitionInBatch.size", str(max(100, len(values)))):
                    self.spark.sql(f"ALTER TABLE {quote_table(self.table)} ADD IF NOT EXISTS {parts}")
            set_table_property(self.spark, self.table, PUBLISHED_PROPERTY, str(number))


def load_missing_units(units: DataFrame, rows_of: Callable[[DataFrame], DataFrame], table: str, unit_keys: Sequence[str]) -> int:
    """Add the rows of all ``units`` that ``table`` lacks; returns how many units this run has loaded.

    ``rows_of`` makes the rows of the units given to it, with the table's columns but for
    the load's; units are told apart by ``unit_keys``, which are not null. Any number of runs can do this at the same time.
    """
    spark = units.sparkSession
    shared = SharedTable(spark, table)
    offered = units.select(*unit_keys).distinct()
    missing, seen = offered, 0
    while True:
        entries = shared.log.entries(seen)
        shared.publish(entries)
        missing = stored(missing.join(shared.committed(missing, entries), list(unit_keys), "left_anti"), "missing-units")
        seen = max(entries, default=seen)
        n_units = missing.count()
        if not n_units:
            return 0
        load = uuid.uuid4().hex
        columns = [c for c in spark.table(table).columns if c != LOAD_COLUMN]
        rows_of(missing).select(*columns).write.partitionBy(shared.partition_by).parquet(f"{shared.location}/{LOAD_COLUMN}={load}")
        missing.write.parquet(shared._units(load))
        number = seen + 1
        while not shared.log.add(number, {"load": load}):
            others = shared.log.entries(number - 1)
            if not shared.committed(missing, others).isEmpty():
                break
            number = max(others) + 1
        else:
            shared.publish(shared.log.entries(seen))
            return n_units
