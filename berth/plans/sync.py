"""Keeping a named warehouse table up to date from staged manifest rows and booking changes.

Rows and changes are events of a passenger. The table shows each passenger's last
event, whatever the order and the runs in which events arrive. For this, every run
notes the events that it applies in a log beside the table, deletes included, and
ignores events older than the noted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.keys import passenger_key
from berth.operators.columns import col, type_staged_rows
from berth.operators.latest import latest_per_key
from berth.operators.merge import rows_of_other_keys
from berth.schema import CHANGE_IMAGE_COLUMNS, WAREHOUSE_COLUMNS
from berth.session import stored
from berth.sinks import tables as sinks
from berth.sinks.keyed import replace_keys

#: What decides which of a passenger's events is the last; a change beats a row of the same time.
EVENT_ORDER = ["event_at", "is_change", "change_id", "source_file", "line_no"]
EVENT_COLUMNS = ["PassengerId", *EVENT_ORDER, "op", *CHANGE_IMAGE_COLUMNS]
SYNCED_PROPERTY = "berth.synced_run"


def _no(kind: str):
    return F.lit(None).cast(kind)


def last_events(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """The last event of every passenger with a booking number, from both sources."""
    rows = type_staged_rows(staged).select(
        passenger_key("PassengerId").alias("PassengerId"),
        F.col("landed_at").alias("event_at"),
        F.lit(False).alias("is_change"),
        _no("bigint").alias("change_id"),
        "source_file",
        "line_no",
        F.lit("upsert").alias("op"),
        *CHANGE_IMAGE_COLUMNS,
    )
    corrections = changes.select(
        passenger_key("PassengerId").alias("PassengerId"),
        F.col("changed_at").alias("event_at"),
        F.lit(True).alias("is_change"),
        "change_id",
        _no("string").alias("source_file"),
        _no("bigint").alias("line_no"),
        "op",
        *CHANGE_IMAGE_COLUMNS,
    )
    events = rows.unionByName(corrections).filter(F.col("PassengerId").isNotNull())
    return latest_per_key(events, "PassengerId", EVENT_ORDER, EVENT_COLUMNS)


def sync_passengers(table: str, staged: DataFrame, changes: DataFrame) -> bool:
    """Apply staged rows and changes to the existing ``table``; returns whether there was anything new.

    ``table`` may be a published name, whose readers then see each run whole or not at
    all and of which only files with changed passengers are rewritten, or an ordinary table. The events go to ``<table>__events`` first. A run stopped after that is made
    good by the next one, which applies all events that the table doesn't show yet.
    """
    spark = staged.sparkSession
    log = f"{table}__events"
    sinks.finish_rewrite(spark, table)
    synced = int(sinks.table_properties(spark, table).get(SYNCED_PROPERTY, 0))
    events = last_events(staged, changes)
    if spark.catalog.tableExists(log):
        order = F.struct(*EVENT_ORDER)
        noted = spark.table(log).groupBy("PassengerId").agg(F.max(order).alias("_noted"))
        newer = F.col("_noted").isNull() | (order > F.col("_noted"))
        events = events.join(noted, "PassengerId", "left").filter(newer).drop("_noted")
        run = (spark.table(log).agg(F.max("run")).first()[0] or 0) + 1
    else:
        run = 1
    sinks.write_batch(events, log, [], "run", run)
    last = spark.table(log).filter(F.col("run") > F.lit(synced))
    first_run, last_run = last.agg(F.min("run"), F.max("run")).first()
    if last_run is None:
        return False
    if first_run < last_run:  # a single run has one event per passenger already
        last = stored(latest_per_key(last, "PassengerId", EVENT_ORDER, EVENT_COLUMNS), "last-events")
    current = last.filter(F.col("op") != F.lit("delete")).withColumn("loaded_at", F.col("event_at"))
    current = current.select(*[col(c) for c in WAREHOUSE_COLUMNS])
    key, changed = passenger_key("PassengerId"), last.select("PassengerId")
    shown = {SYNCED_PROPERTY: str(last_run)}
    if sinks.is_published(spark, table):
        replace_keys(current, table, key, changed, shown)
    else:
        kept = rows_of_other_keys(spark.table(table), key, changed).select(*WAREHOUSE_COLUMNS)
        sinks.rewrite_table(kept.unionByName(current), table, shown)
    return True
