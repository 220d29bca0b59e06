"""Every state that a keyed table's rows have had, and from when to when each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.operators.columns import col
from berth.schema import CHANGE_IMAGE_COLUMNS


def _with_next_change(events: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``, the key's next greater ``changed_at``.

    Found within each day first, then from one day to the next on one row per key
    and day, so that no task has to hold all changes of a key.
    """
    dated = events.withColumn("_day", F.to_date("changed_at"))
    within_day = F.lead("changed_at").over(Window.partitionBy(key, "_day").orderBy("changed_at"))
    days = dated.groupBy(key, "_day").agg(F.min("changed_at").alias("_first"))
    next_day = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next"))
    return (
        dated.withColumn("_within", within_day)
        .join(next_day, [key, "_day"])
        .withColumn("valid_to", F.coalesce("_within", "_next"))
    )


def row_versions(table: DataFrame, changes: DataFrame, key: str = "PassengerId") -> DataFrame:
    """One row per version: the key, its values, ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    Rows of ``table`` are first versions, with no ``valid_from``. Upserts start
    versions and deletes only end them. Of changes to a key at the same time, the
    one with the greatest ``change_id`` counts. The current version of a key has
    no ``valid_to``.
    """
    values = [key, *CHANGE_IMAGE_COLUMNS]
    image = F.struct("change_id", "op", *CHANGE_IMAGE_COLUMNS)
    events = changes.groupBy(key, "changed_at").agg(F.max(image).alias("_c")).select(key, "changed_at", "_c.*")
    later = (
        _with_next_change(events, key)
        .filter(F.col("op") != F.lit("delete"))
        .select(*[col(c) for c in values], F.col("changed_at").alias("valid_from"), "valid_to")
    )
    ends = changes.groupBy(key).agg(F.min("changed_at").alias("valid_to"))
    first = table.join(ends, key, "left").select(
        *[col(c) for c in values], F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to"
    )
    return first.unionByName(later)
