"""Replacing the rows of some keys in a published table, rewriting only the files that hold them.

The key column alone tells which files hold a changed key. Their other rows are written
once more, together with the new ones, as a further physical table; all other files
stay where they are. Then the published name shows the new table and what still
counts of the earlier ones, switched in one catalog update. No file is ever changed, so
readers that started before keep their rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators.merge import rows_of_other_keys
from berth.sinks import tables as sinks

#: A name that would show more tables, or leave out more files, is written anew as a whole.
MOST_PARTS = 16
MOST_REPLACED = 2000


def files_with_keys(spark: SparkSession, name: str, key: Column, changed: DataFrame) -> DataFrame:
    """(part, file) of every file of a published name that holds a row whose ``key`` is in the one column of ``changed``."""
    file = F.col("_metadata.file_path")
    parts = [
        spark.table(part).where(~file.isin(replaced)).select(F.lit(part).alias("part"), file.alias("file"), key.alias("_key"))
        for part, replaced in sinks.shown_parts(spark, name).items()
    ]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("_key").isNotNull())
    return rows.join(changed.toDF("_key"), "_key", "left_semi").select("part", "file").distinct()


def replace_keys(
    df: DataFrame, name: str, key: Column, changed: DataFrame, properties: Mapping[str, str] | None = None
) -> int | None:
    """Replace the rows of a published table whose ``key`` is in the one column of ``changed`` by ``df``.

    Rows with a null key stay. ``df`` has the table's columns. Returns the number of
    files that were replaced, or None if the whole table was written anew. Properties of
    the name stay; ``properties`` are set with the switch.
    """
    spark = df.sparkSession
    columns = [F.col(f"`{c}`") for c in spark.table(name).columns]
    parts = sinks.shown_parts(spark, name)
    room = MOST_REPLACED - sum(map(len, parts.values()))
    found = files_with_keys(spark, name, key, changed).limit(room + 1).collect() if room > 0 else []
    if len(parts) >= MOST_PARTS or room <= 0 or len(found) > room:
        kept = rows_of_other_keys(spark.table(name), key, changed)
        sinks.rewrite_table(kept.unionByName(df.select(*columns)), name, properties)
        return None
    rows = df.select(*columns)
    for part in parts:
        files = [r.file for r in found if r.part == part]
        if files:
            touched = spark.table(part).where(F.col("_metadata.file_path").isin(files)).select(*columns)
            rows = rows.unionByName(rows_of_other_keys(touched, key, changed))
            parts[part] = parts[part] + files
    latest = next(iter(parts))
    layout = [c.name for c in spark.catalog.listColumns(latest) if c.isPartition]
    kept = {k: v for k, v in sinks.table_properties(spark, name).items() if k.startswith("berth.")}
    physical = sinks.write_version(rows, name, layout, rebalance=True)
    sinks.show_version(spark, name, physical, parts, {**kept, **(properties or {})})
    return len(found)
