"""Joining rows to a table with one row per key when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PARTS = 64
#: Rows of one key that meet in a task, about, should all rows have that key.
ROWS_PER_PART = 1_000_000


def parts_of_hot_keys(rows: int) -> int:
    """Parts into which a key is split so that none grows with the table, whatever share of its rows the key has."""
    return max(LEAST_PARTS, -(-rows // ROWS_PER_PART))


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, ways: int | None = None) -> DataFrame:
    """Left join of ``rows`` to ``table`` on ``key``, with frequent keys split ``ways`` ways.

    Rows get a way from the hash of ``spread_by``. The table is first joined
    to the distinct (key, way) pairs, at most ``ways`` rows per key, and the
    rows then meet it on both, so no task gets all rows of one key. By default the
    number of ways follows from the number of rows. ``rows`` is read several times:
    pass stored rows. A null key finds nothing.
    """
    ways = ways or parts_of_hot_keys(rows.count())
    placed = rows.withColumn("_way", F.pmod(F.xxhash64(spread_by), F.lit(ways)).cast("int"))
    pairs = placed.where(F.col(key).isNotNull()).select(key, "_way").distinct()
    return placed.join(pairs.join(table, key), [key, "_way"], "left").drop("_way")
