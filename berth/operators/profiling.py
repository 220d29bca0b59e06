"""Counts, layout reports, previews and column profiles.

Everything here is a distributed aggregate. Exact distinct counts go
through a (column, value) unpivot with map-side pre-aggregation instead of
one COUNT(DISTINCT) per column, which Spark would plan as a row expansion per
column. Per-group previews use a row-number filter, which Spark turns into a
partial group limit before the shuffle, so a hot group never reaches one
task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berth.functions.casts import is_blank
from berth.operators.columns import col


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, every row counted (copies and rows with NULLs included)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def partition_profile(
    df: DataFrame, num_partitions: int | None = None, partition_id: Column | None = None
) -> DataFrame:
    """Rows per non-empty execution partition, with the partition count on every row.

    With ``partition_id`` the rows are first placed explicitly: a row goes to
    partition ``partition_id`` of ``num_partitions``.
    """
    if partition_id is not None:
        if not num_partitions:
            raise ValueError("num_partitions is required with partition_id")
        df = df.repartitionById(num_partitions, partition_id)
    total = df.rdd.getNumPartitions()
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("num_partitions", F.lit(total).cast("int"))
    )


def first_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 1) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """First ``n`` rows of every group with their 1-based position; NULL keys form their own group."""
    window = Window.partitionBy(*[col(c) for c in group_by]).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= F.lit(n)
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    text = [col(c).cast("string") for c in columns]
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), t.alias("value")) for c, t in zip(columns, text)])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact per-column health: rows, NULLs, blanks, distinct values, value lengths.

    Stage one counts each (column, value) pair with a map-side combine, so a
    column with few values shrinks before the shuffle; stage two folds the
    pairs into one row per column.
    """
    per_value = _unpivot(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("value").isNotNull() & is_blank("value"), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("n_blank"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.min(F.char_length("value")).cast("int").alias("min_length"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def approx_column_profile(
    df: DataFrame, columns: Sequence[str], relative_sd: float = 0.01
) -> DataFrame:
    """One pass: exact row and NULL counts, HyperLogLog++ distinct estimates per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.when(col(c).isNull(), 1)).alias(f"null_{i}"))
        aggs.append(F.approx_count_distinct(col(c), relative_sd).alias(f"nd_{i}"))
    summary = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col(f"null_{i}").cast("bigint").alias("n_null"),
                F.col(f"nd_{i}").cast("bigint").alias("approx_distinct"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return summary.select(F.explode(rows).alias("r")).select("r.*")
