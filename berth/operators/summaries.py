"""Small summaries of rows that merge: stored per load, they profile a table without reading it again.

Distinct values are summarised by HyperLogLog sketches, quantiles by KLL sketches and
frequent values by frequent-items sketches. Summaries of parts of a table, merged in
any order, keep the error stated for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from berth.functions.casts import to_double
from berth.operators.columns import col

#: 2^14 registers: distinct counts have a standard error of 0.8%.
DISTINCT_BITS = 14
#: Quantile ranks are within 0.3% of the rows.
QUANTILE_SIZE = 1000
#: Values that a frequency summary counts: estimates are at most 0.03% of the rows too high.
COUNTED_VALUES = 10_000
#: Groups in which the tasks' frequency summaries are merged before the last merge.
MERGE_GROUPS = 512


def _finite(number: Column) -> Column:
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def profile_summaries(
    df: DataFrame, time_column: str, period: Column, columns: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """One row per period and column: exact row and NULL counts, and sketches of its values.

    ``period`` is derived from ``time_column``, whose greatest value each row keeps as
    ``newest``. ``numbers`` are the text columns whose finite numbers get a quantile
    sketch. The rows are read once for all periods and columns.
    """
    aggregates = [F.max(col(time_column)).alias("newest"), F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggregates += [
            F.count_if(col(c).isNull()).alias(f"null_{i}"),
            # The sketch skips empty values, so each gets a first character.
            F.hll_sketch_agg(F.concat(F.lit("="), col(c)), F.lit(DISTINCT_BITS)).alias(f"distinct_{i}"),
        ]
        if c in numbers:
            number = _finite(to_double(c))
            aggregates.append(
                F.call_function("kll_sketch_agg_double", number, F.lit(QUANTILE_SIZE)).alias(f"numbers_{i}")
            )
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            "newest",
            "n_rows",
            F.col(f"null_{i}").alias("n_null"),
            F.col(f"distinct_{i}").alias("distinct_values"),
            (F.col(f"numbers_{i}") if c in numbers else F.lit(None).cast("binary")).alias("numbers"),
        )
        for i, c in enumerate(columns)
    ]
    return df.groupBy(period.alias("period")).agg(*aggregates).select("period", F.inline(F.array(*per_column)))


def _merged(over: WindowSpec | None = None) -> list[Column]:
    merged = {
        "n_rows": F.sum("n_rows"),
        "n_null": F.sum("n_null"),
        "distinct_values": F.hll_union_agg("distinct_values"),
        "numbers": F.call_function("kll_merge_agg_double", F.col("numbers"), F.lit(QUANTILE_SIZE)),
    }
    return [(value.over(over) if over is not None else value).alias(name) for name, value in merged.items()]


def running_profile(summaries: DataFrame) -> DataFrame:
    """Profile of every column over all rows up to the end of each period.

    ``summaries`` may hold several rows per period and column, one for each load.
    Returns (period, column_name, n_rows, n_null, approx_distinct, approx_median); the
    median is null for columns without finite numbers.
    """
    per_period = summaries.groupBy("period", "column_name").agg(*_merged())
    so_far = Window.partitionBy("column_name").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    running = per_period.select("period", "column_name", *_merged(so_far))
    has_numbers = F.call_function("kll_sketch_get_n_double", F.col("numbers")) > 0
    return running.select(
        "period",
        "column_name",
        "n_rows",
        "n_null",
        F.hll_sketch_estimate("distinct_values").alias("approx_distinct"),
        F.when(has_numbers, F.call_function("kll_sketch_get_quantile_double", F.col("numbers"), F.lit(0.5).cast("double")))
        .alias("approx_median"),
    )


def frequency_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column (column_name, n_rows, counted): a mergeable summary of its frequent values.

    Tasks summarise their own rows; the summaries are merged in groups and then per
    column, so that no task merges those of a whole large table.
    """
    counted = [
        F.call_function("approx_top_k_accumulate", col(c).cast("string"), F.lit(COUNTED_VALUES)).alias(f"counted_{i}")
        for i, c in enumerate(columns)
    ]
    task = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_task")
    grouped = df.select(*[col(c) for c in columns], task).groupBy("_task").agg(F.count(F.lit(1)).alias("n_rows"), *counted)
    per_column = [
        F.struct(F.lit(c).alias("column_name"), "n_rows", F.col(f"counted_{i}").alias("counted"))
        for i, c in enumerate(columns)
    ]
    return merge_frequencies(grouped.select(F.inline(F.array(*per_column))))


def merge_frequencies(summaries: DataFrame) -> DataFrame:
    """Frequency summaries of parts of a table, merged into one per column."""
    return summaries.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.call_function("approx_top_k_combine", F.col("counted"), F.lit(COUNTED_VALUES)).alias("counted"),
    )


def frequent_values(summaries: DataFrame, share: float = 0.009) -> DataFrame:
    """Values (column_name, value, approx_rows) held by about ``share`` of the rows or more, NULL included."""
    most = int(2 / share)
    found = F.inline(F.call_function("approx_top_k_estimate", F.col("counted"), F.lit(most)))
    return (
        summaries.select("column_name", "n_rows", found.alias("value", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("n_rows") * F.lit(share))
        .select("column_name", "value", "approx_rows")
    )
