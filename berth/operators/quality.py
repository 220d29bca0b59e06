"""Conversion checks: which text values are missing, convert, or are bad.

A value is *missing* when it is NULL or blank after trimming, and *bad* when
it is present but its lenient conversion is NULL. Bad values are what a
typed load would otherwise turn into silent NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.casts import convert, fails_conversion, is_blank
from berth.operators.columns import col


def bad_columns(casts: Mapping[str, str]):
    """Array of the names of bad columns, in the order of ``casts``."""
    flags = [F.when(fails_conversion(col(c), t), F.lit(c)) for c, t in casts.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def flag_bad_rows(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Add ``bad_columns`` (possibly empty) to every row."""
    return df.withColumn("bad_columns", bad_columns(casts))


def bad_values(df: DataFrame, casts: Mapping[str, str], keys: list[str]) -> DataFrame:
    """Long list of bad values: ``keys``, column_name, raw_value (one row per bad cell)."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), col(c).alias("raw_value"), fails_conversion(col(c), t).alias("bad"))
            for c, t in casts.items()
        ]
    )
    return (
        df.select(*[col(k) for k in keys], F.explode(cells).alias("cell"))
        .filter(F.col("cell.bad"))
        .select(*keys, "cell.column_name", "cell.raw_value")
    )


def conversion_report(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Per converted column: n_rows, n_missing, n_converted, n_failed, in one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (c, t) in enumerate(casts.items()):
        missing = is_blank(col(c))
        converted = convert(col(c), t).isNotNull()
        aggs += [
            F.count(F.when(missing, 1)).alias(f"m{i}"),
            F.count(F.when(converted, 1)).alias(f"c{i}"),
            F.count(F.when(~missing & ~converted, 1)).alias(f"f{i}"),
        ]
    summary = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col(f"m{i}").cast("bigint").alias("n_missing"),
                F.col(f"c{i}").cast("bigint").alias("n_converted"),
                F.col(f"f{i}").cast("bigint").alias("n_failed"),
            )
            for i, c in enumerate(casts)
        ]
    )
    return summary.select(F.explode(rows).alias("r")).select("r.*")
