"""Stored summaries: profiles stay within their stated error, whatever the loads and the order of rows."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from berth.functions.casts import to_double
from berth.operators import summaries
from berth.plans import profiles
from berth.plans.staging import PROFILED_COLUMNS
from berth.session import fresh_database


def _exact_profile(staged):
    """(month, column) -> rows, nulls, distinct values and sorted finite numbers, over all earlier rows too."""
    numbers = [to_double(c).alias(f"{c}_number") for c in profiles.NUMBER_COLUMNS]
    rows = staged.select(F.trunc("landed_at", "MM").alias("month"), *PROFILED_COLUMNS, *numbers).collect()
    months = defaultdict(list)
    for r in rows:
        months[r.month].append(r.asDict())
    values, nulls, found, n, out = defaultdict(set), Counter(), defaultdict(list), 0, {}
    for month in sorted(months):
        n += len(months[month])
        for row in months[month]:
            for c in PROFILED_COLUMNS:
                nulls[c] += row[c] is None
                if row[c] is not None:
                    values[c].add(row[c])
                number = row.get(f"{c}_number")
                if number is not None and math.isfinite(number):
                    found[c].append(number)
        for c in PROFILED_COLUMNS:
            out[month, c] = (n, nulls[c], len(values[c]), sorted(found[c]))
    return out


def _check_profile(profile, exact):
    rows = profile.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n_rows, n_null, n_distinct, numbers = exact[r.month, r.column_name]
        assert (r.n_rows, r.n_null) == (n_rows, n_null)
        assert abs(r.approx_distinct - n_distinct) <= 0.05 * n_distinct
        if not numbers:
            assert r.approx_median is None
            continue
        below, up_to = bisect_left(numbers, r.approx_median), bisect_right(numbers, r.approx_median)
        assert up_to > below  # it is one of the values
        assert below <= 0.51 * len(numbers) and len(numbers) - up_to <= 0.51 * len(numbers)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_running_profile(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = _exact_profile(spark.read.parquet(f"{tables}/manifest_rows.parquet"))
    _check_profile(profiles.running_column_profile(spark, tables), exact)


def test_later_loads_read_new_rows_only(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/manifest_rows.parquet")
    store = f"{fresh_database(spark, 'profiles')}.summaries"
    days = [r[0] for r in staged.select("landed_at").distinct().orderBy("landed_at").collect()]
    middle = F.lit(days[len(days) // 2]).cast("timestamp_ntz")
    assert profiles.summarise_new_rows(staged.filter(F.col("landed_at") <= middle), store) == 1
    # Rows of the first load have gone from the staging table; their summary still counts.
    assert profiles.summarise_new_rows(staged.filter(F.col("landed_at") > middle), store) == 2
    assert profiles.summarise_new_rows(staged, store) is None
    profile = summaries.running_profile(spark.table(store)).withColumnRenamed("period", "month")
    _check_profile(profile, _exact_profile(staged))


def _check_frequent(found, values: dict[str, list]):
    listed = defaultdict(dict)
    for r in found.collect():
        assert r.value not in listed[r.column_name]
        listed[r.column_name][r.value] = r.approx_rows
    for c, column in values.items():
        counts, n = Counter(column), len(column)
        assert {v for v, k in counts.items() if k >= 0.01 * n} <= set(listed[c])
        for value, approx in listed[c].items():
            assert counts[value] >= 0.008 * n and abs(approx - counts[value]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_values(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/manifest_rows.parquet").select(*PROFILED_COLUMNS).collect()
    _check_frequent(profiles.frequent_values(spark, tables), {c: [r[c] for r in rows] for c in PROFILED_COLUMNS})


def test_merged_frequencies_keep_their_error(spark):
    """More distinct values than a summary counts, in parts of different make-up."""
    numbers = spark.range(120_000, numPartitions=6)
    value = (
        F.when(F.col("id") % 50 == 0, "two percent")
        .when(F.col("id") % 100 == 1, F.lit(None))
        .when(F.col("id") % 80 == 3, "")
        .when(F.col("id") < 1100, "early")
        .otherwise(F.concat(F.lit("rare "), (F.col("id") % 70_000).cast("string")))
    )
    rows = numbers.select("id", value.alias("v"))
    parts = [rows.filter(F.col("id") % 3 == i) for i in range(3)]
    merged = summaries.frequency_summaries(parts[2], ["v"])
    for part in parts[:2]:
        merged = merged.unionByName(summaries.frequency_summaries(part, ["v"]))
    found = summaries.frequent_values(summaries.merge_frequencies(merged))
    _check_frequent(found, {"v": [r.v for r in rows.collect()]})
