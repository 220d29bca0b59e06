"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from berth.plans import staging


def test_approx_column_profile_within_5_percent(spark, sf001):
    exact = {r.column_name: r for r in staging.column_profile(spark, sf001).collect()}
    for r in staging.approx_column_profile(spark, sf001).collect():
        e = exact[r.column_name]
        assert (r.n_rows, r.n_null) == (e.n_rows, e.n_null)
        assert abs(r.approx_distinct - e.n_distinct) <= 0.05 * e.n_distinct


def test_approx_distinct_passengers(spark, sf001):
    exact = dict(
        duckdb.sql(
            f"SELECT Voyage, count(DISTINCT PassengerId) FROM read_parquet('{sf001}/manifest_rows.parquet') GROUP BY 1"
        ).fetchall()
    )
    rows = staging.approx_distinct_passengers(spark, sf001).collect()
    assert len(rows) == len(exact)
    within5 = 0
    for r in rows:
        e = exact[r.Voyage]
        assert abs(r.approx_passengers - e) <= 0.10 * e
        within5 += abs(r.approx_passengers - e) <= 0.05 * e
    assert within5 >= 0.95 * len(rows)


def test_fare_quantile_ranks_within_1_percent(spark, sf001):
    from berth.functions.casts import to_double

    fares = (
        spark.read.parquet(f"{sf001}/manifest_rows.parquet")
        .select("Pclass", to_double("Fare").alias("f"))
        .collect()
    )
    groups = {}
    for r in fares:
        if r.f is not None and not math.isnan(r.f) and not math.isinf(r.f):
            groups.setdefault(r.Pclass, []).append(r.f)
    for r in staging.approx_fare_quantiles(spark, sf001).collect():
        values = sorted(groups[r.Pclass])
        n = len(values)
        assert r.n_fares == n
        for q, got in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
