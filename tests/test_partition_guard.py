"""A partitioned load is refused when it would create too many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from berth.plans import loads
from berth.session import fresh_database


def test_guard(spark, sf0001):
    table = f"{fresh_database(spark, 'guard')}.t"
    staged = spark.read.parquet(f"{sf0001}/manifest_rows.parquet")
    clean = staged.filter("Pclass IN ('1', '2', '') OR Pclass IS NULL")
    odd_but_few = clean.filter("Pclass <> '2' OR Pclass IS NULL").union(staged.limit(1).withColumn("Pclass", F.lit("odd")).select(staged.columns))
    assert loads.load_within_partition_limit(odd_but_few, table).count() == 0
    assert loads.load_within_partition_limit(clean, table).count() == 0
    before = spark.table(table).count()
    assert before == clean.count()
    expected = {}
    for (value,) in staged.select("Pclass").collect():
        if value and value not in ("1", "2", "3"):
            expected[value] = expected.get(value, 0) + 1
    refused = loads.load_within_partition_limit(staged, table)
    assert {r.Pclass: r.n_rows for r in refused.collect()} == expected
    assert spark.table(table).count() == before
