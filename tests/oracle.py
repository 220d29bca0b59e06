"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "manifest_rows", "manifest_lines", "file_arrivals", "passenger_table", "passenger_changes",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    names, expected = duckdb_rows(tables_dir, sql)
    got_names = spark_df.columns
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        return False, f"columns differ: spark {got_names} vs oracle {names}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got == exp:
        return True, f"{len(got)} rows equal"
    missing = [r for r in exp if r not in set(got)][:3]
    extra = [r for r in got if r not in set(exp)][:3]
    return False, f"spark {len(got)} rows, oracle {len(exp)}; missing {missing}; extra {extra}"
