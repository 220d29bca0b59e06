"""Jobs over the raw line table against a Python csv brute force over the whole table."""

from __future__ import annotations

import csv
from collections import Counter

import duckdb
import pytest
from berth.schema import CANONICAL_HEADER, PASSENGER_FIELDS
from berth.sources import tables

TRIM = "".join(chr(i) for i in range(0x21))


def _deliveries(sf):
    rows = duckdb.sql(
        f"SELECT file_name, landed_at, line_no, line FROM read_parquet('{sf}/manifest_lines.parquet') ORDER BY 1, 2, 3"
    ).fetchall()
    out = {}
    for f, t, _, line in rows:
        out.setdefault((f, t), []).append(line[:-1] if line.endswith("\r") else line)
    return out


def _parse(lines):
    """(start line, fields) of every non-blank record, the header first."""
    reader = csv.reader(line + "\n" for line in lines)
    records = []
    while True:
        start = reader.line_num + 1
        try:
            fields = next(reader)
        except StopIteration:
            return records
        if fields:
            records.append((start, fields))


def _staged(deliveries):
    rows = []
    for (f, t), lines in deliveries.items():
        records = _parse(lines)
        names = [n.removeprefix("﻿").strip(TRIM).lower() for n in lines[0].removeprefix("﻿").split(",")]
        for start, fields in records[1:]:
            values = []
            for h in CANONICAL_HEADER:
                pos = names.index(h.lower()) if h.lower() in names else None
                v = fields[pos] if pos is not None and pos < len(fields) else None
                values.append(None if v == "" else v)
            rows.append((f, start, *values, t))
    return rows


@pytest.fixture(scope="module")
def deliveries(sf001):
    return _deliveries(sf001)


def _latest(deliveries):
    latest = {}
    for f, t in deliveries:
        latest[f] = max(latest.get(f, t), t)
    return {f: deliveries[(f, t)] for f, t in latest.items()}


def test_staging_names():
    assert PASSENGER_FIELDS[8:10] == ["Siblings_Spouses_Aboard", "Parents_Children_Aboard"]


def test_text_lines_numbered_across_splits(spark, tmp_path):
    from berth.sources.csv import read_text_lines

    # Made-up files: one large enough to span many small splits, one with CR LF
    # endings and blank lines, one empty and one without a final line break.
    contents = {
        "big.csv": "".join(f"row {i},{'x' * (i % 37)}\n" for i in range(5000)),
        "crlf.csv": "a,b\r\n\r\n1,2\r\n\n3,\"q\"\r\n",
        "empty.csv": "",
        "open_end.csv": "h1,h2\nv1,v2",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = set()
    for name, text in contents.items():
        body = text[:-1] if text.endswith("\n") else text
        if text:
            expected |= {(name, n + 1, line) for n, line in enumerate(body.split("\n"))}
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows}
    assert len(rows) == len(expected)
    assert got == expected


def test_split_csv_reader_matches_spark_and_python_csv(spark, sf001, tmp_path):
    from berth.sources.csv import read_csv, read_csv_split, safe_header

    rows = duckdb.sql(
        f"""
        WITH latest AS (
            SELECT file_name, max(landed_at) AS landed_at
            FROM read_parquet('{sf001}/manifest_lines.parquet') GROUP BY 1
        ), lines AS (
            SELECT l.file_name, l.line_no, l.line
            FROM read_parquet('{sf001}/manifest_lines.parquet') l JOIN latest USING (file_name, landed_at)
        ), header AS (
            SELECT line FROM lines WHERE line_no = 1 GROUP BY line ORDER BY count(*) DESC, line LIMIT 1
        )
        SELECT file_name, line_no, line FROM lines
        WHERE file_name IN (SELECT file_name FROM lines WHERE line_no = 1 AND line = (SELECT line FROM header))
        ORDER BY 1, 2
        """
    ).fetchall()
    files = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(line)
    folder = tmp_path / "landed"
    for i, (name, lines) in enumerate(sorted(files.items())):
        (folder / f"d{i % 7}").mkdir(parents=True, exist_ok=True)
        (folder / f"d{i % 7}" / f"f{i}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    expected = Counter()
    header = None
    for lines in files.values():
        records = _parse([line.removesuffix("\r") for line in lines])
        header = [n.removeprefix("﻿") for n in records[0][1]]
        for _, fields in records[1:]:
            padded = (fields + [None] * len(header))[: len(header)]
            expected[tuple(None if v == "" else v for v in padded)] += 1

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        split = read_csv_split(spark, str(folder), chunk_lines=3)
        got = Counter(tuple(r) for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    spark_rows = Counter(tuple(r) for r in read_csv(spark, str(folder)).collect())
    assert split.columns == safe_header(header)
    assert got == expected
    assert got == spark_rows


def test_split_csv_reader_refuses_a_different_header(spark, tmp_path):
    from berth.sources.csv import read_csv_split

    # Made-up files: the second names its columns differently.
    (tmp_path / "a.csv").write_bytes(b"id,name\n1,x\n")
    (tmp_path / "b.csv").write_bytes(b"id,label\n2,y\n")
    with pytest.raises(Exception, match="header differs"):
        read_csv_split(spark, str(tmp_path)).collect()
    rows = read_csv_split(spark, str(tmp_path), check_headers=False).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "x"), ("2", "y")]


def test_safe_header_names():
    from berth.sources.csv import safe_header

    assert safe_header(["a", "", "A", "b", None]) == ["a0", "_c1", "A2", "b", "_c4"]
