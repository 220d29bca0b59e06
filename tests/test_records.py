"""The record scanner and split reading against a plain walk through lines made up for these tests."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from berth import session
from berth.sources import csv as csv_source
from berth.sources.csv import read_csv_split, read_text_lines
from berth.sources.records import scan_records


def walk(lines, sep, quote, most_lines):
    """Records as the module's text defines them, tried run by run: (line_no, damaged, fields)."""
    s, q = re.escape(sep), re.escape(quote)
    field = f"(?:{q}(?:[^{q}]|{q}{q})*{q}|[^{q}{s}\n]*)"
    record = re.compile(f"{field}(?:{s}{field})*")
    out, at = [], 1
    clean = [line.removesuffix("\r") for line in lines]
    while at < len(lines):
        if not clean[at]:
            at += 1
            continue
        for n in range(1, min(most_lines, len(lines) - at) + 1):
            text = "\n".join(clean[at : at + n])
            if record.fullmatch(text):
                rows = [*csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar=quote)]
                out.append((at + 1, False, tuple(rows[0])))
                at += n
                break
        else:
            out.append((at + 1, True, tuple(lines[at].split(sep))))
            at += 1
    return out


def made_up_files(seed, sep, quote):
    """Files whose lines are put together from odd pieces, so that quotes often stay open."""
    rng = random.Random(seed)
    pieces = [quote, quote * 2, sep, "a", "é b", "", f"{quote}x{sep}y{quote}", sep + quote, quote + sep]
    files = {}
    for i in range(12):
        plain = i % 3 == 0  # mostly whole records
        lines = [sep.join(["h1", "h2"])]
        for _ in range(rng.randrange(60)):
            odd = "".join(rng.choices(pieces, k=rng.randrange(6)))
            lines.append((odd if rng.random() < (0.1 if plain else 0.9) else f"1{sep}2") + rng.choice(["", "\r"]))
        files[f"f{i}"] = lines
    files["quotes"] = [f"h1{sep}h2", *[quote] * 41]  # every reading holds until the end
    files["header only"] = ["h1"]
    return files


@pytest.mark.parametrize(("sep", "quote", "most_lines", "chunk_lines"), [(",", '"', 3, 3), (";", "'", 4, 7), ("\t", '"', 100, 8192), ("|", "^", 1, 5)])
def test_scan_equals_walk(spark, sep, quote, most_lines, chunk_lines):
    files = made_up_files(most_lines, sep, quote)
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(3)
    records = scan_records(df, ["file_name"], sep, quote, most_lines, chunk_lines).collect()
    for name, lines in files.items():
        got = sorted((r.line_no, r.damaged, tuple(r.fields)) for r in records if r.file_name == name)
        assert got[0] == (1, False, tuple(lines[0].split(sep)))
        assert got[1:] == walk(lines, sep, quote, most_lines)
        assert [r.record_no for r in sorted(records, key=lambda r: r.line_no) if r.file_name == name] == [*range(len(got))]


# Letters whose code units hold the bytes of a line break, of quotes and of delimiters.
WIDE = "aÖĊਊ਀Ā∀ਢ㬻∻😊"


@pytest.mark.parametrize("encoding", ["UTF-16", "UTF-16LE", "UTF-16BE", "UTF-32", "ISO-8859-1", "UTF-8"])
@pytest.mark.parametrize("last", ["", "\n"])
def test_lines_of_any_encoding_in_many_splits(spark, tmp_path, encoding, last):
    rng = random.Random(encoding + last)
    letters = "aÖ;\"é" if encoding == "ISO-8859-1" else WIDE
    files = {}
    for i in range(3):
        lines = ["".join(rng.choices(letters, k=rng.randrange(12))) + rng.choice(["", "\r"]) for _ in range(80)] + ["end"]
        (tmp_path / f"{i}.txt").write_bytes(("\n".join(lines) + last).encode(encoding))
        files[f"{i}.txt"] = lines
    marked = encoding in ("UTF-16", "UTF-32")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "101b")
    try:
        got = {}
        for r in read_text_lines(spark, str(tmp_path), encoding).collect():
            got.setdefault(r.file_name.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, lines in files.items():
        found = sorted(got[name])
        assert [n for n, _ in found] == [*range(1, len(lines) + 1)]
        assert [line for _, line in found] == [("﻿" if marked else "") + lines[0], *lines[1:]]


def test_one_split_is_put_in_order_by_many_tasks(spark, tmp_path, monkeypatch):
    lines = [f"{i}{WIDE}" for i in range(500)]
    (tmp_path / "one.txt").write_bytes("\n".join(lines).encode("UTF-16LE"))
    largest = []

    def stored(df, purpose):
        held = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        largest.append(held[0] / held[1])
        return session.stored(df, purpose)

    monkeypatch.setattr(csv_source, "STRETCH_BITS", 4)
    monkeypatch.setattr(csv_source, "stored", stored)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r.line_no, r.line) for r in read_text_lines(spark, str(tmp_path), "UTF-16LE").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [*enumerate(lines, 1)]
    assert max(largest) < 0.5


@pytest.mark.parametrize(("encoding", "sep", "quote"), [("UTF-16", ";", '"'), ("UTF-8", "\t", "'")])
def test_one_file_read_by_many_tasks(spark, tmp_path, encoding, sep, quote):
    rng = random.Random(9)
    rows = [["id", "name"]] + [[str(i), "".join(rng.choices(WIDE + sep + quote + "\n ", k=9)) + "."] for i in range(300)]
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=sep, quotechar=quote, lineterminator="\r\n").writerows(rows)
    (tmp_path / "large.csv").write_bytes(out.getvalue().encode(encoding))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "501b")
    try:
        df = read_csv_split(spark, str(tmp_path), sep=sep, quote=quote, encoding=encoding, chunk_lines=20)
        got = [[r.id, r.name] for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.columns == rows[0] and sorted(got) == sorted(rows[1:])
