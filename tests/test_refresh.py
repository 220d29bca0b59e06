"""The full refresh over small hand-made CSV files."""

from __future__ import annotations

import os

import pytest

from berth.plans import refresh
from berth.plans.refresh import RefreshSpec, full_refresh, scheduled_refresh
from berth.session import fresh_database, new_scratch_path

# Made-up manifest rows for the test: CRLF endings, a BOM, quoted commas and doubled quotes,
# a quoted line break, bad numbers and an empty class.
FILE_A = (
    "﻿PassengerId,Survived,Pclass,Name,Age,Siblings/Spouses Aboard,Parents/Children Aboard,Fare\r\n"
    '1,1,3,"Doe, Mr. ""Jack""",22,1,0,7.25\r\n'
    '2,1.9,1,"Line\nBreak",n/a,0,0,$8.05\r\n'
)
FILE_B = (
    "PassengerId,Survived,Pclass,Name,Age,Siblings/Spouses Aboard,Parents/Children Aboard,Fare\r\n"
    "3,unknown,,Plain, 34 ,0,2,inf\r\n"
)


def _write_files(spark):
    folder = new_scratch_path(spark, "csv")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    for name, text in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_refresh_twice_gives_same_table(spark):
    folder = _write_files(spark)
    table = f"{fresh_database(spark, 'r')}.passengers"
    first = full_refresh(spark, RefreshSpec(source_path=folder, table=table))
    assert first.n_rows == 3
    rows1 = sorted(tuple(r) for r in first.table.collect())
    second = full_refresh(spark, RefreshSpec(source_path=folder, table=table))
    assert sorted(tuple(r) for r in second.table.collect()) == rows1
    assert second.table.columns == ["PassengerId", "Survived", "Name", "Age", "SibSp", "Parch", "Fare", "Pclass"]
    by_id = {r.PassengerId: r for r in second.table.collect()}
    assert (by_id["1"].Name, by_id["1"].Survived, by_id["1"].Fare, by_id["1"].Pclass) == ('Doe, Mr. "Jack"', 1, 7.25, "3")
    assert (by_id["2"].Name, by_id["2"].Survived, by_id["2"].Age, by_id["2"].Fare) == ("Line\nBreak", 1, None, None)
    assert (by_id["3"].Survived, by_id["3"].Age, by_id["3"].Pclass, by_id["3"].Fare) == (None, 34.0, None, float("inf"))


def test_files_are_read_once(spark, monkeypatch):
    folder = _write_files(spark)
    table = f"{fresh_database(spark, 'r')}.passengers"
    write = refresh.replace_table

    def write_and_change_file(*args):
        written = write(*args)
        with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(FILE_B.replace("Plain", "Later"))
        return written

    monkeypatch.setattr(refresh, "replace_table", write_and_change_file)
    result = full_refresh(spark, RefreshSpec(source_path=folder, table=table))
    assert {r.PassengerId: r.Name for r in result.table.collect()}["3"] == "Plain"


def test_only_named_files(spark):
    folder = _write_files(spark)
    table = f"{fresh_database(spark, 'r')}.passengers"
    result = full_refresh(spark, RefreshSpec(source_path=folder, table=table, files=["b.csv"]))
    assert [r.PassengerId for r in result.table.collect()] == ["3"]


def test_scheduled_refresh_logs_a_row_and_raises_on_failure(spark):
    folder = _write_files(spark)
    table = f"{fresh_database(spark, 'r')}.passengers"
    result = scheduled_refresh(spark, folder, table)
    assert result.preview is not None
    with pytest.raises(Exception):
        scheduled_refresh(spark, folder + "-missing", table)


def test_split_file_reading_gives_the_same_table(spark):
    folder = _write_files(spark)
    whole = full_refresh(spark, RefreshSpec(source_path=folder, table=f"{fresh_database(spark, 'r')}.passengers"))
    split = full_refresh(
        spark, RefreshSpec(source_path=folder, table=f"{fresh_database(spark, 'r')}.passengers", split_files=True)
    )
    assert split.n_rows == whole.n_rows == 3
    assert split.table.columns == whole.table.columns
    assert sorted(map(tuple, split.table.collect())) == sorted(map(tuple, whole.table.collect()))


def test_semicolon_files_in_another_encoding(spark, tmp_path):
    # Made-up carrier file with its own delimiter, quote character and encoding.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes("Name;Survived;Age;Fare;Pclass\n'Müller; Jörg';1;30;7.5;2\n".encode("latin-1"))
    spec = RefreshSpec(
        source_path=str(tmp_path / "in"), table=f"{fresh_database(spark, 'dialect')}.t",
        reader_options={"sep": ";", "quote": "'", "encoding": "ISO-8859-1"},
    )
    assert [tuple(r) for r in full_refresh(spark, spec).table.collect()] == [("Müller; Jörg", 1, 30.0, 7.5, "2")]


def test_repeated_refresh_gives_the_same_table(spark, sf0001):
    from berth.plans.loads import load_typed_table

    staged = spark.read.parquet(f"{sf0001}/manifest_rows.parquet")
    for publish in (True, False):
        table = f"{fresh_database(spark, 'again')}.t"
        first = load_typed_table(staged, table, publish=publish).table.count()
        again = load_typed_table(staged, table, publish=publish).table
        assert first == again.count() == spark.table(table).count() == staged.count()
