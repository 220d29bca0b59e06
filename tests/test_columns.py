"""Header repair, renames, in-place replacement and the typed layout."""

from __future__ import annotations

import pytest

from berth.functions.casts import to_double
from berth.operators.columns import clean_header, rename_columns, replace_column, type_staged_rows
from berth.schema import RAW_COLUMNS, TYPED_COLUMNS


def test_rename_case_insensitive_missing_ignored(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `B c` int, d int")
    out = rename_columns(df, {"b C": "x", "missing": "y"})
    assert out.columns == ["a", "x", "d"]
    assert out.collect()[0] == (1, 2, 3)


def test_rename_swaps_at_once(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rename_columns(df, {"a": "b", "b": "a"})
    assert out.columns == ["b", "a"]
    assert out.collect()[0].asDict() == {"b": 1, "a": 2}


def test_rename_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "B"})


def test_clean_header_strips_cr(spark):
    df = spark.createDataFrame([("1", "7.25\r")], "`k` string, `Fare\r` string")
    out = clean_header(df)
    assert out.columns == ["k", "Fare"]
    assert out.collect()[0].Fare == "7.25\r"


def test_replace_column_keeps_position(spark):
    df = spark.createDataFrame([("x", " 3.5 ", "y")], "a string, Age string, c string")
    out = replace_column(df, "Age", to_double)
    assert out.columns == ["a", "Age", "c"]
    assert out.collect()[0] == ("x", 3.5, "y")


def test_typed_layout(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/manifest_rows.parquet")
    assert staged.columns == RAW_COLUMNS
    typed = type_staged_rows(staged)
    assert typed.columns == TYPED_COLUMNS
    types = dict(typed.dtypes)
    assert (types["Survived"], types["Age"], types["Fare"], types["Pclass"]) == ("int", "double", "double", "string")
