"""Projections: header repair, renames, in-place replacement and typing.

All of them build one ``Project`` over the input; Catalyst collapses stacked
projections, so chaining them costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions.casts import CONTROL_AND_BLANK, convert
from berth.schema import TYPED_CASTS, TYPED_RENAMES


def col(name: str) -> Column:
    """A column reference that treats dots, blanks and slashes as part of the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_header(df: DataFrame) -> DataFrame:
    """Strip control characters and blanks from both ends of every column name.

    A header split on LF alone leaves a trailing CR on its last name
    ('Fare\\r'); values are not touched.
    """
    names = [c.strip(CONTROL_AND_BLANK) for c in df.columns]
    _reject_duplicates(names)
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``, all at once, keeping position, type and values.

    Source names match column names ignoring case; a source name that matches
    no column is ignored. Because the renames apply together, a swap swaps.
    A mapping that would leave two columns with one name raises ValueError.
    """
    lowered = {old.lower(): new for old, new in mapping.items()}
    if len(lowered) != len(mapping):
        raise ValueError("rename mapping names one source column twice (ignoring case)")
    names = [lowered.get(c.lower(), c) for c in df.columns]
    _reject_duplicates(names)
    return df.toDF(*names)


def replace_column(df: DataFrame, name: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace column ``name`` in place by ``fn(column)``; other columns pass through."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r} to replace")
    return df.select(*[fn(col(c)).alias(c) if c == name else col(c) for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns in place with the lenient rules of ``berth.functions.casts``."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns to cast are missing: {missing}")
    return df.select(
        *[convert(col(c), types[c]).alias(c) if c in types else col(c) for c in df.columns]
    )


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Put column ``name`` last, as a partitioned write stores it."""
    return df.select(*[col(c) for c in df.columns if c != name], col(name))


def type_staged_rows(df: DataFrame, partition_last: bool = True) -> DataFrame:
    """Typed view of raw staging rows: two renames, three lenient casts.

    With ``partition_last`` the ticket class moves last, the column order of
    the partitioned warehouse table; otherwise the staging order is kept.
    """
    typed = cast_columns(rename_columns(df, TYPED_RENAMES), TYPED_CASTS)
    return move_last(typed, "Pclass") if partition_last else typed


def _reject_duplicates(names: list[str]) -> None:
    seen: set[str] = set()
    for n in names:
        key = n.lower()
        if key in seen:
            raise ValueError(f"column name {n!r} would occur twice")
        seen.add(key)
