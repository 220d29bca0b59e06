"""Landed CSV files held as a table of physical lines: deliveries, headers, and records matched to them.

A delivery is one (file_name, landed_at). Its lines, in ``line_no`` order and
joined by LF, are the file; ``berth.sources.records`` turns them into records.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions.casts import CONTROL_AND_BLANK

DELIVERY = ["file_name", "landed_at"]
BOM = "\ufeff"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def header_names(text: Column) -> Column:
    """Header names of a first line: BOM removed, split at commas, each name trimmed."""
    no_bom = F.regexp_replace(text, "^" + BOM, "")
    return F.transform(F.split(no_bom, ",", -1), lambda n: F.btrim(n, F.lit(CONTROL_AND_BLANK)))


def first_lines(lines: DataFrame, keys: Sequence[str] = DELIVERY) -> DataFrame:
    """Line 1 of every delivery, CR dropped, with its trimmed header names."""
    return lines.filter(F.col("line_no") == 1).select(
        *keys,
        F.regexp_replace("line", "\r$", "").alias("header_text"),
    ).withColumn("header_names", header_names(F.col("header_text")))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery (greatest landed_at) of every file name."""
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, on=["file_name", "landed_at"], how="left_semi")


def align_to_header(
    records: DataFrame,
    headers: DataFrame,
    wanted: Sequence[str],
    keys: Sequence[str] = DELIVERY,
    others: Sequence[str] = (),
) -> DataFrame:
    """Give each data record one column per ``wanted`` header name.

    Names match ignoring case (headers are already trimmed, BOM removed); a
    name the file lacks, a missing trailing field and an empty field are NULL;
    surplus and unknown fields are dropped. ``others`` are more names, in whose
    letters A-Z only the case is ignored; they give an array of texts, ``others``.
    """
    lowered = headers.select(
        *keys,
        F.transform("header_names", lambda n: F.lower(n)).alias("_names"),
        F.transform("header_names", ascii_lower).alias("_other_names"),
    )
    joined = records.filter(F.col("record_no") > 0).join(lowered, on=list(keys))

    def field(names: str, name: str) -> Column:
        pos = F.array_position(F.col(names), F.lit(name))
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        return F.when(value != F.lit(""), value)

    columns = [field("_names", name.lower()).alias(name) for name in wanted]
    if others:
        columns.append(F.array(*[field("_other_names", name) for name in others]).alias("others"))
    return joined.select(*keys, "line_no", "record_no", *columns)
