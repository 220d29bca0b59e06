"""Letting a decision about documents take effect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id is among ``kept``'s (column id).

    A null id matches a null id. Rows that repeat an id all stay.
    """
    ids = kept.select(F.col("id").alias("_kept_id")).distinct()
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_kept_id"])).select(*docs.columns)


def keep_one_per_group(
    docs: DataFrame, stays: Callable[[DataFrame, str], DataFrame], largest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay when each group of copies is reduced to one.

    ``stays`` gets the documents and the name of a key column, and returns the
    keys that stay (column id): the smallest of each group, or with ``largest``
    the largest. Keys sort by id, and a null id loses against any other. They
    hold the text's digest too, so rows that share an id, or have none, are
    decided on one by one; only rows equal in id and text are the same document.
    """
    id_, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    place = id_.isNotNull() if largest else id_.isNull()
    key = F.struct(place.alias("place"), id_.alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    # The documents' own columns travel in one, so their names can't clash with the key's.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(text_col), key.alias("_key"))
    keys = stays(keyed, "_key").groupBy("id").agg(F.count(F.lit(1)).alias("_copies")).withColumnRenamed("id", "_kept_key")
    found = keyed.join(keys, keyed["_key"] == keys["_kept_key"])
    # Just the few rows that repeat id and text are compared.
    single = found.where("_copies = 1").select("_doc.*")
    return single.unionByName(found.where("_copies > 1").dropDuplicates(["_key"]).select("_doc.*"))
