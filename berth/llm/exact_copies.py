"""Exact duplicates by merging sorted runs of text digests in a tree.

Rows are dealt into runs by their id. Each run is reduced to one entry per
digest with the id that stays and the number of copies. In every round a
handful of neighbouring runs merge into one, until a single run is left. A run
is cut into segments by the first bytes of its digests: a merge brings the same
segment of neighbouring runs together, puts it in digest order and passes over it
once, so even the last run is merged by many tasks. A text that fills a third of
the corpus is one entry per run from the first step on, and no task ever gets all
its copies. The decision travels back the same way: first to the entries of the
runs, at most one per run for each text, then to the rows of each run.

Digests are SHA-256 together with the text's length in bytes, which verifies
that merged entries stand for equal texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.session import stored

TEXT = ["digest", "n_bytes"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", runs: int = 512, merged: int = 8
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest id stays, or the smallest
    with ``keep="smallest"``. ``text_sha256`` is the lowercase hex digest of the
    lower-cased text in UTF-8. A null id loses against any other; rows that
    repeat both id and text all count and are all marked as kept. ``runs`` and
    ``merged`` (runs merged into one per round) do not change the result.
    """
    known, best = {"largest": (F.isnotnull, F.max), "smallest": (F.isnull, F.min)}[keep]
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).cast("int").alias("run"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digests",
    )
    first = rows.groupBy("run", *TEXT).agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Spark keeps the best of structs while it passes over sorted entries, not in a hash table.
    entry = F.struct(known("keep_id").alias("known"), "keep_id").alias("best")
    entries = first.select("run", F.substring("digest", 1, 2).alias("segment"), *TEXT, entry, "group_size")
    while runs > 1:
        runs = -(-runs // merged)
        entries = (
            entries.withColumn("run", F.floor(F.col("run") / merged).cast("int"))
            .repartition("run", "segment")
            .groupBy("run", "segment", *TEXT)
            .agg(best("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    entries = entries.select(*TEXT, "best.keep_id", "group_size")
    decided = first.select("run", *TEXT).join(entries, TEXT)
    return rows.join(decided, ["run", *TEXT]).select(
        "id",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
