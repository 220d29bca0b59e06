"""Dealing documents into shards of nearly equal size by best-fit-decreasing bin packing.

Equal texts form a group that is not divided, so a shard compresses and
deduplicates well by itself. Groups go from large to small, each into the bin with
the least room that still takes it, and the capacity is the smallest at which the
shards suffice.

Billions of groups can't be placed one after the other. So they are first packed
into crates, many thousand times smaller than a shard, by independent tasks; then
one task packs the crates, whose number is bounded whatever the corpus, into the
shards. Rows of a group of equal texts are numbered by parts, whose number grows with
the table; a group too large for a shard is dealt out by these parts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.lookup import parts_of_hot_keys
from berth.session import stored

CRATES_PER_SHARD = 4096
#: Groups that a task packs into crates, about; more only if there were more tasks than crates.
GROUPS_PER_TASK = 50_000


def best_fit_decreasing(sizes: np.ndarray, capacity: int, most: int | None = None) -> np.ndarray | None:
    """The bin of each size; what exceeds the capacity gets a bin of its own. None if more than ``most`` are needed.

    Open bins are kept sorted by their room, so the tightest is found by
    halving, as in a balanced tree.
    """
    bins, n = np.zeros(len(sizes), np.int64), 0
    room: list[tuple[int, int]] = []
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number, n = max(capacity, size), n, n + 1
            if most is not None and n > most:
                return None
        bins[i] = number
        if left > size:
            insort(room, (left - size, number))
    return bins


def fewest_full(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Bins for ``shards`` shards at the smallest capacity, to a 20,000th, at which best fit needs no more."""
    even = -(-int(sizes.sum()) // shards)
    step = max(1, even // 20_000)
    short, extra = -1, 0  # what too little and enough room add to the even share
    while (best := best_fit_decreasing(sizes, even + extra, shards)) is None:
        short, extra = extra, max(step, 2 * extra)
    while extra - short > step:
        middle = (short + extra) // 2
        if (bins := best_fit_decreasing(sizes, even + middle, shards)) is None:
            short = middle
        else:
            best, extra = bins, middle
    return best


def deal_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row.

    ``size`` is the text's bytes in UTF-8 plus 1; a null text has none and is
    grouped with empty ones. ``slot`` numbers a shard's rows from 0 without gaps.
    Rows with equal id and text get neighbouring slots in any order.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "sized-texts",
    )
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts_of_hot_keys(rows.count()))).cast("int"))
    pieces = stored(rows.groupBy("digest", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")), "text-pieces")
    total = pieces.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    share = (total[0] or 0) // shards
    group = Window.partitionBy("digest")
    pieces = pieces.withColumn("unit", F.when(F.sum("bytes").over(group) > share, F.col("part")).otherwise(-1))
    earlier = Window.partitionBy("digest", "unit").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("in_unit", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    units = pieces.groupBy("digest", "unit").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))

    def crates(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        crate = best_fit_decreasing(units["bytes"].to_numpy(), max(1, share // CRATES_PER_SHARD))
        units = units.assign(crate=crate)
        return units.assign(in_crate=units.groupby("crate")["rows"].cumsum() - units["rows"])

    # No more tasks than crates are wanted, as each makes at least one.
    tasks = min(CRATES_PER_SHARD * shards, max(1, round(total[1] / GROUPS_PER_TASK)))
    packed = stored(
        units.withColumn("task", F.pmod(F.xxhash64("digest", "unit"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(crates, "digest binary, unit int, bytes long, rows long, task long, crate long, in_crate long"),
        "crates",
    )

    def place(crates: pd.DataFrame) -> pd.DataFrame:
        crates = crates.sort_values(["task", "crate"], ignore_index=True)
        crates["shard"] = fewest_full(crates["bytes"].to_numpy(), shards).astype(np.int32)
        crates["in_shard"] = crates.groupby("shard")["rows"].cumsum() - crates["rows"]
        return crates[["task", "crate", "shard", "in_shard"]]

    placed = (
        packed.groupBy("task", "crate")
        .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        .groupBy()
        .applyInPandas(place, "task long, crate long, shard int, in_shard long")
    )
    first = F.col("in_shard") + F.col("in_crate") + F.col("in_unit")
    where = (
        pieces.select("digest", "part", "unit", "in_unit")
        .join(packed.drop("bytes", "rows"), ["digest", "unit"])
        .join(placed, ["task", "crate"])
        .select("digest", "part", "shard", first.alias("first"))
    )
    own = F.row_number().over(Window.partitionBy("digest", "part").orderBy("id")) - 1
    return rows.join(where, ["digest", "part"]).select("id", "size", "text_crc32", "shard", (F.col("first") + own).alias("slot"))
