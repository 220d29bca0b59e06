"""Exact nearest vectors by inner product of whole numbers, with blocks left out where possible.

Every dimension is two terms, one for positive and one for negative values. Similar
vectors are put next to each other and cut into blocks; a block keeps each term's
largest value and, as a forward index, its vectors. For a query the terms' largest values
add up to a bound on every score in the block. Blocks are taken in descending order
of that bound until it falls below the query's k-th best score.

Queries may be many, too. So blocks are gathered into shelves and queries into packs,
and each pack meets each shelf in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.vector_search import centres, nearest_centre
from berth.session import stored

#: Vectors used at most for learning which ones are similar; results don't depend on it.
SAMPLE_ROWS = 10_000
BLOCK_ROWS = 128
#: Vectors of a shelf and of a pack, on average at most.
SHELF_ROWS = 8192
PACK_ROWS = 2048
#: Rounded components are kept within this size, so that products of vectors with up to 2048 of them stay exact.
LARGEST = 2**19


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.least(F.greatest(F.floor(x * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    return F.when(finite, F.transform(vector.cast("array<double>"), limited))


def packed(rows: DataFrame, part: str, size: int) -> DataFrame:
    """Rows (id, vector) of each partition, in their order, as rows (part, ids, vectors) of up to ``size`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for begin in range(0, len(batch), size):
                piece = batch[begin : begin + size]
                ids = piece.column("id").to_numpy().astype("<i8").tobytes()
                vectors = piece.column("vector").flatten().to_numpy().astype("<i4").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([ids]), pa.array([vectors])], [part, "ids", "vectors"])

    return rows.select("id", "vector").mapInArrow(pack, f"{part} int, ids binary, vectors binary")


def search_blocks(
    asked: np.ndarray, own: np.ndarray, blocks: list[np.ndarray], ids: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query, id, score) of each query's ``k`` best in ``blocks``, ties to smaller ids, and how many blocks were scored.

    ``own`` holds the queries' ids, which are not among their results.
    """
    n, every = len(asked), np.concatenate(ids)
    # One number orders candidates: the score, then how small the id is.
    smaller = np.empty(len(every), np.int64)
    smaller[np.argsort(every)[::-1]] = np.arange(len(every))
    place = np.split(smaller, np.cumsum([len(i) for i in ids])[:-1])
    maxima = np.stack([np.concatenate([b.max(0), -b.min(0)]) for b in blocks])
    weights = np.concatenate([asked, -asked], 1).clip(0)
    bounds = (weights @ maxima.T).astype(np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min + 1
    best = np.full((n, k), none)
    scored = 0
    for turn in range(len(blocks)):
        block = order[:, turn]
        bar = best.min(1)
        open_ = (bar == none) | (bounds[np.arange(n), block] >= bar // len(every))
        if not open_.any():
            break
        scored += int(open_.sum())
        for b in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == b))
            score = (asked[who] @ blocks[b].T).astype(np.int64) * len(every) + place[b]
            score[own[who][:, None] == ids[b]] = none
            best[who] = -np.partition(-np.concatenate([best[who], score], 1), k - 1, axis=1)[:, :k]
    query, column = np.nonzero(best > none)
    found = best[query, column]
    return query, np.sort(every)[::-1][found % len(every)], found // len(every), scored


def exact_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best of all other rows for each row that ``is_query`` picks, best first.

    The score is the inner product of the vectors' components times ``scale``,
    rounded down; ties go to the smaller id. Vectors that are null or hold null or
    non-finite components take no part, nor do those of another length than most
    (of equally frequent ones the greatest), nor rows without id. Of rows that share
    an id only one counts, the one with the smallest vector. Components whose
    rounded size exceeds ``LARGEST`` count as that. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows.where("id is not null and vector is not null"), "whole-vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not widths or not widths["width"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    rows = rows.where(F.size("vector") == widths["width"]).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    drawn = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    sample = np.stack(drawn.to_list()).astype(float)
    found = centres(sample, int(np.clip(widths["count"] / SHELF_ROWS * 8, 1, 1024)))

    @F.pandas_udf("int")
    def group_of(column: pd.Series) -> pd.Series:
        return pd.Series(nearest_centre(np.stack(column.to_list()).astype(float), found) if len(column) else [], dtype="int32")

    grouped = stored(rows.withColumn("group", group_of("vector")), "grouped-vectors")
    total, asking = grouped.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shelves, packs = -(-total // SHELF_ROWS), max(1, -(-asking // PACK_ROWS))
    # Ranges of groups and ids: a crowded group goes on in the next shelf.
    on_shelves = packed(grouped.repartitionByRange(shelves, "group", "id").sortWithinPartitions("group", "id"), "shelf", BLOCK_ROWS)
    in_packs = packed(grouped.where("asks").repartitionByRange(packs, "group", "id"), "pack", PACK_ROWS)

    def meeting(side: DataFrame, other: str, n: int) -> DataFrame:
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).groupBy("shelf", "pack")

    width = widths["width"]

    def compare(shelf: pd.DataFrame, pack: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")]
        if len(shelf):
            ids = [np.frombuffer(i, "<i8") for i in shelf["ids"]]
            blocks = [np.frombuffer(v, "<i4").reshape(-1, width).astype(float) for v in shelf["vectors"]]
            for own, asked in zip(pack["ids"], pack["vectors"], strict=True):
                own = np.frombuffer(own, "<i8")
                query, id_, score, _ = search_blocks(np.frombuffer(asked, "<i4").reshape(-1, width).astype(float), own, blocks, ids, k)
                parts.append(pd.DataFrame({"query_id": own[query], "id": id_, "score": score}))
        return pd.concat(parts)

    near = meeting(on_shelves, "pack", packs).cogroup(meeting(in_packs, "shelf", shelves)).applyInPandas(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
