"""Approximate nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors are grouped into lists around centres learned from a bounded sample. A
query visits the lists whose centres suit it best. There the vectors, randomly
rotated, are compared a block of columns at a time: from the part of the distance
seen so far a hypothesis test tells which candidates can't reach the query's best
ones any more, and only the others are looked at further. Scores of those that
remain are computed in double precision from the original vectors.

Neighbouring lists stand on a shelf, where a query is sent once with the numbers of
the lists that it visits; what it has found in one list raises the bar for the next.
A query goes to its best shelf first, then to several times as many in each further round,
taking along its best scores so far. So a shelf returns only what can still be among
the nearest, and the number of pairs returned hardly depends on that of shelves.
A shelf is split by candidates and by queries into units of bounded size, so a
crowded list becomes many tasks. Of equal vectors only those with the smallest
ids can be among the nearest, as ties go to the smaller id; the others need not
be compared and stay out of the units.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from berth.session import stored

#: Vectors used at most for learning the centres.
SAMPLE_ROWS = 20_000
#: Columns compared at once.
COLUMNS = 16
#: Candidates looked at together, and the share of their pairs up to which these are looked at one by one.
BLOCK_ROWS = 512
FEW = 0.2
#: How sure the test is: a candidate is given up when its distance seems larger by more than so many deviations.
DEVIATIONS = 2.1
#: Candidates and queries compared in one unit at most, on average.
UNIT_ROWS = 4096
#: How many times as many shelves a query visits in each round as in the one before.
MORE_SHELVES = 4


def usable(vector: Column) -> Column:
    """True for a vector that is not null, not all zero, and free of null, NaN and infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres(sample: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``n`` groups by k-means."""
    rng = np.random.default_rng(0)
    found = sample[rng.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_centre(sample, found)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(found))[:, None]
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found)
    return found


def nearest_centre(vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    return ((found**2).sum(1) - 2 * vectors @ found.T).argmin(1)


def lists_to_visit(sample: np.ndarray, found: np.ndarray, k: int, recall: float) -> int:
    """How many lists queries have to visit to meet ``recall`` of their ``k`` nearest, measured within the sample.

    In the whole table the nearest are nearer than in a sample of it and so lie
    in fewer lists.
    """
    asked = sample[:500]
    products = asked @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argpartition(-products, min(k, len(sample) - 1), axis=1)[:, :k]
    place = np.argsort(np.argsort(-(asked @ found.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, nearest_centre(sample, found)[near], 1), axis=None)
    return int(needed[int(recall * (len(needed) - 1))]) + 1


def turned(vectors: np.ndarray) -> np.ndarray:
    """The vectors after a rotation that spreads their distances over all columns."""
    width = vectors.shape[1]
    return vectors @ np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]


def scan(
    q: np.ndarray, c: np.ndarray, ids: np.ndarray, own: np.ndarray, best: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, candidate, score) that may be among each query's best, and ``best`` brought up to date.

    ``q`` and ``c`` are rotated vectors. ``own``: each query's own id, which is no
    candidate of its. ``best``: each query's highest scores so far, whose least is the
    score to reach; it rises with every block of candidates.
    """
    width, k = q.shape[1], best.shape[1]
    q_norm, c_norm = (q**2).sum(1), (c**2).sum(1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def near(part: np.ndarray, reach: np.ndarray, slack: np.ndarray, done: int) -> np.ndarray:
        doubt = 1 if done == width else (1 + DEVIATIONS / done**0.5) ** 2
        return part * width / done <= reach * doubt + slack

    for begin in range(0, len(c), BLOCK_ROWS):
        block = slice(begin, begin + BLOCK_ROWS)
        both = q_norm[:, None] + c_norm[block]
        # Reaching a score means being this near, as |q - c|^2 = |q|^2 + |c|^2 - 2 q.c.
        reach, slack = both - 2 * best.min(1)[:, None], 1e-9 * both
        part, open_, done = np.zeros_like(both), own[:, None] != ids[block], 0
        while done < width and open_.mean() > FEW:
            seen = slice(done, done + COLUMNS)
            part += (q[:, seen] ** 2).sum(1)[:, None] + (c[block, seen] ** 2).sum(1) - 2 * q[:, seen] @ c[block, seen].T
            done = min(done + COLUMNS, width)
            open_ &= near(part, reach, slack, done)
        i, j = np.nonzero(open_)
        part, reach, slack = part[i, j], reach[i, j], slack[i, j]
        while done < width and len(i):
            seen = slice(done, done + COLUMNS)
            part = part + ((q[i, seen] - c[begin + j, seen]) ** 2).sum(1)
            done = min(done + COLUMNS, width)
            stay = near(part, reach, slack, done)
            i, j, part, reach, slack = (x[stay] for x in (i, j, part, reach, slack))
        if len(i):
            score = (both[i, j] - part) / 2
            table = np.full(both.shape, -np.inf)
            table[i, j] = score
            best = -np.partition(-np.concatenate([best, table], 1), k - 1, axis=1)[:, :k]
            stay = score >= best.min(1)[i] - slack
            found.append((i[stay], begin + j[stay], score[stay]))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), best


def search_lists(queries: np.ndarray, own: np.ndarray, visits: list[np.ndarray], candidates: np.ndarray, ids: np.ndarray, lists: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that are among each query's best in the lists it visits, as far as the test can tell.

    ``lists``: the candidates' lists, in ascending order; ``visits``: those of each query.
    ``best``: as many scores for each query as are wanted, the highest found elsewhere or
    -inf; pairs that don't reach the least of them are left out.
    """
    q, c, best = turned(queries), turned(candidates), best.copy()
    visitor, visited = np.repeat(np.arange(len(q)), [len(v) for v in visits]), np.concatenate(visits)
    found = []
    for number in np.unique(lists):
        first, last = np.searchsorted(lists, [number, number + 1])
        who = visitor[visited == number]
        if len(who):
            i, j, score, best[who] = scan(q[who], c[first:last], ids[first:last], own[who], best[who])
            found.append((who[i], first + j, score))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, j, score = (np.concatenate(x) for x in zip(*found, strict=True))
    stay = score >= best.min(1)[i] - 1e-9 * ((q[i] ** 2).sum(1) + (c[j] ** 2).sum(1))
    return i[stay], j[stay]


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(float)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.95
) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` nearest among all other rows by inner product.

    ``is_query`` tells which rows are queries. Scores are double-precision
    products of the original vectors; ties go to the smaller id. Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    those of another length than most (of equally frequent ones the greatest), nor rows
    without id. Equal ids are one vector's: its copies don't find each other. Queries
    visit as many lists as a sample shows to be needed for ``recall``. Other columns
    are ignored, whatever their names.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    if rows.schema["vector"].dataType != ArrayType(FloatType()):
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not widths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows, total = rows.where(F.size("vector") == F.lit(widths["width"])), widths["count"]
    # Ids are drawn first, so repeated rows neither crowd the sample nor pass for near neighbours in it.
    drawn = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    sample = rows.join(F.broadcast(drawn), "id", "left_semi").select("id", "vector").distinct()
    sample = stacked(sample.orderBy(F.xxhash64("id"), "id", "vector").select("vector").toPandas()["vector"])
    found = centres(sample, int(np.clip(total**0.5, 1, 4096)))
    probes = lists_to_visit(sample, found, k, recall)
    shelf_of = nearest_centre(found, centres(found, int(np.clip(total / UNIT_ROWS, 1, len(found))))).astype(np.int32)

    @F.pandas_udf("list int, shelf int")
    def place_of(column: pd.Series) -> pd.DataFrame:
        own = nearest_centre(stacked(column), found) if len(column) else np.zeros(0, np.int64)
        return pd.DataFrame({"list": own.astype(np.int32), "shelf": shelf_of[own]})

    @F.pandas_udf("lists array<int>, shelves array<int>")
    def places_for(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"lists": [], "shelves": []})
        lists = np.argsort(-(stacked(column) @ found.T), axis=1)[:, :probes].astype(np.int32)
        return pd.DataFrame({"lists": list(lists), "shelves": [pd.unique(shelf_of[v]) for v in lists]})  # best first

    same = Window.partitionBy("vector").orderBy("id")
    candidates = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    candidates = stored(candidates.select("id", "vector", place_of("vector").alias("at")).select("id", "vector", "at.*"), "vector-lists")
    queries = stored(rows.where("asks").select("id", "vector", places_for("vector").alias("to")).select("id", "vector", "to.*"), "vector-queries")
    queries = queries.select("id", "vector", "lists", F.posexplode("shelves").alias("turn", "shelf"))

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / UNIT_ROWS).cast("int").alias(name))

    def compare(c: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(c) or not len(q):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        c = c.sort_values(["list", "id"])
        y, c_ids, lists = stacked(c["vector"]), c["id"].to_numpy(), c["list"].to_numpy()
        pieces = []
        for begin in range(0, len(q), 1024):
            some = q.iloc[begin : begin + 1024]
            x, own = stacked(some["vector"]), some["id"].to_numpy()
            best = np.full((len(some), k), -np.inf)
            for row, scores in zip(best, some["best"], strict=True):
                if scores is not None:
                    row[: len(scores)] = scores
            i, j = search_lists(x, own, some["lists"].to_list(), y, c_ids, lists, best)
            pieces.append(pd.DataFrame({"query_id": own[i], "id": c_ids[j], "score": np.einsum("ij,ij->i", x[i], y[j])}))
        near = pd.concat(pieces).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return near.drop_duplicates(["query_id", "id"]).groupby("query_id").head(k)

    def visit(queries: DataFrame) -> DataFrame:
        """What queries (id, vector, lists, best, shelf) find on their shelves."""
        # One row per shelf, of which there are at most a few thousand.
        sizes = F.broadcast(parts(candidates, "c_parts").join(parts(queries, "q_parts"), "shelf"))

        def dealt(side: DataFrame, own: str, other: str, *columns: str) -> DataFrame:
            """Each row in one part of its own side, and with every part of the other."""
            mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(own)
            every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other)
            return side.join(sizes, "shelf").select("shelf", "id", "vector", *columns, mine, every)

        unit = ["shelf", "c", "q"]
        met = dealt(candidates, "c", "q", "list").groupBy(*unit).cogroup(dealt(queries, "q", "c", "lists", "best").groupBy(*unit))
        return met.applyInPandas(compare, "query_id long, id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda near: near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    near = visit(queries.where("turn = 0").withColumn("best", F.lit(None).cast("array<double>")))
    begin, n = 1, MORE_SHELVES
    while begin <= shelf_of.max():
        near = stored(ranked(near).select("query_id", "id", "score"), "nearest-so-far")
        best = near.groupBy(F.col("query_id").alias("id")).agg(F.collect_list("score").alias("best"))
        near = near.unionByName(visit(queries.where(F.col("turn").between(begin, begin + n - 1)).join(best, "id", "left")))
        begin, n = begin + n, n * MORE_SHELVES
    return ranked(near).select("query_id", "rank", "id", "score")
