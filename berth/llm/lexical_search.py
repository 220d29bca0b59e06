"""Ranked search for the documents that best match the words of each query.

One pass over the texts keeps, per document, its number of terms and how often it
holds each of the queries' terms. Tasks then index a few thousand documents at a time:
a posting list per term, in document order, with a sparse table that gives the
list's largest impact between any two places in constant time.

A query starts with one interval, all documents of the index. The sum of its
terms' largest impacts there bounds every score in it. The most promising
intervals are taken first; each is split at the document where the largest single
impact occurs, which is scored exactly, and what can't reach the query's k-th
best score any more is dropped. Scores found in one index raise the bar for the task's
next ones. Every document is thus either scored or excluded by its bound.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.words import lowered_words
from berth.session import stored

#: Text of queries answered in one pass over the documents, on average at most.
QUERY_BYTES = 32_000_000
#: Documents indexed at once.
INDEX_ROWS = 8192
#: Intervals split at once.
INTERVALS = 64


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times) of every row: all its terms, and which of the vocabulary it holds how often."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = lowered_words(text.as_buffer().to_pybytes() if text.is_valid else None)
                held = Counter(filter(vocabulary.__contains__, words))
                terms = np.array([vocabulary[w] for w in held], "<i4")
                rows.append((len(words), terms.tobytes(), np.array([*held.values()], "<i4").tobytes()))
            n, terms, times = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch.column("id"), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return docs.mapInArrow(read, "id long, n long, terms binary, times binary")


def document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    """In how many rows each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                total[np.frombuffer(terms.as_buffer(), "<i4")] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = np.zeros(size, np.int64)
    # One row per term of the queries at most.
    for row in counts.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


class Postings:
    """Posting lists of some documents, one behind the other, with a range-maximum table over their impacts."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """``terms`` and ``impacts`` hold the documents' own in a row, ``sizes`` of them each; ids ascend."""
        self.ids = ids
        place = terms.astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(place)
        #: Term and document of each posting as one ascending number.
        self.place = place[order]
        self.impact = np.append(impacts[order], 0)
        # best[j][i]: where the largest of the 2**j impacts from i on stands, the first of equals.
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        self.best = [np.arange(len(terms) + 1, dtype=np.int32)]
        while 2 ** len(self.best) <= longest:
            half = 2 ** (len(self.best) - 1)
            left = self.best[-1]
            right = np.append(left[half:], np.full(half, len(terms), np.int32))
            self.best.append(np.where(self.impact[right] > self.impact[left], right, left))
        self.best = np.stack(self.best)

    def largest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the largest impact in each range of postings; an empty range gives the place of an impact of 0."""
        length = end - begin
        level = np.frexp(np.maximum(length, 1))[1] - 1
        left, right = self.best[level, begin], self.best[level, np.maximum(end - (1 << level), 0)]
        found = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(length > 0, found, len(self.impact) - 1)

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and those given, as (scores, ids), best first; ties go to smaller ids."""
        n = len(self.ids)
        first = terms * n
        begin, end = np.searchsorted(self.place, first)[None], np.searchsorted(self.place, first + n)[None]
        low, high = np.zeros(1, np.int64), np.full(1, n)
        top = self.largest(begin, end)
        bound = (self.impact[top] * times).sum(1)
        while len(bound):
            full = len(scores) == k
            bar, bar_id = (scores[-1], ids[-1]) if full else (0, 0)
            open_ = (bound > bar) | (full & (bound == bar) & (self.ids[np.minimum(low, n - 1)] < bar_id))
            if len(bound) > INTERVALS:
                chosen = np.zeros(len(bound), bool)
                chosen[np.argpartition(-bound, INTERVALS)[:INTERVALS]] = True
            else:
                chosen = np.ones(len(bound), bool)
            now, later = np.flatnonzero(open_ & chosen), np.flatnonzero(open_ & ~chosen)
            if not len(now):
                begin, end, low, high, top, bound = (x[later] for x in (begin, end, low, high, top, bound))
                continue
            # The document with the largest single impact of each interval is scored and parts the rest.
            term = (self.impact[top[now]] * times).argmax(1)
            split = self.place[top[now, term]] % n
            wanted = first + split[:, None]
            at = np.searchsorted(self.place, wanted)
            there = (at < end[now]) & (np.append(self.place, -1)[at] == wanted)
            found = (self.impact[at] * times * there).sum(1)
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, self.ids[split]])
            order = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[order], ids[order]
            parts = [
                (begin[later], end[later], low[later], high[later], top[later], bound[later]),
                self._part(begin[now], at, low[now], split, times),
                self._part(at + there, end[now], split + 1, high[now], times),
            ]
            begin, end, low, high, top, bound = (np.concatenate(x) for x in zip(*parts, strict=True))
        return scores, ids

    def _part(self, begin: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
        top = self.largest(begin, end)
        bound = (self.impact[top] * times).sum(1)
        some = bound > 0
        return begin[some], end[some], low[some], high[some], top[some], bound[some]


def _answer(docs: DataFrame, queries: dict[int | None, Counter], k: int) -> DataFrame:
    """The ``k`` best documents of each query and task."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = document_frequencies(counts, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    asked = [
        (id_, np.array([vocabulary[t] for t in terms], np.int64), np.array([*terms.values()], np.int64)) for id_, terms in queries.items() if terms
    ]

    def index(rows: pa.Table) -> Postings:
        rows = rows.sort_by("id")
        terms, times = (np.frombuffer(b"".join(rows[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "times"))
        sizes = np.array([len(t) // 4 for t in rows["terms"].to_pylist()], np.int64)
        length = np.array([25 + 75 * n * n_docs // n_terms for n in rows["n"].to_pylist()], np.int64)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
        return Postings(rows["id"].to_numpy(), sizes, terms, impacts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for rows in _tables(batches):
            postings = index(rows)
            best = [postings.search(terms, times, k, *old) for (_, terms, times), old in zip(asked, best, strict=True)]
        for (id_, *_), (scores, ids) in zip(asked, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([id_] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])

    filled = counts.where(F.col("id").isNotNull() & (F.octet_length("terms") > 0))
    return filled.mapInArrow(search, "query_id long, id long, score long")


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of ``INDEX_ROWS``."""
    waiting, n = [], 0
    for batch in batches:
        while n + len(batch) >= INDEX_ROWS:
            yield pa.Table.from_batches([*waiting, batch[: INDEX_ROWS - n]])
            waiting, batch, n = [], batch[INDEX_ROWS - n :], 0
        waiting.append(batch)
        n += len(batch)
    if n:
        yield pa.Table.from_batches(waiting)


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents that score highest for each query, best first.

    Terms are runs of digits, ASCII letters (lowered) and non-ASCII characters. A
    term counts more the fewer documents hold it, the more often it occurs in the
    document, and the shorter the document is. Only scores above 0 count; ties go to
    the smaller id. Null and empty texts have no terms. Documents without id count in
    the statistics but are not listed; those that repeat an id are ranked one by one.
    Queries that share an id are one query of all their terms. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES)
    answers = []
    for i in range(passes):
        terms: dict[int | None, Counter] = {}
        for id_, text in asked.where(F.pmod(F.coalesce(F.xxhash64("id"), F.lit(0)), F.lit(passes)) == i).collect():
            terms.setdefault(id_, Counter()).update(lowered_words(text.encode()))
        if any(terms.values()):
            answers.append(_answer(rows, terms, k))
    if not answers:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
