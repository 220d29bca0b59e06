"""Drawing the documents that look most like a target corpus, by importance resampling.

Every word run (n-gram) of a text falls into one of a fixed number of buckets. How
much more often a bucket occurs in the target than in the documents is its gain; the
mean gain of a text's buckets is its weight. Random noise that depends only on
the document's id turns the highest sums of weight and noise into a weighted draw
without replacement.

The texts are read once: their buckets are stored, then counted, then scored by
one look-up into the array of gains. The draw needs exact ranks, which come from
parallel sorting by regular sampling: every task sorts its rows into a run, rows
at regular places of all runs give the splitters, each segment between two splitters
is merged by a task of its own, and the number of rows in earlier segments turns
places within a segment into ranks. Segments after the last drawn rank aren't merged.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from berth.llm.words import lowered_words
from berth.session import stored

#: Rows of a segment on average, at most, and rows that each segment contributes to the choice of splitters.
SEGMENT_ROWS = 1_000_000
SAMPLES_PER_SEGMENT = 64


def text_buckets(text: bytes | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    words = lowered_words(text)
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return len(words), np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % buckets


def bucketed(docs: DataFrame, id_col: str, text_col: str, buckets: int, longest: int) -> DataFrame:
    """(id, n_words, n_features, buckets) of every row; ``buckets`` holds little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_buckets(t.as_buffer().to_pybytes() if t.is_valid else None, buckets, longest) for t in batch.column("text")]
            columns = [
                batch.column("id"),
                pa.array([n for n, _ in found], pa.int64()),
                pa.array([len(b) for _, b in found], pa.int64()),
                pa.array([b.astype("<u4").tobytes() for _, b in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "buckets"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(read, "id long, n_words long, n_features long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch.column("buckets"):
                total += np.bincount(np.frombuffer(part.as_buffer(), "<u4"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # One row per bucket at most.
    for row in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more likely each bucket is in the target; every count starts from one."""
    n, all_s, all_t = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((float(t + 1) * (all_s + n)) / (float(s + 1) * (all_t + n)))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weighed(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each row's weight instead of its buckets: their floored mean gain, 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gains[np.frombuffer(b.as_buffer(), "<u4")].sum()) for b in batch.column("buckets")]
            weight = [total // n if n else 0 for total, n in zip(sums, batch.column("n_features").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())], ["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def noise(id_: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def rank_highest(rows: DataFrame, score: str, id_col: str, wanted: int) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest score, up to ``wanted``; the others' rank is null.

    Equal scores rank by ascending id, a null id last; rows that agree in both
    rank in any order, each with a rank of its own.
    """
    spark = rows.sparkSession
    keys = [F.desc(score), F.asc_nulls_last(id_col)]
    # In a sorted partition these numbers ascend, and they tell rows with equal score and id apart.
    runs = stored(rows.sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()), "sorted-runs")
    total = runs.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SEGMENT_ROWS)
    step = max(1, total // (segments * SAMPLES_PER_SEGMENT))
    in_run = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # A bounded number of rows per segment.
    regular = runs.where(in_run % step == step // 2).select(score, id_col, "_place").collect()

    def key(score: int, id_: int | None, place: int) -> tuple:
        return -score, id_ is None, id_ or 0, place

    samples = sorted(key(*r) for r in regular)
    splitters = [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in (score, id_col, "_place"))
            segment = [bisect_left(splitters, key(*k)) for k in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], [*batch.schema.names, "_segment"])

    schema = StructType([*runs.schema, StructField("_segment", IntegerType())])
    placed = stored(runs.mapInArrow(exchange, schema), "segments")
    sizes = dict(placed.groupBy("_segment").count().collect())  # one row per segment
    before = list(accumulate((sizes.get(i, 0) for i in range(segments)), initial=0))
    merged = [i for i in range(segments) if before[i] < wanted]
    last = len(merged)
    earlier = spark.createDataFrame([(i, before[i]) for i in merged], "_segment int, _before long")
    in_segment = F.row_number().over(Window.partitionBy("_segment").orderBy(*keys, "_place"))
    rank = (F.col("_before") + in_segment).cast("long")
    ranked = placed.where(F.col("_segment") < last).join(F.broadcast(earlier), "_segment")
    ranked = ranked.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = placed.where(F.col("_segment") >= last).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rows.columns, "rank").unionByName(others.select(*rows.columns, "rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    buckets: int = 10_000,
    longest: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row; those drawn have a rank, from 1 for the first.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Null and empty texts have no features and weight 0. Rows that repeat an id
    share its noise and are drawn one by one; rows without an id share theirs too.
    Other columns are ignored, whatever their names. ``target`` needs just the text column.
    """
    found = stored(bucketed(docs, id_col, text_col, buckets, longest), "text-buckets")
    wanted_texts = bucketed(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text", buckets, longest)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted_texts, buckets))
    scored = stored(weighed(found, gains).withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "scored-texts")
    enough = F.col("n_words") >= least_words
    wanted = percent * scored.where(enough).count() // 100
    drawn = rank_highest(scored.where(enough), "score", "id", wanted)
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select("id", "n_features", "weight", "score", "rank")
