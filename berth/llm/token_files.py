"""Token files: the ids of a corpus in order, packed into 64-bit words.

Every word holds as many consecutive ids as fit: its top four bits select a
width, the other 60 bits hold ids of that width. An id too large for 60 bits
follows an escape word as a raw word. Ids are packed in blocks, and the word at
which each block begins is kept, so a reader unpacks many blocks at once with
vector operations, or only those that it needs.

A file is a Parquet file whose rows hold the packed ids of some consecutive
documents. Spark commits such files as a whole, on any storage, also when
executors are lost while they are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.bits import bit_length
from berth.llm.encoding import encoder, id_lists, with_end

#: Bits per id by selector; selector 0 is the escape. A word holds 60 // width ids.
WIDTHS = [0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 0
BLOCK_IDS = 512
#: A row of a file holds documents with about so many ids.
ROW_IDS = 1 << 18
FILE_TYPES = pa.schema(
    {
        "part": pa.int32(),
        "start": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "has_id": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int32()),
        "words": pa.binary(),
        "block_words": pa.list_(pa.int32()),
    }
)
FILE_SCHEMA = "part int, start long, doc_ids array<long>, has_id array<boolean>, lengths array<int>, words binary, block_words array<int>"


#: Ids in a word by selector; an escape stands for the one id in the raw word after it.
COUNTS = np.array([1, *(60 // w for w in WIDTHS[1:])])
#: A block's ids are followed by as much room as the last word may reach beyond them.
ROOM = BLOCK_IDS + 60


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) that hold ``ids`` (uint64), and the index of each block's first word."""
    blocks = -(-len(ids) // BLOCK_IDS)
    whole = np.zeros(blocks * BLOCK_IDS, np.uint64)
    whole[: len(ids)] = ids
    values = np.zeros((blocks, ROOM), np.uint64)
    values[:, :BLOCK_IDS] = whole.reshape(blocks, BLOCK_IDS)
    values = values.ravel()
    # The selector that packs most ids from each position on. One that fits more ids implies that those for fewer fit.
    widest, count = bit_length(values), 1
    selectors = (widest <= 60).astype(np.int8)
    for width in WIDTHS[2:]:
        more = 60 // width
        widest[: count - more] = np.maximum(widest[: count - more], widest[more - count :])
        count = more
        selectors += widest <= width
    # All blocks are walked at once, from word to word.
    step = COUNTS[selectors]
    begins = np.zeros(len(values), bool)
    at = np.arange(blocks) * ROOM
    ends = at + BLOCK_IDS
    ends[-1:] = at[-1:] + len(ids) - BLOCK_IDS * (blocks - 1)
    while len(at):
        begins[at] = True
        at = at + step[at]
        left = at < ends
        at, ends = at[left], ends[left]
    begins = np.flatnonzero(begins)
    selectors = selectors[begins].astype(np.int64)
    sizes = 1 + (selectors == ESCAPE)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        own, word = begins[mine], np.uint64(selector << 60)
        if selector == ESCAPE:
            words[place[mine] + 1] = values[own]
        else:
            for i in range(COUNTS[selector]):
                word = word | values[own + i] << np.uint64(i * WIDTHS[selector])
        words[place[mine]] = word
    return words, place[np.searchsorted(begins, np.arange(blocks) * ROOM)]


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids (uint64) that ``pack`` put into ``words``.

    Any run of whole blocks can be unpacked alone: pass its words, its blocks'
    first words counted from there, and its number of ids.
    """
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == ESCAPE):  # a raw word may look like an escape
        if not raw[i]:
            raw[i + 1] = True
    heads = np.flatnonzero(~raw)
    selectors = selectors[heads]
    counts = COUNTS[selectors]
    # Where each word's first id belongs: after the ids of earlier words of its block.
    before = np.cumsum(counts) - counts
    first = np.searchsorted(heads, block_words)
    words_in = np.diff(np.append(first, len(heads)))
    at = before + np.repeat(np.arange(len(first)) * ROOM - before[first], words_in)
    values = np.zeros(len(first) * ROOM, np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        word, to = words[heads[mine]], at[mine]
        if selector == ESCAPE:
            values[to] = words[heads[mine] + 1]
            continue
        width = np.uint64(WIDTHS[selector])
        for i in range(COUNTS[selector]):
            values[to + i] = word & ((np.uint64(1) << width) - np.uint64(1))
            word = word >> width
    return values.reshape(-1, ROOM)[:, :BLOCK_IDS].ravel()[:n]


def _packed_documents(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, start, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
    for batch in batches:
        ids, ends = with_end(*encode(batch["text"]), end_id)
        rows = np.flatnonzero(np.diff(ends // ROW_IDS, append=-1))  # a row's last document
        first, begin = 0, 0
        for last in rows:
            end = int(ends[last])
            words, block_words = pack(ids[begin:end].astype(np.uint64))
            doc_ids = batch["id"][first : last + 1]
            row = {
                "part": part,
                "start": start + begin,
                "doc_ids": doc_ids.fill_null(0).to_numpy(),
                "has_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
                "lengths": np.diff(ends[first : last + 1], prepend=begin).astype(np.int32),
                "words": words.astype("<u8").tobytes(),
                "block_words": block_words.astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, FILE_TYPES)
            first, begin = last + 1, end
        start += len(ids)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the ids to new files in ascending order of document id.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    A null text is empty and so only has the end id; null ids come first; rows
    with equal ids follow each other in any order.
    """
    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda batches: _packed_documents(batches, tokenizer, end_id), FILE_SCHEMA)
        .write.parquet(path)
    )


def _unpacked_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in map(batch.slice, range(len(batch)), [1] * len(batch)):
            doc_ids, has_id, lengths, block_words = (row[x].flatten().to_numpy(zero_copy_only=False) for x in ("doc_ids", "has_id", "lengths", "block_words"))
            ends = np.cumsum(lengths, dtype=np.int64)
            ids = unpack(np.frombuffer(row["words"][0].as_buffer(), "<u8"), block_words, int(ends[-1]))
            columns = {
                "id": pa.array(doc_ids, mask=~has_id),
                "start": row["before"][0].as_py() + row["start"][0].as_py() + ends - lengths,
                "n_tokens": lengths.astype(np.int64),
                "ids": id_lists(ids, ends).cast(pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per written part, each a task's share of the corpus.
    parts = files.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Small whatever the corpus: a few bytes per task that wrote.
    return files.join(F.broadcast(starts), "part").mapInArrow(_unpacked_documents, "id long, start long, n_tokens long, ids binary")
