"""Packing tokenised documents into training sequences by vector best fit.

A sequence has several capacities at once: tokens, documents and attention cost
(the sum of squared lengths). Documents are placed from large to small, each in
the open sequence that has room for it under every capacity and fits best: the
one whose weighted residual is smallest afterwards, or whose residual has the
largest weighted dot product with the document.

Only documents longer than a sequence are cut. Encoding runs where the texts
are; what is shuffled to be packed together is one narrow row per piece, in
groups large enough that the last, partly filled sequence of each hardly counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.encoding import encoder, id_lists, with_end

#: Text whose ids are packed in one group, about.
GROUP_BYTES = 8_000_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can take, and how much each measure counts when the best fit is chosen."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "residual norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than a sequence."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    lengths = np.asarray(lengths, np.int64)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / full[:, None]
    if (needs > 1).any():
        raise ValueError("a piece exceeds the capacity of a sequence")
    weights = np.array(capacity.weights)[:, None]
    slack = 1e-9
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, 1024))  # what the open sequences have left, as shares of the capacities
    number, used = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    n_open = n = 0
    least = needs.min(axis=1, keepdims=True) if len(lengths) else None
    for step, i in enumerate(np.argsort(-lengths, kind="stable")):
        need = needs[:, i : i + 1]
        if step % 256 == 0:  # those that not even the smallest piece fits are closed
            stay = np.flatnonzero((left[:, :n_open] + slack >= least).all(axis=0))
            n_open = len(stay)
            left[:, :n_open], number[:n_open], used[:n_open] = left[:, stay], number[stay], used[stay]
        after = left[:, :n_open] - need
        fits = (after >= -slack).all(axis=0)
        best = -1
        if fits.any():
            if capacity.rule == "dot product":
                cost = -(weights * need * left[:, :n_open]).sum(axis=0)
            else:
                cost = (weights * after * after).sum(axis=0)
            best = int(np.where(fits, cost, np.inf).argmin())
        else:
            if n_open == len(number):
                left, number, used = np.pad(left, ((0, 0), (0, n_open))), np.pad(number, (0, n_open)), np.pad(used, (0, n_open))
            best, n_open = n_open, n_open + 1
            left[:, best], number[best], used[best] = 1, n, 0
            n += 1
        sequence[i], offset[i] = number[best], used[best]
        left[:, best : best + 1] -= need
        used[best] += lengths[i]
    return sequence, offset


def encoded_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, with_ids: bool, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents' ids with ``end_id`` after them, cut into pieces of ``length`` where longer.

    Returns id, piece, start, length, ids_crc32 and, with ``with_ids``, ids
    (little-endian unsigned 32-bit integers). A null text counts as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids, ends = with_end(*encode(batch["text"]), end_id)
            begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            counts = -(-(ends - begins) // length)
            doc = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = begins[doc] + piece * length
            end = np.minimum(begin + length, ends[doc])
            data = memoryview(ids.astype("<u4")).cast("B")
            columns = {
                "id": batch["id"].take(pa.array(doc)),
                "piece": piece.astype(np.int32),
                "start": piece * length,
                "length": end - begin,
                "ids_crc32": np.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin, end, strict=True)], np.int64),
            }
            if with_ids:
                columns["ids"] = id_lists(ids, end).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    packed_together: int = 30_000,
) -> DataFrame:
    """Where every piece of every document goes: the columns of ``encoded_pieces``, sequence_id and offset.

    Sorting a sequence's pieces by offset and joining their ids gives the
    training sequence. Null and empty texts are a single end id; repeated rows
    are packed as often as they occur. About ``packed_together`` documents are
    packed as one group, and fewer where their ids would take too much memory.
    """
    pieces = encoded_pieces(docs, tokenizer, end_id, capacity.tokens, with_ids, id_col, text_col)
    groups = max(1, round(docs.count() / packed_together))
    if with_ids:
        groups = max(groups, (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // GROUP_BYTES)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    # Arrow tables pass the ids on without copying them.
    def place(key: tuple, rows: pa.Table) -> pa.Table:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        placed = rows.drop_columns("group").append_column("sequence_id", pa.array((key[0].as_py() << 40) + sequence))
        return placed.append_column("offset", pa.array(offset))

    # Copies of a document have different ids and a long document's pieces different numbers, so no group grows hot.
    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInArrow(place, schema)
