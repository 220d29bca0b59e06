"""Encoding and decoding texts whose chunks recur in many documents.

A rolling hash over the texts' bytes cuts them into chunks. Equal passages are
cut alike wherever they stand, so each distinct chunk is encoded once and its
ids are reused. What a chunk's first and last words become depends on their
neighbours: where two chunks join, the text is encoded again, from the last
place before the join to the first place after it at which the encodings of
both sides are bound to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.encoding import Encoder, agreements, encode_parts, encoder, id_lists

#: A chunk ends where the hash of the 16 bytes before has these bits zero: about every 512 bytes.
CUT = np.uint32(0x1FF << 23)
#: Random numbers for the byte values; any will do, but equal ones in all processes.
GEAR = np.random.default_rng(16).integers(0, 1 << 32, 256, np.uint32)
#: Bytes of chunks remembered per process before the memory is cleared.
REMEMBERED_BYTES = 32_000_000


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the rolling hash cuts the bytes."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8):  # from the hash of so many bytes to that of twice as many
        wider = hashes.copy()
        wider[width:] += hashes[:-width] << np.uint32(width)
        hashes = wider
    return np.flatnonzero(hashes & CUT == 0) + 1


def chunks_and_joins(data: np.ndarray) -> np.ndarray:
    """Bounds of the inner parts of chunks and of the joins between them."""
    agree, ends = agreements(data), chunk_ends(data)
    after = np.searchsorted(agree, ends)
    return np.unique(agree[np.concatenate([after[after < len(agree)], after[after > 0] - 1])])


class ChunkEncoder(dict):
    """Encodes texts chunk by chunk; holds the ids of the chunks and joins seen so far."""

    def __init__(self, words: Encoder) -> None:
        super().__init__()
        self.words = words
        self.size = 0

    def _chunks(self, parts: pa.Array) -> list[bytes]:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        parts = parts.to_numpy(zero_copy_only=False)
        if new := [p for p in parts if p not in self]:
            self.update(zip(new, id_lists(*self.words.encode(pa.array(new, pa.large_string()))).to_pylist(), strict=True))
            self.size += sum(map(len, new))
        return [self[p] for p in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What ``Encoder.encode`` gives."""
        return encode_parts(texts, chunks_and_joins, self._chunks)


_encoders: dict[str, ChunkEncoder] = {}


def _chunk_encoder(tokenizer: str) -> ChunkEncoder:
    if tokenizer not in _encoders:
        _encoders[tokenizer] = ChunkEncoder(encoder(tokenizer))
    return _encoders[tokenizer]


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row: its ids as little-endian unsigned 32-bit integers and the text they decode to.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    No special tokens are added, and those in a text are kept when decoding. A
    null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_encoder(tokenizer)
        decode = chunks.words.tokenizer.decode
        for batch in batches:
            for rows in map(batch.slice, range(0, len(batch), 1000), [1000] * len(batch)):
                ids, ends = chunks.encode(rows["text"])
                texts = [decode(x.tolist(), skip_special_tokens=False) for x in np.split(ids, ends[:-1])] if len(rows) else []
                columns = {"id": rows["id"], "ids": id_lists(ids, ends).cast(pa.binary()), "decoded": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids binary, decoded string")
