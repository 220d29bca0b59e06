"""Encoding columns of texts with a tokenizer file, each distinct word once.

Works for byte-pair tokenizers of the ``tokenizers`` library whose tokens never
run from a visible character into following white space. Such a text can be cut
in front of white space and its parts encoded apart. Words repeat so often that
this is many times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Letters that stay one letter when composed and lowered, and marks that end words.
PLAIN_WORD = re.compile("([ \n]?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?]*)")
#: Bytes of words and ids kept per process before the memory is cleared, and what an entry takes besides them.
REMEMBERED_BYTES = 400_000_000
ENTRY_BYTES = 180
#: Longer parts hardly recur and are not kept.
LONGEST_KEPT = 100
#: White space outside ASCII in UTF-8, as numbers of up to three bytes.
WIDE_SPACES = np.array([0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
#: Bytes of text encoded at once.
BYTES_AT_ONCE = 8_000_000


def _byte_letters() -> list[str]:
    """The visible character that byte-level tokenizers write for each byte value."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in visible)
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them.

    Strings of special tokens inside a text become those tokens, as in the
    library. ``encode`` gives exactly what ``Tokenizer.encode`` gives. The
    mapping itself holds the ids of the parts seen so far.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        #: With word ends, white space is dropped and letters are lowered; else a space belongs to the word after it.
        self.word_ends = settings["model"]["end_of_word_suffix"] is not None
        self._letters = dict(enumerate(_byte_letters()))
        #: Bytes that the remembered parts take.
        self.held = 0

    def whole(self, text: str) -> bytes:
        """Ids of a text, straight from the library."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, part: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(part)
        if not plain:
            ids = self.whole(part)
        elif plain[3]:
            ids = self[plain[1] + plain[2]] + self[plain[3]]
        elif plain[1] == "\n" and not self.word_ends:  # a line break is a token before the word
            ids = self["\n"] + self[plain[2]]
        else:
            # Normalising and splitting leave such a word in one piece, so the model alone decides.
            word = plain[2].lower() if self.word_ends else part
            if plain[2].isascii():
                word = word.replace(" ", self._letters[0x20])
            else:
                word = word.encode().decode("latin-1").translate(self._letters)
            pieces = self._model.tokenize(word)
            ids = _packed([p.id for p in pieces])
        if len(part) <= LONGEST_KEPT:
            if self.held > REMEMBERED_BYTES:
                self.clear()
                self.held = 0
            self[part] = ids
            self.held += 4 * len(part) + len(ids) + ENTRY_BYTES
        return ids

    def _words(self, parts: pa.Array) -> list[bytes]:
        return list(map(self.__getitem__, parts.to_numpy(zero_copy_only=False)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end; a null text is empty."""
        return encode_parts(texts, agreements, self._words)


def agreements(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes at which every encoding has a token boundary.

    They lie before a space or line break that follows a visible character, and
    between an ideographic comma or full stop and a Chinese character.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[at > 2]
    before = data[at - 1]
    stays = (before > 0x20) & (before != 0x7F)
    # Only after these lead bytes can a character of two or three bytes be white space.
    two, three = data[at - 2], data[at - 3]
    maybe = np.flatnonzero((before >= 0x80) & ((two == 0xC2) | (three >= 0xE1) & (three <= 0xE3)))
    last = before[maybe] | two[maybe].astype(np.int64) << 8
    stays[maybe] = ~(np.isin(last, WIDE_SPACES) | np.isin(last | three[maybe].astype(np.int64) << 16, WIDE_SPACES))
    at = at[stays]
    stops = np.flatnonzero(data[:-3] == 0xE3) + 3 if len(data) > 3 else at[:0]
    stops = stops[(data[stops - 2] == 0x80) & ((data[stops - 1] == 0x81) | (data[stops - 1] == 0x82)) & (data[stops] >= 0xE5) & (data[stops] <= 0xE9)]
    return np.sort(np.concatenate([at, stops])) if len(stops) else at


def _sorted_union(cuts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """0, the cuts and the texts' ends, ascending and without repeats; both come sorted."""
    every = np.insert(cuts, np.searchsorted(cuts, ends), ends)
    every = np.concatenate([[0], every])
    return every[np.concatenate([[True], every[1:] > every[:-1]])]


def encode_parts(
    texts: pa.Array, cut: Callable[[np.ndarray], np.ndarray], ids_of: Callable[[pa.Array], list[bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where ``cut`` says, get the ids of each distinct part once, and put them together.

    Returns all ids in a row (uint32) and where each text's ids end.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    every_id, every_end, n, first = [], [], 0, 0
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        ends = offsets[first + 1 : last + 1] - begin
        data = texts.buffers()[2].slice(begin, end - begin) if end > begin else pa.py_buffer(b"")
        bounds = _sorted_union(cut(np.frombuffer(data, np.uint8)), ends)
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), data)
        coded = parts.dictionary_encode()
        known = ids_of(coded.dictionary)
        pool = np.frombuffer(b"".join(known), "<u4")
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        which = coded.indices.to_numpy()
        sizes = size[which]
        id_ends = np.concatenate([[0], np.cumsum(sizes)])
        shift = (np.cumsum(size) - size)[which] - id_ends[:-1]
        every_id.append(pool[np.repeat(shift, sizes) + np.arange(id_ends[-1])])
        every_end.append(n + id_ends[np.searchsorted(bounds, ends)])
        n += int(id_ends[-1])
        first = last
    return np.concatenate([np.zeros(0, "<u4"), *every_id]), np.concatenate([np.zeros(0, np.int64), *every_end])


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    bounds = np.concatenate([[0], ends]).astype(np.int64) * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and process, so that tasks share what it remembers."""
    return Encoder(path)
