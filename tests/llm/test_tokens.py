"""Encoding, token files and packing against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from berth.llm import chunk_reuse, encoding, token_files
from berth.llm.chunk_reuse import ChunkEncoder, encode_and_decode
from berth.llm.encoding import Encoder, id_lists
from berth.llm.sequence_packing import Capacity, best_fit, pack_documents
from berth.llm.token_files import pack, read_token_files, unpack, write_token_files

SCHEMA = "doc_id long, text string, id int, ids string, piece string, start string, group string"
NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Pieces that invented odd texts are made of.
ODD = ["a", "Word", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "é", "İ", "Σ", "'s", "don't", "12", "<|endoftext|>",
       "<|endof", "!", "...", "中文", "🙂", "ª", "\r\n", "_", "ﬁ", "\x00", " ́", " ", "word word, word. "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD, k=rng.randrange(30))) for _ in range(n)]


def rows():
    """Invented documents: odd and empty texts, copies, one long text and one without white space."""
    texts = odd_texts(60) + [None, "", None, "same text " * 5, "same text " * 5, "long words here, " * 6000, "x" * 20_000]
    return [(3 * i, t, 1, "a", "b", "c", "d") for i, t in enumerate(texts)] + [(None, "no id", 1, "a", "b", "c", "d")]


@pytest.mark.parametrize("name", NAMES)
def test_encoder_equals_library(name, monkeypatch):
    monkeypatch.setattr(encoding, "BYTES_AT_ONCE", 3000)
    library, encoder = Tokenizer.from_file(path(name)), Encoder(path(name))
    texts = [*odd_texts(4000), None, "long text " * 900]
    for text, ids in zip(texts, id_lists(*encoder.encode(pa.array(texts))).to_pylist(), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", NAMES)
def test_texts_of_all_scripts_take_bounded_memory(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 100_000)
    rng = random.Random(7)
    # Invented texts: words of random letters of five scripts, with the white space and stops that each of them uses.
    scripts = [("абвгдежзиклмнопрстуΣς", " "), ("ابتثجحخدذرزسشصضطظعغ", "، "), ("中文語彙研究開發資料庫", "。"), ("中文語彙研究", "　 "), ("αβγδεΣσς", "  ")]
    words = {s: ["".join(rng.choices(s[0], k=rng.randrange(1, 9))) for _ in range(400)] for s in scripts}
    texts = [s[1].join(rng.choices(words[s], k=rng.randrange(1, 400))) for s in scripts for _ in range(40)]
    encoder = Encoder(path(name))
    chunks = ChunkEncoder(encoder)
    expected = [encoder.whole(t) for t in texts]
    for encode in (encoder.encode, chunks.encode):
        for _ in range(2):
            assert id_lists(*encode(pa.array(texts))).to_pylist() == expected
            assert sum(len(p.encode()) + len(i) for p, i in encoder.items()) <= encoder.held < 110_000
    cuts = [len(encoding.agreements(np.frombuffer(t.encode(), np.uint8))) for t in (texts[0], texts[80])]
    assert cuts[0] == texts[0].count(" ") and cuts[1] > 0


@pytest.mark.parametrize("name", NAMES)
def test_chunks_equal_library(name, monkeypatch):
    monkeypatch.setattr(chunk_reuse, "CUT", np.uint32(7 << 28))  # many short chunks, cut inside words and characters
    monkeypatch.setattr(chunk_reuse, "REMEMBERED_BYTES", 5000)
    encoder = Encoder(path(name))
    chunks = ChunkEncoder(encoder)
    texts = odd_texts(3000, seed=2)
    for i in range(0, 3000, 500):
        got = id_lists(*chunks.encode(pa.array(texts[i : i + 500]))).to_pylist()
        assert got == [encoder.whole(t) for t in texts[i : i + 500]]


def test_encode_and_decode(spark):
    library = Tokenizer.from_file(path(NAMES[1]))
    for r, (doc_id, text, *_) in zip(encode_and_decode(spark.createDataFrame(rows(), SCHEMA).coalesce(1), path(NAMES[1])).collect(), rows(), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (r.id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) == (doc_id, ids, library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("most", [0, 1, 50_000, (1 << 60) - 1, (1 << 64) - 1])
def test_words_hold_any_ids(n, most):
    rng = random.Random(n)
    ids = np.array([rng.randint(0, most) >> rng.choice([0, 0, 9, 40]) for _ in range(n)], np.uint64)
    words, blocks = pack(ids)
    assert (unpack(words, blocks, n) == ids).all()
    if n > 1024:  # two blocks alone
        a, b = blocks[3], blocks[5]
        assert (unpack(words[a:b], blocks[3:5] - a, 1024) == ids[3 * 512 : 5 * 512]).all()


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 2000)
    library = Tokenizer.from_file(path(NAMES[0]))
    data = rows() + [(6, "second text with this id", 1, "a", "b", "c", "d")]
    write_token_files(spark.createDataFrame(data, SCHEMA).repartition(5), str(tmp_path / "files"), path(NAMES[0]), end_id=2)
    got = read_token_files(spark, str(tmp_path / "files")).collect()
    expected = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in data)
    assert sorted((-1 if r.id is None else r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    ids = [-1 if r.id is None else r.id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids)


@pytest.mark.parametrize("rule", ["residual norm", "dot product"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, rng.lognormal(6, 1, 3000).astype(int) + 1)
    for capacity in (Capacity(rule=rule), Capacity(documents=5, rule=rule), Capacity(attention=4096**2 // 2, rule=rule)):
        lengths_ = lengths if capacity.attention == 4096**2 else np.minimum(lengths, 2500)
        sequence, offset = best_fit(lengths_, capacity)
        tokens, docs, attention = (np.bincount(sequence, w) for w in (lengths_, None, lengths_.astype(float) ** 2))
        assert tokens.max() <= 4096 and docs.max() <= capacity.documents and attention.max() <= capacity.attention + 1
        for s in range(sequence.max() + 1):
            mine = np.flatnonzero(sequence == s)
            mine = mine[np.argsort(offset[mine])]
            assert offset[mine].tolist() == [0, *np.cumsum(lengths_[mine])[:-1]]
        if capacity == Capacity():
            assert len(docs) <= np.ceil(lengths_.sum() / 4096) + 1
    with pytest.raises(ValueError):
        best_fit(np.array([5000]), Capacity())


def test_pack_documents(spark):
    library = Tokenizer.from_file(path(NAMES[1]))
    data = rows() + rows()[:3]
    got = pack_documents(spark.createDataFrame(data, SCHEMA), path(NAMES[1]), end_id=1, packed_together=40).collect()
    expected = []
    for i, t, *_ in data:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        expected += [(str(i), k, a, ids[a : a + 4096]) for k, a in enumerate(range(0, len(ids), 4096))]
    assert sorted((str(r.id), r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(expected)
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    write_token_files(empty, str(tmp_path / "files"), path(NAMES[0]), end_id=2)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert pack_documents(empty, path(NAMES[1]), end_id=1).count() == 0
    assert encode_and_decode(empty, path(NAMES[1])).count() == 0


def test_groups_packed_with_ids_stay_small(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")
    packed = pack_documents(docs, path(NAMES[1]), end_id=1)
    assert packed.selectExpr("shiftright(sequence_id, 40) AS packed_group").distinct().count() == 2
