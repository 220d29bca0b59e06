"""The corpus queries over small tables, against the library that encodes or plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from berth.llm import queries

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def coded(texts):
    """Every document's ids, by the library itself."""
    out = {}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        library.no_truncation()
        library.no_padding()
        out[name] = library, {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    return out


def test_token_files(spark, sf0001, coded):
    _, ids = coded["byte_bpe_50k.json"]
    start, expected = 0, {}
    for i in sorted(ids):
        expected[i] = (start, len(ids[i]) + 1, crc([*ids[i], 2]))
        start += len(ids[i]) + 1
    rows = queries.document_token_files(spark, sf0001).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)


def test_encodings(spark, sf0001, coded):
    library, ids = coded["word_bpe_49k.json"]
    rows = queries.document_encodings(spark, sf0001).collect()
    assert len(rows) == len(ids)
    for r in rows:
        own = ids[r.doc_id]
        decoded = library.decode(own, skip_special_tokens=False)
        assert r.n_tokens == len(own) and r.ids_sha256 == hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packed_sequences(spark, sf0001, coded):
    _, ids = coded["word_bpe_49k.json"]
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in queries.packed_sequences(spark, sf0001).collect():
        assert r.piece not in pieces[r.doc_id]
        pieces[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        places[r.sequence_id].append((r.offset, r.length))
    for i, own in ids.items():
        own = [*own, 1]
        cuts = range(0, len(own), 4096)
        assert pieces[i] == {n: (s, len(own[s : s + 4096]), crc(own[s : s + 4096])) for n, s in enumerate(cuts)}
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 4096


def test_exact_duplicates(spark, sf0001, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[ascii_lower(t)].append(i)
    for r in queries.exact_duplicate_documents(spark, sf0001).collect():
        text = ascii_lower(texts[r.doc_id])
        keep = max(groups[text])
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[text]), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, sf0001, texts):
    rows = queries.document_shards(spark, sf0001).collect()
    assert len(rows) == len(texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(len(t.encode()) for t in texts.values()) + 1


def test_quality_split_and_decision(spark, sf0001, texts):
    rows = queries.document_quality(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_licenses_and_pages(spark, sf0001, texts):
    for r in queries.document_licenses(spark, sf0001).collect():
        words = re.findall(WORD, ascii_lower(texts[r.doc_id]))
        assert r.n_words == len(words) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}
    pages = queries.judged_pages(spark, sf0001)
    assert pages.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert pages.filter("rule LIKE 'example.org/es/%' AND verdict = 'allow'").isEmpty()
    assert pages.filter("verdict IS NULL OR verdict NOT IN ('allow', 'block')").isEmpty()


@pytest.mark.parametrize("query", [queries.vector_neighbours, queries.exact_vector_neighbours])
def test_vector_queries(spark, sf0001, query):
    vectors = {r.vec_id: r[1] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()}
    found = defaultdict(list)
    for r in query(spark, sf0001).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    assert {i for i in vectors if i % 20 == 0} == set(found)
    for q, rows in found.items():
        assert [r.rank for r in rows] == list(range(1, 21)) and q not in {r.vec_id for r in rows}
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)


def test_target_queries(spark, sf0001, texts):
    rows = queries.resampled_documents(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    long = sum(len(re.findall(WORD, ascii_lower(t))) >= 20 for t in texts.values())
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, long // 10 + 1))
    per_item = defaultdict(list)
    for r in queries.benchmark_matches(spark, sf0001).orderBy("item_id", "rank").collect():
        per_item[r.item_id].append((-r.score, r.doc_id))
    assert per_item and all(found == sorted(found) and len(found) <= 10 and found[-1][0] < 0 for found in per_item.values())
