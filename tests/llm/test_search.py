"""Resampling, exact vector search and lexical search against plain Python over rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from berth.llm import exact_search, lexical_search, target_resampling
from berth.llm.exact_search import exact_neighbours, search_blocks
from berth.llm.lexical_search import best_documents
from berth.llm.target_resampling import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, id int, rank int, score string, n int, buckets string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def odd_texts(n, seed):
    """Made-up texts: null, empty and long ones, repeats, words of several scripts."""
    rng = random.Random(seed)
    common = "the a of to Über naïve слово 語彙 x1 7 İ rare-word don't end.Start".split(" ")
    texts = [None, "", " \n\t", "...", "the " * 5000, "\x00a\x7fb", "語彙語彙 語彙"]
    while len(texts) < n:
        pool = common + [f"w{rng.randrange(300)}" for _ in range(20)]
        texts.append(rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(pool, k=rng.randrange(1, 60))))
        if rng.random() < 0.2:
            texts.append(texts[-1])
    return texts


def expected_draw(texts, target, buckets, longest, percent=10, least=20):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for text in texts.values():
        s.update(features(text))
    for text in target:
        t.update(features(text))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = {}
    for id_, text in texts.items():
        f = features(text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{id_}".encode()).hexdigest()[:8], 16)
        rows[id_] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = [i for i in texts if len(words(texts[i])) >= least]
    drawn = sorted(able, key=lambda i: (-rows[i][2], i))[: percent * len(able) // 100]
    return {(i, *rows[i], drawn.index(i) + 1 if i in drawn else None) for i in texts}


@pytest.mark.parametrize(("buckets", "longest"), [(10_000, 1), (50, 3)])
def test_resample(spark, buckets, longest):
    texts = dict(enumerate(odd_texts(600, 1)))
    target = odd_texts(40, 2)
    docs = spark.createDataFrame([(i, t, 1, 2, "s", 3, "b") for i, t in texts.items()], DOCS).repartition(7)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=buckets, longest=longest)
    assert got.columns == ["id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == expected_draw(texts, target, buckets, longest)


def test_resample_repeated_and_missing_ids(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(i, text, 1, 2, "s", 3, "b") for i in [None] * 30 + [5] * 30 + [6] * 30 + [7]], DOCS)
    got = resample(docs, docs.select("text"), percent=50).collect()
    assert len(got) == 91 and sorted(r["rank"] for r in got if r["rank"]) == [*range(1, 46)]
    empty = resample(docs.limit(0), docs.limit(0))
    assert empty.count() == 0 and empty.columns == ["id", "n_features", "weight", "score", "rank"]


def test_rank_highest_with_one_score_in_many_runs(spark, monkeypatch):
    monkeypatch.setattr(target_resampling, "SAMPLES_PER_SEGMENT", 4)
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id % 50) AS score").repartition(9)
    got = target_resampling.rank_highest(rows, "score", "id", 2900).collect()
    order = sorted(((r["score"], r["id"]) for r in got), key=lambda r: (-r[0], r[1]))
    assert {r["id"]: r["rank"] for r in got} == {id_: i + 1 if i < 2900 else None for i, (_, id_) in enumerate(order)}


def test_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHELF_ROWS", 150)
    monkeypatch.setattr(exact_search, "PACK_ROWS", 16)
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 5)).round(2)
    vectors[100:300] = vectors[100]  # one vector many times: ties
    vectors[20] = 0
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [1.0, 2.0, 3.0, 4.0, float("inf")]]
    rows += [(1000 + 20 * i, v, 1, 1) for i, v in enumerate(odd)] + [(None, [9.0] * 5, 1, 1), rows[40], rows[41]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int, vector int").repartition(5)
    got = {(r.query_id, r.rank, r.id, r.score) for r in exact_neighbours(df, F.col("vec_id") % 20 == 0, k=7).collect()}
    whole = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        near = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(near, 1)}
    assert got == expected


def test_exact_neighbours_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(0, [1.0]), (20, [-2.0]), (3, [0.5])], schema)
    got = [tuple(r) for r in exact_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 3, 2048), (0, 2, 20, -8192), (20, 1, 3, -4096), (20, 2, 0, -8192)]
    assert exact_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert exact_neighbours(df.where("vec_id = 0"), F.lit(True)).count() == 0


def test_blocks_out_of_reach_are_left_out():
    rng = np.random.default_rng(4)
    middles = rng.integers(-50, 50, (64, 16))
    blocks = [(m + rng.integers(-2, 3, (32, 16))).astype(float) for m in middles]
    ids = [np.arange(32) + 32 * i for i in range(64)]
    asked = np.stack([b[0] for b in blocks[:20]])
    query, id_, score, scored = search_blocks(asked, np.array([i[0] for i in ids[:20]]), blocks, ids, 5)
    assert scored < 64 * 20 / 4
    every = np.concatenate(blocks)
    for q in range(20):
        scores = every @ asked[q]
        near = sorted((i for i in range(len(every)) if i != 32 * q), key=lambda i: (-scores[i], i))[:5]
        assert sorted(id_[query == q]) == sorted(near) and set(score[query == q]) == {int(scores[i]) for i in near}


def expected_matches(texts, queries, k):
    terms = {i: Counter(words(t)) for i, t in texts}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(c.total() for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    result = set()
    for item, text in queries:
        scores = Counter()
        for term in words(text):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
            for id_, c in terms.items():
                if c[term]:
                    m = 25 + 75 * c.total() * n_docs // n_terms
                    scores[id_] += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        result |= {(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    return result


@pytest.mark.parametrize("index_rows", [8192, 37])
def test_best_documents(spark, monkeypatch, index_rows):
    monkeypatch.setattr(lexical_search, "INDEX_ROWS", index_rows)
    monkeypatch.setattr(lexical_search, "INTERVALS", 8)
    texts = [*enumerate(odd_texts(500, 5))]
    queries = [*enumerate([*odd_texts(40, 6), "unheard-of", "w1 w1 w1 w2"])]
    docs = spark.createDataFrame([(i, t, 1, 2, "s", 3, "b") for i, t in texts], DOCS).repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = expected_matches(texts, queries, 10)
    assert {tuple(r) for r in best_documents(docs, items).collect()} == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20_000)  # several passes
    assert {tuple(r) for r in best_documents(docs, items).collect()} == expected


def test_best_documents_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1, 2, "s", 3, "b"), (1, "a b", 1, 2, "s", 3, "b"), (None, "a", 1, 2, "s", 3, "b"), (2, "c", 1, 2, "s", 3, "b")], DOCS)
    items = spark.createDataFrame([(9, "b"), (9, None), (None, "c"), (8, None)], "item_id long, text string")
    got = sorted((tuple(r)[:3] for r in best_documents(docs, items).collect()), key=str)
    assert got == [(9, 1, 1), (9, 2, 1), (None, 1, 2)]
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
