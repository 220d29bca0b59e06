"""The stages' decisions take effect on small invented documents, odd rows included."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from berth.llm import sequence_packing
from berth.llm.stages import keep_documents


def test_keep_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (2, "b"), (None, "c"), (3, "d")], "doc_id long, id string")
    kept = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert sorted(r.id for r in keep_documents(docs, kept).collect()) == ["A", "a", "c"]


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(5))  # invented words
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, c), (3, e), (3, e.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_key", F.upper("text"))
    left = {
        corpus_pipeline.distinct_documents: [(None, a), (None, b), (1, c), (2, d), (3, e)],
        corpus_pipeline.dissimilar_documents: [(None, a), (None, b), (1, c), (1, d), (3, e)],
    }
    for stage, expected in left.items():
        kept = stage(spark, docs, "").collect()
        got = [(r.doc_id, r.text.lower()) for r in kept]
        assert all(r["_key"] == r.text.upper() for r in kept)
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_BYTES", 50_000)  # several groups
    rng = random.Random(3)
    good = [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(50, 300))) for _ in range(80)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:40]]
    long = " ".join(good) * 4
    texts = good + bad + [good[0].upper().lower(), good[1], long, long + " end"]
    rows = [(i, t, None, "s", None) for i, t in enumerate(texts)] + [(1, good[1], None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in range(120) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], str(tmp_path)))
        assert left[-1].columns == docs.columns
    ids = [sorted(r.doc_id for r in d.select("doc_id").collect()) for d in left[1:]]
    assert set(range(80)) <= set(ids[0]) and len(set(ids[0]) & set(range(80, 120))) <= 2
    assert {0, 1} & set(ids[1]) == set() and {120, 121} <= set(ids[1]) and len(ids[1]) == len(set(ids[1]))
    assert 122 in ids[2] and 123 not in ids[2]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(ids[2])
    # Read back, the sequences hold the library's ids of every document that stayed.
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, found = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(packed, key=lambda r: r.piece):
        found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert max(map(len, sequences.values())) <= 4096
    for r in left[-1].collect():
        assert found[r.doc_id] == [*library.encode(r.text, add_special_tokens=False).ids, 1]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
