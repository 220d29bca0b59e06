"""URL verdicts, licences, shards, quality and vector search against plain Python or held-out rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from berth.llm import license_scan, shards, vector_search
from berth.llm.license_scan import NAMES, PHRASES, TEMPLATES, scan_licenses
from berth.llm.quality import FEATURES, fit, quality_scores, text_features
from berth.llm.shards import deal_shards
from berth.llm.url_reputation import Rule, host_reputations, judge_pages
from berth.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, id int, host string, words string, size int"
RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/de/"), Rule("allow", "com", "/fr/")]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_judge_pages(spark):
    # Invented addresses, odd ones included.
    urls = ["http://A.org/x", "http://bad.org/x1?q", "https://w.BAD.org/y#x", "http://notbad.org", "nothing", None, "", "://", "http://x://y/z",
            "http://org/a", "http://É.com/de/\n1", "http://c.com?u=/de/", "ftp://q.com#/fr/", "http://u@c.com:80/fr/"]
    urls += ["http://foul.com/de/1"] * 40 + ["http://foul.com/es/1", "http://foul.com/1"] + ["http://fine.com/fr/1"] * 40 + ["http://fine.com/2", "http://new.net/1"]
    rows = [(i, u, "a", "b", "c") for i, u in enumerate(urls)]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, host string, rule string, id string"), RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        url = urls[r.id] or ""
        rest = url.partition("://")[2]
        host = ascii_lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^/?#]*([^?#]*)", rest)[1]
        fits = [x for x in RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.host + best.path), url
        assert r.verdict == best.verdict if best else r.verdict in ("allow", "block")
    verdicts = {urls[r.id]: r.verdict for r in got}
    assert [verdicts[u] for u in ("http://foul.com/1", "http://fine.com/2", "http://new.net/1")] == ["block", "allow", "allow"]


def test_scan_licenses(spark):
    rng = random.Random(5)
    vocabulary = [*{w for _, t in TEMPLATES for w in t.split()}, *"mit license apache general public licence é Über 7".split()]
    texts = [None, "", "...", "MIT-License mit\nlicense", "The GNU General  Public License. Mit", "license mit license", "İ license"]
    for _ in range(150):  # invented texts with damaged and whole licence sentences among other words
        words = rng.choices(vocabulary if rng.random() < 0.5 else ["foo", "bar", "the", "under"], k=rng.randrange(150))
        sentence = [w for w in rng.choice(TEMPLATES)[1].split() if rng.random() < 0.95]
        at = rng.randrange(len(words) + 1)
        texts.append(rng.choice([" ", ", ", "\n"]).join(words[:at] + sentence + words[at:]))
    rows = [(i, t, 1, "h", "w", 3) for i, t in enumerate(texts)] + [(3, texts[3], 1, "h", "w", 3)]
    got = scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    stride = max(license_scan.STRIDE, *(len(t.split()) for _, t in TEMPLATES))
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[r.id]))
        starts = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        labels, score = {label for _, label in starts}, 0.0
        assert r.base_labels == ",".join(sorted(labels))
        for n in range(0, len(words), stride):
            block = set(words[n : n + 2 * stride])
            line = " ".join(words[n : n + 2 * stride])
            for label, t in TEMPLATES:
                share = len(block & set(t.split())) / len(set(t.split()))
                if share >= 0.8 and (label not in NAMES or re.search(f"(^| )({NAMES[label]})( |$)", line)):
                    labels.add(label)
                    score = max(score, share)
        assert (r.n_words, r.n_base, r.labels, r.score) == (len(words), len(starts), ",".join(sorted(labels)), score), texts[r.id]
        assert (r.first_word, r.last_word) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))


def test_similar_licenses_are_told_apart(spark):
    long = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-ND 4.0": "",
        long.format(""): "cc-by",
        long.format("-NonCommercial"): "cc-by-nc",
        long.format("-Non-Commercial"): "cc-by-nc",
        long.format("-ShareAlike"): "cc-by-sa",
        long.format("-Share Alike"): "cc-by-sa",
        long.format("-NonCommercial-ShareAlike"): "cc-by-nc,cc-by-sa",
        "Licensed under the Apache License, Version 2.0": "apache",
        "Licensed under the Mozilla Public License, Version 2.0": "mpl",
        "licensed under the GNU General Public License, version 2.0": "gpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction': "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display': "boost",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the notice": "bsd",
    }
    rows = [(i, t, 1, "h", "w", 3) for i, t in enumerate(notices)]
    got = {r.id: r.labels for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert {t: got[i] for i, t in enumerate(notices)} == notices


def test_long_templates(spark):
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(["x"] * 70 + words), " ".join(words[:121] + ["x"]), " ".join(words[:119]), " ".join(reversed(words))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = scan_licenses(docs, templates=[("long", " ".join(words))], names={}).collect()
    assert {r.id: r.labels for r in got} == {0: "long", 1: "long", 2: "", 3: "long"}


def _strength(members):
    """Outcomes a prior counts for: the moment estimate of a beta distribution of the members' shares."""
    members = [(k, n) for k, n in members if n]
    n, k = sum(n for _, n in members), sum(k for k, _ in members)
    if not n or k in (0, n) or len(members) < 2:
        return 10.0
    chance = k / n * (1 - k / n)
    between = sum(m * (j / m - k / n) ** 2 for j, m in members)
    spare = n - sum(m * m for _, m in members) / n - (len(members) - 1)
    alike = (between - (len(members) - 1) * chance) / (spare * chance) if spare > 0 else 0
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def test_host_reputations(spark):
    rng = random.Random(8)
    suffixes = {"com": 0.9, "net": 0.3, "gov.uk": 0.95, "uk": 0.5}
    rows, outcomes = [], defaultdict(lambda: [0, 0])
    for suffix, good in suffixes.items():
        for d in range(6):
            share = min(1, max(0, rng.gauss(good, 0.2)))
            for host in [f"d{d}.{suffix}", f"www.d{d}.{suffix}"]:
                outcomes[host] = [0, 0]
                for _ in range(rng.choice([0, 1, 5, 60])):
                    outcome = rng.choice([rng.random() < share, None])
                    rows.append((host, outcome))
                    outcomes[host] = [outcomes[host][0] + (outcome or False), outcomes[host][1] + (outcome is not None)]
                rows.append((host, None))
    levels = {host: (host[host.index("d") :], host[host.index("d") :].partition(".")[2]) for host in outcomes}
    domains, of_suffix = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for host, (k, n) in outcomes.items():
        for level, name in zip((domains, of_suffix), levels[host], strict=True):
            level[name] = [level[name][0] + k, level[name][1] + n]
    shrink = lambda own, above, weight: (own[0] + weight * above) / (own[1] + weight)
    every = [sum(k for k, _ in outcomes.values()), sum(n for _, n in outcomes.values())]
    root = (every[0] + 1) / (every[1] + 2)
    weights = [_strength(level.values()) for level in (of_suffix, domains, outcomes)]
    got = host_reputations(spark.createDataFrame(rows, "host string, good boolean")).collect()
    assert {r.host for r in got} == set(outcomes)
    for r in got:
        domain, suffix = levels[r.host]
        share = shrink(outcomes[r.host], shrink(domains[domain], shrink(of_suffix[suffix], root, weights[0]), weights[1]), weights[2])
        spread = (share * (1 - share) / (outcomes[r.host][1] + weights[2] + 1)) ** 0.5
        assert (r.share, r.most) == pytest.approx((share, share + 2 * spread), abs=1e-9)


def test_ports_and_users_share_a_reputation(spark):
    # Invented addresses.
    urls = ["http://foul.com/de/1"] * 60 + ["http://x.org/1"] * 60 + ["http://me@foul.com:8080/", "http://foul.com:1/a"]
    got = judge_pages(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"), RULES).collect()
    assert {(r.host, r.verdict) for r in got if r.id >= 120} == {("me@foul.com:8080", "block"), ("foul.com:1", "block")}


@pytest.mark.parametrize("hot", [0, 1500])
def test_deal_shards(spark, monkeypatch, hot):
    monkeypatch.setattr(shards, "GROUPS_PER_TASK", 700)
    rng = random.Random(2)
    texts = ["é" * int(rng.lognormvariate(4, 1)) + str(rng.randrange(1500)) for _ in range(3000)] + ["same text" * 9] * (60 + hot) + [None, "", ""]
    rows = [(i, t, 1, "h", "w", 3) for i, t in enumerate(texts)] + [(None, "no id", 1, "h", "w", 3)]
    got = deal_shards(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    sizes, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = ((texts[r.id] if r.id is not None else "no id") or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[data].add(r.shard)
    assert sorted(sizes) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(len(s) == 1 for data, s in groups.items() if not hot or data != b"same text" * 9)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    def text(good):  # invented: shouted or repeated words are poor
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 80))]
        if good:
            return " ".join(words)
        return " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " ".join(w for w in words for _ in range(9))
    truth = [rng.random() < 0.7 for _ in range(800)]
    rows = [(i, text(t), 1, "h", "w", 3) for i, t in enumerate(truth)] + [(900, None, 1, "h", "w", 3), (901, "", 1, "h", "w", 3), (902, "long text " * 50_000, 1, "h", "w", 3), (None, "x", 1, "h", "w", 3)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(t), "t") for i, t in enumerate(truth) if i % 4] + [(0, None, "t"), (None, 1, "t"), (4, 7, "t")], "id long, label int, text string")
    got = {r.id: r.score for r in quality_scores(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == truth[i] for i in range(0, 800, 4)]) > 0.95
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_pairs_of_features_count():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(FEATURES)))
    y = (x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert text_features(None) == text_features(" \n") == [0] * len(FEATURES)


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "UNIT_ROWS", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 40)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:1000] = vectors[700]  # many equal ones
    rows = [(i, v.tolist(), 1, 0.5) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] + [1.0] * 39, [1.0] * 7]  # take no part
    rows += [(2000 + 20 * i, v, 1, 0.5) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1, 0.5), rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int, score double")
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.id, r.score))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[700 if 700 <= i < 1000 else i], i))[:20]
        assert [r for r, *_ in found] == list(range(1, 21))
        assert [(i, s) for _, i, s in found] == sorted(((i, s) for _, i, s in found), key=lambda x: (-x[1], x[0]))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(best))
    assert hits / 20 / len(got) >= 0.9
    few = nearest_vectors(df.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert {r.id for r in few} == {1, 2, 3, 4}


def test_lists_return_only_what_can_be_among_the_nearest():
    rng = np.random.default_rng(5)
    queries, candidates = rng.normal(size=(6, 32)), rng.normal(size=(400, 32))
    ids, lists, visits = np.arange(400), np.repeat([0, 1], 200), [np.array([0, 1])] * 6
    scores = queries @ candidates.T
    third = np.sort(scores, axis=1)[:, -3]
    elsewhere = np.repeat(third[:, None], 20, axis=1)  # scores of 20 nearest found on another shelf
    i, j = vector_search.search_lists(queries, np.full(6, -1), visits, candidates, ids, lists, elsewhere)
    assert sorted(zip(i, j)) == sorted(zip(*np.nonzero(scores >= third[:, None])))


def test_repeated_vectors_take_no_places(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "centres", lambda sample, n: sample[:1])
    schema = "vec_id long, embedding array<double>"
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    twice = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2
    got = nearest_vectors(spark.createDataFrame(twice, schema), F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [r.id for r in got] == [i for i in np.argsort(-(vectors @ vectors[0])) if i][:10]
    equal = [(i, [1.0, 2.0]) for i in range(9)] + [(1, [1.0, 2.0])] * 9
    got = nearest_vectors(spark.createDataFrame(equal, schema), F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.id for r in got] == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert scan_licenses(docs).count() == deal_shards(docs).count() == 0
    assert judge_pages(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert quality_scores(docs, spark.createDataFrame([], "id long, label int")).count() == 0
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
