"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from berth.llm import near_copies
from berth.llm.exact_copies import exact_duplicates
from berth.llm.near_copies import near_duplicates, near_links, simhash

SCHEMA = "doc_id long, text string, id int, run string, digest string"


def made_up_rows():
    """Invented texts: copies, case variants, one-word changes, odd white space, empty and very long ones."""
    rng = random.Random(7)
    words = ["ab", "Cd", "éF", "gh,", "I", "jk\tl", "m n", "ß", "Σας", "zz"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(60)]
    texts += [t.upper() if t.isascii() else t.replace("Cd", "CD") for t in texts[:20]]
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    texts += [long, long + " x", None, "", " \n", None, "ÀB", "àB", "àb"] + ["copy Of one"] * 40
    return [(i, t, 1, "x", "y") for i, t in enumerate(texts)]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("runs", [1, 20, 512])
def test_exact_duplicates(spark, runs):
    rows = made_up_rows()
    rows += [rows[3], (None, "ab only null", 1, "x", "y"), (None, rows[5][1], 1, "x", "y")]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[ascii_lower(t)].append(i)
    expected = []
    for i, t, *_ in rows:
        group = groups[ascii_lower(t)]
        keep = max((x for x in group if x is not None), default=None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(ascii_lower(t).encode()).hexdigest()))
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), runs=runs, merged=4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def plain_simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable, by comparing all pairs of made-up fingerprints."""
    parent = {i: i for i, _ in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: find(i) for i in parent}


def test_near_duplicates(spark):
    rows = made_up_rows()
    prints = [(i, plain_simhash(t)) for i, t, *_ in rows]
    groups = components(prints, 2)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.id: (r.fingerprint, r.component_id) for r in got.collect()} == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    assert got.count() == len(rows)


@pytest.mark.parametrize("subtree_rows", [50_000, 3])
@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_links_connect_what_is_near(spark, monkeypatch, max_bits, subtree_rows):
    monkeypatch.setattr(near_copies, "PAIRS_AT_ONCE", 50)
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, 1 << 63, 1}
    for _ in range(25):
        center = rng.getrandbits(64)
        for _ in range(12):
            for _ in range(rng.randrange(4)):
                center ^= 1 << rng.randrange(64)
            prints.add(center)
    prints = sorted(prints)
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in near_links(df, max_bits, subtree_rows).collect()]
    assert all((a ^ b) != 0 for a, b in links)
    want = components(list(enumerate(prints)), max_bits)
    place = {p: i for i, p in enumerate(prints)}
    parent = {i: i for i in want}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = sorted((find(place[a]), find(place[b])))
        parent[y] = x
    assert {i: find(i) for i in parent} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert simhash(None) == simhash(" \n") == 0
