"""Near-duplicate documents by SimHash, linked through a self-join of a binary trie.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles. Fingerprints that differ in few bits are found by walking
pairs of nodes of a compressed binary trie together: the bits in which two
nodes' prefixes differ are counted on the way down, and a pair is given up as
soon as they exceed the allowed distance.

To spread the walk over a cluster the 64 bits are cut into one block more than
the allowed distance. Two linked fingerprints agree wholly in at least one
block, so the fingerprints are placed once per block, rotated to start with it,
and only subtrees below equal first blocks have to be walked. A subtree that
holds very many fingerprints is cut further down, into pairs of smaller
subtrees that are still within the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.bits import bit_length
from berth.llm.lookup import lookup
from berth.operators.components import component_roots
from berth.session import stored

#: Shingles hashed at once, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16
#: Node pairs walked at once.
PAIRS_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint, unsigned; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Shingles count as often as they occur; a text with fewer words than a
    shingle is one shingle. A bit is set when more than half of the shingles'
    XXH64 (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        block = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8)
        votes += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


def _halves(leaves: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where, in sorted leaves[lo:hi], those begin that have ``bit`` set."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        is_set = (leaves[np.minimum(mid, len(leaves) - 1)] >> bit.astype(np.uint64)) & np.uint64(1) == 1
        hi = np.where(open_ & is_set, mid, hi)
        lo = np.where(open_ & ~is_set, mid + 1, lo)
    return lo


def walk_pairs(leaves: np.ndarray, roots: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of leaves within ``max_bits`` of each other below pairs of trie nodes.

    A node is a range of ``leaves`` that is sorted and shares a prefix; a row of
    ``roots`` holds the ranges of two nodes, equal or disjoint: lo, hi, lo, hi.
    """
    waiting = [roots]
    while waiting:
        pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            waiting += [pairs[PAIRS_AT_ONCE:], pairs[:PAIRS_AT_ONCE]]
            continue
        a0, a1, b0, b1 = pairs.T
        # A node's prefix ends above the highest bit in which its first and last leaf differ.
        branch_a = bit_length(leaves[a0] ^ leaves[a1 - 1]).astype(np.int64) - 1
        branch_b = bit_length(leaves[b0] ^ leaves[b1 - 1]).astype(np.int64) - 1
        branch = np.maximum(branch_a, branch_b)
        same = a0 == b0
        known = (leaves[a0] ^ leaves[b0]) >> (branch + 1).clip(0, 63).astype(np.uint64)
        errors = np.where(branch == 63, 0, np.bitwise_count(known))
        near = errors <= max_bits
        found = near & (branch < 0) & ~same
        if found.any():
            yield a0[found], b0[found]
        more = near & (branch >= 0)
        if not more.any():
            continue
        a0, a1, b0, b1, branch, same = (x[more] for x in (a0, a1, b0, b1, branch, same))
        split_a = same | (branch_a[more] >= branch_b[more])
        cut = _halves(leaves, np.where(split_a, a0, b0), np.where(split_a, a1, b1), branch)
        only_a, only_b = split_a & ~same, ~split_a
        waiting.append(
            np.concatenate(
                [
                    np.stack([a0, cut, a0, cut], 1)[same],
                    np.stack([a0, cut, cut, a1], 1)[same],
                    np.stack([cut, a1, cut, a1], 1)[same],
                    np.stack([a0, cut, b0, b1], 1)[only_a],
                    np.stack([cut, a1, b0, b1], 1)[only_a],
                    np.stack([a0, a1, b0, cut], 1)[only_b],
                    np.stack([a0, a1, cut, b1], 1)[only_b],
                ]
            )
        )


def _join_up(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups in ``first`` (index of each leaf's group) along the links a-b."""
    while True:
        x, y = first[a], first[b]
        open_ = x != y
        if not open_.any():
            return first
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first = first[first]


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``keys``, in pieces that never split a group."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        earlier = np.flatnonzero((rows[keys] != rows[keys].iloc[-1]).any(axis=1))
        start = earlier[-1] + 1 if len(earlier) else 0
        rest = rows.iloc[start:]
        if start:
            yield rows.iloc[:start]
    if rest is not None:
        yield rest


def _subtree_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Spanning links of the fingerprints below each pair of subtrees; rows come sorted by pair, side and leaf."""
    keys = ["block", "head", "low", "high"]
    for rows in _whole_groups(batches, keys):
        leaves = rows["leaf"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        pair = rows[keys].to_numpy()
        starts = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(rows)]
        middle = ends - np.add.reduceat(rows["side"].to_numpy().astype(np.int64), starts)
        one_subtree = (pair[starts, 2] == pair[starts, 3])[:, None]
        roots = np.where(one_subtree, np.stack([starts, ends, starts, ends], 1), np.stack([starts, middle, middle, ends], 1))
        roots = roots[(roots[:, 0] < roots[:, 1]) & (roots[:, 2] < roots[:, 3])]
        group = np.arange(len(rows))
        for a, b in walk_pairs(leaves, roots, max_bits):
            group = _join_up(group, a, b)
        linked = np.flatnonzero(group != np.arange(len(rows)))
        prints = rows["fingerprint"].to_numpy()
        yield pd.DataFrame({"a": prints[linked], "b": prints[group[linked]]})


def near_links(prints: DataFrame, max_bits: int = 2, subtree_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Only spanning links come out: values within the distance are connected
    through them, but not every such pair is listed. ``subtree_rows`` is the
    size from which a subtree is cut further; it does not change what is linked.
    """
    width = 64 // (max_bits + 1)
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftleft("fingerprint", i * width)
            .bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - i * width) if i else F.lit(0))
            .alias("turned"),
        )
        for i in range(max_bits + 1)
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("t")).select("fingerprint", "t.*")
    placed = placed.withColumn("head", F.shiftrightunsigned("turned", 64 - width))
    large = (
        placed.groupBy("block", "head")
        .count()
        .where(F.col("count") > subtree_rows)
        .select("block", "head", F.least(F.ceil(F.log2(F.col("count") / subtree_rows)), F.lit(30)).cast("int").alias("depth"))
    )
    cut = placed.join(large, ["block", "head"], "left")
    # In a large subtree the next ``depth`` bits name a smaller one, which meets those that differ in few of them.
    differ = F.array(*(F.lit(p).cast("long") for p in _few_bits(30, max_bits)))
    cut = cut.withColumn(
        "own", F.when(F.col("depth").isNull(), F.lit(0).cast("long")).otherwise(F.expr(f"shiftrightunsigned(shiftleft(turned, {width}), 64 - depth)"))
    ).withColumn(
        "differ",
        F.explode(
            F.when(F.col("depth").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
                F.filter(differ, lambda p: p < F.expr("shiftleft(1L, depth)"))
            )
        ),
    )
    other = F.col("own").bitwiseXOR(F.col("differ"))
    keys = ["block", "head", "low", "high"]
    return (
        cut.select(
            "block",
            "head",
            F.least("own", other).alias("low"),
            F.greatest("own", other).alias("high"),
            (F.col("own") > other).cast("int").alias("side"),
            # With the sign bit flipped, signed longs sort as unsigned ones.
            F.col("turned").bitwiseXOR(F.lit(-(1 << 63))).alias("leaf"),
            "fingerprint",
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys, "side", "leaf")
        .mapInPandas(lambda batches: _subtree_links(batches, max_bits), "a long, b long")
    )


def _few_bits(width: int, most: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``most`` bits set."""
    return sorted(sum(1 << i for i in bits) for n in range(most + 1) for bits in combinations(range(width), n))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) of every row, linking fingerprints at ``max_bits`` or fewer differing bits.

    ``fingerprint`` is 16 lowercase hex digits, ``component_id`` the smallest id
    reachable over links. Null and empty texts have fingerprint zero and link
    like any other. Repeated rows come out as often as they go in; a null id is
    never a component's name unless all its ids are null. Other columns are
    ignored, whatever their names.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "fingerprint-classes")
    roots = component_roots(near_links(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    rooted = stored(rooted, "fingerprint-roots")
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    table = rooted.join(names, "root").select("fingerprint", "component_id")
    return lookup(prints, table, "fingerprint", "id").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
