"""Connected components by repeated contraction.

Every round each node points to the neighbour (or itself) that comes first in
a random order, and the nodes are merged along these pointers. A component
that has shrunk to one node has no edges left and drops out, so later rounds
work only on what is still connected, and a chain shrinks by a constant
factor per round whatever its order. At the end the pointers are followed
back from the last round to the first.

Pointers are a min-aggregate with map-side combine, so a hub never reaches
one task whole; edges meet the one-row-per-node pointers in joins whose large
side adaptive execution splits. Each round is written to the shared folder,
which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.session import stored


def component_roots(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b), equal roots meaning connected.

    Which node of a component is its root is arbitrary. ``max_rounds`` only
    guards against runaway loops; reaching it raises.
    """
    edges = stored(_tidy(edges.select("a", "b")), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        if max_rounds is not None and len(rounds) >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")

        def place(name: str, seed: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(name, F.lit(seed)).alias("order"), F.col(name).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = stored(
            both.groupBy("a")
            .agg(F.min(place("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least(place("a"), F.col("first"))["node"].alias("parent")),
            "pointers",
        )
        rounds.append(pointers)
        for end in ("a", "b"):
            edges = edges.join(pointers, edges[end] == pointers["node"]).drop(end, "node").withColumnRenamed("parent", end)
        edges = stored(_tidy(edges.select("a", "b")), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[-1].withColumnRenamed("parent", "root")
    for pointers in reversed(rounds[:-1]):
        later = roots.withColumnRenamed("node", "parent")
        roots = pointers.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return roots


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges without loops."""
    return (
        edges.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _shared_links(edges: DataFrame) -> DataFrame:
    """(a, b): every member of a link with the link's first member. A link of only one member connects nothing and drops out."""
    links = edges.groupBy("link").agg(F.min("member").alias("b"), F.max("member").alias("last")).where("b <> last")
    return edges.join(links.select("link", "b"), "link").select(F.col("member").alias("a"), "b")


def connected_components(edges: DataFrame, labels: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Smallest label reachable from every member.

    ``edges``: (member, link) pairs; members sharing a link are connected.
    ``labels``: (member, label) with one row per
    member, label of any orderable type (members without edges keep their own).
    Returns (member, label). A link shared by n members costs n edges, never
    n^2 pairs.
    """
    roots = component_roots(_shared_links(edges.toDF("member", "link")), max_rounds).withColumnRenamed("node", "member")
    rooted = stored(
        labels.select("member", "label").join(roots, "member", "left"), "rooted"
    )
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("label").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("member", F.coalesce("smallest", "label").alias("label"))


def component_sizes(assigned: DataFrame) -> DataFrame:
    """Add ``size``: members per label (counted with a partial aggregate, joined back)."""
    sizes = assigned.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return assigned.join(sizes, "label")


def member_id(*parts: Column) -> Column:
    """Exact composite identifier (NUL-separated), free of hash collisions."""
    return F.concat_ws("\u0000", *parts)
