"""Travel groups against a union-find brute force."""

from __future__ import annotations

from berth.operators.components import connected_components
from berth.plans.groups import travel_groups


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(p):
        if p is None:
            return None
        t = p.strip("".join(chr(i) for i in range(33)))
        return None if t == "" else (t.lstrip("0") or "0")

    for p, v, ticket, cabin in rows:
        k = key(p)
        if k is None or v is None:
            continue
        m = ("M", k, v)
        parent.setdefault(m, m)
        links = [("T", v, ticket)] if ticket is not None else []
        links += [("C", v, c) for c in (cabin or "").split(" ") if c]
        for link in links:
            parent.setdefault(link, link)
            parent[find(m)] = find(link)
    comps = {}
    for x in parent:
        if x[0] == "M":
            comps.setdefault(find(x), []).append(x)
    out = {}
    for members in comps.values():
        g = min((m[1] for m in members), key=lambda s: (len(s), s))
        for m in members:
            out[(m[1], m[2])] = (g, len(members))
    return out


SCHEMA = "PassengerId string, Voyage string, Ticket string, Cabin string"


def test_chains_hubs_and_singletons(spark):
    # Booking numbers, tickets and cabins made up for the test: a chain, a shared
    # ticket across voyages, blank and zero-only keys, an isolated passenger.
    rows = [
        ("10", "V1", "T1", None), (" 011", "V1", "T1", "C1 C2"), ("12", "V1", "T2", "C2"),
        ("9", "V1", "T3", " C9  "), ("100", "V1", None, "C9"), ("5", "V2", "T1", None),
        ("5", "V1", "T9", None), (None, "V1", "T1", None), ("7", None, "T1", None),
        ("0007", "V2", "T1", None), ("000", "V3", None, None), ("8", "V2", None, ""),
    ]
    got = {(r.PassengerId, r.Voyage): (r.group_id, r.group_size) for r in travel_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute_force(rows)
    assert got[("12", "V1")] == ("10", 3)
    assert got[("9", "V1")] == ("9", 2)


def test_whole_staging_table(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/manifest_rows.parquet")
    rows = [tuple(r) for r in staged.select("PassengerId", "Voyage", "Ticket", "Cabin").collect()]
    got = {(r.PassengerId, r.Voyage): (r.group_id, r.group_size) for r in travel_groups(staged).collect()}
    assert got == _brute_force(rows)


def test_long_chain_converges_in_few_rounds(spark):
    from berth.operators.components import connected_components

    # A made-up chain of 400 members, each sharing one link with the next, whose
    # smallest label sits at the far end: plain propagation needs a round per step.
    n = 400
    edges = [(f"m{i}", f"l{i}") for i in range(n - 1)] + [(f"m{i + 1}", f"l{i}") for i in range(n - 1)]
    labels = [(f"m{i}", n - i) for i in range(n)] + [("alone", 0)]
    got = connected_components(
        spark.createDataFrame(edges, "member string, link string"),
        spark.createDataFrame(labels, "member string, label int"),
        max_rounds=25,
    )
    result = dict((r.member, r.label) for r in got.collect())
    assert result == {**{f"m{i}": 1 for i in range(n)}, "alone": 0}


def test_links_of_one_member_need_no_rounds(spark):
    edges = spark.createDataFrame([("m1", "t1"), ("m1", "t1"), ("m1", "c1"), ("m2", "t2")], "member string, link string")
    labels = spark.createDataFrame([("m1", 1), ("m2", 2), ("m3", 3)], "member string, label int")
    found = connected_components(edges, labels, max_rounds=0)
    assert {tuple(r) for r in found.collect()} == {("m1", 1), ("m2", 2), ("m3", 3)}
