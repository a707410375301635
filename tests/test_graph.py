"""Lineage graph queries against plain-Python graph algorithms on built graphs and the test tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from lakeward.operators import lineage
from lakeward.sources.tables import SCHEMAS, Tables


def _edges(spark, pairs, status="ACTIVE", kind="Process"):
    ts = dt.datetime(2025, 1, 1)
    rows = [(f"e{i}", kind, "n", "c", [s] if not isinstance(s, list) else s, [d] if not isinstance(d, list) else d,
             None, status, None, None, "u", ts) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMAS["lineage_edges"])


def _tarjan(graph):
    idx, low, stack, on, comps, counter = {}, {}, [], set(), [], [0]

    def visit(v):
        idx[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in graph.get(v, ()):
            if w not in idx:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], idx[w])
        if low[v] == idx[v]:
            comp = []
            while True:
                w = stack.pop()
                on.discard(w)
                comp.append(w)
                if w == v:
                    break
            comps.append(comp)
    nodes = set(graph) | {w for ws in graph.values() for w in ws}
    for v in sorted(nodes):
        if v not in idx:
            visit(v)
    out = {}
    for c in comps:
        if len(c) > 1 or c[0] in graph.get(c[0], ()):
            for v in c:
                out[v] = (min(c), len(c))
    return out


def _graph(pairs):
    g = collections.defaultdict(set)
    for s, d in pairs:
        for a in (s if isinstance(s, list) else [s]):
            for b in (d if isinstance(d, list) else [d]):
                g[a].add(b)
    return g


def test_cycles_on_built_graph(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("f", "f"), ("g", "h"),
             ("h", "i"), (["i", "j"], ["g"]), ("x", "y"), ("a", "b")]
    got = {r["asset_qn"]: (r["component"], r["size"]) for r in
           lineage.lineage_cycles(_edges(spark, pairs)).collect()}
    assert got == _tarjan(_graph(pairs))


def test_cycles_behind_long_chains(spark):
    names = [f"n{i * 7919 % 1000:03}" for i in range(100)]
    pairs = list(zip(names, names[1:])) + [(names[99], names[80]), (names[60], names[40]), (names[50], names[45])]
    cycles = {r["asset_qn"]: (r["component"], r["size"]) for r in lineage.lineage_cycles(_edges(spark, pairs)).collect()}
    assert cycles == _tarjan(_graph(pairs))


def test_no_edges_no_cycles(spark):
    assert lineage.lineage_cycles(_edges(spark, [("a", "b")]).limit(0)).collect() == []


def test_cycles_on_tables(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.1"))
    edges = t.lineage_edges
    got = {r["asset_qn"]: (r["component"], r["size"]) for r in lineage.lineage_cycles(edges).collect()}
    pairs = [(r["inputs"], r["outputs"]) for r in edges.collect()
             if r["status"] == "ACTIVE" and r["type_name"] == "Process"]
    g = _graph([([x for x in s if x is not None], [x for x in d if x is not None]) for s, d in pairs])
    assert got == _tarjan(g)
    assert len(got) > 0


def _bfs(graph, seeds, max_depth=None):
    dist = {s: 0 for s in seeds}
    q = collections.deque(seeds)
    while q:
        v = q.popleft()
        if max_depth is not None and dist[v] >= max_depth:
            continue
        for w in graph.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return {v: d for v, d in dist.items() if v not in seeds}


def test_reachability_with_depth_limit(spark):
    pairs = [("s", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("b", "s"), ("t", "c")] + \
            [(f"n{i}", f"n{i + 1}") for i in range(15)] + [("s", "n0")]
    seeds = spark.createDataFrame([("s",), ("t",)], "asset_qn string")
    got = {r["asset_qn"]: r["hops"] for r in lineage.impact_analysis(seeds, _edges(spark, pairs)).collect()}
    assert got == _bfs(_graph(pairs), {"s", "t"}, 10)
    up = {r["asset_qn"]: r["hops"] for r in
          lineage.impact_analysis(seeds, _edges(spark, pairs), direction="upstream", max_depth=2).collect()}
    rev = _graph([(d, s) for s, d in pairs])
    assert up == _bfs(rev, {"s", "t"}, 2)


def test_transitive_propagation(spark):
    pairs = [("s1", "a"), ("a", "b"), ("b", "a"), ("s2", "b"), ("b", "c"), ("s1", "s2"), ("x", "s1")]
    cls = spark.createDataFrame(
        [("s1", True, ["email"], "Medium"), ("s2", True, ["health", "id"], "Restricted"),
         ("c", False, [], "Low")], "asset_qn string, has_pii boolean, pii_types array<string>, "
                                   "sensitivity_level string")
    got = {r["asset_qn"]: (r["hops"], r["pii_types"], r["sensitivity_level"], r["seeds"])
           for r in lineage.transitive_pii_propagation(cls, _edges(spark, pairs)).collect()}
    assert got == {"a": (1, ["email", "health", "id"], "Restricted", 2),
                   "b": (1, ["email", "health", "id"], "Restricted", 2),
                   "c": (2, ["email", "health", "id"], "Restricted", 2)}


def test_one_hop_propagation_merges(spark):
    pairs = [("s", "down"), ("up", "s"), (["s", "t"], ["both"]), ("both", "s"), ("s", "gone")]
    cls = spark.createDataFrame(
        [("s", True, ["financial"], "High", "High", "High", "Medium"),
         ("t", True, ["health"], "Restricted", "Restricted", "High", "High"),
         ("down", True, ["email"], "Medium", "Medium", "Medium", "Low")],
        "asset_qn string, has_pii boolean, pii_types array<string>, sensitivity_level string, "
        "confidentiality string, integrity string, availability string")
    cat = spark.createDataFrame([(q, "ACTIVE") for q in ("s", "t", "down", "up", "both")] + [("gone", "DELETED")],
                                "qualified_name string, status string")
    got = {r["asset_qn"]: r for r in lineage.propagate_pii(cls, cat, _edges(spark, pairs)).collect()}
    assert got["down"]["direction"] == "downstream" and got["down"]["pii_types"] == ["email", "financial"]
    assert got["down"]["sensitivity_level"] == "High"
    assert got["up"]["direction"] == "upstream" and got["up"]["sources"] == ["s"]
    assert got["both"]["direction"] == "both" and got["both"]["sources"] == ["s", "t"]
    assert got["both"]["sensitivity_level"] == "Restricted" and got["both"]["availability"] == "High"
    assert got["gone"]["status"] == "failed" and got["down"]["status"] == "propagated"
    assert got["s"]["sources"] == ["down"]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_transitive_on_tables(spark, data_dir, scale):
    from lakeward.plans import queries as Q
    t = Tables(spark, str(data_dir / scale))
    cls = Q._classified(t)
    got = {r["asset_qn"]: (r["hops"], r["seeds"]) for r in
           lineage.transitive_pii_propagation(cls, t.lineage_edges).collect()}
    pairs = [(r["inputs"], r["outputs"]) for r in t.lineage_edges.collect()
             if r["status"] == "ACTIVE" and r["type_name"] == "Process"]
    g = _graph([([x for x in s if x is not None], [x for x in d if x is not None]) for s, d in pairs])
    seeds = {r["asset_qn"] for r in cls.collect() if r["has_pii"]}
    reach = collections.defaultdict(set)
    hops = {}
    for s in seeds:
        for v, d in _bfs(g, {s}).items():
            if v not in seeds:
                reach[v].add(s)
                hops[v] = min(hops.get(v, d), d)
    assert got == {v: (hops[v], len(reach[v])) for v in reach}
