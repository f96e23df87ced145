"""Regions, clicks, reach, neighbourhoods, hubs and updated ranks against plain Python over whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from linkrank.operators import hubs, reach, related
from linkrank.plans.publish import graph_ids
from linkrank.sources.workspace import Workspace


class Graph:
    """The links and catalog of a folder, or made-up ones, in plain Python."""

    def __init__(self, links: list[tuple], catalog: list[tuple] = ()):
        self.links, self.catalog = links, catalog  # (src, dst, old), (node, host, first_seen, old)
        self.ids = {n for n, *_ in catalog} | {x for a, b, _ in links for x in (a, b)}
        self.out, self.into = defaultdict(set), defaultdict(set)
        for a, b, _ in links:
            self.out[a].add(b)
            self.into[b].add(a)

    def distances(self, start, to: dict) -> dict:
        found, near = {start: 0}, [start]
        while near:
            near = [b for a in near for b in to[a] if b not in found and not found.update({b: found[a] + 1})]
        return found


def read_graph(folder: str) -> Graph:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    table = lambda name: f"read_parquet('{os.path.join(folder, name)}.parquet')"
    usable = "trim(src, ' ') <> '' AND trim(dst, ' ') <> ''"
    old = "< TIMESTAMPTZ '2026-03-31 00:00:00+00'"
    links = con.execute(f"SELECT trim(src, ' '), trim(dst, ' '), discovered_at {old} FROM (SELECT DISTINCT ON (edge_id) * FROM {table('link_edges')}) WHERE {usable}")
    links = links.fetchall()
    return Graph(links, con.execute(f"SELECT node, host, epoch_us(first_seen), first_seen {old} FROM {table('node_catalog')}").fetchall())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def graph(folder) -> Graph:
    return read_graph(folder)


def regions_of(graph: Graph) -> dict:
    """Groups by searching from every id that has none yet, in both directions."""
    group = {}
    for node in sorted(graph.ids):
        if node not in group:
            both = graph.distances(node, graph.out).keys() & graph.distances(node, graph.into).keys()
            group |= dict.fromkeys(both, node)
    size = Counter(group.values())
    core = min(size, key=lambda g: (-size[g], g))
    out, into = graph.distances(core, graph.out), graph.distances(core, graph.into)
    region = lambda n: "core" if group[n] == core else "in" if n in into else "out" if n in out else "other"
    return {n: (group[n], size[group[n]], region(n)) for n in graph.ids}


# Made-up links: two rings joined one way, a chain into the first and one out of the second, a far pair, a self-link.
RINGS = [(k, (k + 1) % 5) for k in range(5)] + [(k, 10 + (k + 1) % 6) for k in range(10, 15)] + [(15, 10), (2, 12), (30, 31), (31, 0), (14, 40), (40, 41)]
RINGS += [(50, 51), (51, 50), (60, 60), (30, 41)]


def made_up(spark):
    links = spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in RINGS], "src string, dst string").distinct()
    return links, graph_ids(links, spark.createDataFrame([("alone",)], "node string")), Graph([(f"n{a}", f"n{b}", True) for a, b in RINGS], [("alone", None, 0, True)])


def test_regions_of_rings_and_of_nothing(spark):
    links, ids, plain = made_up(spark)
    found = reach.link_regions(links, ids, Workspace(spark, "test")).collect()
    assert {r.node: tuple(r)[1:] for r in found} == regions_of(plain)
    only = spark.createDataFrame([("b",), ("a",)], "node string")
    found = reach.link_regions(links.limit(0), only, Workspace(spark, "test")).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 1, "core"), ("b", "b", 1, "other")]


def test_groups_are_sought_only_where_links_go_round(spark, monkeypatch):
    """A ring of three with a way of two links into it and one out of it."""
    labelled, labels = [], reach._settled_labels

    def counted(links, *rest):
        labelled.append(links.count())
        return labels(links, *rest)

    monkeypatch.setattr(reach, "_settled_labels", counted)
    pairs = ["AB", "BC", "CD", "DE", "EC", "EF", "FG"]
    links = spark.createDataFrame([tuple(pair) for pair in pairs], "src string, dst string")
    found = reach.link_regions(links, graph_ids(links, links.selectExpr("src AS node")), Workspace(spark, "test")).collect()
    assert {r.node: tuple(r)[1:] for r in found} == regions_of(Graph([(*pair, True) for pair in pairs]))
    assert labelled == [3]


def signs_of(graph: Graph) -> dict:
    """Triangles pair by pair; cores by taking away the node with the fewest neighbours."""
    around = {n: (graph.out[n] | graph.into[n]) - {n} for n in graph.ids}
    triangles = {n: sum(len(around[n] & around[m]) for m in around[n]) // 2 for n in around}
    left, core, k = {n: len(a) for n, a in around.items()}, {}, 0
    while left:
        node = min(left, key=left.get)
        k = core[node] = max(k, left.pop(node))
        for other in around[node] & left.keys():
            left[other] -= 1
    return {n: (len(around[n]), triangles[n], core[n]) for n in around}


def matrix(graph: Graph, links: list[tuple], ids: list[str]) -> np.ndarray:
    """Number of links from row to column."""
    place = {n: k for k, n in enumerate(ids)}
    found = np.zeros((len(ids), len(ids)))
    np.add.at(found, ([place[a] for a, *_ in links], [place[b] for _, b, *_ in links]), 1.0)
    return found


def solved_ranks(links: list[tuple], catalog: list[str]) -> dict:
    """The ranks that one more round no longer changes."""
    heads = set(catalog) | {a for a, *_ in links}
    ids = sorted(heads | {b for _, b, *_ in links})
    place = {n: k for k, n in enumerate(ids)}
    src, dst = (np.array([place[x[k]] for x in links]) for k in (0, 1))
    share = 0.85 / np.bincount(src, minlength=len(ids))[src]
    ranks = np.zeros(len(ids))
    for _ in range(400):
        ranks = 0.15 / len(heads) + np.bincount(dst, ranks[src] * share, len(ids))
    return dict(zip(ids, ranks))


def test_pages_with_little_in_common_are_not_compared_in_full(spark):
    """Made-up pages of 40 linking nodes: P and Q have one in common, which links nowhere else, Q and R ten, R and S all."""
    starts = {"P": 0, "Q": 39, "R": 69, "S": 69}
    pairs = [(f"n{k:03}", page) for page, start in starts.items() for k in range(start, start + 40)]
    pairs += [(f"n{k:03}", f"only-{k}-{copy}") for k in range(109) if k != 39 for copy in range(3)]
    links, work = spark.createDataFrame(pairs, "src string, dst string"), Workspace(spark, "test")
    found = related.related_pages(links, work).collect()
    assert [tuple(row) for row in found] == [("R", "S", 40, 1.0)]
    assert ("P", "Q") not in {tuple(row) for row in work.scan("met").collect()}
