"""Warm-started ranking: the same ranks as a cold run, from fewer iterations when little changed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkrank.operators import edges as e
from linkrank.operators import rank as r
from linkrank.plans import ranking
from linkrank.sources.workspace import Workspace

# Two runs that each stop when every row moved less than the tolerance lie within
# tol * d / (1 - d) of the fixed point, hence within twice that of each other.
AGREE = 2 * r.TOLERANCE * r.DAMPING / (1 - r.DAMPING) + 1e-12


def links_of(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def heads_of(spark, nodes):
    return spark.createDataFrame([(n,) for n in nodes], "node string")


def as_dict(df):
    return {row["node"]: row["rank"] for row in df.collect()}


def test_start_at_the_fixed_point_stops_after_one_iteration(spark):
    links = links_of(spark, [("A", "B"), ("B", "C"), ("C", "A"), ("C", "B"), ("D", "C")])
    heads = heads_of(spark, ["A", "B", "C", "D"])
    cold = ranking.rank_edge_rows(spark, links, heads)
    warm = ranking.rank_edge_rows(spark, links, heads, start=cold.ranks.select("node", "rank"))
    assert warm.iterations == 1
    assert warm.rule_met
    cold_ranks, warm_ranks = as_dict(cold.ranks), as_dict(warm.ranks)
    assert set(cold_ranks) == set(warm_ranks)
    for node, value in cold_ranks.items():
        assert abs(warm_ranks[node] - value) <= AGREE


def test_nodes_left_out_of_the_graph_drop_and_new_ones_start_cold(spark):
    links = links_of(spark, [("A", "B"), ("B", "A"), ("B", "C")])
    heads = heads_of(spark, ["A", "B"])
    # "Z" is no longer in the graph; "C" (a target only) has no earlier rank.
    start = spark.createDataFrame([("A", 0.4), ("B", 0.5), ("Z", 0.9)], "node string, rank double")
    first = r.warm_state(r.initial_state(heads, links, 2), start)
    assert as_dict(first) == {"A": 0.4, "B": 0.5, "C": 0.0}
    warm = as_dict(ranking.rank_edge_rows(spark, links, heads, start=start).ranks)
    cold = as_dict(ranking.rank_edge_rows(spark, links, heads).ranks)
    assert set(warm) == {"A", "B", "C"}
    for node, value in cold.items():
        assert abs(warm[node] - value) <= AGREE


def test_sources_that_no_longer_change_send_nothing(spark, monkeypatch):
    """A chain settles link by link; only the ring behind it, with an uneven way back, goes on changing."""
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "C"), ("D", "E"), ("E", "C")]
    sent, shares = [], r.graph_shares

    def counted(graph, state):
        sent.append({row["node"] for row in state.collect()})
        return shares(graph, state)

    monkeypatch.setattr(r, "graph_shares", counted)
    found = ranking.rank_edge_rows(spark, links_of(spark, pairs), heads_of(spark, "ABCDE"), stop="fixed", max_iter=9)
    assert sent[0] == set("ABCDE") and sent[-1] == set("CDE")
    assert_ranks(as_dict(found.ranks), pairs, dict.fromkeys("ABCDE", 0.2), 9)


def test_long_runs_write_few_tables_and_leave_out_links_that_carry_nothing(spark, monkeypatch):
    """No link leads to A and F, so their links carry changes only once; most ranks are written once in four iterations."""
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "C"), ("D", "E"), ("E", "C"), ("F", "E"), ("F", "A1")]
    graphs, shares, written, write = [], r.graph_shares, [], Workspace.write_bucketed

    def seen(graph, state):
        graphs.append(graph)
        return shares(graph, state)

    def counted(work, frame, name, key):
        written.append(name)
        return write(work, frame, name, key)

    monkeypatch.setattr(r, "graph_shares", seen)
    monkeypatch.setattr(Workspace, "write_bucketed", counted)
    found = ranking.rank_edge_rows(spark, links_of(spark, pairs), heads_of(spark, "ABCDEF"), stop="fixed", max_iter=12)
    assert_ranks(as_dict(found.ranks), pairs, dict.fromkeys("ABCDEF", 1 / 6), 12)
    assert [name for name in written if name.startswith("state_")] == ["state_0", "state_2", "state_6", "state_10", "state_12"]
    assert graphs[-1] is not graphs[0]
    whole = r.RankGraph(links_of(spark, pairs).withColumn("out_degree", F.lit(1)), None, None, 8, 100)
    assert {row["src"] for row in r._fed_links(Workspace(spark, "test"), whole).edges.collect()} == set("BCDE")


def test_saved_ranks_far_above_real_ones_leave_no_error(spark):
    """Made-up saved ranks of up to 10^12."""
    start = {"A": 1e12, "B": 3e7, "C": 0.1}
    pairs = [("A", "B"), ("B", "C")]
    heads = spark.createDataFrame(list(start.items()), "node string, rank double")
    found = ranking.rank_edge_rows(spark, links_of(spark, pairs), heads.select("node"), stop="fixed", max_iter=8, start=heads)
    assert_ranks(as_dict(found.ranks), pairs, start, 8)


def assert_ranks(found, pairs, ranks, steps):
    """``found`` are the ranks that so many steps over all links make of ``ranks``, which has all heads."""
    n, nodes = len(ranks), {x for pair in pairs for x in pair}
    links = {a: [b for s, b in pairs if s == a] for a in nodes}
    for _ in range(steps):
        ranks = {v: (1 - r.DAMPING) / n + r.DAMPING * sum(ranks.get(a, 0.0) / len(links[a]) for a, b in pairs if b == v) for v in nodes}
    assert found.keys() == ranks.keys()
    assert all(abs(found[v] - ranks[v]) <= 1e-13 for v in ranks)
