"""Small hand-worked graphs: summaries, stop rules, ties and whitespace.

Expected ranks were worked out by hand from the update rule.  ``/`` separates
lines of a graph.
"""

from __future__ import annotations

import pytest

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.plans import ranking
from linkrank.sources.text import parse_adjacency


def adjacency(spark, text):
    lines = [(line,) for line in text.split("/")]
    return parse_adjacency(spark.createDataFrame(lines, "value string"))


def ranks_of(result):
    return {row["node"]: row["rank"] for row in result.ranks.collect()}


def close(actual, expected, tol=1e-9):
    assert set(actual) == set(expected)
    for node, value in expected.items():
        assert abs(actual[node] - value) <= tol, (node, actual[node], value)


SUMMARIES = {
    "A B C/B C/C A/D C": (4, 5, 2, 1, 1.25),
    "A B/B C/C A": (3, 3, 1, 1, 1.0),
    "A B C/B A/C A": (3, 4, 2, 1, 4 / 3),
    "A B/B C/C": (3, 2, 1, 0, 2 / 3),
    "A B X/B A": (2, 3, 2, 1, 1.5),
    "A A B B/B A": (2, 4, 3, 1, 2.0),
    "A B C/B A C/C A B": (3, 6, 2, 2, 2.0),
    "A B/A C/B A/C A": (4, 4, 1, 1, 1.0),
}


@pytest.mark.parametrize("text", list(SUMMARIES))
def test_summaries(spark, text):
    adj = adjacency(spark, text)
    n, total, mx, mn, avg = SUMMARIES[text]
    assert g.node_count(adj).first()["n_nodes"] == n
    row = g.degree_stats(adj).first()
    assert (row["total_edges"], row["max_degree"], row["min_degree"]) == (total, mx, mn)
    assert abs(row["avg_degree"] - avg) < 1e-12
    clamped = g.degree_stats(adj, clamp_min=True).first()
    assert clamped["min_degree"] == min(1, mn)
    assert total == g.edge_list(adj).count()


def test_plateau_rule_on_first_graph(spark):
    result = ranking.rank_lines(spark, adjacency(spark, "A B C/B C/C A/D C"), stop="plateau")
    assert result.iterations == 5
    assert [c for _, c, _, _ in result.trace] == [1, 2, 1, 2, 2]
    close(ranks_of(result), {"A": 0.3885167969, "B": 0.2026196387, "C": 0.3713635645, "D": 0.0375}, 1e-9)


def test_converged_rule_on_first_graph(spark):
    result = ranking.rank_lines(spark, adjacency(spark, "A B C/B C/C A/D C"), stop="converged")
    assert result.iterations == 36
    close(ranks_of(result), {"A": 0.3725268527, "B": 0.1958239089, "C": 0.3941492384, "D": 0.0375}, 1e-9)


@pytest.mark.parametrize(
    "text,stop,iterations,expected",
    [
        ("A B/B C/C A", "plateau", 2, {"A": 1 / 3, "B": 1 / 3, "C": 1 / 3}),
        ("A B C/B A/C A", "plateau", 1, {"A": 0.6166666667, "B": 0.1916666667, "C": 0.1916666667}),
        ("A B/B C/C", "plateau", 2, {"A": 0.05, "B": 0.0925, "C": 1 / 3}),
        ("A B/B C/C", "converged", 4, {"A": 0.05, "B": 0.0925, "C": 0.128625}),
        ("A A B B/B A", "plateau", 1, {"A": 0.6416666667, "B": 0.3583333333}),
        ("A B/A C/B A/C A", "plateau", 2, {"A": 0.281875, "B": 0.430625, "C": 0.0375}),
        ("A B C/B A C/C A B", "converged", 1, {"A": 1 / 3, "B": 1 / 3, "C": 1 / 3}),
    ],
)
def test_small_graphs(spark, text, stop, iterations, expected):
    result = ranking.rank_lines(spark, adjacency(spark, text), stop=stop)
    assert result.iterations == iterations
    close(ranks_of(result), expected)


def test_target_only_id_and_hot_sources_agree(spark):
    adj = adjacency(spark, "A B X/B A")
    plain = ranking.rank_lines(spark, adj, stop="fixed", max_iter=6)
    split = ranking.rank_lines(spark, adj, stop="fixed", max_iter=6, hot_degree=2)
    assert set(ranks_of(plain)) == {"A", "B", "X"}
    close(ranks_of(split), ranks_of(plain), 1e-15)


def test_ranks_sum_to_one_without_lost_rank(spark):
    result = ranking.rank_lines(spark, adjacency(spark, "A B C/B C/C A"), stop="fixed", max_iter=5)
    assert abs(sum(ranks_of(result).values()) - 1.0) < 1e-12
    floor = 0.15 / 3
    assert all(v >= floor - 1e-15 for v in ranks_of(result).values())


def test_empty_input(spark):
    adj = parse_adjacency(spark.createDataFrame([], "value string"))
    assert g.node_count(adj).first()["n_nodes"] == 0
    assert g.degree_stats(adj).count() == 0
    with pytest.raises(ValueError):
        ranking.rank_lines(spark, adj)


def _ranks(spark, values):
    return spark.createDataFrame([(f"n{i:02d}", float(v)) for i, v in enumerate(values)], "node string, rank double")


@pytest.mark.parametrize(
    "values,plain,extra",
    [
        (list(range(12, 0, -1)), 10, 10),
        ([1.0] * 12, 10, 11),
        (list(range(20, 11, -1)) + [5, 5, 5], 10, 11),
        ([3.0] * 10 + [1.0, 0.5], 10, 10),
        ([2.0] * 3, 3, 3),
    ],
)
def test_top_ranks_ties(spark, values, plain, extra):
    ranks = _ranks(spark, values)
    assert r.top_ranks(ranks, 10).count() == plain
    rows = r.top_ranks(ranks, 10, extra_tie=True).collect()
    assert len(rows) == extra
    ordered = sorted(((-v, n) for n, v in ((f"n{i:02d}", float(v)) for i, v in enumerate(values))))
    assert [row["node"] for row in rows] == [n for _, n in ordered][:extra]


def test_whitespace_parsing(spark):
    # Lines made up for the test: doubled, leading and trailing spaces, a tab, a comment mark.
    lines = ["A B ", "A  B", " A B", "A\tB", "# x y", "", "A  ", "A ", " "]
    adj = parse_adjacency(spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, value string"), keep=("i",))
    got = [(row["node"], row["neighbors"]) for row in adj.orderBy("i").collect()]
    assert got == [
        ("A", ["B"]),
        ("A", ["", "B"]),
        ("", ["A", "B"]),
        ("A\tB", []),
        ("#", ["x", "y"]),
        ("", []),
        ("A", []),
        ("A", []),
        ("", []),
    ]


def test_dedupe_keeps_least_list(spark):
    adj = adjacency(spark, "A B/A C/A B C/B A/B")
    kept = {row["node"]: row["neighbors"] for row in g.dedupe_nodes(adj).collect()}
    assert kept == {"A": ["B"], "B": []}


def test_line_order_and_partitions_do_not_matter(spark):
    text = "A B C/B C/C A/D C/E A E/F"
    one = ranks_of(ranking.rank_lines(spark, adjacency(spark, text), stop="fixed", max_iter=4))
    lines = list(reversed(text.split("/")))
    shuffled = parse_adjacency(spark.createDataFrame([(l,) for l in lines], "value string").repartition(3))
    two = ranks_of(ranking.rank_lines(spark, shuffled, stop="fixed", max_iter=4))
    close(two, one, 1e-15)


def test_single_step_operator_matches_the_loop(spark):
    adj = adjacency(spark, "A B X/B A/C C")
    kept = g.dedupe_nodes(adj)
    n = adj.count()
    links = g.edge_list(kept).select("src", "dst", "out_degree")
    state = r.initial_state(kept.select("node"), links.select("dst"), n)
    step = {row["node"]: (row["rank"], row["prev_rank"]) for row in r.pagerank_step(links, state, n).collect()}
    loop = ranking.rank_lines(spark, adj, stop="fixed", max_iter=1)
    assert step == {row["node"]: (row["rank"], row["prev_rank"]) for row in loop.ranks.collect()}
    assert r.converged_count(r.pagerank_step(links, state, n)).first()["n_rows"] == 4


@pytest.mark.parametrize(
    "text,stop,iterations,expected",
    [
        ("A B X/B A", "plateau", 36, {"A": 0.2172211381, "B": 0.167318986, "X": 0.167318986}),
        ("A B X/B A", "converged", 35, {"A": 0.2172211436, "B": 0.167318986, "X": 0.167318986}),
        ("A A B B/B A", "converged", 30, {"A": 0.5904255283, "B": 0.4095744717}),
        ("A B C/B A/C A", "converged", 107, {"A": 0.4864864908, "B": 0.2567567546, "C": 0.2567567546}),
        ("A B/A C/B A/C A", "converged", 105, {"A": 0.3648648693, "B": 0.3476351307, "C": 0.0375}),
    ],
)
def test_slow_graphs(spark, text, stop, iterations, expected):
    result = ranking.rank_lines(spark, adjacency(spark, text), stop=stop)
    assert result.iterations == iterations
    close(ranks_of(result), expected)


def brute_force(lines, iterations, damping=0.85):
    """Ranks by plain Python iteration of the update rule, for checking the Spark run."""
    parsed = []
    for line in lines:
        tokens = line.rstrip(" ").split(" ")
        parsed.append((tokens[0], tokens[1:]))
    n = len(parsed)
    kept = {}
    for node, links in parsed:
        if node not in kept or links < kept[node]:
            kept[node] = links
    ranks = {node: 1.0 / n for node in kept}
    for links in kept.values():
        for dst in links:
            ranks.setdefault(dst, 0.0)
    for _ in range(iterations):
        inbound = dict.fromkeys(ranks, 0.0)
        for src, links in kept.items():
            for dst in links:
                inbound[dst] += ranks[src] / len(links)
        ranks = {v: (1.0 - damping) / n + damping * inbound[v] for v in ranks}
    return ranks


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# Ids made up for the test, including an empty id, an accented one and mixed case.
IDS = st.sampled_from(["1", "01", "a", "A", "é", "中", "x y", ""])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(IDS, min_size=1, max_size=5), min_size=1, max_size=8))
def test_random_graphs_match_brute_force(spark, token_lists):
    lines = [" ".join(tokens) for tokens in token_lists]
    adj = parse_adjacency(spark.createDataFrame([(line,) for line in lines], "value string"))
    got = ranks_of(ranking.rank_lines(spark, adj, stop="fixed", max_iter=3))
    close(got, brute_force(lines, 3), 1e-12)
