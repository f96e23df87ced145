"""Plan checks: one shuffle per ranking iteration, no Python rows, no Cartesian products."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators.explain import explain_ranks
from linkrank.plans import jobs
from linkrank.sources import tables
from linkrank.sources.text import parse_adjacency
from linkrank.sources.workspace import Workspace


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _step(spark, data_dir, hot_degree=None):
    adj = parse_adjacency(tables.link_lines(spark, data_dir))
    ws = Workspace(spark, "plan-test")
    kept = ws.write_plain(g.dedupe_nodes(adj), "kept")
    n_edges, max_degree = r.degree_totals(kept)
    graph = r.prepare_graph(ws, g.edge_list(kept).select("src", "dst", "out_degree"), n_edges, hot_degree, max_degree)
    n = adj.count()
    state = ws.write_bucketed(
        r.initial_state(kept.select("node"), graph.edges.select("dst"), n).repartition(ws.buckets, "node"), "s0", "node"
    ).select("node", "rank")
    return r._apply_inbound(state, r.graph_shares(graph, state), n, r.DAMPING)


def test_iteration_has_one_shuffle(spark, small_dir, capsys):
    plan = plan_of(_step(spark, small_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in plan
    assert "Sort " not in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_sources_only_add_broadcasts(spark, small_dir, capsys):
    plan = plan_of(_step(spark, small_dir, hot_degree=30), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan


def test_summaries_prune_and_stay_in_the_jvm(spark, small_dir, capsys):
    for job in (jobs.degree_stats, jobs.link_quality_summary, jobs.in_degrees, jobs.edge_table_summary, jobs.top_in_degree):
        plan = plan_of(job(spark, small_dir), capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__
    plan = plan_of(jobs.degree_stats(spark, small_dir), capsys)
    assert "ReadSchema: struct<value:string>" in plan


def test_top_list_is_a_bounded_sort(spark, small_dir, capsys):
    ranks = jobs.rank_fixed_three(spark, small_dir)
    plan = plan_of(r.top_ranks(ranks, 10), capsys)
    assert "TakeOrderedAndProject" in plan


def test_counts_observed_while_writing_the_kept_lines(spark, small_dir, capsys):
    adj = parse_adjacency(tables.link_lines(spark, small_dir))
    kept, n_lines, n_edges, max_degree = r.write_kept_lines(Workspace(spark, "observe-test"), adj)
    assert kept.columns == ["node", "neighbors"]
    assert n_lines == adj.count()
    assert (n_edges, max_degree) == r.degree_totals(kept)
    plan = plan_of(g.dedupe_nodes(adj, line_count="_lines").observe("lines", F.sum("_lines")), capsys)
    # The metrics sit above the shuffle on node, so they run in the job's last stage.
    assert plan.index("CollectMetrics") < plan.index("Exchange hashpartitioning")


def test_line_count_includes_repeated_and_blank_lines(spark):
    lines = spark.createDataFrame([("a b c",), ("b c",), ("c",), ("a d",), ("a b c",), ("",)], "value string")
    kept, n_lines, n_edges, max_degree = r.write_kept_lines(Workspace(spark, "observe-test"), parse_adjacency(lines))
    assert (n_lines, n_edges, max_degree) == (6, 3, 2)
    assert sorted((row["node"], list(row["neighbors"])) for row in kept.collect()) == [
        ("", []), ("a", ["b", "c"]), ("b", ["c"]), ("c", []),
    ]


def test_explaining_ranks_holds_no_row_for_every_link(spark, capsys):
    """Links repeated on a line are counted there; grouping them would keep all links of a task in memory."""
    kept = spark.createDataFrame([("a", ["b", "a", "b", "", "b"]), ("b", []), ("c", ["b"])], "node string, neighbors array<string>")
    ranks = spark.createDataFrame([("a", 0.5, 1.0), ("b", 0.5, 1.0), ("c", 0.5, 1.0), ("", 0.5, 0.0)], "node string, rank double, prev_rank double")
    hosts = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "node string, host string")
    found = explain_ranks(ranks, kept, hosts, damping=1.0)
    rows = {row["node"]: [round(value, 9) for value in row[2:]] for row in found.collect()}
    assert rows == {"a": [0.2, 0.0, 1, 0.2], "b": [0.6, 1.0, 2, 1.0], "c": [0.0, 0.0, 0, 0.0], "": [0.0, 0.2, 1, 0.2]}
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan_of(found, capsys))
    assert keys and max(len(key.split(", ")) for key in keys) == 2
