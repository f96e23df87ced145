"""Round trips through text, save-mode refusals, restarts of streams and idempotent merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkrank.operators import approx, audit
from linkrank.operators import graph as g
from linkrank.operators import state as st
from linkrank.plans import pipeline, ranking
from linkrank.plans.tables_merge import merge_edges
from linkrank.sources import sinks, tables
from linkrank.sources.text import parse_adjacency, read_adjacency, read_rank_state
from linkrank.streaming import jobs as stream_jobs

from conftest import duck, same_rows


def fresh(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"run-{prefix}-"), "out")


def adjacency(spark, text):
    return parse_adjacency(spark.createDataFrame([(line,) for line in text.split("/")], "value string"))


def test_state_round_trip_and_restart(spark):
    # Ids made up for the test, one with a carriage return and one with a tab inside.
    adj = adjacency(spark, "A B C\r/B C/C A\tx A/A\tx B")
    result = ranking.rank_lines(spark, adj, stop="fixed", max_iter=3)
    path = fresh("state")
    written = sinks.write_rank_state(result.ranks, result.kept, path)
    back = read_rank_state(spark, path)
    same_rows(back.collect(), [tuple(r) for r in written.collect()], ["node", "rank", "neighbors"], tol=0.0)
    n = adj.count()
    direct = ranking.rank_lines(spark, adj, stop="fixed", max_iter=4).ranks
    resumed = ranking.rank_from_state(spark, back, n, stop="fixed", max_iter=1).ranks
    same_rows(resumed.select("node", "rank").collect(), [tuple(r) for r in direct.select("node", "rank").collect()], ["node", "rank"], tol=1e-15)


def test_run_refuses_existing_output_and_empty_input(spark):
    adj = adjacency(spark, "A B C/B C/C A/D C")
    out = fresh("run")
    run = pipeline.run_lines(spark, adj, out, compat=True)
    assert run.iterations == 5
    assert [r["node"] for r in run.top.collect()] == ["A", "C", "B", "D"]
    n_text = spark.read.text(f"{out}/result/n").collect()
    assert [r["value"] for r in n_text] == ["4"]
    degree_text = [r["value"] for r in spark.read.text(f"{out}/result/degrees").collect()]
    assert degree_text == ["total\t5", "max\t2", "min\t1", "average\t1.25"]
    with pytest.raises(FileExistsError):
        pipeline.run_lines(spark, adj, out)
    pipeline.run_lines(spark, adj, out, mode="overwrite")
    empty = parse_adjacency(spark.createDataFrame([], "value string"))
    with pytest.raises(ValueError):
        pipeline.run_lines(spark, empty, fresh("empty"))


def test_adjacency_text_scan(spark):
    folder = tempfile.mkdtemp(prefix="run-text-")
    with open(os.path.join(folder, "part.txt"), "w", newline="") as handle:
        handle.write("A B \nA\tB\r\n\n#\n")
    rows = [(r["node"], r["neighbors"]) for r in read_adjacency(spark, folder).collect()]
    assert sorted(rows) == sorted([("A", ["B"]), ("A\tB\r", []), ("", []), ("#", [])])


def test_stream_restart_counts_nothing_twice(spark, small_dir):
    out = fresh("stream")
    first = stream_jobs.stream_ingest_link_lines(spark, small_dir, out).count()
    again = stream_jobs.stream_ingest_link_lines(spark, small_dir, out).count()
    assert first == again == tables.link_lines(spark, small_dir).count()
    summary_out = fresh("summary")
    one = stream_jobs.stream_graph_summary(spark, small_dir, summary_out).first()
    two = stream_jobs.stream_graph_summary(spark, small_dir, summary_out).first()
    assert one == two


def test_merge_is_idempotent(spark, small_dir):
    path = fresh("edges")
    records = tables.link_edges(spark, small_dir)
    merge_edges(spark, path, records)
    merged = merge_edges(spark, path, records)
    distinct_ids = records.select("edge_id").distinct().count()
    assert merged.count() == distinct_ids
    assert merged.select("edge_id").distinct().count() == distinct_ids


def test_approximate_summaries(spark, small_dir):
    adj = parse_adjacency(tables.link_lines(spark, small_dir))
    exact = g.vertices(adj).count()
    estimate = approx.approx_distinct_ids(adj).first()["approx_ids"]
    assert abs(estimate - exact) <= 0.02 * exact
    degrees = sorted(r[0] for r in adj.select(F.size("neighbors")).collect())
    m = len(degrees)
    for row in approx.degree_quantiles(adj).collect():
        # 1-based positions of the reported degree among the sorted degrees.
        positions = [i + 1 for i, d in enumerate(degrees) if d == row["out_degree"]]
        assert positions
        target = row["quantile"] * m
        # A discrete position lies within one of q * M; the sketch adds at most M / 10000.
        assert positions[0] - 1 - m / 10_000 <= target <= positions[-1] + m / 10_000


def test_hub_targets_are_exact_above_the_share(spark, small_dir):
    from linkrank.operators.edges import clean_edges

    clean = clean_edges(tables.link_edges(spark, small_dir))
    total = clean.count()
    counts = {r["dst"]: r["c"] for r in clean.groupBy("dst").agg(F.count("*").alias("c")).collect()}
    got = {r["node"]: r["in_links"] for r in approx.hub_targets(clean).collect()}
    must = {n for n, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    for node, links in got.items():
        assert counts[node] >= 0.009 * total
        assert abs(links - counts[node]) <= 0.001 * total


def test_state_audit_and_kept_lines(spark):
    # State lines made up for the test: a bad rank, a missing rank, a conflict and an exact repeat.
    lines = spark.createDataFrame(
        [(0, "A 0.5 B"), (1, "A 0.25"), (2, "B NaN"), (3, "C"), (4, "D 1e-3 A"), (5, "D 1e-3 A"), (6, "E -")],
        "line_id bigint, value string",
    )
    problems = {(r["line_id"], r["problem"]) for r in st.audit_state(lines).collect()}
    assert problems == {(0, "conflict"), (1, "conflict"), (2, "bad_rank"), (3, "bad_rank"), (6, "bad_rank")}
    kept = {r["node"]: (r["rank"], r["neighbors"]) for r in st.kept_state(lines).collect()}
    assert kept == {"A": (0.25, []), "D": (1e-3, ["A"])}


def test_line_audit_reasons(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame(
        [(0, "f", 1, "   "), (1, "f", 2, " A  B "), (2, "f", 3, "#A\tB\r"), (3, "f", 4, "A B")],
        "line_id bigint, file_name string, line_no int, value string",
    )
    got = {r["line_id"]: r["reasons"] for r in audit.audit_lines(lines).collect()}
    assert got == {
        0: ["blank"],
        1: ["leading_space", "trailing_space", "double_space"],
        2: ["tab", "carriage_return", "comment"],
    }


def test_export_reads_back_as_the_same_graph(spark, small_dir):
    from linkrank.operators.edges import clean_edges
    from linkrank.plans.export import export_adjacency

    out = fresh("export")
    clean = clean_edges(tables.link_edges(spark, small_dir))
    rows = export_adjacency(spark, clean, tables.node_catalog(spark, small_dir), out)
    back = read_adjacency(spark, f"{out}/lines")
    same_rows(back.collect(), [(r["node"], r["neighbors"]) for r in rows.collect()], ["node", "neighbors"])


def test_edge_ranking_hot_split_matches(spark, small_dir):
    from linkrank.operators.edges import clean_edges, edge_heads

    clean = clean_edges(tables.link_edges(spark, small_dir))
    heads = edge_heads(clean, tables.node_catalog(spark, small_dir))
    plain = ranking.rank_edge_rows(spark, clean, heads, stop="fixed", max_iter=3).ranks
    split = ranking.rank_edge_rows(spark, clean, heads, stop="fixed", max_iter=3, hot_degree=20).ranks
    same_rows(split.select("node", "rank").collect(), [tuple(r) for r in plain.select("node", "rank").collect()], ["node", "rank"], tol=1e-14)


def test_walk_estimate_tracks_converged_ranks(spark, small_dir):
    from linkrank.operators.walks import ranks_by_walks

    adj = parse_adjacency(tables.link_lines(spark, small_dir))
    exact = {r["node"]: r["rank"] for r in ranking.rank_lines(spark, adj).ranks.collect()}
    estimate = {r["node"]: r["rank"] for r in ranks_by_walks(spark, adj, walks_per_node=64).collect()}
    assert set(estimate) <= set(exact)
    top = sorted(exact, key=exact.get, reverse=True)[:20]
    for node in top:
        assert abs(estimate.get(node, 0.0) - exact[node]) <= 0.25 * exact[node], node
    total_error = sum(abs(estimate.get(n, 0.0) - v) for n, v in exact.items())
    assert total_error <= 0.1 * sum(exact.values())


def test_duck_views_cover_tables(small_dir):
    con = duck(small_dir)
    assert con.execute("SELECT count(*) FROM link_lines").fetchall()[0][0] > 0


def test_second_restart_gives_the_same_ranks(spark):
    from linkrank.plans.resume import resume

    # A saved state made up for the test, with one unusable line and one target-only id.
    lines = spark.createDataFrame(
        [(0, "A 0.2 B C"), (1, "B 0.1 C"), (2, "C 0.3 A X"), (3, "D oops A"), (4, "X 0.05")],
        "line_id bigint, value string",
    )
    out = fresh("resume")
    first = {r["node"]: r["rank"] for r in resume(spark, lines, 5, out).collect()}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    saved = spark.read.option("lineSep", "\n").text(f"{out}/state")
    state_lines = saved.select(F.monotonically_increasing_id().alias("line_id"), "value")
    again = resume(spark, state_lines, 5, fresh("resume-again")).collect()
    assert {r["iterations"] for r in again} == {1}
    for row in again:
        assert abs(row["rank"] - first[row["node"]]) < 1e-8


def test_a_merge_writes_few_files_a_day(spark, small_dir, tmp_path):
    records = tables.link_edges(spark, small_dir).repartition(16)
    merge_edges(spark, str(tmp_path / "edges"), records)
    days = list((tmp_path / "edges" / "batch=0").glob("day=*"))
    assert len(days) > 50 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
