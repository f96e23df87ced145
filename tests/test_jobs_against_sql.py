"""Every job with a SQL statement of its result, compared with DuckDB on the smallest tables."""

from __future__ import annotations

import pytest

from linkrank.plans import expected_sql as sql
from linkrank.plans import jobs
from linkrank.streaming import jobs as stream_jobs

from conftest import duck, same_rows

# Quick jobs: scans, per-line operators, summaries and first-iteration steps.
QUICK = [
    (jobs.read_adjacency, sql.READ_ADJACENCY),
    (jobs.ingest_link_lines, sql.INGEST_LINK_LINES),
    (jobs.read_rank_state, sql.READ_RANK_STATE),
    (jobs.out_degrees, sql.OUT_DEGREES),
    (jobs.edge_list, sql.EDGE_LIST),
    (jobs.node_count, sql.NODE_COUNT),
    (jobs.degree_stats, sql.DEGREE_STATS),
    (jobs.degree_stats_clamped, sql.DEGREE_STATS_CLAMPED),
    (jobs.dedupe_nodes, sql.DEDUPE_NODES),
    (jobs.vertices, sql.VERTICES),
    (jobs.degree_histogram, sql.DEGREE_HISTOGRAM),
    (jobs.in_degrees, sql.IN_DEGREES),
    (jobs.target_only_nodes, sql.TARGET_ONLY_NODES),
    (jobs.dangling_nodes, sql.DANGLING_NODES),
    (jobs.repeated_heads, sql.REPEATED_HEADS),
    (jobs.link_quality_summary, sql.LINK_QUALITY_SUMMARY),
    (jobs.graph_summary_job, sql.GRAPH_SUMMARY),
    (jobs.catalog_coverage, sql.CATALOG_COVERAGE),
    (jobs.audit_link_lines, sql.AUDIT_LINK_LINES),
    (jobs.upsert_adjacency_by_node, sql.UPSERT_ADJACENCY_BY_NODE),
    (jobs.init_ranks, sql.INIT_RANKS),
    (jobs.contributions, sql.CONTRIBUTIONS),
    (jobs.inbound_rank, sql.INBOUND_RANK),
    (jobs.from_edges, sql.FROM_EDGES),
    (jobs.export_adjacency_text, sql.EXPORT_ADJACENCY_TEXT),
    (jobs.top_in_degree, sql.TOP_IN_DEGREE),
    (jobs.host_link_flow, sql.HOST_LINK_FLOW),
    (jobs.edge_table_summary, sql.EDGE_TABLE_SUMMARY),
    (jobs.merge_link_edges, sql.MERGE_LINK_EDGES),
    (jobs.repair_link_lines, sql.REPAIR_LINK_LINES),
    (jobs.refresh_node_catalog, sql.REFRESH_NODE_CATALOG),
    (jobs.backlink_index, sql.BACKLINK_INDEX),
    (jobs.export_numbered_graph, sql.EXPORT_NUMBERED_GRAPH),
    (jobs.audit_rank_state, sql.AUDIT_RANK_STATE),
    (jobs.top_ten_from_state, sql.TOP_TEN_FROM_STATE),
    (stream_jobs.stream_ingest_link_lines, sql.INGEST_LINK_LINES),
    (stream_jobs.stream_graph_summary, sql.GRAPH_SUMMARY),
    (stream_jobs.stream_merge_link_edges, sql.MERGE_LINK_EDGES),
    (stream_jobs.stream_in_link_counts, sql.IN_LINK_COUNTS),
    (stream_jobs.stream_daily_links, sql.DAILY_LINKS),
]

# Iterative jobs: a few iterations each, or a converged run.
ITERATIVE = [
    (jobs.rank_step, sql.RANK_STEP),
    (jobs.rank_deltas, sql.RANK_DELTAS),
    (jobs.rank_fixed_three, sql.RANK_FIXED_THREE),
    (jobs.converged_count, sql.CONVERGED_COUNT),
    (jobs.write_rank_state, sql.WRITE_RANK_STATE),
    (jobs.step_from_state, sql.STEP_FROM_STATE),
    (jobs.rank_converged, sql.RANK_CONVERGED),
    (jobs.plateau_trace, sql.PLATEAU_TRACE),
    (jobs.top_ranks_extra_tie, sql.TOP_RANKS_EXTRA_TIE),
    (jobs.rank_link_edges_top_ten, sql.RANK_LINK_EDGES_TOP_TEN),
    (jobs.rank_edges_as_of, sql.RANK_EDGES_AS_OF),
    (jobs.rank_hosts, sql.RANK_HOSTS),
    (jobs.explain_ranks, sql.EXPLAIN_RANKS),
]


def _compare(spark, data_dir, job, statement):
    df = job(spark, data_dir)
    expected = duck(data_dir).execute(statement).fetchall()
    same_rows(df.collect(), expected, df.columns)


@pytest.mark.parametrize("job,statement", QUICK, ids=[j.__name__ for j, _ in QUICK])
def test_quick_job_matches_sql(spark, small_dir, job, statement):
    _compare(spark, small_dir, job, statement)


@pytest.mark.parametrize("job,statement", ITERATIVE, ids=[j.__name__ for j, _ in ITERATIVE])
def test_iterative_job_matches_sql(spark, small_dir, job, statement):
    _compare(spark, small_dir, job, statement)


def test_sort_positions_follow_rank_then_node(spark, small_dir):
    df = jobs.sort_ranks(spark, small_dir)
    rows = sorted(df.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    expected = duck(small_dir).execute(sql.RANK_FIXED_THREE).fetchall()
    by_node = {n: v for n, v in expected}
    for earlier, later in zip(rows, rows[1:]):
        assert earlier["rank"] >= later["rank"] - 1e-15
    for row in rows:
        assert abs(row["rank"] - by_node[row["node"]]) < 1e-12
