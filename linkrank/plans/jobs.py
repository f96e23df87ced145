"""Jobs over a folder of crawl tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``link_lines``, ``link_edges``, ``rank_state`` and
``node_catalog`` as Parquet.  Jobs that write output put it in a fresh folder
under the session's ``spark.checkpoint.dir``; the returned DataFrame reads what
was written where the job's result is its output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx
from linkrank.operators.audit import audit_lines
from linkrank.operators import edges as e
from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators import state as st
from linkrank.operators import walks
from linkrank.operators.explain import explain_ranks as explain
from linkrank.plans import pipeline, publish, ranking
from linkrank.plans.export import export_adjacency
from linkrank.plans.resume import resume
from linkrank.plans.tables_merge import merge_edges, upsert_latest_lines
from linkrank.sources import sinks, tables
from linkrank.sources.text import parse_adjacency, parse_rank_state
from linkrank.sources.text import read_rank_state as read_state
from linkrank.sources.workspace import Workspace

# Ranks of a past graph are taken at this moment (links discovered strictly before it).
AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _adjacency(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return parse_adjacency(tables.link_lines(spark, data_dir), keep=keep)


def _out(spark: SparkSession, label: str) -> str:
    return Workspace(spark, label).path("out")


# Scans and per-line operators -------------------------------------------------


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines as (node, neighbors), one row per line."""
    return _adjacency(spark, data_dir)


def ingest_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed adjacency table (one row per line) and return it."""
    adj = g.out_degrees(_adjacency(spark, data_dir, keep=("line_id", "file_name", "line_no")))
    path = _out(spark, "adjacency")
    adj.write.parquet(path)
    return spark.read.parquet(path)


def read_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved state lines as (line_id, node, rank, neighbors); rank is null when unparsable."""
    return parse_rank_state(tables.rank_state(spark, data_dir), keep=("line_id",)).drop("n_tokens")


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, node and the line's link count."""
    return g.out_degrees(_adjacency(spark, data_dir, keep=("line_id",))).select("line_id", "node", "out_degree")


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link token: line_id, position, src, dst, out_degree."""
    return g.edge_list(_adjacency(spark, data_dir, keep=("line_id",)), keep=("line_id",))


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of adjacency lines."""
    return g.node_count(_adjacency(spark, data_dir))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge total and max, true min and mean out-degree over all lines."""
    return g.degree_stats(_adjacency(spark, data_dir))


def degree_stats_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degree summary with the minimum capped at one, as the original reports it."""
    return g.degree_stats(_adjacency(spark, data_dir), clamp_min=True)


def dedupe_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One kept line per node, the least list."""
    return g.dedupe_nodes(_adjacency(spark, data_dir))


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct id heading a line or named as a link."""
    return g.vertices(_adjacency(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines per out-degree."""
    return g.degree_histogram(_adjacency(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links arriving at each id over the kept lines."""
    return g.in_degrees(g.dedupe_nodes(_adjacency(spark, data_dir)))


def target_only_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids linked to but heading no line, with their number of link tokens."""
    return g.target_only_nodes(_adjacency(spark, data_dir))


def dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose kept line has no links."""
    return g.dangling_nodes(g.dedupe_nodes(_adjacency(spark, data_dir)))


def repeated_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes heading several lines, with line and distinct-list counts."""
    return g.repeated_heads(_adjacency(spark, data_dir))


def link_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of self-links, repeated links, empty ids and blank lines."""
    return g.link_quality_summary(_adjacency(spark, data_dir))


def graph_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count and degree summary in one row; writes the count and degree reports."""
    adj = _adjacency(spark, data_dir)
    summary = g.graph_summary(adj)
    out = _out(spark, "summary")
    sinks.write_count_report(summary.select("n_nodes"), f"{out}/n")
    sinks.write_degree_report(g.degree_stats(adj), f"{out}/degrees")
    return summary


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids only in the catalog or only in the adjacency text."""
    return g.catalog_coverage(tables.node_catalog(spark, data_dir), _adjacency(spark, data_dir))


def audit_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose spacing or characters make the parse surprising; also written to a quarantine table."""
    flagged = audit_lines(tables.link_lines(spark, data_dir))
    path = _out(spark, "line-audit")
    flagged.write.parquet(path)
    return spark.read.parquet(path)


def upsert_adjacency_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest line per node, upserted into an adjacency table keyed by node."""
    adj = _adjacency(spark, data_dir, keep=("line_id", "file_name", "line_no"))
    return upsert_latest_lines(spark, _out(spark, "latest-lines"), adj)


# First-iteration operators ----------------------------------------------------


def _first_step_inputs(spark: SparkSession, data_dir: str):
    adj = _adjacency(spark, data_dir)
    n = ranking.count_lines(adj)
    if n == 0:
        raise ValueError("the adjacency input has no lines")
    return adj, g.dedupe_nodes(adj), n


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rank 1/N for every node heading a line."""
    _, kept, n = _first_step_inputs(spark, data_dir)
    return r.init_ranks(kept, n)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting rank of each node split over the links of its kept line."""
    _, kept, n = _first_step_inputs(spark, data_dir)
    return r.contributions(kept, r.init_ranks(kept, n))


def inbound_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares received by each id in the first iteration."""
    _, kept, n = _first_step_inputs(spark, data_dir)
    return r.inbound_rank(r.contributions(kept, r.init_ranks(kept, n)))


def _first_step(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = _adjacency(spark, data_dir)
    return ranking.rank_lines(spark, adj, stop="fixed", max_iter=1).ranks


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One iteration from the starting ranks: node, rank and prev_rank."""
    return _first_step(spark, data_dir).select("node", "rank", "prev_rank")


def rank_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each node moved in the first iteration, and whether that is under the tolerance."""
    return r.rank_deltas(_first_step(spark, data_dir))


# Ranking runs -----------------------------------------------------------------


def _run(spark: SparkSession, data_dir: str, stop: str, max_iter: int = r.MAX_ITERATIONS) -> r.RankResult:
    return ranking.rank_lines(spark, _adjacency(spark, data_dir), stop=stop, max_iter=max_iter)


def _with_iteration(result: r.RankResult, name: str = "iteration") -> DataFrame:
    return result.ranks.select("node", "rank", F.lit(result.iterations).cast("int").alias(name))


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks once every node has settled, with the iteration count."""
    return _with_iteration(_run(spark, data_dir, "converged"))


def rank_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks under the original stop rule (settled count repeats), with the iteration count."""
    return _with_iteration(_run(spark, data_dir, "plateau"))


def rank_fixed_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after exactly three iterations."""
    return _run(spark, data_dir, "fixed", 3).ranks.select("node", "rank")


def converged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled and ranked rows per iteration over three iterations."""
    result = _run(spark, data_dir, "fixed", 3)
    return result.trace_frame(spark).select("iteration", "n_converged", "n_rows")


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration of the converging run: settled nodes, rows and total rank."""
    return _run(spark, data_dir, "converged").trace_frame(spark)


def plateau_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration under the original stop rule: the settled counts."""
    return _run(spark, data_dir, "plateau").trace_frame(spark).select("iteration", "n_converged")


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes by rank after three iterations, with positions."""
    return r.sort_ranks(_run(spark, data_dir, "fixed", 3).ranks)


def top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest converged ranks, ties by node."""
    return r.top_ranks(_run(spark, data_dir, "converged").ranks, 10)


def top_ranks_extra_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest converged ranks plus an eleventh row tying the tenth."""
    return r.top_ranks(_run(spark, data_dir, "converged").ranks, 10, extra_tie=True)


def write_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every node's rank after three iterations with its kept links; returns what reads back."""
    result = _run(spark, data_dir, "fixed", 3)
    path = _out(spark, "state")
    sinks.write_rank_state(result.ranks, result.kept, path)
    return read_state(spark, path)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node-count, degree and top-ten reports as rows; each is also written as text."""
    adj = _adjacency(spark, data_dir)
    result = ranking.rank_lines(spark, adj)
    top = r.top_ranks(result.ranks, 10)
    return sinks.write_reports(g.node_count(adj), g.degree_stats(adj), top, _out(spark, "reports"))


def rank_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over adjacency text; returns every node's final rank."""
    run = pipeline.run_lines(spark, _adjacency(spark, data_dir), _out(spark, "run"))
    return run.ranks


def rank_link_lines_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run with the original's choices; returns ranks and the iteration count."""
    run = pipeline.run_lines(spark, _adjacency(spark, data_dir), _out(spark, "run-compat"), compat=True)
    return run.ranks.select("node", "rank", F.lit(run.iterations).cast("int").alias("iteration"))


def rank_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total converged rank per catalog host (lower-cased; null for ids without one)."""
    ranks = _run(spark, data_dir, "converged").ranks
    return host_rank_share(ranks, tables.node_catalog(spark, data_dir))


def host_rank_share(ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum ranks by host: an id's host is its least non-null lower-cased catalog host."""
    hosts = e.node_hosts(catalog)
    return (
        ranks.join(hosts, "node", "left")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("nodes"), F.sum("rank").alias("rank_sum"))
    )


def explain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ranks with what comes from a node's own host, from elsewhere and from its strongest linking node."""
    result = _run(spark, data_dir, "converged")
    return explain(result.ranks, result.kept, e.node_hosts(tables.node_catalog(spark, data_dir)))


def repair_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adjacency text anew with clean spacing; blank lines and comments are set aside."""
    return publish.repair_lines(tables.link_lines(spark, data_dir), _out(spark, "repaired"))


# Edge table -------------------------------------------------------------------


def _clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.clean_edges(tables.link_edges(spark, data_dir))


def from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows from the cleaned edge table and the catalog."""
    return e.from_edges(_clean_edges(spark, data_dir), tables.node_catalog(spark, data_dir))


def export_adjacency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table as adjacency text; ids with spaces, tabs or line breaks are set aside."""
    clean = _clean_edges(spark, data_dir)
    catalog = tables.node_catalog(spark, data_dir)
    return export_adjacency(spark, clean, catalog, _out(spark, "export"))


def host_link_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept links between catalog hosts: src_host, dst_host, links."""
    return e.host_link_flow(_clean_edges(spark, data_dir), tables.node_catalog(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most linked-to ids of the edge table."""
    return e.top_in_degree(_clean_edges(spark, data_dir))


def edge_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, degree summary and dropped records of the edge table."""
    return e.edge_table_summary(tables.link_edges(spark, data_dir), tables.node_catalog(spark, data_dir))


def rank_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the edge table and catalog; returns every node's final rank."""
    run = pipeline.run_edges(
        spark, tables.link_edges(spark, data_dir), tables.node_catalog(spark, data_dir), _out(spark, "edge-run")
    )
    return run.ranks


def rank_link_edges_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest converged ranks over the edge table."""
    edges, catalog = tables.link_edges(spark, data_dir), tables.node_catalog(spark, data_dir)
    return r.top_ranks(ranking.rank_edge_table(spark, edges, catalog).ranks, 10)


def rank_edges_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Ranks of the graph as it stood at ``as_of``: links discovered and nodes first seen before it."""
    moment = F.lit(as_of)
    edges = tables.link_edges(spark, data_dir).where(F.col("discovered_at") < moment)
    catalog = tables.node_catalog(spark, data_dir).where(F.col("first_seen") < moment)
    return ranking.rank_edge_table(spark, edges, catalog).ranks.select("node", "rank")


def _edge_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.link_edges(spark, data_dir), tables.node_catalog(spark, data_dir)


def rank_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ranks of whole hosts by the links between their nodes; also written as a table."""
    ranks = ranking.rank_host_graph(spark, *_edge_tables(spark, data_dir)).ranks
    path = _out(spark, "host-ranks")
    ranks.select(F.col("node").alias("host"), "rank").write.parquet(path)
    return spark.read.parquet(path)


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The island of every id: the ids that links join to it, named by the least of them, and their number."""
    return publish.write_islands(*_edge_tables(spark, data_dir), _out(spark, "islands"))


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every linked-to id, who links to it, how often, since when and when last."""
    return publish.write_backlinks(tables.link_edges(spark, data_dir), _out(spark, "backlinks"))


def export_numbered_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph with numbers in place of ids, as graph tools load it."""
    return publish.write_numbered_graph(*_edge_tables(spark, data_dir), _out(spark, "numbered"))


def refresh_node_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node catalog with the linking nodes that it lacked, one row per node."""
    edges, catalog = _edge_tables(spark, data_dir)
    return publish.refresh_catalog(catalog, edges, _out(spark, "catalog"))


def merge_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records into an edge table keyed by edge_id."""
    return merge_edges(spark, _out(spark, "edge-table"), tables.link_edges(spark, data_dir))


# Saved states -----------------------------------------------------------------


def audit_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable and conflicting state lines, also written to a quarantine table."""
    problems = st.audit_state(tables.rank_state(spark, data_dir))
    path = _out(spark, "state-audit")
    problems.write.parquet(path)
    return spark.read.parquet(path)


def top_ten_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest saved ranks; also written as a node and rank report."""
    top = r.top_ranks(st.kept_state(tables.rank_state(spark, data_dir)), 10)
    sinks.write_lines(
        top.selectExpr("concat_ws('\t', node, cast(rank as string)) AS line"), "line", _out(spark, "state-top")
    )
    return top


def step_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One iteration from the saved state: node, saved_rank and new_rank."""
    n = ranking.count_lines(_adjacency(spark, data_dir))
    result = ranking.rank_from_state(spark, st.kept_state(tables.rank_state(spark, data_dir)), n, stop="fixed", max_iter=1)
    return result.ranks.select("node", F.col("prev_rank").alias("saved_rank"), F.col("rank").alias("new_rank"))


def resume_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue from the saved state until every rank settles; writes the new state."""
    n = ranking.count_lines(_adjacency(spark, data_dir))
    return resume(spark, tables.rank_state(spark, data_dir), n, _out(spark, "resume"))


def rank_changes_since_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rank against converged rank for every id in either, and the change."""
    final = _run(spark, data_dir, "converged").ranks.select("node", F.col("rank").alias("final_rank"))
    saved = st.kept_state(tables.rank_state(spark, data_dir)).select("node", F.col("rank").alias("saved_rank"))
    both = saved.join(final, "node", "full_outer")
    return both.select(
        "node",
        F.coalesce("saved_rank", F.lit(0.0)).alias("saved_rank"),
        F.coalesce("final_rank", F.lit(0.0)).alias("final_rank"),
    ).withColumn("change", F.col("final_rank") - F.col("saved_rank"))


# Approximate answers ----------------------------------------------------------


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct ids (heads and link targets)."""
    return approx.approx_distinct_ids(_adjacency(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate out-degree percentiles 50, 90, 99 and 99.9 over all lines."""
    return approx.degree_quantiles(_adjacency(spark, data_dir))


def approx_hub_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets receiving at least one percent of all kept links, with their counts."""
    return approx.hub_targets(_clean_edges(spark, data_dir))


def approx_ranks_by_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ranks estimated from random walks started at every ranked id."""
    adj = _adjacency(spark, data_dir)
    return walks.ranks_by_walks(spark, adj)
