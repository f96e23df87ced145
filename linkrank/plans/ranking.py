"""Ranking runs over the three graph inputs: adjacency lines, edge rows and saved rank states.

Each builder turns its input into links ``(src, dst, out_degree)`` and a
starting state covering every ranked id, then hands both to
``iterate_ranks``.  No builder gathers a node's links into one list: the loop
works on link rows only, so a node with very many links is just many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators.edges import clean_edges, edge_heads, host_link_flow, node_hosts
from linkrank.sources.workspace import Workspace, delete_path


def count_lines(adj: DataFrame) -> int:
    """N, the number of adjacency lines; one small aggregate reaches the driver."""
    return int(g.node_count(adj).first()["n_nodes"])


def rank_lines(
    spark: SparkSession,
    adj: DataFrame,
    n: int | None = None,
    damping: float = r.DAMPING,
    tol: float = r.TOLERANCE,
    stop: str = "converged",
    max_iter: int | None = r.MAX_ITERATIONS,
    hot_degree: int | None = None,
) -> r.RankResult:
    """Rank the nodes of parsed adjacency lines (node, neighbors).

    ``n`` defaults to the line count.  One line is kept per node (the least
    list); heads start at ``1/n`` and ids seen only as targets join at 0.
    """
    ws = Workspace(spark, "lines")
    kept, n_lines, n_edges, max_degree = r.write_kept_lines(ws, adj)
    if n is None:
        n = n_lines
    if n <= 0:
        delete_path(spark, ws.root)
        raise ValueError("cannot rank an empty adjacency input")
    links = g.edge_list(kept).select("src", "dst", "out_degree")
    graph = r.prepare_graph(ws, links, n_edges, hot_degree, max_degree)
    state0 = r.initial_state(kept.select("node"), r.graph_targets(graph), n)
    result = r.iterate_ranks(spark, graph, state0, n, ws, damping, tol, stop, max_iter, keep=("kept_lines",))
    result.kept = ws.scan("kept_lines")
    return result


def prepare_edge_rows(ws: Workspace, links: DataFrame, hot_degree: int | None = None) -> r.RankGraph:
    """Links (src, dst) with each source's link count, laid out for iteration.

    A column ``links``, if there is one, says how many links a row stands for. The row's
    ``out_degree`` is then the source's link count over that number.  Degrees are counted with map-side partial aggregation.  Hot sources (at
    least the hot threshold of links, so at most ``n_edges / threshold`` of
    them) are found from the degrees and split off with a broadcast join
    before the shuffle on ``src``, so that shuffle never holds a hot source.
    """
    weighted = "links" in links.columns
    n_links = F.sum("links") if weighted else F.count(F.lit(1))
    degrees, totals = r.write_observed(
        ws,
        links.groupBy("src").agg(F.count(F.lit(1)).alias("n_rows"), n_links.alias("n_links")),
        "degrees",
        [F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total"), F.coalesce(F.max("n_rows"), F.lit(0)).alias("top")],
    )
    columns = ["src", "dst", (F.col("n_links") / F.col("links") if weighted else F.col("n_links")).alias("out_degree")]
    n_edges = int(totals["total"])
    threshold = r.hot_threshold(n_edges, ws.buckets, hot_degree)
    normal_degrees = degrees.where(F.col("n_rows") < threshold)
    if int(totals["top"]) < threshold:
        normal = links.join(degrees, "src").select(*columns)
        return r.RankGraph(ws.write_bucketed(normal, "edges", "src"), None, None, n_edges, threshold)
    hot_degrees = ws.write_plain(degrees.where(F.col("n_rows") >= threshold), "hot_degrees")
    hot = F.broadcast(hot_degrees)
    hot_links = links.join(hot, "src")
    normal = links.join(hot.select("src"), "src", "left_anti").join(normal_degrees, "src")
    edges = ws.write_bucketed(normal.select(*columns), "edges", "src")
    hot_edges = ws.write_plain(hot_links.select(*columns).repartition(ws.buckets), "hot_edges")
    hot_nodes = hot_degrees.select(F.col("src").alias("node"))
    return r.RankGraph(edges, hot_edges, hot_nodes, n_edges, threshold)


def rank_edge_table(spark: SparkSession, edges: DataFrame, catalog: DataFrame, **options) -> r.RankResult:
    """Rank loaded link records with the catalog's nodes; ``options`` are those of ``rank_edge_rows``.

    The records are cleaned once, into a table that heads, degrees and links are read from.
    """
    ws = Workspace(spark, "clean")
    try:
        clean = ws.write_plain(clean_edges(edges).select("src", "dst"), "links")
        return rank_edge_rows(spark, clean, edge_heads(clean, catalog), **options)
    finally:
        ws.release()


def rank_host_graph(spark: SparkSession, edges: DataFrame, catalog: DataFrame, **options) -> r.RankResult:
    """Rank the catalog's hosts by the links between their nodes; ``options`` are those of ``rank_edge_rows``.

    Links of ids without a host don't count, those within a host do. The loop gets one row
    for each pair of linked hosts.
    """
    ws = Workspace(spark, "hosts")
    try:
        flow = host_link_flow(clean_edges(edges), catalog).where("src_host is not null and dst_host is not null")
        links = ws.write_plain(flow.select(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), "links"), "links")
        return rank_edge_rows(spark, links, node_hosts(catalog).select(F.col("host").alias("node")), **options)
    finally:
        ws.release()


def rank_edge_rows(
    spark: SparkSession,
    links: DataFrame,
    heads: DataFrame,
    damping: float = r.DAMPING,
    tol: float = r.TOLERANCE,
    stop: str = "converged",
    max_iter: int | None = r.MAX_ITERATIONS,
    hot_degree: int | None = None,
    start: DataFrame | None = None,
) -> r.RankResult:
    """Rank a graph given as link rows (src, dst; with ``links``, for so many each) and head ids (node).

    N is the number of distinct heads; every source should be among them.
    ``start`` (node, rank), when given, holds earlier ranks to start from
    instead of ``1/N``; nodes it lacks start as in a cold run.
    """
    ws = Workspace(spark, "edges")
    head_ids, counts = r.write_observed(ws, heads.select("node").distinct(), "heads", [F.count(F.lit(1)).alias("n")])
    n = int(counts["n"])
    if n <= 0:
        delete_path(spark, ws.root)
        raise ValueError("cannot rank a graph without nodes")
    graph = prepare_edge_rows(ws, links.select(*(c for c in ("src", "dst", "links") if c in links.columns)), hot_degree)
    state0 = r.initial_state(head_ids, r.graph_targets(graph), n)
    if start is not None:
        state0 = r.warm_state(state0, start)
    return r.iterate_ranks(spark, graph, state0, n, ws, damping, tol, stop, max_iter)


def rank_from_state(
    spark: SparkSession,
    state: DataFrame,
    n: int,
    damping: float = r.DAMPING,
    tol: float = r.TOLERANCE,
    stop: str = "converged",
    max_iter: int | None = r.MAX_ITERATIONS,
    hot_degree: int | None = None,
) -> r.RankResult:
    """Continue a run from saved state rows (node, rank, neighbors), one row per node.

    The saved ranks are the starting ranks; saved link targets without a row
    of their own start at 0.
    """
    if n <= 0:
        raise ValueError("cannot rank with an empty adjacency input")
    ws = Workspace(spark, "resume")
    saved, n_edges, max_degree = r.write_saved_state(ws, state)
    links = g.edge_list(saved).select("src", "dst", "out_degree")
    graph = r.prepare_graph(ws, links, n_edges, hot_degree, max_degree)
    both = saved.select("node", "rank").unionByName(
        r.graph_targets(graph).select(F.col("dst").alias("node"), F.lit(None).cast("double").alias("rank"))
    )
    # A saved node keeps its saved rank, also a negative one; a target-only id starts at 0.
    state0 = both.groupBy("node").agg(F.coalesce(F.max("rank"), F.lit(0.0)).alias("rank"))
    result = r.iterate_ranks(spark, graph, state0, n, ws, damping, tol, stop, max_iter, keep=("saved",))
    result.kept = ws.scan("saved")
    return result
