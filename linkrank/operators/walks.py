"""Rank estimates from random walks instead of iterating to convergence.

``walks_per_node`` walkers start at every ranked id.  At each step a walker
on a node with links follows one of them with probability ``damping`` and
stops otherwise; on a node without links it stops.  The expected number of
visits to ``v`` over all walks is ``walks_per_node`` times the converged
rank of ``v`` divided by ``(1 - damping) / N``, so visit counts scaled by
that factor estimate the converged ranks.

Walkers are never rows: a step carries a count per node.  Each link of a
node with ``c`` walkers receives ``Binomial(c, damping / deg)`` of them,
drawn in Arrow batches over link rows.  The links are the ranking's own
bucketed layout, with hot sources split off, so a node with very many links
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.sources.workspace import Workspace, delete_path

WALKS_PER_NODE = 16


def _move(damping: float, seed: int, step: int):
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        rng = np.random.default_rng([seed, step, part])
        for batch in batches:
            walkers = batch["walkers"].to_numpy(dtype=np.int64)
            prob = damping / batch["out_degree"].to_numpy(dtype=np.float64)
            moved = rng.binomial(walkers, prob)
            keep = moved > 0
            yield pd.DataFrame({"dst": batch["dst"].to_numpy()[keep], "walkers": moved[keep]})

    return move


def ranks_by_walks(
    spark: SparkSession,
    adj: DataFrame,
    walks_per_node: int = WALKS_PER_NODE,
    damping: float = r.DAMPING,
    seed: int = 7,
    hot_degree: int | None = None,
) -> DataFrame:
    """Estimated converged ranks of parsed adjacency lines: node, rank, visits."""
    ws = Workspace(spark, "walks")
    kept, n, n_edges, max_degree = r.write_kept_lines(ws, adj)
    if n == 0:
        delete_path(spark, ws.root)
        raise ValueError("cannot rank an empty adjacency input")
    graph = r.prepare_graph(ws, g.edge_list(kept).select("src", "dst", "out_degree"), n_edges, hot_degree, max_degree)
    ids = r.initial_state(kept.select("node"), r.graph_targets(graph), n).select("node")
    walkers = ws.write_bucketed(
        ids.select("node", F.lit(walks_per_node).cast("long").alias("walkers")).repartition(ws.buckets, "node"),
        "walkers_0",
        "node",
    )
    names = ["walkers_0"]
    step = 0
    schema = "dst string, walkers long"
    while True:
        step += 1
        links = _links_with_walkers(graph, walkers)
        moved = links.mapInPandas(_move(damping, seed, step), schema)
        arrived = moved.groupBy(F.col("dst").alias("node")).agg(F.sum("walkers").cast("long").alias("walkers"))
        observation = Observation(f"walkers_{ws.token}_{step}")
        walkers = ws.write_bucketed(
            arrived.observe(observation, F.coalesce(F.sum("walkers"), F.lit(0)).alias("alive")), f"walkers_{step}", "node"
        )
        names.append(f"walkers_{step}")
        if int(observation.get.get("alive") or 0) == 0:
            break
    # Each step's table records where the walkers were; together they are the visits.
    ws.release(keep=tuple(names))
    visits = spark.read.parquet(*[ws.path(name) for name in names]).groupBy("node").agg(
        F.sum("walkers").alias("visits")
    )
    scale = (1.0 - damping) / (n * walks_per_node)
    return visits.select("node", (F.col("visits") * F.lit(scale)).alias("rank"), F.col("visits").cast("long"))


def _links_with_walkers(graph: r.RankGraph, walkers: DataFrame) -> DataFrame:
    """(dst, walkers at the source, out_degree) for every link whose source holds walkers."""
    normal = graph.edges.join(walkers.hint("shuffle_hash"), graph.edges.src == walkers.node).select(
        "dst", "walkers", "out_degree"
    )
    if graph.hot_edges is None:
        return normal
    # Hot sources number at most n_edges / hot_degree: a bounded broadcast.
    hot_walkers = walkers.join(F.broadcast(graph.hot_nodes), "node", "left_semi").select(
        F.col("node").alias("hot_src"), "walkers"
    )
    hot = graph.hot_edges.join(F.broadcast(hot_walkers), F.col("src") == F.col("hot_src")).select(
        "dst", "walkers", "out_degree"
    )
    return normal.unionByName(hot)
