"""Bring saved ranks up to date with new links, by passing on only what changed.

Ranks times the number of nodes, called scores here, solve ``s = (1 - d) + d * A s``, where
``A`` splits a score over a node's links. Node counts don't occur in it, so scores stay right
wherever no link changed. New links change what their sources send. The difference, at the
targets of those sources, is what the old scores miss. It is added to them and passed on
along links, times ``d``, until no node misses more than a small part of ``1 - d``. As every
score is at least that, the relative error of each rank is bounded, too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import clean_edges, edge_heads, has_endpoints, trimmed
from linkrank.operators.rank import DAMPING, RankGraph, graph_shares, write_observed
from linkrank.plans.ranking import prepare_edge_rows, rank_edge_table
from linkrank.sources.workspace import Workspace

#: Largest relative error of a rank; an updated one has that of the saved ranks besides.
PRECISION = 3e-7
#: Times that changes are passed on between two written tables.
STEPS = 3


def _passed_on(state: DataFrame, graph: RankGraph, loops: DataFrame, large: Column, damping: float) -> DataFrame:
    """The state (node, missed, added) after every node that misses much added it to its score and sent it on.

    What a node would send itself over and over is a geometric series, so it is added at once.
    """
    looped = state.join(loops, "node", "left").withColumn("loop", F.coalesce("loop", F.lit(0.0)))
    whole = F.col("missed") / (1.0 - damping * F.col("loop"))
    kept = looped.select("node", F.when(large, 0.0).otherwise(F.col("missed")).alias("missed"), (F.col("added") + F.when(large, whole).otherwise(0.0)).alias("added"))
    sent = graph_shares(graph, looped.where(large).select("node", (whole * (1.0 - F.col("loop"))).alias("rank")))
    both = kept.union(sent.select("dst", damping * F.col("share"), F.lit(0.0)))
    return both.groupBy("node").agg(F.sum("missed").alias("missed"), F.sum("added").alias("added"))


def update_ranks(
    saved: DataFrame, edges: DataFrame, catalog: DataFrame, since: datetime, work: Workspace, damping: float = DAMPING, precision: float = PRECISION
) -> tuple[DataFrame, list[int]]:
    """node, earlier_rank and rank of every id of the current graph, and how many nodes had to pass something on at each written table.

    ``saved`` has node and rank of the graph before ``since``: the links discovered and the
    catalog nodes first seen until then. Ids that it lacks had rank 0. The records are cleaned
    and counted once; after that a round reads links of nodes that still miss something.
    """
    old = F.col("discovered_at") < F.lit(since)
    pairs = clean_edges(edges).groupBy("src", "dst").agg(F.count_if(old).alias("before"), F.count(F.lit(1)).alias("links"))
    pairs = work.write_plain(pairs, "pairs")
    sources = pairs.groupBy("src").agg(F.sum("before").alias("n_before"), F.sum("links").alias("n_links"))
    sources = work.write_plain(sources, "sources")

    listed = catalog.where("node is not null").select("node", (F.col("first_seen") < F.lit(since)).alias("old"))
    heads = listed.union(sources.select("src", F.col("n_before") > 0)).groupBy("node").agg(F.max("old").alias("old"))
    counts = heads.agg(F.count_if("old").alias("before"), F.count(F.lit(1)).alias("now")).first()
    scored = saved.select("node", (F.col("rank") * counts["before"]).alias("score"))

    ids = heads.select("node").union(pairs.select("dst")).distinct()
    fresh = ids.join(saved.select("node"), "node", "left_anti").join(sources.select(F.col("src").alias("node"), "n_links"), "node", "left")
    guess = F.when(F.col("n_links").isNull(), 1.0 - damping).otherwise(1.0)  # 1 is right where new nodes link only each other
    fresh = work.write_plain(fresh.select("node", guess.alias("score")), "fresh")
    started = scored.union(fresh)

    changed = sources.where("n_before <> n_links").join(started.withColumnRenamed("node", "src"), "src")
    changed = work.write_plain(changed, "changed")
    share = F.col("links") / F.col("n_links") - F.coalesce(F.try_divide("before", "n_before"), F.lit(0.0))
    missed = pairs.join(changed, "src").select(F.col("dst").alias("node"), (damping * F.col("score") * share).alias("missed"))
    missed = missed.union(fresh.select("node", 1.0 - damping - F.col("score")))

    loops = pairs.where("src = dst").join(sources, "src").select(F.col("src").alias("node"), (F.col("links") / F.col("n_links")).alias("loop"))
    loops = work.write_bucketed(loops, "loops", "node")
    graph = prepare_edge_rows(work, pairs.where("src <> dst").select("src", "dst", "links"))
    large = F.abs("missed") > precision * (1.0 - damping)
    state = missed.groupBy("node").agg(F.sum("missed").alias("missed")).withColumn("added", F.lit(0.0))
    rounds = []
    while True:
        name = f"state-{len(rounds)}"
        state, seen = write_observed(work, state, name, [F.count_if(large).alias("n")], bucket_key="node")
        if rounds:
            work.drop(f"state-{len(rounds) - 1}")
        if not seen["n"]:
            break
        rounds.append(int(seen["n"]))
        for _ in range(STEPS):
            state = _passed_on(state, graph, loops, large, damping)

    total = scored.select("node", "score", F.col("score").alias("earlier"))
    total = total.union(fresh.select("node", "score", F.lit(0.0))).union(state.select("node", F.col("added") + F.col("missed"), F.lit(0.0)))
    total = total.groupBy("node").agg(F.sum("score").alias("score"), F.sum("earlier").alias("earlier"))
    earlier = F.col("earlier") / max(counts["before"], 1)
    return total.select("node", earlier.alias("earlier_rank"), (F.col("score") / max(counts["now"], 1)).alias("rank")), rounds


def precise_ranks(edges: DataFrame, catalog: DataFrame, precision: float = PRECISION) -> DataFrame:
    """node and rank of the whole graph, each within a relative error of ``precision``; no rows for a graph without nodes."""
    spark = edges.sparkSession
    n = edge_heads(trimmed(edges).where(has_endpoints()), catalog).count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    return rank_edge_table(spark, edges, catalog, tol=precision * (1.0 - DAMPING) / n).ranks.select("node", "rank")
