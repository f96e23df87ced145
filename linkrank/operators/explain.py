"""Where a node's rank comes from: its own host, elsewhere, and its strongest linking node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING


def _targets(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, out_degree, dst and times: one row for every distinct link of a line and how often it is there.

    A line's links are put in order, so equal ones stand together and no table of all links is needed to count them.
    """
    ordered = lines.where(F.size("neighbors") > 0).select(*keep, F.sort_array("neighbors").alias("links"))
    first = F.expr("filter(sequence(0, size(links) - 1), i -> i = 0 or links[i] <> get(links, i - 1))")
    runs = F.expr("transform(first, (i, k) -> struct(links[i] as dst, coalesce(get(first, k + 1), size(links)) - i as times))")
    found = ordered.withColumn("first", first).select(*keep, F.size("links").alias("out_degree"), F.explode(runs).alias("run"))
    return found.select(*keep, "out_degree", "run.dst", "run.times")


def explain_ranks(ranks: DataFrame, kept: DataFrame, hosts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Split the last iteration's inbound rank: node, rank, same_host, elsewhere, linking_ids, largest.

    ``ranks`` (node, rank, prev_rank) and ``kept`` (node, neighbors; one row a node) come from a ranking run,
    ``hosts`` (node, host) has one row per node. What a node passes to itself counts as its own
    host's; a node without a host shares it with no other. Shares are summed per linking host
    before the target's host is looked up, so that join gets a row for each host that links to
    a hub, not one for each link.
    """
    sources = kept.select("node", "neighbors").join(ranks.select("node", "prev_rank"), "node").join(hosts, "node", "left")
    links = _targets(sources, keep=("node", "host", "prev_rank"))
    passed = F.lit(damping) * F.col("prev_rank") / F.col("out_degree") * F.col("times")
    by_source = links.select("dst", "host", passed.alias("passed"), (F.col("node") == F.col("dst")).alias("own_link"))
    own = F.col("own_link")
    by_host = by_source.groupBy("dst", "host").agg(
        F.sum(F.when(own, F.col("passed")).otherwise(0.0)).alias("own"),
        F.sum(F.when(own, F.lit(0.0)).otherwise(F.col("passed"))).alias("others"),
        F.count(F.lit(1)).alias("ids"),
        F.max("passed").alias("most"),
    )
    joined = by_host.join(hosts.select(F.col("node").alias("dst"), F.col("host").alias("dst_host")), "dst", "left")
    near = F.coalesce(F.col("host") == F.col("dst_host"), F.lit(False))
    inbound = joined.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("own") + F.when(near, F.col("others")).otherwise(0.0)).alias("same_host"),
        F.sum(F.when(near, F.lit(0.0)).otherwise(F.col("others"))).alias("elsewhere"),
        F.sum("ids").alias("linking_ids"),
        F.max("most").alias("largest"),
    )
    return ranks.select("node", "rank").join(inbound, "node", "left").select(
        "node",
        "rank",
        F.coalesce("same_host", F.lit(0.0)).alias("same_host"),
        F.coalesce("elsewhere", F.lit(0.0)).alias("elsewhere"),
        F.coalesce("linking_ids", F.lit(0)).cast("long").alias("linking_ids"),
        F.coalesce("largest", F.lit(0.0)).alias("largest"),
    )
