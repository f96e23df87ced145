"""Hubs and authorities: good guides link to good sources, and good sources are linked from good guides."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import MAX_ITERATIONS, TOLERANCE, write_observed
from linkrank.sources.workspace import Workspace


def _half_round(links: DataFrame, of: str, to: str, scores: DataFrame, earlier: DataFrame | None, work: Workspace, name: str) -> tuple[DataFrame, float]:
    """Scores of one end from those of the other, divided by the root of their squares' sum, and the largest change."""
    sums = links.join(scores.select(F.col("node").alias(of), "score"), of).groupBy(F.col(to).alias("node")).agg(F.sum(F.col("links") * F.col("score")).alias("sum"))
    if earlier is not None:
        sums = sums.join(earlier.select("node", F.col("score").alias("earlier")), "node")
    table, seen = write_observed(work, sums, name, [F.sum(F.col("sum") * F.col("sum")).alias("squares")], bucket_key="node")
    score = F.col("sum") / math.sqrt(seen["squares"] or 1.0)
    change = math.inf
    if earlier is not None:
        change = table.select(F.max(F.abs(score - F.col("earlier")))).first()[0] or 0.0
    return table.select("node", score.alias("score")), change


def hubs_and_authorities(links: DataFrame, work: Workspace, tol: float = TOLERANCE, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """node, hub and authority of every id of ``links`` (src, dst, and how many ``links`` the row stands for).

    All hubs start at 1. A round sums hubs into authorities and those into hubs, and ends the
    run once no score has changed by ``tol`` or more. Both ends' links lie bucketed, so a half
    round shuffles only sums, which are partly added up before.
    """
    by_src, by_dst = work.write_bucketed(links, "by-src", "src"), work.write_bucketed(links, "by-dst", "dst")
    hubs = by_src.select(F.col("src").alias("node"), F.lit(1.0).alias("score")).distinct()
    authorities, earlier = None, None
    for k in range(1, max_iter + 1):
        authorities, moved = _half_round(by_src, "src", "dst", hubs, authorities, work, f"authorities-{k}")
        hubs, also_moved = _half_round(by_dst, "dst", "src", authorities, earlier, work, f"hubs-{k}")
        earlier = hubs
        if k > 2:
            work.drop(f"authorities-{k - 2}")
            work.drop(f"hubs-{k - 2}")
        if max(moved, also_moved) < tol:
            break
    if authorities is None:
        authorities = hubs
    both = hubs.select("node", F.col("score").alias("hub")).join(authorities.select("node", F.col("score").alias("authority")), "node", "full_outer")
    return both.na.fill(0.0, ["hub", "authority"])
