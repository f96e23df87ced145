"""Approximate summaries: distinct ids, degree percentiles and hub targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Out-degree percentiles reported, and the rank accuracy asked of the sketch
# (relative error 1 / DEGREE_ACCURACY of the line count).
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DEGREE_ACCURACY = 10_000

# Targets that the sketch of hubs counts at a time; its error is about 3.5 / HUBS_TRACKED of all links.
HUBS_TRACKED = 20_000

# Relative standard deviation of the distinct-id sketch.
DISTINCT_RSD = 0.005


def approx_distinct_ids(adj: DataFrame) -> DataFrame:
    """One row: approx_ids, a HyperLogLog++ estimate of the distinct heads and link targets."""
    ids = adj.select(F.explode(F.concat(F.array("node"), "neighbors")).alias("node"))
    return ids.agg(F.approx_count_distinct("node", rsd=DISTINCT_RSD).cast("double").alias("approx_ids"))


def degree_quantiles(adj: DataFrame, quantiles: tuple[float, ...] = DEGREE_QUANTILES) -> DataFrame:
    """One row per quantile: quantile and an out-degree at that position among all lines."""
    deg = F.size("neighbors").cast("long")
    sketch = adj.agg(
        F.percentile_approx(deg, F.array(*[F.lit(q) for q in quantiles]), DEGREE_ACCURACY).alias("values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return sketch.select(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("out_degree")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(F.col("p.quantile").alias("quantile"), F.col("p.out_degree").cast("long").alias("out_degree"))


def hub_targets(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets receiving at least ``share`` of all links, with approximate link counts: node, in_links.

    One pass keeps a sketch of the most frequent targets. Its counts are never too small,
    and too large by a few ten-thousandths of all links at most, so no hub is missed.
    """
    most = 2 * int(1 / share)  # more than can have such a share
    top = F.expr(f"approx_top_k(dst, {most}, {HUBS_TRACKED})").alias("top")
    found = clean.agg(F.count(F.lit(1)).alias("total"), top).select("total", F.explode("top").alias("hub"))
    return found.where(F.col("hub.count") >= F.lit(share) * F.col("total")).select(
        F.col("hub.item").alias("node"), F.col("hub.count").alias("in_links")
    )
