"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, label: str = "components") -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id that isn't its own component.

    ``links`` has two columns of comparable ids; direction, repeats and self-links
    don't matter, and a null links nothing. Large-star and small-star steps
    alternate: each hangs the neighbours of an id on the smallest of them. Both take
    minima with partial aggregation and write them before joining them back, so an id
    with very many links is split over tasks. Only the minima, one for each id, are held in
    memory then; the links pass by unsorted. Every round is a table in ``work``; only the
    last one, which the result reads, stays.
    """
    left, right = links.columns
    high, low = F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    edges = work.write_plain(links.na.drop().select(high, low).where("high <> low").distinct(), f"{label}-0")
    step = 0
    while True:
        step += 1
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other"))
        both = both.union(edges.select("low", "high"))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        least = work.write_plain(least, f"{label}-{step}-large")
        hung = both.where("other > id").join(least.hint("shuffle_hash"), "id").select(F.col("other").alias("high"), F.col("least").alias("low"))
        edges = work.write_plain(hung.distinct(), f"{label}-{step}-hung")
        work.drop(f"{label}-{step}-large")
        work.drop(f"{label}-{step - 1}")

        least = work.write_plain(edges.groupBy("high").agg(F.min("low").alias("least")), f"{label}-{step}-small")
        joined = edges.join(least.hint("shuffle_hash"), "high")
        hung = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = work.write_plain(hung.union(least).distinct(), f"{label}-{step}")
        work.drop(f"{label}-{step}-small")
        work.drop(f"{label}-{step}-hung")
        once = edges.count() == edges.select("high").distinct().count()
        centres = edges.select(F.col("low").alias("high")).distinct()
        if once and edges.join(centres, "high", "left_semi").isEmpty():  # every link leads to a centre
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
