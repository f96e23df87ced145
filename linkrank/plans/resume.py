"""Restart of a stopped ranking run from its saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import state as st
from linkrank.plans.ranking import rank_from_state
from linkrank.sources.sinks import write_rank_state


def resume(
    spark: SparkSession,
    state_lines: DataFrame,
    n: int,
    out: str,
    mode: str = "errorifexists",
    hot_degree: int | None = None,
) -> DataFrame:
    """Continue from saved state lines (line_id, value) until every rank settles.

    Unusable lines go to ``out/quarantine``; the new state is written to
    ``out/state`` in the same text form, so a later restart can read it.
    Returns node, rank and iterations.
    """
    parsed = st.parsed_state(state_lines)
    parsed.where(~F.col("usable")).select("line_id", "value").write.mode(mode).parquet(f"{out}/quarantine")
    result = rank_from_state(spark, st.kept_state(state_lines), n, hot_degree=hot_degree)
    write_rank_state(result.ranks, result.kept, f"{out}/state", mode)
    return result.ranks.select("node", "rank", F.lit(result.iterations).cast("int").alias("iterations"))
