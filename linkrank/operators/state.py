"""Saved rank states: validation, one line per node, and steps from a saved state.

A saved state is text, ``node rank n1 n2 ...``.  A line is unusable when it has
fewer than two tokens or its rank is not a finite decimal number.  When a node
has several usable lines, the least line text is kept, so restarts repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.text import parse_rank_state


def parsed_state(state_lines: DataFrame) -> DataFrame:
    """line_id, value, node, rank (null if unusable), neighbors, usable."""
    parsed = parse_rank_state(state_lines, keep=("line_id", "value"))
    usable = (F.col("n_tokens") >= 2) & F.col("rank").isNotNull()
    return parsed.select("line_id", "value", "node", "rank", "neighbors", usable.alias("usable"))


def kept_state(state_lines: DataFrame) -> DataFrame:
    """One usable line per node (the least text): node, rank, neighbors.

    ``min`` over (value, rank, neighbors) compares the text first; it is
    combined map-side, so a node with very many lines is reduced before the
    shuffle.
    """
    usable = parsed_state(state_lines).where("usable")
    best = usable.groupBy("node").agg(F.min(F.struct("value", "rank", "neighbors")).alias("best"))
    return best.select("node", "best.rank", "best.neighbors")


def audit_state(state_lines: DataFrame) -> DataFrame:
    """Problem lines: line_id, node, problem ('bad_rank' or 'conflict').

    A usable line conflicts when another line for its node has different text;
    exact repeats are fine.  Counting distinct texts per node is one
    aggregation, joined back on node.
    """
    parsed = parsed_state(state_lines)
    bad = parsed.where(~F.col("usable")).select("line_id", "node", F.lit("bad_rank").alias("problem"))
    usable = parsed.where("usable")
    texts = parsed.groupBy("node").agg(F.count_distinct("value").alias("n_texts"))
    conflict = (
        usable.join(texts.where(F.col("n_texts") > 1), "node")
        .select("line_id", "node", F.lit("conflict").alias("problem"))
    )
    return bad.unionByName(conflict)
