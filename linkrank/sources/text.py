"""Adjacency and rank-state text: parsing of line columns and scans of text files.

Adjacency text holds one node per line, ``node n1 n2 ...``.  Rank-state text
holds ``node rank n1 n2 ...``, the form a ranking run saves and resumes from.
Both are parsed with built-in expressions, so the scan stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.parse import line_tokens, neighbors_of, node_of, rank_text_to_double


def parse_adjacency(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: the ``keep`` columns, then node and neighbors (links in line order)."""
    tokens = line_tokens(value)
    return lines.select(
        *keep,
        node_of(tokens).alias("node"),
        neighbors_of(tokens).alias("neighbors"),
    )


def parse_rank_state(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per state line: the ``keep`` columns, node, rank (null if unparsable), neighbors.

    ``n_tokens`` tells a line without a rank text (fewer than two tokens) from one
    whose rank text is not a number.
    """
    tokens = line_tokens(value)
    return lines.select(
        *keep,
        node_of(tokens).alias("node"),
        rank_text_to_double(F.try_element_at(tokens, F.lit(2))).alias("rank"),
        neighbors_of(tokens, skip=2).alias("neighbors"),
        F.size(tokens).alias("n_tokens"),
    )


# Lines end at a line feed only: a carriage return is part of the id it touches.
LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines (column ``value``) of a file, a folder or a glob."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Scan adjacency text files (a file, a folder or a glob) into node and neighbors rows."""
    return parse_adjacency(read_lines(spark, path))


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Scan rank-state text files into node, rank and neighbors rows."""
    return parse_rank_state(read_lines(spark, path)).drop("n_tokens")
