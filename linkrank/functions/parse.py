"""Parsing of adjacency and rank-state text as built-in column expressions.

A line is split on single spaces after its trailing spaces are dropped, so
doubled spaces give an empty id, a blank line gives the node ``''`` with no
links, and tabs or carriage returns stay part of the ids they touch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as printed by Java, Python or by hand: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def line_tokens(value: Column | str) -> Column:
    """Tokens of a line: trailing spaces dropped, then split on each single space."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(col), " ")


def node_of(tokens: Column) -> Column:
    """The first token of a line, the node that heads it."""
    return tokens.getItem(0)


def neighbors_of(tokens: Column, skip: int = 1) -> Column:
    """The tokens after the first ``skip`` ones, in line order; empty when there are none."""
    return F.slice(tokens, skip + 1, F.greatest(F.size(tokens) - skip, F.lit(0)))


def rank_text_to_double(text: Column) -> Column:
    """The value of a rank text, or null when it is missing or not a finite decimal number."""
    as_double = text.try_cast("double")
    ok = text.isNotNull() & text.rlike(DECIMAL_PATTERN)
    finite = ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(ok & finite, as_double)
