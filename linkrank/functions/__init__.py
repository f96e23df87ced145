"""Column expressions shared by the operators."""

from linkrank.functions.parse import (
    line_tokens,
    node_of,
    neighbors_of,
    rank_text_to_double,
)

__all__ = ["line_tokens", "node_of", "neighbors_of", "rank_text_to_double"]
