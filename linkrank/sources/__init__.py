"""Scans and sinks: the crawl tables, adjacency and rank-state text, reports."""

from linkrank.sources.tables import load_table, link_lines, link_edges, node_catalog, rank_state
from linkrank.sources.text import (
    parse_adjacency,
    parse_rank_state,
    read_adjacency,
    read_rank_state,
)

__all__ = [
    "load_table",
    "link_lines",
    "link_edges",
    "node_catalog",
    "rank_state",
    "parse_adjacency",
    "parse_rank_state",
    "read_adjacency",
    "read_rank_state",
]
