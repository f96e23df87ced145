"""Graph, ranking, edge-table, saved-state, audit, approximate and random-walk operators."""
