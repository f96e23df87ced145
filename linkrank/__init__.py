"""Link analysis on Spark: parse link graphs, summarise them and rank their nodes.

The package is a set of functions from DataFrames to DataFrames.  Scans live in
``sources``, column expressions in ``functions``, graph and ranking operators in
``operators``, whole jobs in ``plans`` and continuous jobs in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
