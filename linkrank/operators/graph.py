"""Graph operators over parsed adjacency rows ``(node, neighbors)``.

Every line counts as one node in the node count and in the degree summary,
repeats and blank lines included.  The ranking keeps one line per node: the
least link list, compared element by element in code-point order with a prefix
first, which is Spark's own ordering of ``array<string>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def out_degrees(adj: DataFrame) -> DataFrame:
    """Adds ``out_degree``, the number of link tokens on each line (repeats included)."""
    return adj.withColumn("out_degree", F.size("neighbors").cast("long"))


def edge_list(adj: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per link token: ``keep`` columns, position (1-based), src, dst, out_degree.

    ``posexplode`` (not the outer form) drops lines without links.
    """
    return adj.select(
        *keep,
        F.col("node").alias("src"),
        F.size("neighbors").cast("long").alias("out_degree"),
        F.posexplode("neighbors").alias("pos", "dst"),
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "src", "dst", "out_degree")


def node_count(adj: DataFrame) -> DataFrame:
    """One row: ``n_nodes``, the number of lines (0 for empty input)."""
    return adj.agg(F.count(F.lit(1)).cast("long").alias("n_nodes"))


def degree_stats(adj: DataFrame, clamp_min: bool = False) -> DataFrame:
    """Edge total and max, min and mean out-degree over all lines; no row for empty input.

    ``clamp_min`` reports ``least(1, min)`` as the original report does.  The four
    aggregates run in one pass with map-side partial aggregation.
    """
    deg = F.size("neighbors").cast("long")
    stats = adj.agg(
        F.sum(deg).alias("total_edges"),
        F.max(deg).alias("max_degree"),
        F.min(deg).alias("min_degree"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    min_col = F.least(F.lit(1).cast("long"), F.col("min_degree")) if clamp_min else F.col("min_degree")
    return stats.where(F.col("total_edges").isNotNull()).select(
        "total_edges",
        "max_degree",
        min_col.alias("min_degree"),
        (F.col("total_edges") / F.col("n_lines")).alias("avg_degree"),
    )


def graph_summary(adj: DataFrame) -> DataFrame:
    """Node count and degree summary in one row; the degree columns are null on empty input."""
    deg = F.size("neighbors").cast("long")
    stats = adj.agg(
        F.count(F.lit(1)).cast("long").alias("n_nodes"),
        F.sum(deg).alias("total_edges"),
        F.max(deg).alias("max_degree"),
        F.min(deg).alias("min_degree"),
    )
    return stats.select(
        "n_nodes",
        "total_edges",
        "max_degree",
        "min_degree",
        (F.col("total_edges") / F.col("n_nodes")).alias("avg_degree"),
    )


def degree_histogram(adj: DataFrame) -> DataFrame:
    """One row per occurring out-degree: out_degree and n_lines."""
    return adj.groupBy(F.size("neighbors").cast("long").alias("out_degree")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def dedupe_nodes(adj: DataFrame, line_count: str | None = None) -> DataFrame:
    """One line per node: the least link list, so repeated runs keep the same line.

    ``min`` is algebraic, so a node heading very many lines is reduced map-side
    before the shuffle on ``node``.  ``line_count`` names an extra column with
    the number of lines each node heads.
    """
    counts = [F.count(F.lit(1)).alias(line_count)] if line_count else []
    return adj.groupBy("node").agg(F.min("neighbors").alias("neighbors"), *counts)


def vertices(adj: DataFrame) -> DataFrame:
    """The distinct ids that head a line or appear as a link on any line."""
    return adj.select(F.explode(F.concat(F.array("node"), "neighbors")).alias("node")).distinct()


def in_degrees(kept: DataFrame) -> DataFrame:
    """Links arriving at each id over the given lines: node and in_links, repeats included."""
    return (
        kept.select(F.explode("neighbors").alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("in_links"))
    )


def target_only_nodes(adj: DataFrame) -> DataFrame:
    """Ids linked to on some line but heading none, with their count of link tokens."""
    heads = adj.select("node").distinct()
    return in_degrees(adj).join(heads, "node", "left_anti")


def dangling_nodes(kept: DataFrame) -> DataFrame:
    """Nodes whose kept line has no links: the rank they hold is lost each iteration."""
    return kept.where(F.size("neighbors") == 0).select("node")


def repeated_heads(adj: DataFrame) -> DataFrame:
    """Nodes heading two or more lines: node, n_lines and n_lists (distinct link lists)."""
    return (
        adj.groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("neighbors").alias("n_lists"),
        )
        .where(F.col("n_lines") >= 2)
    )


def link_quality_summary(adj: DataFrame) -> DataFrame:
    """One row of link oddities that change ranks, counted per line without exploding.

    repeated_links counts tokens that repeat an earlier token on the same line;
    blank_lines counts lines whose node is '' and that have no links.
    """
    n = F.col("neighbors")
    per_line = adj.select(
        F.size(n).alias("links"),
        F.size(F.filter(n, lambda x: x == F.col("node"))).alias("self_links"),
        (F.size(n) - F.size(F.array_distinct(n))).alias("repeated_links"),
        F.size(F.filter(n, lambda x: x == F.lit(""))).alias("empty_links"),
        ((F.col("node") == "") & (F.size(n) == 0)).cast("int").alias("blank"),
    )
    return per_line.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("links"),
        F.coalesce(F.sum("self_links"), F.lit(0)).cast("long").alias("self_links"),
        F.coalesce(F.sum("repeated_links"), F.lit(0)).cast("long").alias("repeated_links"),
        F.coalesce(F.sum("empty_links"), F.lit(0)).cast("long").alias("empty_links"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("long").alias("blank_lines"),
    )


def catalog_coverage(catalog: DataFrame, adj: DataFrame) -> DataFrame:
    """Ids in exactly one of the catalog and the graph, with side 'catalog_only' or 'graph_only'."""
    known = catalog.select("node").where(F.col("node").isNotNull()).distinct().withColumn("in_catalog", F.lit(True))
    graph = vertices(adj).withColumn("in_graph", F.lit(True))
    both = known.join(graph, "node", "full_outer")
    return both.where(F.col("in_catalog").isNull() | F.col("in_graph").isNull()).select(
        "node",
        F.when(F.col("in_graph").isNull(), F.lit("catalog_only")).otherwise(F.lit("graph_only")).alias("side"),
    )
