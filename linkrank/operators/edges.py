"""Operators over the edge table: one row per loaded link record.

Records are cleaned the same way everywhere: spaces around ``src`` and ``dst``
are trimmed, a record whose endpoint is then null or empty is set aside, and a
re-delivered record (same ``edge_id``, an exact copy) counts once.  Distinct
``edge_id``s with equal endpoints stay separate links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trimmed(edges: DataFrame) -> DataFrame:
    """The records with spaces trimmed around both endpoints."""
    return edges.withColumn("src", F.trim("src")).withColumn("dst", F.trim("dst"))


def has_endpoints() -> F.Column:
    """True when both trimmed endpoints are present and non-empty."""
    return F.col("src").isNotNull() & (F.col("src") != "") & F.col("dst").isNotNull() & (F.col("dst") != "")


def clean_edges(edges: DataFrame) -> DataFrame:
    """Links kept for ranking: trimmed, with both endpoints, one row per edge_id.

    Filtering comes before the de-duplication shuffle on ``edge_id`` so dropped
    records are never shuffled.
    """
    return trimmed(edges).where(has_endpoints()).dropDuplicates(["edge_id"])


def quarantined_edges(edges: DataFrame) -> DataFrame:
    """Records set aside for a missing endpoint, every copy included, as loaded."""
    return trimmed(edges).where(~has_endpoints())


def edge_heads(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """The nodes of an edge-table graph: distinct catalog nodes and link sources."""
    return (
        catalog.select("node")
        .where(F.col("node").isNotNull())
        .unionByName(clean.select(F.col("src").alias("node")))
        .distinct()
    )


def from_edges(clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adjacency rows (node, neighbors) of every source and of ``nodes``, whose lists may be empty.

    A row's list is all its links' targets in code-point order, repeats kept.
    The list of a node is one value by definition, so its links are gathered
    in one group; the ranking itself never builds these lists.
    """
    lists = clean.groupBy(F.col("src").alias("node")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    known = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    return known.join(lists, "node", "full_outer").select(
        "node", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def in_link_counts(clean: DataFrame) -> DataFrame:
    """Kept links arriving at each target: node, in_links (partially aggregated)."""
    return clean.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))


def top_in_degree(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most linked-to targets, ties by node."""
    return in_link_counts(clean).orderBy(F.desc("in_links"), F.asc("node")).limit(k)


def edge_table_summary(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """n_nodes, total_edges, max/min/avg out-degree over catalog nodes and sources, dropped_rows."""
    clean = clean_edges(edges)
    degrees = clean.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("d"))
    known = catalog.select("node").where(F.col("node").isNotNull()).distinct()
    per_node = known.join(degrees, "node", "full_outer").select(F.coalesce("d", F.lit(0)).cast("long").alias("d"))
    stats = per_node.agg(
        F.count(F.lit(1)).cast("long").alias("n_nodes"),
        F.sum("d").cast("long").alias("total_edges"),
        F.max("d").cast("long").alias("max_degree"),
        F.min("d").cast("long").alias("min_degree"),
    )
    dropped = quarantined_edges(edges).count()
    return stats.select(
        "n_nodes",
        "total_edges",
        "max_degree",
        "min_degree",
        (F.col("total_edges") / F.col("n_nodes")).alias("avg_degree"),
        F.lit(dropped).cast("long").alias("dropped_rows"),
    )


def merge_by_edge_id(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose edge_id is new: one per edge_id, absent from ``existing``.

    Re-delivered records are exact copies, so any copy may stand for its id.
    """
    fresh = incoming.dropDuplicates(["edge_id"])
    if existing is None:
        return fresh
    return fresh.join(existing.select("edge_id"), "edge_id", "left_anti")


def discovery_day() -> F.Column:
    """The UTC day of a record's discovery, whatever the session's time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros("discovered_at") / F.lit(micros_per_day)).cast("int"))


def daily_links(clean: DataFrame) -> DataFrame:
    """Kept links per UTC day of discovery: day, links."""
    return clean.groupBy(discovery_day().alias("day")).agg(F.count(F.lit(1)).alias("links"))


def node_hosts(catalog: DataFrame) -> DataFrame:
    """One host per catalog node: the least lower-cased non-null host."""
    return catalog.where(F.col("host").isNotNull()).groupBy("node").agg(F.min(F.lower("host")).alias("host"))


def host_link_flow(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept links counted by (src_host, dst_host); a node without a catalog host counts under null.

    Links are counted per source host and target before the target's host is looked up, so
    that join gets a row for each host that links to a hub, not one for each link.
    """
    hosts = node_hosts(catalog)
    src_hosts = hosts.select(F.col("node").alias("src"), F.col("host").alias("src_host"))
    dst_hosts = hosts.select(F.col("node").alias("dst"), F.col("host").alias("dst_host"))
    return (
        clean.select("src", "dst")
        .join(src_hosts, "src", "left")
        .groupBy("src_host", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
        .join(dst_hosts, "dst", "left")
        .groupBy("src_host", "dst_host")
        .agg(F.sum("links").alias("links"))
    )
