"""Tables published from the crawl: backlinks, islands, numbered links, the node catalog, repaired text.

Each function writes its outputs under ``out`` and returns the main one as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.operators.edges import clean_edges, has_endpoints, trimmed
from linkrank.sources.sinks import write_lines
from linkrank.sources.workspace import Workspace


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_backlinks(edges: DataFrame, out: str) -> DataFrame:
    """Who links to every id: node, linked_from, links, first_found, last_found.

    Files are sorted by node, so a reader of one node's backlinks skips most of each file.
    """
    pairs = clean_edges(edges).groupBy(F.col("dst").alias("node"), F.col("src").alias("linked_from"))
    index = pairs.agg(
        F.count(F.lit(1)).alias("links"), F.min("discovered_at").alias("first_found"), F.max("discovered_at").alias("last_found")
    )
    return _written(index.sortWithinPartitions("node", "linked_from"), f"{out}/backlinks")


def graph_ids(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct ``node``: those of the catalog and both ends of all links."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.union(catalog.select("node").where("node is not null")).distinct()


def write_islands(edges: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """The island of every id: node, island (its least id) and size.

    Ids share an island if links in either direction join them. They are numbered in their
    order first, so that the search holds and moves numbers, and an island's least number
    is that of its least id. The one row of a very large island is looked up by its ids, which
    are then neither sorted nor held.
    """
    work = Workspace(edges.sparkSession, "islands")
    try:
        links = work.write_plain(trimmed(edges).where(has_endpoints()).select("src", "dst").distinct(), "links")
        numbers = work.write_plain(number_ids(graph_ids(links, catalog), work), "numbers")
        for end in ("src", "dst"):
            links = links.join(numbers.select(F.col("node").alias(end), F.col("no").alias(f"{end}_no")).hint("shuffle_hash"), end)
        found = connected_components(work.write_plain(links.select("src_no", "dst_no"), "numbered"), work)
        labelled = numbers.join(found.withColumnRenamed("id", "no").hint("shuffle_hash"), "no", "left")
        labelled = work.write_plain(labelled.select("node", F.coalesce("component", "no").alias("no")), "labelled")
        sizes = labelled.groupBy("no").agg(F.count(F.lit(1)).alias("size"))
        sizes = work.write_plain(numbers.withColumnRenamed("node", "island").join(sizes.hint("shuffle_hash"), "no"), "sizes")
        return _written(labelled.join(sizes.hint("shuffle_hash"), "no").select("node", "island", "size"), f"{out}/islands")
    finally:
        work.release()


def number_ids(ids: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``no``: distinct ids in code-point order, numbered from 0 without gaps.

    The sorted ids are written with their places, which a task that runs again can't change
    any more. Only the row count of each partition goes through a window.
    """
    placed = ids.select("node").orderBy("node").select("node", F.monotonically_increasing_id().alias("place"))
    placed = work.write_plain(placed, "placed").withColumn("part", F.shiftright("place", 33))
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(firsts), "part").select("node", (F.col("first") + place).alias("no"))


def write_numbered_graph(edges: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Number all ids (``out/nodes``) and write the links between numbers: src_no, dst_no, links."""
    work = Workspace(edges.sparkSession, "numbers")
    try:
        pairs = clean_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
        pairs = work.write_plain(pairs, "pairs")
        nodes = _written(number_ids(graph_ids(pairs, catalog), work), f"{out}/nodes")
        numbered = pairs.join(nodes.select(F.col("node").alias("src"), F.col("no").alias("src_no")), "src")
        numbered = numbered.join(nodes.select(F.col("node").alias("dst"), F.col("no").alias("dst_no")), "dst")
        return _written(numbered.select("src_no", "dst_no", "links"), f"{out}/links")
    finally:
        work.release()


def refresh_catalog(catalog: DataFrame, edges: DataFrame, out: str) -> DataFrame:
    """The catalog with every linking node, one row each: node, host, first_seen.

    Hosts are lower-cased, and the least one counts; nodes with several are listed under
    ``out/conflicts``. A node was first seen when the catalog or a link of its own says so,
    whichever is earlier. Copies of a link record can't change that, so they needn't be found.
    Refreshing the result again changes nothing.
    """
    linking = trimmed(edges).where(has_endpoints())
    linking = linking.select(F.col("src").alias("node"), F.lit(None).cast("string").alias("host"), F.col("discovered_at").alias("first_seen"))
    known = catalog.where("node is not null").select("node", F.lower("host").alias("host"), "first_seen")
    hosts = F.sort_array(F.collect_set("host")).alias("hosts")
    merged = known.union(linking).groupBy("node").agg(F.min("host").alias("host"), F.min("first_seen").alias("first_seen"), hosts)
    merged = _written(merged, f"{out}/merged")
    merged.where(F.size("hosts") > 1).select("node", "hosts").write.parquet(f"{out}/conflicts")
    return merged.select("node", "host", "first_seen")


def repair_lines(lines: DataFrame, out: str) -> DataFrame:
    """Adjacency lines with single spaces between ids: line_id, file_name, line_no, value.

    Spaces, tabs and carriage returns separate ids; anything else belongs to them. Blank lines
    and comments go to ``out/set_aside`` as they are, the repaired text to ``out/lines``.
    """
    repaired = F.trim(F.regexp_replace("value", r"[ \t\r]+", " "))
    left_out = (repaired == "") | repaired.startswith("#")
    lines.where(left_out).write.parquet(f"{out}/set_aside")
    kept = lines.where(~left_out).select("line_id", "file_name", "line_no", repaired.alias("value"))
    kept = _written(kept, f"{out}/table")
    write_lines(kept, "value", f"{out}/lines")
    return kept
