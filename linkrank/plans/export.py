"""Export of the edge table as adjacency text that a text-based ranking run reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.edges import edge_heads, from_edges
from linkrank.sources.sinks import write_lines
from linkrank.sources.workspace import Workspace

# Characters that cannot occur in an id of adjacency text: the separator and line breaks.
UNWRITABLE_ID = r"[ \t\r\n]"


def export_adjacency(
    spark: SparkSession, clean: DataFrame, catalog: DataFrame, out: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write one adjacency line per node under ``out/lines``; returns node, neighbors, line.

    Ids that cannot be written are set aside: links touching one under ``out/set_aside``,
    such nodes themselves under ``out/set_aside_nodes``. A writable source keeps its row, also
    if none of its links can be written. ``clean`` is computed once, into a table that all
    outputs are read from.
    """
    work = Workspace(spark, "export")
    try:
        return _export(spark, work.write_plain(clean, "clean"), catalog, out, mode)
    finally:
        work.release()


def _export(spark: SparkSession, clean: DataFrame, catalog: DataFrame, out: str, mode: str) -> DataFrame:
    unwritable = F.col("node").rlike(UNWRITABLE_ID)
    bad_link = F.col("src").rlike(UNWRITABLE_ID) | F.col("dst").rlike(UNWRITABLE_ID)
    clean.where(bad_link).write.mode(mode).parquet(f"{out}/set_aside")
    heads = edge_heads(clean, catalog)
    heads.where(unwritable).write.mode(mode).parquet(f"{out}/set_aside_nodes")
    rows = from_edges(clean.where(~bad_link), heads.where(~unwritable)).select(
        "node", "neighbors", F.concat_ws(" ", F.array("node"), F.col("neighbors")).alias("line")
    )
    path = f"{out}/table"
    rows.write.mode(mode).parquet(path)
    written = spark.read.parquet(path)
    write_lines(written, "line", f"{out}/lines", mode)
    return written
