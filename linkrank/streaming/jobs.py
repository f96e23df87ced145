"""Structured Streaming jobs over the crawl tables.

Each job reads its table as a file stream, keeps its result current in an
output folder, and tracks progress in a checkpoint folder beside it, so a
restarted job neither loses nor repeats input.  Every micro-batch writes a
folder of its own: a replayed batch replaces only what it wrote itself, and
readers never find a result missing.  The ``(spark, data_dir)`` functions run
the stream until the available input is consumed (``availableNow``) and return
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import edges as e
from linkrank.operators import graph as g
from linkrank.plans import ranking
from linkrank.plans.tables_merge import EDGE_COLUMNS, merge_batch, numbered_folders
from linkrank.sources import tables
from linkrank.sources.text import parse_adjacency
from linkrank.sources.workspace import Workspace, is_directory


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a file stream: its folder, or its single file within ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = tables.load_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def newest(spark: SparkSession, root: str) -> DataFrame:
    """The table written last among the versions under ``root``."""
    return spark.read.parquet(f"{root}/version={numbered_folders(spark, root)[-1]}")


def ingest_lines(lines: DataFrame, out: str) -> None:
    """Append parsed lines (line_id, file_name, line_no, node, neighbors, out_degree) to ``out/table``."""
    typed = g.out_degrees(parse_adjacency(lines, keep=("line_id", "file_name", "line_no")))
    _run(typed.writeStream.format("parquet").option("path", f"{out}/table").outputMode("append"), f"{out}/_checkpoint")


def stream_ingest_link_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load adjacency lines as they arrive into the typed adjacency table."""
    out = out or Workspace(spark, "stream-ingest").path("out")
    ingest_lines(_stream(spark, data_dir, "link_lines"), out)
    return spark.read.parquet(f"{out}/table")


def summarise_lines(lines: DataFrame, out: str) -> None:
    """Keep node count and degree summary of all lines so far in the newest version of ``out/summary``.

    A global streaming aggregate; its state is one row in the checkpoint, so a
    restart counts no line twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/summary/version={batch_id}")

    summary = g.graph_summary(parse_adjacency(lines))
    _run(summary.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")


def stream_graph_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Node count and degree summary kept current while adjacency lines arrive."""
    out = out or Workspace(spark, "stream-summary").path("out")
    summarise_lines(_stream(spark, data_dir, "link_lines"), out)
    return newest(spark, f"{out}/summary")


def merge_records(records: DataFrame, out: str, after_batch=None) -> None:
    """Merge arriving link records into the edge table at ``out/edges`` by edge_id.

    ``after_batch(added, batch_id)`` gets the records that a micro-batch added. Work and
    memory follow the new records: no state grows with the stream.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = merge_batch(batch.sparkSession, f"{out}/edges", batch, batch_id)
        if after_batch is not None:
            after_batch(added, batch_id)

    _run(records.writeStream.foreachBatch(merge), f"{out}/_checkpoint")


def stream_merge_link_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert arriving link records into the edge table by edge_id."""
    out = out or Workspace(spark, "stream-merge").path("out")
    merge_records(_stream(spark, data_dir, "link_edges"), out)
    return spark.read.parquet(f"{out}/edges").select(*EDGE_COLUMNS)


def _count_added(records: DataFrame, out: str, count) -> None:
    """Merge arriving records, and write ``count`` of the usable ones that each micro-batch added."""

    def write(added: DataFrame, batch_id: int) -> None:
        usable = e.trimmed(added).where(e.has_endpoints())
        count(usable).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    merge_records(records, out, after_batch=write)


def stream_in_link_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running count of kept links per target id: the sum of the counts of all micro-batches."""
    out = out or Workspace(spark, "stream-in-links").path("out")
    _count_added(_stream(spark, data_dir, "link_edges"), out, e.in_link_counts)
    return spark.read.parquet(f"{out}/counts").groupBy("node").agg(F.sum("in_links").alias("in_links"))


def stream_daily_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Links discovered per UTC day, kept current as records arrive; late ones still count."""
    out = out or Workspace(spark, "stream-daily").path("out")
    _count_added(_stream(spark, data_dir, "link_edges"), out, e.daily_links)
    return spark.read.parquet(f"{out}/counts").groupBy("day").agg(F.sum("links").alias("links"))


def refresh_ranks(records: DataFrame, catalog: DataFrame, out: str) -> None:
    """Merge all waiting records into ``out/edges``, then rank once and publish a version of ``out/ranks``.

    The version has the number of the last batch merged. If that one has been published
    already, nothing is ranked.
    """
    spark = records.sparkSession
    merge_records(records, out)
    merged = numbered_folders(spark, f"{out}/edges", "batch")
    if merged and merged[-1] not in numbered_folders(spark, f"{out}/ranks"):
        result = ranking.rank_edge_table(spark, spark.read.parquet(f"{out}/edges"), catalog)
        result.ranks.select("node", "rank").write.mode("overwrite").parquet(f"{out}/ranks/version={merged[-1]}")


def stream_rank_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ranks over the edge table kept current as records arrive."""
    out = out or Workspace(spark, "stream-ranks").path("out")
    refresh_ranks(_stream(spark, data_dir, "link_edges"), tables.node_catalog(spark, data_dir), out)
    return newest(spark, f"{out}/ranks")
