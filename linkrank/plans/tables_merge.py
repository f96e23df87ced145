"""Upserts into stored tables: the edge table keyed by edge_id, the adjacency table keyed by node.

Both tables are Parquet folders.  The edge table only ever gains rows: every
merge adds a batch folder, split by the records' day of discovery.  The
adjacency table replaces a node's row, so each upsert writes a new version
folder and the latest version is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from linkrank.operators.edges import discovery_day, merge_by_edge_id
from linkrank.sources.workspace import path_exists

EDGE_COLUMNS = ("edge_id", "src", "dst", "discovered_at", "loaded_at")


def numbered_folders(spark: SparkSession, root: str, name: str = "version") -> list[int]:
    """The numbers of the completely written folders ``<name>=<number>`` under ``root``, in order."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getName().partition("=") for status in fs.listStatus(hpath)]
    numbers = [int(number) for key, _, number in found if key == name and number.isdigit()]
    return sorted(n for n in numbers if path_exists(spark, f"{root}/{name}={n}/_SUCCESS"))


def _edge_table(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """The table with its batch and day; its columns have the types that they have in ``records``."""
    schema = StructType(records.select(*EDGE_COLUMNS).schema.fields).add("batch", LongType()).add("day", DateType())
    return spark.read.schema(schema).parquet(path)


def merge_batch(spark: SparkSession, path: str, incoming: DataFrame, batch: int) -> DataFrame:
    """Add the records of ``incoming`` whose edge_id the table at ``path`` lacks; return those added.

    Copies of a record share the time of discovery, so only edge_ids of the batch's own days are
    read from the table.  A batch has its own folder: merging it again replaces what it
    added before, so a run that was stopped half-way can be repeated.
    """
    records = incoming.select(*EDGE_COLUMNS, discovery_day().alias("day"))
    existing = None
    if path_exists(spark, path):
        days = [row["day"] for row in records.select("day").distinct().collect()]
        in_days = F.col("day").isin([day for day in days if day is not None])
        if None in days:
            in_days |= F.col("day").isNull()
        existing = _edge_table(spark, path, incoming).where((F.col("batch") != batch) & in_days)
    fresh = merge_by_edge_id(existing, records).hint("rebalance", "day")  # few files a day; a large day is split
    fresh.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch}")
    return _edge_table(spark, path, incoming).where(F.col("batch") == batch).select(*EDGE_COLUMNS)


def merge_edges(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Add the records of ``incoming`` that the table at ``path`` lacks; return the table.

    Running the same merge again adds nothing.
    """
    merge_batch(spark, path, incoming, max(numbered_folders(spark, path, "batch"), default=-1) + 1)
    return _edge_table(spark, path, incoming).select(*EDGE_COLUMNS)


def upsert_latest_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Upsert parsed lines (line_id, file_name, line_no, node, neighbors) by node; return the table.

    A line replaces a node's row when it is later: a greater file name, or the
    same file and a greater line number.  Returns node, neighbors, line_id.
    """
    versions = numbered_folders(spark, root)
    incoming = lines.select("node", "neighbors", "line_id", "file_name", "line_no")
    if versions:
        current = spark.read.parquet(f"{root}/version={versions[-1]}")
        incoming = current.unionByName(incoming)
    latest = incoming.groupBy("node").agg(
        F.max(F.struct("file_name", "line_no", "line_id", "neighbors")).alias("latest")
    ).select("node", "latest.neighbors", "latest.line_id", "latest.file_name", "latest.line_no")
    target = f"{root}/version={(versions[-1] + 1) if versions else 0}"
    latest.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("node", "neighbors", "line_id")
