"""Scans of the crawl tables stored as Parquet under one folder.

Every scan selects only the columns its callers use, so the Parquet reader
prunes the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency text lines: line_id, file_name, line_no, value."""
    return load_table(spark, data_dir, "link_lines").select("line_id", "file_name", "line_no", "value")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded link records: edge_id, src, dst, discovered_at, loaded_at."""
    return load_table(spark, data_dir, "link_edges").select(
        "edge_id", "src", "dst", "discovered_at", "loaded_at"
    )


def node_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known nodes: node, host, first_seen."""
    return load_table(spark, data_dir, "node_catalog").select("node", "host", "first_seen")


def rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rank-state text lines: line_id, value."""
    return load_table(spark, data_dir, "rank_state").select("line_id", "value")
