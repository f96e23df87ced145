"""Intermediate tables of iterative jobs, kept in the cluster's shared checkpoint folder.

An iterative job writes each intermediate result as a Parquet table bucketed on
its join key.  Writing cuts the lineage (a lost executor re-reads the table
instead of replaying every earlier iteration), and the bucketing lets the next
iteration join on that key without shuffling it again.  The folder is the one
the session names in ``spark.checkpoint.dir``; a workspace only ever removes
folders it created itself.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a folder shared by the cluster"
        )
    return root.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the bucket count of intermediate tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Workspace:
    """A fresh folder under the checkpoint root, with helpers to write and drop tables in it."""

    def __init__(self, spark: SparkSession, label: str = "run", root: str | None = None):
        self.spark = spark
        self.token = uuid.uuid4().hex[:12]
        self.root = f"{(root or checkpoint_root(spark)).rstrip('/')}/linkrank-{label}-{self.token}"
        self.buckets = shuffle_partitions(spark)
        self._tables: dict[str, str] = {}
        self._plain: set[str] = set()

    def path(self, name: str) -> str:
        """The folder of the table or output ``name`` inside this workspace."""
        return f"{self.root}/{name}"

    def _table_name(self, name: str) -> str:
        return re.sub(r"\W", "_", f"linkrank_{self.token}_{name}")

    def write_bucketed(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Write ``df`` bucketed on ``key`` and return a scan that keeps that bucketing."""
        table = self._table_name(name)
        (
            df.write.mode("overwrite")
            .format("parquet")
            .bucketBy(self.buckets, key)
            .option("path", self.path(name))
            .saveAsTable(table)
        )
        self._tables[name] = table
        return self.spark.table(table)

    def write_plain(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a scan of it."""
        df.write.mode("overwrite").parquet(self.path(name))
        self._plain.add(name)
        return self.spark.read.parquet(self.path(name))

    def scan(self, name: str) -> DataFrame:
        """A plain scan of a table written earlier, without catalog bucketing."""
        return self.spark.read.parquet(self.path(name))

    def drop(self, name: str, keep_files: bool = False) -> None:
        """Forget the table ``name``; delete its files unless ``keep_files``."""
        self._plain.discard(name)
        table = self._tables.pop(name, None)
        if table is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        if not keep_files:
            delete_path(self.spark, self.path(name))

    def release(self, keep: tuple[str, ...] = ()) -> None:
        """Drop every catalog entry; delete the files of tables not listed in ``keep``."""
        for name in [*self._tables, *self._plain]:
            self.drop(name, keep_files=name in keep)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` through the Hadoop file system it lives on."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
