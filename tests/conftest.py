"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Iterative jobs need a shared folder; tests set a local one only when the session has none.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="linkrank-test-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    for name in ("link_lines", "link_edges", "rank_state", "node_catalog"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    return value


def _sort_key(row):
    return [repr(v) for v in row if not isinstance(v, float)]


def same_rows(actual, expected, columns, tol=1e-9, ordered=False):
    """Assert two row sets are equal: exact for all values but floats, which match within ``tol``.

    Unless ``ordered``, rows are matched after sorting on their non-float values.
    """
    a = [tuple(_norm(r[c]) for c in columns) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                if math.isnan(ve):
                    assert math.isnan(va), (ra, re_)
                else:
                    assert abs(va - ve) <= tol + tol * abs(ve), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def same_positions(actual, expected, rel=1e-12):
    """Positions agree except where ranks agree within ``rel`` relative (such nodes may swap)."""
    exp = {node: (rank, pos) for node, rank, pos in expected}
    assert len(actual) == len(exp)
    by_pos = sorted(actual, key=lambda row: row["position"])
    for row in by_pos:
        rank, pos = exp[row["node"]]
        assert abs(row["rank"] - rank) <= 1e-9 + 1e-9 * abs(rank)
        if row["position"] != pos:
            other = by_pos[pos - 1]
            assert abs(other["rank"] - row["rank"]) <= rel * abs(row["rank"]), (row, other)
