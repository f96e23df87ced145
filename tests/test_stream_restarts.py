"""Streams that stop and start again when more files have come, against jobs over all the files."""

from __future__ import annotations

import datetime

import pytest

from linkrank.plans import jobs
from linkrank.plans.tables_merge import merge_batch
from linkrank.sources.workspace import Workspace
from linkrank.streaming import jobs as stream_jobs

DAY = datetime.datetime(2026, 1, 5, 23, 30)
LATER = DAY + datetime.timedelta(days=1)
EDGE_SCHEMA = "edge_id long, src string, dst string, discovered_at timestamp, loaded_at timestamp"
LINE_SCHEMA = "line_id long, file_name string, line_no int, value string"

FIRST = [(1, "a", "b", DAY, DAY), (2, "b", "a", DAY, DAY), (2, "b", "a", DAY, DAY), (3, "b", None, DAY, DAY)]
# New records on an old and on a new day, and one that was delivered before.
SECOND = [(4, "a", "c", DAY, LATER), (5, "c", "a", LATER, None), (1, "a", "b", DAY, DAY), (5, "c", "a", LATER, None)]


def plain(df) -> list[tuple]:
    """The rows in a fixed order, with columns by name and numbers to nine places."""
    value = lambda x: round(x, 9) if isinstance(x, float) else x
    return sorted((tuple(value(row[c]) for c in sorted(df.columns)) for row in df.collect()), key=repr)


def in_links(spark, folder):
    edges = jobs._clean_edges(spark, folder)
    return edges.selectExpr("dst AS node").groupBy("node").count().withColumnRenamed("count", "in_links")


def daily(spark, folder):
    return jobs.e.daily_links(jobs._clean_edges(spark, folder))


@pytest.mark.parametrize(
    "stream,whole",
    [
        (stream_jobs.stream_ingest_link_lines, jobs.ingest_link_lines),
        (stream_jobs.stream_graph_summary, jobs.graph_summary_job),
        (stream_jobs.stream_merge_link_edges, jobs.merge_link_edges),
        (stream_jobs.stream_in_link_counts, in_links),
        (stream_jobs.stream_daily_links, daily),
        (stream_jobs.stream_rank_refresh, lambda spark, folder: jobs.rank_link_edges(spark, folder).select("node", "rank")),
    ],
    ids=["ingest", "summary", "merge", "in_links", "daily", "ranks"],
)
def test_restart_with_new_and_repeated_records(spark, tmp_path, stream, whole):
    folder, out = str(tmp_path), Workspace(spark, "test").path("out")
    catalog = spark.createDataFrame([("a", None, DAY), ("d", None, DAY)], "node string, host string, first_seen timestamp")
    catalog.write.parquet(f"{folder}/node_catalog.parquet")
    found = []
    for number, records in enumerate((FIRST, SECOND)):
        spark.createDataFrame(records, EDGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/link_edges.parquet")
        lines = [(10 * number + k, "f", k, text) for k, text in enumerate(("a b c", "b a", "c")[: 3 - number])]
        spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/link_lines.parquet")
        found.append(plain(stream(spark, folder, out)))
        assert found[-1] == plain(whole(spark, folder))
    assert found[0] != found[1]
    assert plain(stream(spark, folder, out)) == found[1]  # nothing new has come


def test_a_repeated_batch_replaces_what_it_added(spark):
    path = Workspace(spark, "test").path("edges")
    first, second = (spark.createDataFrame(rows, EDGE_SCHEMA) for rows in (FIRST, SECOND))
    assert merge_batch(spark, path, first, 0).count() == 3
    for _ in range(2):
        assert sorted(row["edge_id"] for row in merge_batch(spark, path, second, 1).collect()) == [4, 5]
    assert spark.read.parquet(path).count() == 5
