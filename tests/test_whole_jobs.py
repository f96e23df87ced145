"""Whole jobs over a small made-up crawl, against ranks iterated in plain Python."""

from __future__ import annotations

import datetime
import inspect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkrank.operators import edges as e
from linkrank.operators import rank as r
from linkrank.plans import jobs, pipeline, publish, ranking
from linkrank.plans.export import export_adjacency
from linkrank.sources.workspace import Workspace, path_exists
from linkrank.streaming import jobs as stream_jobs

DAY = datetime.datetime(2026, 1, 5)
LINES = ["a b c", "b c", "c a", "d a b", "e"]
EDGES = [
    (1, "a", "b"), (2, "a", "c"), (3, " b", "c "), (4, "c", "a"), (5, "d", "a"), (6, "d", "b"),
    (6, "d", "b"), (7, "d", ""), (8, None, "a"), (9, "a", "x"),
]
CATALOG = [("a", "One.example"), ("b", "one.example"), ("c", None), ("e", "two.example"), ("e", "two.example")]
STATE = ["a 0.5 b c", "b -0.25 c", "c 1e-1 a", "z 0.125", "d NaN a", "e 0.5\r"]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("crawl"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    write([(k, "f", k + 1, v) for k, v in enumerate(LINES)], "line_id long, file_name string, line_no int, value string", "link_lines")
    write([(*x, DAY, DAY) for x in EDGES], "edge_id long, src string, dst string, discovered_at timestamp, loaded_at timestamp", "link_edges")
    write([(n, h, DAY) for n, h in CATALOG], "node string, host string, first_seen timestamp", "node_catalog")
    write(list(enumerate(STATE)), "line_id long, value string", "rank_state")
    return folder


def iterate(links: list[tuple[str, str]], heads: set[str], rounds: int | None = None) -> tuple[dict[str, float], list[float]]:
    """Ranks after ``rounds`` iterations, or once all moved by less than 1e-8, and the rank sums on the way."""
    degree = Counter(src for src, _ in links)
    ranks = {v: 1 / len(heads) if v in heads else 0.0 for v in heads | {dst for _, dst in links}}
    sums: list[float] = []
    while rounds is None or len(sums) < rounds:
        new = dict.fromkeys(ranks, 0.15 / len(heads))
        for src, dst in links:
            new[dst] += 0.85 * ranks[src] / degree[src]
        settled = all(abs(new[v] - ranks[v]) < 1e-8 for v in ranks)
        ranks = new
        sums.append(sum(ranks.values()))
        if settled and rounds is None:
            break
    return ranks, sums


LINE_RANKS, LINE_SUMS = iterate([(v[0], t) for v in LINES for t in v.split()[1:]], set("abcde"))
EDGE_LINKS = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "b"), ("a", "x")]
EDGE_RANKS, _ = iterate(EDGE_LINKS, set("abcde"))


def by_node(df, value="rank"):
    return {row["node"]: pytest.approx(row[value], abs=1e-12) for row in df.collect()}


def test_run_over_the_edge_table(spark, crawl):
    edges, catalog = (spark.read.parquet(f"{crawl}/{t}.parquet") for t in ("link_edges", "node_catalog"))
    out = Workspace(spark, "test").path("out")
    run = pipeline.run_edges(spark, edges, catalog, out)
    assert by_node(run.ranks) == EDGE_RANKS and run.rule_met
    assert sorted(row["edge_id"] for row in spark.read.parquet(f"{out}/quarantine").collect()) == [7, 8]
    top = [row["value"].split("\t")[0] for row in spark.read.text(f"{out}/top").collect()]
    assert top == sorted(EDGE_RANKS, key=lambda v: (-EDGE_RANKS[v], v))
    assert by_node(jobs.rank_link_edges(spark, crawl)) == EDGE_RANKS


def test_ranks_refreshed_by_a_stream(spark, crawl):
    assert by_node(stream_jobs.stream_rank_refresh(spark, crawl)) == EDGE_RANKS


def test_rank_by_host(spark, crawl):
    found = {row["host"]: (row["nodes"], row["rank_sum"]) for row in jobs.rank_share_by_host(spark, crawl).collect()}
    total = lambda nodes: pytest.approx(sum(LINE_RANKS[v] for v in nodes), abs=1e-12)
    assert found == {"one.example": (2, total("ab")), "two.example": (1, total("e")), None: (2, total("cd"))}


def test_changes_since_a_saved_state(spark, crawl):
    rows = {row["node"]: row for row in jobs.rank_changes_since_state(spark, crawl).collect()}
    saved = {"a": 0.5, "b": -0.25, "c": 0.1, "z": 0.125}  # the ranks of d and e aren't numbers
    assert set(rows) == {*"abcdez"}
    for node, row in rows.items():
        assert row["saved_rank"] == saved.get(node, 0.0)
        assert row["final_rank"] == pytest.approx(LINE_RANKS.get(node, 0.0), abs=1e-12)
        assert row["change"] == pytest.approx(row["final_rank"] - row["saved_rank"])


def test_a_step_keeps_negative_saved_ranks(spark, crawl):
    rows = {row["node"]: row for row in jobs.step_from_state(spark, crawl).collect()}
    assert rows["b"]["saved_rank"] == -0.25
    assert rows["c"]["new_rank"] == pytest.approx(0.03 + 0.85 * (0.5 / 2 - 0.25))


def test_trace_of_rank_sums(spark, crawl):
    rows = sorted(jobs.convergence_trace(spark, crawl).collect(), key=lambda row: row["iteration"])
    assert [row["rank_sum"] for row in rows] == pytest.approx(LINE_SUMS, abs=1e-12)


def test_reports_as_rows(spark, crawl):
    rows = sorted(jobs.write_reports(spark, crawl).collect(), key=lambda row: (row["report"], row["line_no"]))
    found = {name: [(row["label"], row["number"]) for row in rows if row["report"] == name] for name in ("n", "degrees", "top")}
    assert [number for _, number in found["n"]] == [5]
    assert found["degrees"] == [("total", 6), ("max", 2), ("min", 0), ("average", 1.2)]
    order = sorted(LINE_RANKS, key=lambda v: (-LINE_RANKS[v], v))
    assert found["top"] == [(v, pytest.approx(LINE_RANKS[v], abs=1e-12)) for v in order]


def test_run_over_adjacency_lines(spark, crawl):
    out = Workspace(spark, "test").path("out")
    run = pipeline.run_lines(spark, jobs.read_adjacency(spark, crawl), out)
    assert by_node(run.ranks) == LINE_RANKS
    state = {row["value"].split(" ")[0]: row["value"].split(" ")[1:] for row in spark.read.text(f"{out}/state").collect()}
    assert {v: float(x[0]) for v, x in state.items()} == {v: pytest.approx(x, abs=1e-12) for v, x in LINE_RANKS.items()}
    assert {v: x[1:] for v, x in state.items()} == {line[0]: line.split()[1:] for line in LINES}
    assert by_node(jobs.rank_link_lines(spark, crawl)) == LINE_RANKS


def test_the_original_stop_rule_has_no_iteration_limit(spark, crawl, monkeypatch):
    limits = []
    rank_lines = ranking.rank_lines

    def spy(*args, **options):
        limits.append(inspect.signature(rank_lines).bind(*args, **options).arguments.get("max_iter"))
        return rank_lines(*args, **options)

    monkeypatch.setattr(ranking, "rank_lines", spy)
    run = pipeline.run_lines(spark, jobs.read_adjacency(spark, crawl), Workspace(spark, "test").path("out"), compat=True)
    assert limits == [None] and run.rule_met


def test_unwritable_nodes_are_set_aside(spark):
    clean = spark.createDataFrame([("a", "b c"), ("d e", "a"), ("f", "a")], "src string, dst string")
    catalog = spark.createDataFrame([("g\t",), ("h",)], "node string")
    out = Workspace(spark, "test").path("out")
    lines = [row["line"] for row in export_adjacency(spark, clean, catalog, out).collect()]
    assert sorted(lines) == ["a", "f a", "h"]
    assert spark.read.parquet(f"{out}/set_aside").count() == 2
    assert sorted(row["node"] for row in spark.read.parquet(f"{out}/set_aside_nodes").collect()) == ["d e", "g\t"]


def test_hubs_of_more_links_than_a_sketch_holds(spark):
    names = F.when(F.col("id") % 50 == 0, F.lit("hub")).otherwise(F.col("id").cast("string"))
    links = spark.range(300_000).select(names.alias("dst"))
    from linkrank.operators.approx import hub_targets

    (row,) = hub_targets(links).collect()
    assert row["node"] == "hub" and abs(row["in_links"] - 6000) <= 300


def test_adjacency_rows_shuffle_the_records_once(spark, crawl):
    for frame in (jobs.from_edges(spark, crawl), e.edge_table_summary(*(spark.read.parquet(f"{crawl}/{t}.parquet") for t in ("link_edges", "node_catalog")))):
        plan = frame._jdf.queryExecution().sparkPlan().toString()
        prepared = frame._jdf.queryExecution().executedPlan().toString()
        assert plan and prepared.count("hashpartitioning(edge_id") == 1


def test_only_returned_tables_are_left(spark, crawl):
    adj = jobs.read_adjacency(spark, crawl)
    result = ranking.rank_lines(spark, adj, stop="fixed", max_iter=2)
    folder = result.kept.inputFiles()[0].rsplit("/kept_lines/", 1)[0]
    assert result.ranks.count() == 5 and result.kept.count() == 5
    assert not any(path_exists(spark, f"{folder}/{name}") for name in ("edges", "state_0", "hot_nodes", "degrees"))
    assert r.top_ranks(result.ranks, 1).count() == 1


def islands_of(links: list[tuple[str, str]], ids: set[str]) -> dict[str, str]:
    """Each id's least reachable id, by passing the least name along the links until nothing changes."""
    island = {v: v for v in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(island[a], island[b])
            changed |= island[a] != least or island[b] != least
            island[a] = island[b] = least
    return island


def test_islands(spark, crawl, small_dir):
    found = {row["node"]: (row["island"], row["size"]) for row in jobs.link_islands(spark, crawl).collect()}
    assert found == {**dict.fromkeys("abcdx", ("a", 5)), "e": ("e", 1)}

    links = [(row["src"], row["dst"]) for row in e.clean_edges(spark.read.parquet(f"{small_dir}/link_edges.parquet")).collect()]
    nodes = {row["node"] for row in spark.read.parquet(f"{small_dir}/node_catalog.parquet").collect()} - {None}
    expected = islands_of(links, nodes | {v for pair in links for v in pair})
    sizes = Counter(expected.values())
    rows = jobs.link_islands(spark, small_dir).collect()
    assert {row["node"]: (row["island"], row["size"]) for row in rows} == {v: (i, sizes[i]) for v, i in expected.items()}
    assert len(rows) == len(expected)


def test_islands_are_sought_with_numbers(spark, crawl, monkeypatch):
    """The search gets numbers in place of ids, which take less memory."""
    types, search = [], publish.connected_components

    def seen(links, work):
        types.extend(kind for _, kind in links.dtypes)
        return search(links, work)

    monkeypatch.setattr(publish, "connected_components", seen)
    assert jobs.link_islands(spark, crawl).count() == 6
    assert types == ["bigint", "bigint"]


def test_a_refreshed_catalog_stays_and_reports_conflicts(spark, crawl):
    edges = spark.read.parquet(f"{crawl}/link_edges.parquet")
    catalog = spark.createDataFrame([("a", "Two.example", DAY), ("a", "one.example", DAY), ("b", "B.example", DAY), ("b", "b.example", DAY)], "node string, host string, first_seen timestamp")
    out = Workspace(spark, "test").path("out")
    once = publish.refresh_catalog(catalog, edges, out)
    rows = sorted((row["node"], row["host"]) for row in once.collect())
    assert rows == [("a", "one.example"), ("b", "b.example"), ("c", None), ("d", None)]
    conflicts = [tuple(row) for row in spark.read.parquet(f"{out}/conflicts").collect()]
    assert conflicts == [("a", ["one.example", "two.example"])]
    twice = publish.refresh_catalog(once, edges, f"{out}-again")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_repaired_lines_stay_and_leave_comments_out(spark):
    # Damaged lines made up for the test.
    texts = ["a  b\tc\r", " \t#note", "", " \r", "x#1 y", "a b"]
    lines = spark.createDataFrame([(k, "f", k, v) for k, v in enumerate(texts)], "line_id long, file_name string, line_no int, value string")
    out = Workspace(spark, "test").path("out")
    once = publish.repair_lines(lines, out)
    assert {row["line_id"]: row["value"] for row in once.collect()} == {0: "a b c", 4: "x#1 y", 5: "a b"}
    assert sorted(row["line_id"] for row in spark.read.parquet(f"{out}/set_aside").collect()) == [1, 2, 3]
    assert sorted(publish.repair_lines(once, f"{out}-again").collect()) == sorted(once.collect())
