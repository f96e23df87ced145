"""Whole ranking runs: summaries, ranks, top list, reports and saved state.

``run_lines`` is the complete job over adjacency text; ``compat=True`` makes
the choices of the original reports: the plateau stop rule, a minimum degree
capped at one, and an eleventh top row when it ties the tenth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import edges as e
from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.plans import ranking
from linkrank.sources import sinks
from linkrank.sources.workspace import Workspace, path_exists


@dataclass
class RunResult:
    """Everything a run produces: summaries, ranks (node, rank), iterations, top list, reports, state.

    ``rule_met`` is false if the iteration limit ended the run before its stop rule held.
    """

    n_nodes: DataFrame | None
    degrees: DataFrame | None
    ranks: DataFrame
    iterations: int
    top: DataFrame
    reports: DataFrame | None
    state: DataFrame | None
    trace: list
    rule_met: bool = True


def _refuse_existing(spark: SparkSession, out: str, mode: str) -> None:
    if mode in ("errorifexists", "error", "default") and path_exists(spark, out):
        raise FileExistsError(f"output {out} exists; pass mode='overwrite' to replace it")


def run_lines(
    spark: SparkSession,
    adj: DataFrame,
    out: str,
    compat: bool = False,
    mode: str = "errorifexists",
    hot_degree: int | None = None,
) -> RunResult:
    """Count, summarise and rank parsed adjacency lines; write reports and the final state under ``out``.

    Lines are read twice, for one row of counts and for the ranking; nothing is cached.
    Empty input raises ``ValueError`` before anything is written.
    """
    _refuse_existing(spark, out, mode)
    ws = Workspace(spark, "summary")
    summary = ws.write_plain(g.graph_summary(adj), "summary")
    n = int(summary.first()["n_nodes"])
    if n == 0:
        ws.release()
        raise ValueError("the adjacency input has no lines")
    n_nodes = summary.select("n_nodes")
    min_degree = F.least(F.lit(1).cast("long"), "min_degree").alias("min_degree") if compat else "min_degree"
    degrees = summary.select("total_edges", "max_degree", min_degree, "avg_degree")
    result = ranking.rank_lines(
        spark,
        adj,
        n,
        stop="plateau" if compat else "converged",
        max_iter=None if compat else r.MAX_ITERATIONS,
        hot_degree=hot_degree,
    )
    top = r.top_ranks(result.ranks, 10, extra_tie=compat)
    reports = sinks.write_reports(n_nodes, degrees, top, f"{out}/result", mode)
    state = sinks.write_rank_state(result.ranks, result.kept, f"{out}/state", mode)
    ranks = result.ranks.select("node", "rank")
    return RunResult(n_nodes, degrees, ranks, result.iterations, top, reports, state, result.trace, result.rule_met)


def run_edges(
    spark: SparkSession,
    edges: DataFrame,
    catalog: DataFrame,
    out: str,
    mode: str = "errorifexists",
    hot_degree: int | None = None,
) -> RunResult:
    """Rank the edge table with the catalog's nodes; quarantine bad records, write ranks and the top ten.

    Records without both endpoints go to ``out/quarantine``; ranks to
    ``out/ranks`` (Parquet) and the top ten to ``out/top`` (text).
    """
    _refuse_existing(spark, out, mode)
    e.quarantined_edges(edges).write.mode(mode).parquet(f"{out}/quarantine")
    result = ranking.rank_edge_table(spark, edges, catalog, hot_degree=hot_degree)
    ranks = result.ranks.select("node", "rank")
    ranks.write.mode(mode).parquet(f"{out}/ranks")
    top = r.top_ranks(ranks, 10)
    sinks.write_lines(
        top.selectExpr("concat_ws('\t', node, cast(rank as string)) AS line"), "line", f"{out}/top", mode
    )
    written = spark.read.parquet(f"{out}/ranks")
    return RunResult(None, None, written, result.iterations, top, None, None, result.trace, result.rule_met)
