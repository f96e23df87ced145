"""Text sinks: saved rank states, run reports and adjacency exports.

Every sink writes with Spark's save modes: ``errorifexists`` (the default)
refuses an existing output and ``overwrite`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_SCHEMA = "report string, line_no int, label string, number double"

# Labels of the degree report, in report order.
DEGREE_LABELS = ("total", "max", "min", "average")


def rank_state_lines(ranks: DataFrame, kept: DataFrame) -> DataFrame:
    """node, rank, neighbors (its kept links, empty if it heads no line) and the text line.

    The line is ``node rank n1 n2 ...``; ranks print as Java doubles, which read
    back exactly.
    """
    joined = ranks.select("node", "rank").join(kept.select("node", "neighbors"), "node", "left")
    neighbors = F.coalesce("neighbors", F.array().cast("array<string>"))
    return joined.select(
        "node",
        "rank",
        neighbors.alias("neighbors"),
        F.concat_ws(" ", "node", F.col("rank").cast("string"), neighbors).alias("line"),
    )


def write_rank_state(ranks: DataFrame, kept: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every ranked node as a state line under ``path``; returns (node, rank, neighbors)."""
    rows = rank_state_lines(ranks, kept)
    rows.select(F.col("line").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
    return rows.select("node", "rank", "neighbors")


def report_rows(n_nodes: DataFrame, degrees: DataFrame, top: DataFrame) -> DataFrame:
    """The three reports as rows (report, line_no, label, number).

    ``n``: one line with the node count.  ``degrees``: total, max, min and
    average out-degree.  ``top``: the top nodes with their ranks, best first.
    """
    n_rows = n_nodes.select(
        F.lit("n").alias("report"),
        F.lit(1).alias("line_no"),
        F.lit(None).cast("string").alias("label"),
        F.col("n_nodes").cast("double").alias("number"),
    )
    stacked = degrees.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("line_no"), F.lit(label).alias("label"), F.col(c).cast("double").alias("number"))
                    for i, (label, c) in enumerate(
                        zip(DEGREE_LABELS, ("total_edges", "max_degree", "min_degree", "avg_degree"))
                    )
                ]
            )
        ).alias("r")
    ).select(F.lit("degrees").alias("report"), "r.line_no", "r.label", "r.number")
    by_rank = top.select(
        "node", "rank", F.row_number().over(_top_order()).alias("line_no")
    )
    top_rows = by_rank.select(
        F.lit("top").alias("report"), F.col("line_no").cast("int"), F.col("node").alias("label"), F.col("rank").alias("number")
    )
    return n_rows.unionByName(stacked).unionByName(top_rows)


def _top_order():
    # The top report holds at most a handful of rows.
    return Window.partitionBy(F.lit(0)).orderBy(F.desc("rank"), F.asc("node"))


def _degree_value() -> F.Column:
    # Counts print as integers, the average as a Java double.
    return F.when(F.col("label") == "average", F.col("number").cast("string")).otherwise(
        F.col("number").cast("long").cast("string")
    )


def write_count_report(n_nodes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the node count as one line."""
    n_nodes.select(F.col("n_nodes").cast("string").alias("value")).coalesce(1).write.mode(mode).option("lineSep", "\n").text(path)


def write_degree_report(degrees: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the degree summary as ``label<TAB>value`` lines: total, max, min, average."""
    rows = report_rows(degrees.limit(0).selectExpr("0L AS n_nodes"), degrees, degrees.limit(0).selectExpr("'' AS node", "0.0 AS rank"))
    text = rows.where(F.col("report") == "degrees").select(
        "line_no", F.concat_ws("\t", "label", _degree_value()).alias("value")
    )
    text.coalesce(1).sortWithinPartitions("line_no").select("value").write.mode(mode).option("lineSep", "\n").text(path)


def write_top_report(top: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the top list as ``node<TAB>rank`` lines, best first."""
    text = top.select(
        "rank", "node", F.concat_ws("\t", "node", F.col("rank").cast("string")).alias("value")
    )
    text.coalesce(1).sortWithinPartitions(F.desc("rank"), F.asc("node")).select("value").write.mode(mode).option("lineSep", "\n").text(path)


def write_reports(
    n_nodes: DataFrame, degrees: DataFrame, top: DataFrame, out: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``n``, ``degrees`` and ``top`` as tab-separated text, each in its own folder under ``out``.

    Each report is a handful of rows, written as one ordered part file.
    Returns the report rows.
    """
    write_count_report(n_nodes, f"{out}/n", mode)
    write_degree_report(degrees, f"{out}/degrees", mode)
    write_top_report(top, f"{out}/top", mode)
    return report_rows(n_nodes, degrees, top)


def write_lines(lines: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from ``column``."""
    lines.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
