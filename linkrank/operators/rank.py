"""Damped iterative ranking of graph nodes, one Spark job per iteration.

The update for every ranked id ``v`` is::

    r_k(v) = (1 - d) / N + d * sum(r_{k-1}(u) / deg(u) for every link u -> v)

``N`` is given by the caller (for adjacency text, the number of lines).  Rank
held by a node without links is lost: nothing is redistributed, so ranks need
not sum to one.  Ids seen only as link targets are ranked from iteration 1 on,
with an old rank of 0.

Layout of one iteration.  Links are written once, bucketed on ``src``; the
rank state is written every few iterations, bucketed on ``node`` with the same
bucket count.  The join of links with ranks therefore needs no shuffle, the
per-target sums are partially aggregated before the one shuffle on ``dst``,
and that shuffle lines up with the state's buckets for the final left join.
Writing the state also cuts the lineage, so the plan does not grow with the
number of iterations and a lost executor re-reads a table instead of
replaying the run.

From the third iteration on, a source passes on only by how much its rank changed, and a
target adds that to the rank it has. Ids that no cycle leads to stop changing after a few
iterations; their links then carry nothing any more. Sources that no link leads to stop
after the first, so their links aren't read again. The ranks themselves are then only
read and written once in several iterations.

Sources with very many links (at least ``hot_degree``) would make one bucket
far larger than the rest.  Their links are kept apart, spread round-robin, and
joined with a broadcast of just their ranks; there are at most
``n_edges / hot_degree`` such sources, which bounds that broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import dedupe_nodes, edge_list
from linkrank.sources.workspace import Workspace

DAMPING = 0.85
TOLERANCE = 1e-8
MAX_ITERATIONS = 200
STOP_RULES = ("converged", "plateau", "fixed")
#: Iterations between two written tables, once only changes are passed on.
STEPS = 4

# A source counts as hot when it has at least this many times the average
# number of links per bucket (and at least MIN_HOT_DEGREE links).
HOT_FACTOR = 4
MIN_HOT_DEGREE = 100_000


def init_ranks(kept: DataFrame, n: int) -> DataFrame:
    """Starting rank ``1/n`` for every node that heads a kept line."""
    return kept.select("node", F.lit(1.0 / n).alias("rank"))


def contributions(kept: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each source's rank split evenly over the links of its kept line.

    One row per link: src, position, dst, contribution.  A node without links
    sends nothing; the division comes after ``posexplode``, where the degree is
    at least one.
    """
    links = edge_list(kept)
    return links.join(ranks, links.src == ranks.node, "inner").select(
        "src", "position", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def inbound_rank(contrib: DataFrame) -> DataFrame:
    """Sum of the shares arriving at each node: node, inbound."""
    return contrib.groupBy(F.col("dst").alias("node")).agg(F.sum("contribution").alias("inbound"))


def pagerank_step(edges: DataFrame, state: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """One damped iteration: node, rank (new) and prev_rank (old) for every state row.

    ``edges`` holds (src, dst, out_degree), one row per link; ``state`` holds
    (node, rank) for every ranked id, including link targets at rank 0 before
    their first iteration.  A left join keeps the state's partitioning.
    """
    shares = edges.join(state.hint("shuffle_hash"), edges.src == state.node, "inner").select(
        "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )
    return _apply_inbound(state, shares, n, damping)


def _apply_inbound(state: DataFrame, shares: DataFrame, n: int, damping: float, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ranks after ``shares`` have arrived."""
    inbound = shares.groupBy("dst").agg(F.sum("share").alias("inbound"))
    joined = state.join(inbound.hint("shuffle_hash"), state.node == inbound.dst, "left")
    return joined.select(
        state.node,
        (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(inbound.inbound, F.lit(0.0))).alias("rank"),
        state.rank.alias("prev_rank"),
        *[state[c] for c in carry],
    )


def _next_ranks(graph: RankGraph, state: DataFrame, n: int, damping: float, steps: int) -> DataFrame:
    """One or two iterations in one plan: node and the ranks ``rank_0`` (those of ``state``) to ``rank_<steps>``.

    The first step's output keeps the state's bucketing, so the second step
    joins it with the links without a shuffle; each step has its one shuffle
    on ``dst``.
    """
    ranks, carry = state.select("node", "rank"), ()
    for k in range(steps):
        ranks = _apply_inbound(ranks, graph_shares(graph, ranks.select("node", "rank")), n, damping, carry)
        carry = (*carry, f"rank_{k}")
        ranks = ranks.withColumnRenamed("prev_rank", carry[-1])
    return ranks.withColumnRenamed("rank", f"rank_{steps}")


def _changed_ranks(graph: RankGraph, state: DataFrame, n: int, damping: float, steps: int) -> DataFrame:
    """What ``_next_ranks`` returns, from what the last iteration changed (``rank`` less ``prev_rank``).

    A rank changes by what the changes of its sources send it, so a step needs the links and the
    step before it, but not the ranks. The changes of all steps are added to the ranks at the
    end. They lie in the state's buckets already, so nothing is shuffled for that. A change too
    small for the last digit of the least rank isn't passed on.
    """
    least = (1.0 - damping) / n * 2.0**-54
    sent = state.where("rank <> prev_rank").select("node", (F.col("rank") - F.col("prev_rank")).alias("rank"))
    ranks = state.select("node", F.col("rank").alias("rank_0"))
    for k in range(1, steps + 1):
        # Without this condition here, the two joins below would each compute the changes.
        shares = graph_shares(graph, sent).where("dst is not null")
        change = shares.groupBy(F.col("dst").alias("node")).agg((F.lit(damping) * F.sum("share")).alias("rank"))
        ranks = ranks.join(change.withColumnRenamed("rank", "change").hint("shuffle_hash"), "node", "left")
        ranks = ranks.withColumn(f"rank_{k}", F.col(f"rank_{k - 1}") + F.coalesce("change", F.lit(0.0))).drop("change")
        sent = change.where(F.abs("rank") > least)
    return ranks


def _fed_links(ws: Workspace, graph: RankGraph) -> RankGraph:
    """The graph without the links of sources that no link leads to: their ranks never change after the first iteration."""
    fed = graph_targets(graph).distinct().withColumnRenamed("dst", "fed")
    edges = graph.edges.join(fed.hint("shuffle_hash"), F.col("src") == F.col("fed"), "left_semi")
    return replace(graph, edges=ws.write_bucketed(edges, "fed_edges", "src"))


def _steps_metrics(steps: int, tol: float):
    """Settled rows and rank total of each of so many iterations, the row count and the largest rank."""
    each = range(1, steps + 1)
    moved = {k: F.abs(F.col(f"rank_{k}") - F.col(f"rank_{k - 1}")) for k in each}
    return (
        *[F.count_if(moved[k] < F.lit(tol)).cast("long").alias(f"n_converged_{k}") for k in each],
        *[F.sum(f"rank_{k}").alias(f"rank_sum_{k}") for k in each],
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.max(F.greatest(*[F.abs(f"rank_{k}") for k in each], F.lit(0.0))).alias("largest"),
    )


def rank_deltas(step: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """node, delta = |rank - prev_rank| and converged = delta < tol."""
    delta = F.abs(F.col("rank") - F.col("prev_rank"))
    return step.select("node", delta.alias("delta"), (delta < F.lit(tol)).alias("converged"))


def converged_count(step: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """One row: n_converged (rows that moved less than tol) and n_rows."""
    return step.agg(*_step_metrics(tol)[:2])


def _step_metrics(tol: float):
    moved = F.abs(F.col("rank") - F.col("prev_rank"))
    return (
        F.count_if(moved < F.lit(tol)).cast("long").alias("n_converged"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("rank").alias("rank_sum"),
    )


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """All ranked nodes by descending rank, then node: node, rank, position (1-based).

    The sort is range-partitioned, and its rows are written with their places before they are
    counted, so that no repeated sort can deal them out differently.  Positions come from each row's index inside
    its sorted partition plus the row count of the partitions before it; only
    one count per partition goes through a small window.
    """
    sorted_rows = ranks.select("node", "rank").orderBy(F.desc("rank"), F.asc("node"))
    placed = sorted_rows.select("node", "rank", F.monotonically_increasing_id().alias("_row_id"))
    tagged = Workspace(ranks.sparkSession, "sorted").write_plain(placed, "placed").select(
        "node",
        "rank",
        F.shiftright("_row_id", 33).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_index"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        "node", "rank", (F.col("_offset") + F.col("_index") + 1).cast("long").alias("position")
    )


def top_ranks(ranks: DataFrame, k: int = 10, extra_tie: bool = False) -> DataFrame:
    """The ``k`` highest ranks, ties by node; ``extra_tie`` adds row ``k + 1`` when it ties row ``k``.

    The limit over a sort plans as one ``TakeOrderedAndProject``: each partition
    keeps its own best rows and only those reach the final merge.  The tie test
    then runs over those at most ``k + 1`` rows.
    """
    ordered = ranks.select("node", "rank").orderBy(F.desc("rank"), F.asc("node"))
    if not extra_tie:
        return ordered.limit(k)
    head = ordered.limit(k + 1)
    by_rank = Window.orderBy(F.desc("rank"), F.asc("node"))
    numbered = head.select("node", "rank", F.row_number().over(by_rank).alias("_pos"))
    kth = F.max(F.when(F.col("_pos") == k, F.col("rank"))).over(Window.partitionBy(F.lit(0)))
    return (
        numbered.select("node", "rank", "_pos", kth.alias("_kth"))
        .where((F.col("_pos") <= k) | (F.col("rank") == F.col("_kth")))
        .orderBy("_pos")
        .select("node", "rank")
    )


@dataclass
class RankGraph:
    """Links prepared for iteration: bucketed normal links and the links of hot sources."""

    edges: DataFrame
    hot_edges: DataFrame | None
    hot_nodes: DataFrame | None
    n_edges: int
    hot_degree: int


@dataclass
class RankResult:
    """Final ranks (node, rank, prev_rank), the per-iteration trace and how the run ended."""

    ranks: DataFrame
    iterations: int
    trace: list[tuple[int, int, int, float]] = field(default_factory=list)
    rule_met: bool = True
    kept: DataFrame | None = None

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        """iteration, n_converged, n_rows, rank_sum: one row per iteration."""
        return spark.createDataFrame(
            self.trace, "iteration int, n_converged bigint, n_rows bigint, rank_sum double"
        )


def hot_threshold(n_edges: int, buckets: int, hot_degree: int | None = None) -> int:
    """Link count from which a source is split off; at most n_edges / threshold sources qualify."""
    if hot_degree is not None:
        return max(1, int(hot_degree))
    return max(MIN_HOT_DEGREE, math.ceil(HOT_FACTOR * n_edges / max(1, buckets)))


def prepare_graph(
    ws: Workspace, edges: DataFrame, n_edges: int, hot_degree: int | None = None, max_degree: int | None = None
) -> RankGraph:
    """Write links (src, dst, out_degree) once: normal sources bucketed on src, hot ones apart.

    When ``max_degree`` is known and under the threshold, no source is hot and
    the split is skipped.
    """
    threshold = hot_threshold(n_edges, ws.buckets, hot_degree)
    links = edges.select("src", "dst", F.col("out_degree").cast("long").alias("out_degree"))
    if max_degree is not None and max_degree < threshold:
        return RankGraph(ws.write_bucketed(links, "edges", "src"), None, None, n_edges, threshold)
    normal = ws.write_bucketed(links.where(F.col("out_degree") < threshold), "edges", "src")
    hot = links.where(F.col("out_degree") >= threshold)
    hot_nodes = ws.write_plain(hot.select("src").distinct().withColumnRenamed("src", "node"), "hot_nodes")
    if hot_nodes.limit(1).count() == 0:
        return RankGraph(normal, None, None, n_edges, threshold)
    hot_edges = ws.write_plain(hot.repartition(ws.buckets), "hot_edges")
    return RankGraph(normal, hot_edges, hot_nodes, n_edges, threshold)


def write_observed(
    ws: Workspace,
    df: DataFrame,
    name: str,
    metrics: list,
    columns: tuple[str | Column, ...] | None = None,
    bucket_key: str | None = None,
) -> tuple[DataFrame, dict]:
    """Write ``df`` (only ``columns``, if given); return its scan and ``metrics`` taken during the write.

    With ``bucket_key`` the table is bucketed on it. A task that later reads a file of one
    bucket and writes links bucketed on the same id then writes one file, not one a bucket.

    The metrics sit at the top of the written plan, so they are computed in
    the job's last stage, where Spark applies each task's update once even
    when an earlier stage reruns after a lost executor.  Metrics observed on an
    input below a shuffle would not have that guarantee.
    """
    seen = Observation(f"{name}_{ws.token}")
    observed = df.observe(seen, *metrics)
    observed = observed.select(*columns) if columns else observed
    table = ws.write_bucketed(observed, name, bucket_key) if bucket_key else ws.write_plain(observed, name)
    return table, dict(seen.get)


def _link_totals(size):
    return (
        F.coalesce(F.sum(size), F.lit(0)).alias("total"),
        F.coalesce(F.max(size), F.lit(0)).alias("top"),
    )


def write_kept_lines(ws: Workspace, adj: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Write one kept line per node; returns the table, the input's line count and the kept link total and maximum.

    The counts are observed while the table is written, so they cost no extra
    pass over the input.  ``N`` is summed from per-node line counts on the
    written rows rather than counted on the input rows, which are read in an
    earlier stage.
    """
    kept, m = write_observed(
        ws,
        dedupe_nodes(adj, line_count="_lines"),
        "kept_lines",
        [F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"), *_link_totals(F.size("neighbors"))],
        columns=("node", "neighbors"),
        bucket_key="node",
    )
    return kept, int(m["lines"]), int(m["total"]), int(m["top"])


def write_saved_state(ws: Workspace, state: DataFrame) -> tuple[DataFrame, int, int]:
    """Write saved state rows (node, rank, neighbors); returns the table and their link total and maximum."""
    totals = [*_link_totals(F.size("neighbors"))]
    saved, m = write_observed(ws, state.select("node", "rank", "neighbors"), "saved", totals, bucket_key="node")
    return saved, int(m["total"]), int(m["top"])


def degree_totals(lines: DataFrame) -> tuple[int, int]:
    """Total and maximum link count over rows with a ``neighbors`` list, in one job."""
    row = lines.agg(
        F.coalesce(F.sum(F.size("neighbors")), F.lit(0)).alias("total"),
        F.coalesce(F.max(F.size("neighbors")), F.lit(0)).alias("top"),
    ).first()
    return int(row["total"]), int(row["top"])


def graph_targets(graph: RankGraph) -> DataFrame:
    """Every link target of a prepared graph, as ``dst`` (one row per link)."""
    targets = graph.edges.select("dst")
    if graph.hot_edges is not None:
        targets = targets.unionByName(graph.hot_edges.select("dst"))
    return targets


def graph_shares(graph: RankGraph, state: DataFrame) -> DataFrame:
    """Per-link shares ``rank(src) / out_degree`` as (dst, share)."""
    shares = graph.edges.join(state.hint("shuffle_hash"), graph.edges.src == state.node, "inner").select(
        "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )
    if graph.hot_edges is None:
        return shares
    # The hot sources number at most n_edges / hot_degree, so their ranks are a bounded broadcast.
    hot_ranks = state.join(F.broadcast(graph.hot_nodes), "node", "left_semi").select(
        F.col("node").alias("hot_src"), "rank"
    )
    hot_shares = graph.hot_edges.join(F.broadcast(hot_ranks), F.col("src") == F.col("hot_src")).select(
        "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )
    return shares.unionByName(hot_shares)


def _write_ranks(ws: Workspace, ranks: DataFrame, name: str, steps: int, tol: float) -> tuple[DataFrame, dict]:
    """Write the last two of the ranks ``rank_0`` to ``rank_<steps>``; what is told of each iteration is observed meanwhile."""
    columns = ("node", F.col(f"rank_{steps}").alias("rank"), F.col(f"rank_{steps - 1}").alias("prev_rank"))
    return write_observed(ws, ranks, name, [*_steps_metrics(steps, tol)], columns, bucket_key="node")


def iterate_ranks(
    spark: SparkSession,
    graph: RankGraph,
    state0: DataFrame,
    n: int,
    ws: Workspace,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    stop: str = "converged",
    max_iter: int | None = MAX_ITERATIONS,
    keep: tuple[str, ...] = (),
) -> RankResult:
    """Iterate from ``state0`` (node, rank for every ranked id) until the stop rule holds.

    Stop rules: ``converged`` when every row moved less than ``tol``; ``plateau``
    when the count of such rows equals the previous iteration's (that count is 0
    before iteration 1); ``fixed`` after exactly ``max_iter`` iterations.  Every
    rule also ends at ``max_iter``, unless that is None.  One row of counts per iteration reaches the
    driver.
    """
    if stop not in STOP_RULES:
        raise ValueError(f"stop must be one of {STOP_RULES}, not {stop!r}")
    if n <= 0:
        raise ValueError("cannot rank an empty graph")
    if max_iter is None and stop == "fixed":
        raise ValueError("a fixed number of iterations needs max_iter")
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    state_name = "state_0"
    state = ws.write_bucketed(state0.select("node", "rank").repartition(ws.buckets, "node"), state_name, "node")
    trace: list[tuple[int, int, int, float]] = []

    def rule_holds() -> bool:
        previous = trace[-2][1] if len(trace) > 1 else 0
        if stop == "converged":
            return trace[-1][1] == trace[-1][2]
        if stop == "plateau":
            return trace[-1][1] == previous
        return len(trace) == max_iter

    met, changes, fed = False, False, None
    while (max_iter is None or len(trace) < max_iter) and not met:
        k = len(trace)
        # Several iterations per written table save jobs and commits.
        steps = STEPS if changes else 2
        if max_iter is not None:
            steps = min(steps, max_iter - k)
        step, links = (_changed_ranks, fed or graph) if changes else (_next_ranks, graph)
        name = f"state_{k + steps}"
        new_state, m = _write_ranks(ws, step(links, state, n, damping, steps), name, steps, tol)
        for i in range(1, steps + 1):
            trace.append((k + i, int(m.get(f"n_converged_{i}") or 0), int(m.get("n_rows") or 0), float(m.get(f"rank_sum_{i}") or 0.0)))
            met = rule_holds()
            if met:
                break
        if len(trace) < k + steps:  # the run ends between two tables
            ws.drop(name)
            name = f"state_{len(trace)}"
            steps = len(trace) - k
            new_state, _ = _write_ranks(ws, step(links, state, n, damping, steps), name, steps, tol)
        ws.drop(state_name)
        state, state_name = new_state, name
        # Saved ranks may start far above any real one. What rounds off there would stay in sums of changes.
        changes = (m.get("largest") or 0.0) <= 1.0
        if changes and not fed and not met and (max_iter is None or max_iter - len(trace) > STEPS):
            fed = _fed_links(ws, graph)
    ws.release(keep=(state_name, *keep))
    return RankResult(ws.scan(state_name).select("node", "rank", "prev_rank"), len(trace), trace, met)


def warm_state(cold: DataFrame, previous: DataFrame) -> DataFrame:
    """Start from ``previous`` (node, rank) where a node has an earlier rank, else from ``cold``.

    Only the nodes of ``cold`` are kept: a node that left the graph drops out,
    a new one starts where a cold run would.  The update rule has one fixed
    point whatever the start, so a warm run ends at the ranks of a cold run
    (within the stop rule's tolerance) in fewer iterations when little changed.
    """
    prior = previous.select(F.col("node"), F.col("rank").alias("prior_rank"))
    return cold.join(prior.hint("shuffle_hash"), "node", "left").select(
        "node", F.coalesce("prior_rank", "rank").alias("rank")
    )


def initial_state(heads: DataFrame, targets: DataFrame, n: int) -> DataFrame:
    """Every ranked id once: heads at ``1/n``, ids seen only as targets at 0."""
    both = heads.select("node", F.lit(1.0 / n).alias("rank")).unionByName(
        targets.select(F.col("dst").alias("node"), F.lit(0.0).alias("rank"))
    )
    return both.groupBy("node").agg(F.max("rank").alias("rank"))
