"""Which pages links lead to: strongly connected groups, regions around the core, clicks, and how many pages lead to each.

Every function repeats a step over the links until nothing changes, and only nodes that
changed in one step send anything in the next. Links lie bucketed on their source, so a step
moves messages and not links; messages to one node are combined before they are moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import write_observed
from linkrank.sources.workspace import Workspace

#: Registers of a distinct-count sketch, as a power of two; 2^12 give a standard error of 1.6 %.
SKETCH_BITS = 12


def _both_ways(links: DataFrame, work: Workspace, name: str) -> tuple[DataFrame, DataFrame]:
    """``links`` between numbers written twice, once bucketed on ``src`` and once on ``dst``."""
    return tuple(work.write_bucketed(links.repartition(work.buckets, end), f"{name}-by-{end}", end) for end in ("src", "dst"))


def _settled_labels(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """no, ahead and back of both ends of ``links``: the lowest number that leads there, and the lowest that it leads to."""
    by_src, by_dst = _both_ways(links, work, name)
    ends = links.select(F.explode(F.array("src", "dst")).alias("no")).distinct()
    start = ends.select("no", F.col("no").alias("ahead"), F.col("no").alias("back"))
    state, step = work.write_bucketed(start.repartition(work.buckets, "no"), f"{name}-0", "no"), 0
    moving = state
    while True:
        step += 1
        ahead = by_src.join(moving.select(F.col("no").alias("src"), "ahead").hint("shuffle_hash"), "src")
        back = by_dst.join(moving.select(F.col("no").alias("dst"), "back").hint("shuffle_hash"), "dst")
        sent = ahead.select(F.col("dst").alias("no"), "ahead", F.lit(None).cast("long").alias("back"))
        sent = sent.union(back.select(F.col("src").alias("no"), F.lit(None).cast("long").alias("ahead"), "back"))
        sent = sent.groupBy("no").agg(F.min("ahead").alias("new_ahead"), F.min("back").alias("new_back"))
        joined = state.select("no", "ahead", "back").join(sent.hint("shuffle_hash"), "no", "left")
        ahead, back = F.least("ahead", "new_ahead"), F.least("back", "new_back")
        moved = (ahead < F.col("ahead")) | (back < F.col("back"))
        joined = joined.select("no", ahead.alias("ahead"), back.alias("back"), moved.alias("moved"))
        state, seen = write_observed(work, joined, f"{name}-{step}", [F.count_if("moved").alias("moved")], bucket_key="no")
        work.drop(f"{name}-{step - 1}")
        if not seen["moved"]:
            return state.select("no", "ahead", "back")
        moving = state.where("moved")


def numbered_links(links: DataFrame, ids: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (node, no) and links between numbers; nodes with many links in and out have the lowest numbers."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(links.select(F.col("dst").alias("node"), F.lit(0), F.lit(1)))
    ends = ends.union(ids.select("node", F.lit(0), F.lit(0))).groupBy("node").agg((F.sum("out") * F.sum("in")).alias("weight"))
    nodes = ends.orderBy(F.desc("weight"), "node").select("node", F.monotonically_increasing_id().alias("no"))
    nodes = work.write_plain(nodes, "nodes")
    numbered = links.join(nodes.select(F.col("node").alias("src"), F.col("no").alias("from")), "src")
    numbered = numbered.join(nodes.select(F.col("node").alias("dst"), F.col("no").alias("to")), "dst")
    return nodes, work.write_plain(numbered.select(F.col("from").alias("src"), F.col("to").alias("dst")), "numbered")


def _without_dead_ends(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``links`` without most of those that can't be part of a circle.

    A number that no link leads to, or that leads nowhere, is a group of its own. Without its
    links others become such numbers, so this is repeated while it drops a tenth of the links.
    """
    before, step = None, 0
    while True:
        step += 1
        kept = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        kept = kept.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        links, seen = write_observed(work, kept.select("src", "dst"), f"{name}-{step}", [F.count(F.lit(1)).alias("n")])
        if not seen["n"] or (before and 10 * seen["n"] > 9 * before):
            return links
        before = seen["n"]


def strong_groups(links: DataFrame, work: Workspace) -> DataFrame:
    """``no`` and ``root`` of every number in a group with others; some that are alone are listed, too.

    A number's labels are the lowest one that leads to it and the lowest one it leads to. Where
    they are the same, that one and the number reach each other: a group is found. Members of
    one group always have equal labels, so links between unlike ones are dropped, and the rest
    is labelled again until no link is left. As low numbers have many links, the first round
    finds the largest groups.
    """
    groups, step = links.select(F.col("src").alias("no"), F.col("src").alias("root")).limit(0), 0
    while True:
        step += 1
        links = _without_dead_ends(links, work, f"circles-{step}")
        if links.isEmpty():
            return groups
        labels = _settled_labels(links, work, f"labels-{step}")
        groups = groups.union(labels.where("ahead = back").select("no", F.col("ahead").alias("root")))
        rest = labels.where("ahead <> back")
        left = links.join(rest.select(F.col("no").alias("src"), "ahead", "back"), "src")
        left = left.join(rest.select(F.col("no").alias("dst"), F.col("ahead").alias("a"), F.col("back").alias("b")), "dst")
        links = work.write_plain(left.where("ahead = a and back = b").select("src", "dst"), f"links-{step}")


def _around(core: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``no`` and ``side``: 'out' for each number that ``core`` (no) leads to, 'in' for each that leads to it, the core for both.

    A step follows only the links of numbers reached in the one before it.
    """
    by_src, by_dst = _both_ways(links, work, "around")
    fresh = work.write_plain(core.select("no", F.explode(F.array(F.lit("in"), F.lit("out"))).alias("side")), "reached/step=0")
    step = 0
    while True:
        step += 1
        ahead = by_src.join(fresh.where("side = 'out'").select(F.col("no").alias("src"), "side").hint("shuffle_hash"), "src")
        back = by_dst.join(fresh.where("side = 'in'").select(F.col("no").alias("dst"), "side").hint("shuffle_hash"), "dst")
        found = ahead.select(F.col("dst").alias("no"), "side").union(back.select(F.col("src").alias("no"), "side")).distinct()
        found = found.join(work.scan("reached").select("no", "side"), ["no", "side"], "left_anti")
        fresh, seen = write_observed(work, found, f"reached/step={step}", [F.count(F.lit(1)).alias("n")])
        if not seen["n"]:
            return work.scan("reached").select("no", "side")


def link_regions(links: DataFrame, ids: DataFrame, work: Workspace) -> DataFrame:
    """node, group_id, group_size and region of every id.

    A group's ids all reach each other along ``links`` (distinct src and dst); the largest
    group, of several the one with the least id, is the core. ``in`` reaches it, ``out`` is
    reached from it, anything else is ``other``.
    """
    nodes, numbered = numbered_links(links.where("src <> dst"), ids, work)
    groups = strong_groups(numbered, work)
    rooted = work.write_plain(nodes.join(groups, "no", "left").select("node", "no", F.coalesce("root", "no").alias("root")), "rooted")
    sizes = rooted.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    sizes = work.write_plain(sizes, "sizes")
    core = sizes.orderBy(F.desc("group_size"), "group_id").first()
    core_root = core["root"] if core else -1
    sides = _around(rooted.where(F.col("root") == core_root), numbered, work)
    marked = rooted.join(sizes, "root").join(sides.groupBy("no").agg(F.min("side").alias("side")), "no", "left")
    region = F.when(F.col("root") == core_root, "core").otherwise(F.coalesce("side", F.lit("other")))
    return marked.select("node", "group_id", "group_size", region.alias("region"))


def entry_pages(catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """The entry page of every host: its node seen first, ties by node. ``hosts`` has one host a node."""
    seen = catalog.groupBy("node").agg(F.min("first_seen").alias("first_seen"))
    first = seen.join(hosts, "node").groupBy("host").agg(F.min(F.struct("first_seen", "node")).alias("first"))
    return first.select("first.node")


def clicks_from(entries: DataFrame, links: DataFrame, ids: DataFrame, work: Workspace) -> DataFrame:
    """node, clicks and entry_page: the fewest links from any entry to every id, and the least entry that is so near.

    A step follows only the links of nodes reached in the one before it. Both columns are null
    for ids that no entry leads to.
    """
    links = work.write_bucketed(links, "links", "src")
    reached = work.write_plain(entries.select("node", F.col("node").alias("entry_page")).distinct(), "reached/clicks=0")
    step = 0
    while True:
        step += 1
        found = links.join(reached, links["src"] == reached["node"]).groupBy(F.col("dst").alias("node")).agg(F.min("entry_page").alias("entry_page"))
        fresh = found.join(work.scan("reached").select("node"), "node", "left_anti")
        reached, seen = write_observed(work, fresh, f"reached/clicks={step}", [F.count(F.lit(1)).alias("n")])
        if not seen["n"]:
            return ids.join(work.scan("reached"), "node", "left").select("node", F.col("clicks").cast("int").alias("clicks"), "entry_page")


def reach_and_closeness(links: DataFrame, ids: DataFrame, work: Workspace, bits: int = SKETCH_BITS) -> DataFrame:
    """node, reached_from (about how many other ids lead to it) and closeness (the sum of 1 / distance over them).

    Each id keeps a distinct-count sketch of the ids within so many links; in every step it
    takes in the sketches of the ids that link to it. Sketches of a few hundred ids are exact.
    """
    links = work.write_bucketed(links.where("src <> dst"), "links", "src")
    own = ids.groupBy("node").agg(F.hll_sketch_agg("node", bits).alias("sketch"))
    start = own.select("node", "sketch", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("closeness"), F.lit(True).alias("grew"))
    state = work.write_bucketed(start, "reach-0", "node")
    distance = 0
    while True:
        distance += 1
        sending = state.where("grew").select(F.col("node").alias("src"), F.col("sketch").alias("sent"))
        taken = links.join(sending, "src").groupBy(F.col("dst").alias("node")).agg(F.hll_union_agg("sent").alias("taken"))
        merged = F.when(F.col("taken").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "taken"))
        joined = state.join(taken, "node", "left").select("node", merged.alias("sketch"), "size", "closeness", F.col("taken").isNotNull().alias("grew"))
        size = F.when(F.col("grew"), F.greatest("size", F.hll_sketch_estimate("sketch"))).otherwise(F.col("size"))
        sized = joined.select("node", "sketch", F.col("size").alias("before"), size.alias("size"), "closeness")
        gain = F.col("size") - F.col("before")
        grown = sized.select("node", "sketch", "size", (F.col("closeness") + gain / distance).alias("closeness"), (gain > 0).alias("grew"))
        state, seen = write_observed(work, grown, f"reach-{distance}", [F.count_if("grew").alias("grew")], bucket_key="node")
        work.drop(f"reach-{distance - 1}")
        if not seen["grew"]:
            return state.select("node", (F.col("size") - 1).cast("double").alias("reached_from"), "closeness")
