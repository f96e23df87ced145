"""Mix sources to target sizes: how often each document goes into a training mix.

Every source has a share of the mix in words. Entropy balancing finds the rates at which its
documents are taken: of all rates up to a limit that add up to the target, those closest to 1.
They are tilted exponentially by size, ``exp(t * words)``, with one number t a source, the
solution of a convex dual problem. Newton steps find it for all sources at once, from a table
of how many documents of each size a source has.

Rates become whole copies along one order of all documents (source, size, hash): running sums
of the rates say where another copy falls due. What a source then lacks or has too much is
settled by single documents of about that size. Everything is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import write_observed
from linkrank.plans.publish import number_ids
from linkrank.sources.workspace import Workspace

#: A word is a run of anything but a space or the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]++"

#: A source's rates are found when they miss its target by less than this part of it.
RATE_ERROR = 1e-9
#: Copies of single documents are settled until a source misses its target by less than this part of it.
COPY_ERROR = 1e-3

#: Rates are added up as whole numbers of this part of a copy, so that sums don't depend on their order.
_FINE = 10**8


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float, work: Workspace) -> DataFrame:
    """``source``, ``words`` and ``target`` of every source, from its words.

    In code-point order, null last, the sources weigh ``weights``, again and again. Together
    they get ``share`` times all words, by weight, but none over ``most`` times its own; what
    is over goes to the others by weight.
    """
    numbered = number_ids(sources.where("source is not null").select(F.col("source").alias("node")), work)
    weighed = sources.join(numbered.withColumnRenamed("node", "source"), "source", "left")
    place = F.coalesce("no", F.lit(numbered.count())) % len(weights)
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), place.cast("int"))
    weighed = work.write_plain(weighed.select("source", "words", weight.alias("weight")), "weights")
    limit = F.col("words") * F.lit(float(most))
    level = 0.0  # what a source gets for each unit of its weight, unless that is above its limit
    while True:
        above = F.col("weight") * F.lit(level) > limit
        sums = weighed.agg(
            F.sum("words").alias("words"), F.sum(F.when(above, limit)).alias("full"), F.sum(F.when(~above, F.col("weight"))).alias("weight")
        ).first()
        free = share * (sums["words"] or 0) - (sums["full"] or 0.0)
        raised = free / sums["weight"] if sums["weight"] else math.inf
        if raised <= level or raised == math.inf:
            level = raised
            break
        level = raised
    target = limit if level == math.inf else F.least(F.col("weight") * F.lit(level), limit)
    return weighed.select("source", "words", target.alias("target"))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    """Copies of a document of that size, on average; those without words stay as they are."""
    return F.when(size > 0, F.least(F.exp(tilt * size), F.lit(float(most)))).otherwise(1.0)


def balanced_tilts(cells: DataFrame, targets: DataFrame, most: float, work: Workspace) -> DataFrame:
    """The targets with each source's ``tilt``, at which its documents' rates add up to the target.

    ``cells`` has the number ``n`` of documents for each source and size. The sum of the rates
    rises with the tilt, so a Newton step that would leave the bounds known so far is replaced
    by their middle.
    """
    ratio = F.try_divide("target", "words")
    low = F.when(ratio < 1, F.ln(ratio)).otherwise(0.0)
    high = F.when(ratio < 1, 0.0).otherwise(math.log(most))
    done = (F.col("words") == 0) | (ratio >= most) | (ratio <= 0)
    start = F.when(ratio >= most, high).when(ratio <= 0, -math.inf).otherwise(0.0)
    state = targets.select("source", "words", "target", start.alias("tilt"), low.alias("low"), high.alias("high"), F.coalesce(done, F.lit(True)).alias("done"))
    state = work.write_plain(state, "tilts-0")
    step, left = 0, 1
    while left:
        step += 1
        joined = cells.join(state.where("not done"), F.col("cell_source").eqNullSafe(F.col("source")))
        taken = F.col("n") * F.col("size") * _rate(F.col("tilt"), F.col("size"), most)
        slope = F.when(F.exp(F.col("tilt") * F.col("size")) < most, taken * F.col("size")).otherwise(0.0)
        found = joined.groupBy("source", "words", "target", "tilt", "low", "high").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        miss = F.col("taken") - F.col("target")
        low, high = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")), F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        found = found.select("source", "words", "target", "tilt", "slope", miss.alias("miss"), low.alias("low"), high.alias("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.col("miss") / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        stuck = (middle <= F.col("low")) | (middle >= F.col("high"))  # no number lies between the bounds
        settled = (F.abs("miss") <= RATE_ERROR * F.col("target")) | stuck
        moved = F.when(settled, F.col("tilt")).when(inside, newton).otherwise(middle)
        found = found.select("source", "words", "target", moved.alias("tilt"), "low", "high", settled.alias("done"))
        state, seen = write_observed(work, found.union(state.where("done")), f"tilts-{step}", [F.count_if(~F.col("done")).alias("left")])
        work.drop(f"tilts-{step - 1}")
        left = int(seen["left"])
    return state.select(F.col("source"), F.col("words").alias("source_size"), "target", "tilt")


def _copies(rated: DataFrame, work: Workspace) -> DataFrame:
    """The rows with whole ``copies``: along the order of all rows, a source's running sum of rates is rounded down.

    The rows are ordered and written first. Each partition of that order is added up by itself,
    from the sum of the partitions before it; no source is gathered in one task.
    """
    ordered = rated.orderBy("source", F.desc("size"), "hash", "id").withColumn("row", F.monotonically_increasing_id())
    ordered = work.write_plain(ordered, "ordered").withColumn("part", F.shiftright("row", 33))
    sums = ordered.groupBy("source", "part").agg(F.sum("rate").alias("sum"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    sums = work.write_plain(sums, "sums")
    joined = ordered.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).drop("of", "in")
    upto = F.col("before") + F.sum("rate").over(Window.partitionBy("part", "source").orderBy("row")) + _FINE // 2
    copies = F.expr(f"upto div {_FINE} - (upto - rate) div {_FINE}").alias("copies")
    return work.write_plain(joined.withColumn("upto", upto).select(*rated.columns, "row", copies), "copies")


def _settled(copied: DataFrame, most: int, work: Workspace) -> DataFrame:
    """The rows with the copies of a few documents one up or down, so that every source comes near its target.

    In each round a source changes the document whose size is closest to what it misses, as
    long as that brings it nearer. Only one row a source comes out of a round.
    """
    changes = work.write_plain(copied.select("row", F.lit(0).alias("change")).limit(0), "changes-0")
    sums = copied.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    misses = work.write_plain(sums.select(F.col("source").alias("of"), "target", (F.col("target") - F.col("taken")).alias("miss")), "misses-0")
    step = 0
    while True:
        open_ = misses.where(F.abs("miss") > COPY_ERROR * F.col("target")).drop("target")
        rows = copied.join(changes, "row", "left_anti").join(open_, F.col("source").eqNullSafe(F.col("of")))
        fits = F.when(F.col("miss") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        after = F.abs(F.abs("miss") - F.col("size"))
        best = rows.where(fits & (after < F.abs("miss"))).groupBy("of", "miss").agg(F.min(F.struct(after.alias("after"), "row", "size")).alias("best"))
        step += 1
        best = work.write_plain(best.select("of", "best.row", "best.size", F.signum("miss").cast("int").alias("change")), f"best-{step}")
        if best.isEmpty():
            break
        changes = work.write_plain(changes.union(best.select("row", "change")), f"changes-{step}")
        moved = best.select(F.col("of").alias("source"), (F.col("change") * F.col("size")).alias("moved"))
        left = misses.join(moved, F.col("of").eqNullSafe(F.col("source")), "left")
        misses = work.write_plain(left.select("of", "target", (F.col("miss") - F.coalesce("moved", F.lit(0))).alias("miss")), f"misses-{step}")
    return copied.join(changes, "row", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    share: float = 1.0,
    most: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per document: its id, ``size`` and ``source_size`` in words, ``target``, ``copies`` and ``taken``.

    ``target`` is what its source should have in the mix (see ``source_targets``), ``copies``
    how often the document goes in, ``most`` times at most, and ``taken`` the words that makes.
    A source comes as near to its target as its documents' sizes allow, up to a thousandth. The
    same rows give the same result in any order. Documents with null as their source form one
    source; a null or empty text has no words. Of repeated rows each counts by itself.
    """
    work = Workspace(documents.sparkSession, "mix")
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    sized = work.write_plain(sized.withColumn("hash", F.xxhash64("id")), "sizes")
    cells = sized.groupBy(F.col("source").alias("cell_source"), "size").agg(F.count("*").alias("n"))
    cells = work.write_plain(cells, "cells")
    sources = work.write_plain(cells.groupBy(F.col("cell_source").alias("source")).agg(F.sum(F.col("n") * F.col("size")).alias("words")), "sources")
    targets = source_targets(sources, weights, share, most, work)
    tilts = balanced_tilts(cells, targets, most, work).withColumnRenamed("source", "of")
    rate = F.round(_rate(F.col("tilt"), F.col("size"), most) * _FINE).cast("long")
    rated = sized.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select("id", "source", "size", "hash", "source_size", "target", rate.alias("rate"))
    found = _settled(_copies(rated, work), most, work)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    mix = work.write_plain(found.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", taken), "mix")
    work.release(keep=("mix",))
    return mix
