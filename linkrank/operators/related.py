"""Related pages: pairs that largely the same nodes link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace

#: Two pages are related if at least one in so many of the nodes linking to either links to both.
ONE_IN = 5
#: Fewer common linking nodes than this say nothing.
LEAST_SHARED = 2
#: Words of 64 bits in a page's mark. Lists of up to about 250 linking nodes can be told apart by it.
MARK_WORDS = 8


def _marks() -> list[Column]:
    """The words of a mark of the list ``by``: every number in it sets one bit."""
    spot = f"pmod(hash(x), {64 * MARK_WORDS})"
    return [
        F.expr(f"aggregate(by, 0L, (m, x) -> m | if({spot} div 64 = {k}, shiftleft(1L, {spot} % 64), 0L))").alias(f"mark_{k}")
        for k in range(MARK_WORDS)
    ]


def _most_shared() -> Column:
    """No more than this can be in the lists of both ``one`` and ``other``: a bit that only one mark has stands for a node that only this list has."""

    def own(a: str, b: str) -> Column:
        bits = [F.bit_count(F.col(f"{a}.mark_{k}").bitwiseAND(F.bitwise_not(f"{b}.mark_{k}"))) for k in range(MARK_WORDS)]
        return F.col(f"{a}.n") - sum(bits[1:], bits[0])

    return F.least(own("one", "other"), own("other", "one"))


def related_pages(links: DataFrame, work: Workspace) -> DataFrame:
    """page, other_page, shared and similarity, once for every related pair; ``links`` has distinct src and dst.

    A page's linking nodes are put in order, those with the fewest links first. Related pages
    share so many that one is among the first of both, with enough still to come. So pages meet
    only at such nodes: the busiest one never brings two together, and others do so for few of
    their pages. Most pairs that meet share little else. Their marks show that, so that only
    the others are counted on their full lists.
    """
    busy = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "src")
    busy = work.write_plain(busy.select("src", F.monotonically_increasing_id().alias("no")), "busy")
    lists = links.join(busy, "src").groupBy(F.col("dst").alias("page")).agg(F.sort_array(F.collect_list("no")).alias("by"))
    lists = work.write_plain(lists.select("page", "by", F.size("by").alias("n"), *_marks()).where(f"n >= {LEAST_SHARED}"), "lists")

    needed = F.greatest(F.lit(LEAST_SHARED), F.ceil(F.col("n") / ONE_IN).cast("int"))
    marks = [f"mark_{k}" for k in range(MARK_WORDS)]
    first = lists.select("page", "n", *marks, F.posexplode(F.slice("by", F.lit(1), F.col("n") - needed + 1)).alias("at", "by"))
    first = first.select("page", "n", *marks, "by", (F.col("n") - F.col("at")).alias("left"))
    most = F.least("one.left", "other.left", _most_shared())
    enough = (most >= LEAST_SHARED) & (most * (ONE_IN + 1) >= F.col("one.n") + F.col("other.n"))
    # Both sides are the same rows in the same columns, so they are moved once.
    pairs = first.alias("one").join(first.alias("other"), F.col("one.by") == F.col("other.by"))
    met = pairs.where((F.col("one.page") < F.col("other.page")) & enough).select("one.page", F.col("other.page").alias("other_page")).distinct()
    met = work.write_plain(met, "met")

    both = met.join(lists, "page").join(lists.select(F.col("page").alias("other_page"), F.col("by").alias("other_by"), F.col("n").alias("m")), "other_page")
    shared = F.size(F.array_intersect("by", "other_by")).cast("long").alias("shared")
    counted = both.select("page", "other_page", shared, (F.col("n") + F.col("m")).alias("sum"))
    found = counted.where((F.col("shared") >= LEAST_SHARED) & (F.col("shared") * (ONE_IN + 1) >= F.col("sum")))
    return found.select("page", "other_page", "shared", (F.col("shared") / (F.col("sum") - F.col("shared"))).alias("similarity"))
