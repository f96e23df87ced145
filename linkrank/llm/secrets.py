"""Find and mask secrets in documents, with a trigram index that narrows the candidates.

A rule's regular expression is read for the texts it can't match without: alternatives,
each a set of trigrams that must all occur. The index holds, for each trigram asked for,
the documents it occurs in; the postings of an alternative's trigrams are intersected and
only the documents left are searched with the expression. A rule without such trigrams,
like a long run of hex digits, searches every document. Everything is a Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("key_block", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

#: More texts than this for one part of an expression count as any text.
MOST_TEXTS = 64

#: Pieces of a text that are cut from one stretch of it.
CUT_TOGETHER = 256


def _texts(part) -> set[str] | None:
    """All lower-cased texts that a parsed part of an expression matches, or None for too many."""
    operation, value = part
    name = str(operation)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        chars = [_texts(x) for x in value]
        return None if None in chars else _few(set().union(*chars))
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        options = [_sequence(x) for x in value[1]]
        return None if None in options else _few(set().union(*options))
    if name == "MAX_REPEAT" and value[1] == 1:
        once = _sequence(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def _few(texts: set[str]) -> set[str] | None:
    return texts if len(texts) <= MOST_TEXTS else None


def _sequence(parts) -> set[str] | None:
    texts = {""}
    for part in parts:
        more = _texts(part)
        texts = None if more is None else _few({a + b for a, b in product(texts, more)})
        if texts is None:
            return None
    return texts


def trigram_query(pattern: str) -> set[frozenset[str]] | None:
    """Alternatives of trigrams, one of which every match holds whole; None if nothing is mandatory."""
    runs, texts = [], {""}
    for part in [*re._parser.parse(pattern), ("END", None)]:
        more = _texts(part)
        longer = None if more is None else _few({a + b for a, b in product(texts, more)})
        if longer is None:
            runs.append(texts)
        texts = longer or more or {""}
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return None
    queries = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in best}
    return {q for q in queries if not any(other < q for other in queries)}


def trigram_index(documents: DataFrame, trigrams: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings: the number of a trigram in the list, and the id of a document whose text holds it in any case."""
    lowered = documents.select(F.col(id_column).alias("id"), F.lower(F.col(text_column)).alias("low"))
    held = F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(k)) for k, t in enumerate(trigrams)))
    postings = lowered.select(F.explode(F.array_compact(held)).alias("trigram"), "id")
    return postings.sortWithinPartitions("trigram")


def candidates(index: DataFrame, trigrams: list[str], queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """``id`` and ``kinds``: the rules whose trigram query the document's postings fulfil."""
    bits = {t: 1 << k for k, t in enumerate(trigrams)}
    held = index.groupBy("id").agg(F.expr("bit_or(shiftleft(1L, trigram))").alias("held"))

    def fulfils(query: set[frozenset[str]]) -> Column:
        found = F.lit(False)
        for wanted in sorted(sum(bits[t] for t in alternative) for alternative in query):
            found |= F.col("held").bitwiseAND(F.lit(wanted)) == F.lit(wanted)
        return found

    kinds = F.array_compact(F.array(*(F.when(fulfils(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each element merged with all before it: every step reaches twice as far back, so n elements take log n steps."""

    def reach(so_far: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(so_far, lambda x, at: F.when(at >= back, merge(x, F.get(so_far, at - back))).otherwise(x))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))
    return F.aggregate(steps, values, reach)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule matches, in code points: the texts between matches and the matches add up to the places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )

    def place(part: Column, end: Column) -> Column:
        span = F.struct((end - part["length"]).alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.when(part["value"] >= rule.least, span)

    def places(found: Column) -> Column:
        sizes = F.transform(found, lambda x: x["before"] + F.coalesce(x["length"], F.lit(0)))
        return F.zip_with(found, _bound(sizes, lambda x: _running(x, lambda a, b: a + b)), place)

    return F.array_compact(_bound(parts, places))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns and ``secrets``, which replaces a column of that name.

    ``secrets`` lists each match's start, the rule's rank, end (exclusive, both in code
    points) and kind, by start and then rank. Matches of one rule don't overlap and are
    taken from the left. A null or empty text has none; repeated rows are searched alike.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    trigrams = sorted(set().union(*(t for q in queries.values() for t in q)))
    if len(trigrams) > 63:
        raise ValueError(f"the rules ask for {len(trigrams)} trigrams; at most 63 are indexed together")
    work = Workspace(documents.sparkSession, "secrets")
    index = work.write_plain(trigram_index(documents, trigrams, id_column, text_column), "index")
    narrowed = candidates(index, trigrams, queries).withColumnsRenamed({"id": "__id", "kinds": "__kinds"})
    columns = [c for c in documents.columns if c != "secrets"]
    joined = documents.join(narrowed, documents[id_column].eqNullSafe(F.col("__id")), "left")
    text = F.col(text_column)
    found = []
    for order, rule in enumerate(rules):
        asked = F.array_contains("__kinds", rule.kind) if rule.kind in queries else F.lit(True)
        found.append(F.when(asked, F.when(text.rlike(rule.pattern), _spans(text, rule, order))))
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return joined.select(*columns, spans.alias("secrets"))


def _pieces(text: Column, ranges: Column) -> Column:
    """The text in each range. Ranges are cut from a stretch of text that holds some of them, as a place is found by counting from the start."""

    def cut(some: Column) -> Column:
        first, end = some[0]["from"], F.element_at(some, -1)["to"]
        inside = lambda stretch: F.transform(some, lambda x: F.substring(stretch, x["from"] - first + 1, x["to"] - x["from"]))
        return _bound(F.substring(text, first + 1, end - first), inside)

    groups = F.sequence(F.lit(0), F.floor((F.size(ranges) - 1) / CUT_TOGETHER).cast("int"))
    return F.flatten(F.transform(groups, lambda k: _bound(F.slice(ranges, k * CUT_TOGETHER + 1, CUT_TOGETHER), cut)))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, and every secret in their texts replaced by ``mark``."""
    found = find_secrets(documents.withColumn("__text", F.col(text_column)), rules, id_column, "__text")
    text = F.col("__text")
    ends = _bound(F.transform("secrets", lambda x: x["end"]), lambda x: _running(x, F.greatest))
    starts = F.concat(F.transform("secrets", lambda x: x["start"]), F.array(F.char_length(text)))
    between = lambda end, start: F.when(start >= end, F.struct(end.alias("from"), start.alias("to")))
    kept = F.array_compact(F.zip_with(F.concat(F.array(F.lit(0)), ends), starts, between))
    masked = F.when(F.size("secrets") > 0, F.array_join(_bound(kept, lambda x: _pieces(text, x)), mark)).otherwise(text)
    return found.select(*(masked.alias(c) if c == text_column else c for c in documents.columns if c in found.columns))
