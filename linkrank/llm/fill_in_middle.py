"""Rearrange documents so that a model learns to fill in a missing middle part.

A text is a row of units, such as lines. Two places between units, drawn from the document's
id, cut it into prefix, middle and suffix. A counted quantifier for each part makes the
regular expression that captures all three in one match, so the cut text is written by one
replacement. Possessive quantifiers keep the match free of backtracking, however many units
a text has. Everything is a Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line break, or the rest of a text that doesn't end in one.
LINE = r"(?:[^\n]*+\n|[^\n]++)"


@dataclass(frozen=True)
class Marks:
    """What stands before each part in a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _drawn(id_column: str, seed: int, number: int) -> Column:
    """The draw of that number for a document: 32 bits of a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _quoted(mark: str) -> str:
    """The mark as it is written in a replacement."""
    return mark.replace("\\", "\\\\").replace("$", "\\$")


def fill_in_middle(
    documents: DataFrame,
    unit: str = LINE,
    marks: Marks = Marks(),
    percent: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents with all their columns, and what became of each text.

    ``fim_text`` is the rearranged text and ``fim_form`` its order: ``psm`` (prefix, suffix,
    middle), ``spm`` for ``suffix_first`` percent of the rearranged ones, or ``plain`` for the
    text as it was. Plain stay those not drawn as one of ``percent``, empty ones (a null text is
    empty) and those that hold a mark. ``fim_units`` counts the units; ``fim_prefix_chars`` and
    ``fim_middle_chars`` count code points and are null for a plain text. ``unit`` must match at
    every place of a text before its end. Rows with equal ids are cut at the same draws, and a
    null id draws as an empty one. Columns of these names are replaced.
    """
    added = ("fim_units", "fim_form", "fim_text", "fim_prefix_chars", "fim_middle_chars")
    kept = [c for c in documents.columns if c not in added]
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = documents.select(*kept, F.regexp_count(text, F.lit(unit)).cast("long").alias("fim_units"))

    one, two = (_drawn(id_column, seed, k) % (F.col("fim_units") + 1) for k in (0, 1))
    first, second = F.least(one, two), F.greatest(one, two)
    marked = F.contains(text, F.lit(marks.prefix)) | F.contains(text, F.lit(marks.suffix)) | F.contains(text, F.lit(marks.middle))
    plain = (F.col("fim_units") == 0) | marked | (_drawn(id_column, seed, 2) % 100 >= percent)
    order = F.when(_drawn(id_column, seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    formed = counted.withColumn("fim_form", F.when(plain, "plain").otherwise(order))

    units = lambda n: F.concat(F.lit(f"({unit}{{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), units(first), units(second - first), F.lit(r"(.*+)\z"))
    p, s, m = map(_quoted, (marks.prefix, marks.suffix, marks.middle))
    parts = F.when(F.col("fim_form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    cut = F.when(F.col("fim_form") == "plain", text).otherwise(F.regexp_replace(text, pattern, parts))
    written = formed.withColumn("fim_text", cut)

    at = lambda mark: F.locate(mark, F.col("fim_text"))
    prefix_end = F.when(F.col("fim_form") == "psm", at(marks.suffix)).when(F.col("fim_form") == "spm", at(marks.middle))
    prefix_chars = prefix_end - at(marks.prefix) - len(marks.prefix)
    middle_chars = F.when(F.col("fim_form") != "plain", F.char_length("fim_text") - at(marks.middle) - len(marks.middle) + 1)
    return written.select("*", prefix_chars.cast("long").alias(added[3]), middle_chars.cast("long").alias(added[4]))


def restored_text(text: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text of a rearranged one: no mark can begin in a part, so each is found where it was put."""
    p, s, m = map(re.escape, (marks.prefix, marks.suffix, marks.middle))
    psm = F.regexp_replace(text, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z"), F.lit("$1$3$2"))
    spm = F.regexp_replace(text, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
