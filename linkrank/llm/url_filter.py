"""Judge urls by block and allow rules that a cascade of Bloom filters holds exactly.

Every url has candidate keys: its host and the domains above it, each with the beginnings
of its path that some rule is as long as. The first filter holds the listed keys. The second
holds those keys of the corpus that the first takes for listed although they aren't, the
third the listed ones that the second takes for such, and so on until a filter errs on no
key. As the levels were built over all keys of the corpus, the answers are exact for it,
and tasks need only the filters, not the lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace

#: Least places in a filter. Each place takes a byte; a filter of more than MOST_PLACES isn't
#: broadcast: give such a list in parts.
LEAST_PLACES = 1024
MOST_PLACES = 64 << 20
#: A level errs on about half as many keys as the one before it, so this many are never needed.
MOST_LEVELS = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#`` in lower case (A-Z), and then up to ``?`` or ``#``.

    Both are empty for a null or one without ``://``.
    """
    after = F.when(F.locate("://", url) > 0, F.substring_index(F.substring(url, F.locate("://", url) + 3, F.char_length(url)), "#", 1))
    after = F.coalesce(F.substring_index(after, "?", 1), F.lit(""))
    host = F.substring_index(after, "/", 1)
    path = F.substring(after, F.char_length(host) + 1, F.char_length(after))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_keys(host: Column, path: Column, lengths: list[int], most_labels: int) -> Column:
    """All rules that could fit, longest first: the domains of up to so many labels with each beginning of the path of those lengths."""
    ends = F.substring_index(host, ".", -most_labels)
    labels = F.split(ends, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, sorted(lengths, reverse=True))), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda n: F.concat(d, F.substring(path, F.lit(1), n)))))
    longest_first = lambda a, b: F.when(F.char_length(a) > F.char_length(b), -1).when(F.char_length(a) < F.char_length(b), 1).otherwise(0)
    return F.when(F.size(starts) > 0, F.array_sort(keys, longest_first)).otherwise(F.array().cast("array<string>"))


@dataclass
class Bloom:
    """A Bloom filter over 64-bit hashes: which of its places are taken, and the places of a key."""

    taken: np.ndarray
    each: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        first, step = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
        return (first[:, None] + step[:, None] * np.arange(self.each, dtype=np.uint64)) % np.uint64(len(self.taken))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.taken[self.places(hashes)].all(axis=1)


class Cascade:
    """Bloom filters by level; a key's hash is seeded with its level."""

    def __init__(self):
        self.levels: list[Bloom] = []

    def holds(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Whether keys are listed, by their hash at every level."""
        listed = np.zeros(len(hashes[0]) if hashes else 0, bool)
        inside = np.arange(len(listed))
        for level, bloom in enumerate(self.levels):
            inside = inside[bloom.holds(hashes[level][inside])]
            listed[inside] = level % 2 == 0
        return listed


def _seeded(key: Column | str, level: int) -> Column:
    """The key's hash at that level. The level seeds it, so keys that clash at one level part at the next."""
    return F.xxhash64(F.lit(level), key)


def _bloom(keys: DataFrame, level: int, count: int, others: int) -> Bloom:
    """A filter of the keys that errs on about as many others as it holds keys.

    So each level is about as large as the list, however many keys the corpus has.
    Tasks send the places of their keys, each of which comes to the driver once.
    """
    each = max(2, math.ceil(math.log2(1 + others / count)))
    size = max(LEAST_PLACES, math.ceil(1.45 * each * count))
    if size > MOST_PLACES:
        raise ValueError(f"a filter of {count} keys takes {size} places; at most {MOST_PLACES} are broadcast")
    bloom = Bloom(np.zeros(size, bool), each)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        empty = Bloom(np.zeros(size, bool), each)
        for batch in batches:
            yield pd.DataFrame({"place": np.unique(empty.places(batch["hash"].to_numpy().view(np.uint64))).astype(np.int64)})

    found = keys.select(_seeded("key", level).alias("hash")).mapInPandas(places, "place long").distinct().toArrow()
    bloom.taken[found["place"].to_numpy()] = True
    return bloom


def build_cascade(listed: DataFrame, universe: DataFrame, work: Workspace, label: str) -> Cascade:
    """The cascade that tells the ``key`` rows of ``listed`` from all others in ``universe``; both are distinct."""
    cascade = Cascade()
    inside = work.write_plain(listed.join(universe, "key", "left_semi"), f"{label}-listed")
    outside = work.write_plain(universe.join(listed, "key", "left_anti"), f"{label}-others")
    while (count := inside.count()) > 0:
        level = len(cascade.levels)
        if level == MOST_LEVELS:
            raise RuntimeError(f"{count} keys are still taken for others after {level} levels")
        held = _bloom(inside, level, count, outside.count())
        cascade.levels.append(held)
        shared = universe.sparkSession.sparkContext.broadcast(held)

        @F.pandas_udf("boolean")
        def passes(hashes: pd.Series) -> pd.Series:
            return pd.Series(shared.value.holds(hashes.to_numpy().view(np.uint64)))

        errors = outside.where(passes(_seeded("key", level)))
        inside, outside = work.write_plain(errors, f"{label}-{level}"), inside
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """The pages with all their columns, and ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all subdomains if the url's path starts with the rule's; the longest one wins, and a rule
    listed with both verdicts blocks. Without a rule the verdict is ``default``. Rules with a
    null are left out. Columns of these names are replaced; repeated rows are judged alike.
    """
    spark = pages.sparkSession
    work = Workspace(spark, "urls")
    rules = rules.na.drop().select(F.concat(F.lower("host"), "path").alias("key"), F.char_length("path").alias("length"), "host", "verdict").distinct()
    lengths = [row[0] for row in rules.select("length").distinct().collect()]
    most_labels = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1
    host, path = host_and_path(F.col(url_column))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths, most_labels)
    universe = work.write_plain(split.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct(), "universe")
    blocked = rules.where("verdict = 'block'").select("key").distinct()
    allowed = rules.where("verdict = 'allow'").select("key").distinct().join(blocked, "key", "left_anti")
    cascades = [build_cascade(listed, universe, work, name) for name, listed in (("block", blocked), ("allow", allowed))]
    shared = spark.sparkContext.broadcast(cascades)
    levels = max(len(c.levels) for c in cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1)
            counts = hashes.value_lengths().to_numpy(zero_copy_only=False) // max(levels, 1)
            flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, max(levels, 1))
            blocks, allows = (c.holds(list(flat.T)) for c in shared.value)
            row = np.repeat(np.arange(len(counts)), counts)
            hits = np.flatnonzero(blocks | allows)
            rows, at = np.unique(row[hits], return_index=True)
            place = np.full(len(counts), -1)
            place[rows] = hits[at] - (np.cumsum(counts) - counts)[rows]
            verdict = np.full(len(counts), default, object)
            verdict[rows] = np.where(blocks[hits[at]], "block", "allow")
            columns = [*batch.columns[:-1], pa.array(place, pa.int32()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "__place", "verdict"])

    hashed = F.flatten(F.transform("__keys", lambda k: F.array(*(_seeded(k, level) for level in range(max(levels, 1))))))
    keyed = split.withColumn("__keys", keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    found = keyed.withColumn("__hashes", hashed).mapInArrow(judge, f"{schema}, __place int, verdict string")
    rule = F.when(F.col("__place") >= 0, F.get("__keys", F.col("__place")))
    return found.select(*kept, "host", "path", rule.alias("rule"), "verdict")
