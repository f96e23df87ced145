"""Near-duplicate documents: MinHash with tensored banding, then exact verification.

Two small collections of bands are computed for each document. A hash table's key
joins one band of the first with one of the second, so b bands in each make b * b
tables from 2 * b bands: the number of MinHash values grows as the square root of
the number of tables. Documents with equal shingle sets count as one from the start.

Documents that share keys, directly or through others, form a candidate group. Within
a group the full shingle sets are compared, all with all, by counting common shingles in
an inverted index; one row a linked document leaves the comparison, never the pairs. A
large group is dealt out as pairs of parts, so no task holds more than two parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import SPACED, blocks, returning_memory, text_buffers, windows, words
from linkrank.operators.components import connected_components
from linkrank.sources.workspace import Workspace

#: Chance that two documents just similar enough share no table. They are still compared if
#: others put both in one candidate group.
MISSED = 3e-4
#: MinHash values in a band, unless that takes more bands than this in each collection.
BAND_VALUES = 4
MOST_BANDS = 20

#: Shingles that one part of the candidates holds, about.
PART_SHINGLES = 800_000

_JOIN = np.uint64(0x9E3779B97F4A7C15)


def band_sizes(percent: int) -> tuple[int, int]:
    """Bands in each collection, and MinHash values in a band, for documents of that similarity or more.

    Two of similarity s meet with probability (1 - (1 - s ** values) ** bands) ** 2.
    """
    similarity = min(max(percent, 1), 100) / 100
    for values in range(BAND_VALUES, 0, -1):
        apart = 1 - similarity**values
        bands = math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log(apart)) if apart else 1
        if bands <= MOST_BANDS:
            break
    return bands, values


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; fewer words make one shingle."""
    found = words(data, bounds, SPACED)
    counts = np.diff(found.bounds)
    first, keys = windows(found, size)
    at = np.searchsorted(first, found.bounds).tolist()
    sets = [np.unique(keys[a:b]) for a, b in zip(at, at[1:])]
    for fewer in range(1, size):
        rows = np.flatnonzero(counts == fewer)
        if len(rows):
            first, keys = windows(found, fewer)
            for row, place in zip(rows.tolist(), np.searchsorted(first, found.bounds[rows]).tolist()):
                sets[row] = keys[place : place + 1]
    return sets


def _bands(sets: list[np.ndarray], bands: int, size: int) -> np.ndarray:
    """A row of 2 * ``bands`` hashes, each of ``size`` MinHash values, for each set; none is empty."""
    factors, terms = np.random.default_rng(20_240_229).integers(0, 1 << 32, (2, 2 * bands * size), np.uint32)
    factors |= np.uint32(1)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.empty((len(factors), len(sets)), np.uint64)
    for k, (factor, term) in enumerate(zip(factors, terms)):
        least[k] = np.minimum.reduceat(values * factor + term, starts)
    joined = np.repeat(np.arange(2 * bands, dtype=np.uint64), len(sets)).reshape(2 * bands, -1)  # no two bands have equal hashes
    for value in range(size):
        joined = (joined ^ least[value::size]) * _JOIN
        joined ^= joined >> np.uint64(29)
    return joined.T.view(np.int64)


def _sketch(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, n_shingles, the set's digest, and its bands; without words the last three are null."""
    bands, values = band_sizes(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            for first, end in blocks(bounds):
                sets = shingle_sets(data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first], size)
                full = [k for k, s in enumerate(sets) if len(s)]
                keys, left, right = ([None] * len(sets) for _ in range(3))
                for k, row in zip(full, _bands([sets[k] for k in full], bands, values) if full else ()):
                    keys[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                    left[k], right[k] = row[:bands], row[bands:]
                counts = pa.array([len(s) for s in sets], pa.int64())
                columns = [batch.column(0).slice(first, end - first), counts, pa.array(keys, pa.binary())]
                columns += [pa.array(x, pa.list_(pa.int64())) for x in (left, right)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set", "left", "right"])

    kind = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(returning_memory(sketch), f"id {kind}, n_shingles long, set binary, left array<long>, right array<long>")


def _with_sets(documents: DataFrame, size: int) -> DataFrame:
    """The digest and the packed hashes of each document's shingle set."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            for first, end in blocks(bounds):
                sets = shingle_sets(data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first], size)
                packed = [s.tobytes() for s in sets]
                digests = [hashlib.blake2b(s, digest_size=16).digest() for s in packed]
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["set", "shingles"])

    return documents.mapInArrow(returning_memory(pack), "set binary, shingles binary")


def _links_in_parts(parts: pa.Table, percent: int) -> pa.Table:
    """For every set with links in these parts: another set that they reach, the same for all of a component."""
    inside = parts.column("low")[0].as_py() == parts.column("high")[0].as_py()
    part = parts.column("part").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in parts.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(numbers, kind="stable")]
    held = np.bincount(numbers, minlength=len(shingles))
    begins = np.cumsum(held) - held
    roots = np.arange(len(sets))
    for one in range(len(sets)):
        if not inside and part[one] != part[0]:
            continue
        own = numbers[ends[one] - sizes[one] : ends[one]]
        own = own[held[own] > 1]
        length = held[own]
        places = np.arange(int(length.sum())) + np.repeat(begins[own] - np.cumsum(length) + length, length)
        common = np.bincount(holders[places], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + sizes[one] - common)
        if not inside:
            linked &= part != part[one]
        linked[one] = False
        if linked.any():
            joined = np.unique(np.append(roots[linked], roots[one]))
            if len(joined) > 1:
                roots[np.isin(roots, joined)] = joined[0]
    rows = np.flatnonzero(roots != np.arange(len(sets)))
    names = parts.column("set")
    return pa.table({"set": names.take(rows), "root": names.take(roots[rows])})


def _verified_links(documents: DataFrame, classes: DataFrame, groups: DataFrame, size: int, percent: int, work: Workspace) -> DataFrame:
    """Links between sets of one candidate group, confirmed on the full sets; enough to connect what is linked."""
    members = groups.select(F.col("id").alias("set"), F.col("component").alias("group"))
    members = work.write_plain(members.union(groups.select("component", "component").distinct()), "members")
    ids = work.write_plain(classes.join(members, "set").select("id").distinct(), "ids")
    sets = _with_sets(documents.join(ids, "id", "left_semi"), size)
    sets = work.write_plain(sets.join(members, "set").dropDuplicates(["set"]), "sets")

    shingles = F.octet_length("shingles") / 8
    totals = work.write_plain(sets.groupBy("group").agg(F.sum(shingles).alias("total")), "totals")
    bundles = int((totals.select(F.sum("total")).first()[0] or 0) // PART_SHINGLES) + 1
    large = totals.where(f"total > {PART_SHINGLES}").select("group", F.ceil(F.col("total") / PART_SHINGLES).alias("parts"))
    dealt = sets.join(work.write_plain(large, "large"), "group", "left")
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))  # small groups are compared together
    dealt = dealt.withColumn("bundle", F.when(F.col("parts").isNull(), bundle)).withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("group", F.when(F.col("bundle").isNull(), F.col("group")))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    found = dealt.groupBy("bundle", "group", "low", "high").applyInArrow(lambda parts: _links_in_parts(parts, percent), "set binary, root binary")
    found = work.write_plain(found, "links")
    for name in ("members", "ids", "sets", "totals", "large"):
        work.drop(name)
    return found


def _shared_bands(bands: DataFrame, side: str) -> DataFrame:
    """``set`` and ``band``: the bands of one collection that some other set has, too.

    Most documents have no near copy and leave here. The table of shared bands grows with the
    documents, so it isn't broadcast.
    """
    single = bands.select("set", F.explode(side).alias("band"))
    shared = single.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    return single.join(shared.hint("merge"), "band").select("set", "band")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of distinct shingles of ``size`` words
    (A-Z lower-cased, split at white space) are similar to ``percent`` or more. The
    component's id is the smallest id that links reach; that document is kept. A text
    without words, or null, is linked with nothing. Rows with equal ids and texts are
    judged alike; with a null id a row has no component of its own and counts for none.
    Other columns are left out, whatever their names. Intermediate tables go to the
    session's checkpoint folder.
    """
    work = Workspace(documents.sparkSession, "minhash")
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = work.write_plain(_sketch(chosen, size, percent), "sketches")
    known = sketches.where("set is not null and id is not null")
    first = known.groupBy("set").agg(F.min("id").alias("id"))
    classes = work.write_plain(first, "classes")
    bands = work.write_plain(known.join(classes, ["set", "id"]).dropDuplicates(["set"]).select("set", "left", "right"), "bands")

    left = work.write_plain(_shared_bands(bands, "left"), "left")
    right = _shared_bands(bands.join(left.select("set").distinct().hint("merge"), "set", "left_semi"), "right")
    right = work.write_plain(right, "right")
    work.drop("bands")
    crossed = left.join(right.withColumnRenamed("band", "other"), "set")
    tables = work.write_plain(crossed.select(F.xxhash64("band", "other").alias("key"), "set"), "tables")
    work.drop("left")
    work.drop("right")

    pivots = tables.groupBy("key").agg(F.min("set").alias("one"), F.count("*").alias("n")).where("n > 1").select("key", "one")
    pivots = work.write_plain(pivots, "pivots")
    near = tables.join(pivots, "key").where("set <> one").select("one", "set").distinct()
    groups = connected_components(near, work, "candidates")
    work.drop("tables")
    work.drop("pivots")
    parts = connected_components(_verified_links(chosen, classes, groups, size, percent, work), work, "linked")

    root = F.coalesce("component", "set").alias("root")
    rooted = classes.join(parts.withColumnRenamed("id", "set"), "set", "left").select("set", "id", root)
    rooted = work.write_plain(rooted, "rooted")
    least = work.write_plain(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "least")
    labels = work.write_plain(rooted.join(least, "root").select("set", "component_id"), "labels")
    found = sketches.select("id", "n_shingles", "set").join(labels, "set", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    kept = F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    found = work.write_plain(found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), kept), "found")
    work.release(keep=("found",))
    return found
