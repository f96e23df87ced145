"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Vectors that lie on the same sides of a table's hyperplanes share a bucket. Buckets are
first searched with short codes, the sides on which a vector lies in all tables: most
vectors differ in too many from all others and leave here. Only the rest are sent whole,
and only to the tables where a code lies near theirs. There all cosines are computed as
matrix products; one row a linked vector leaves the bucket, never the pairs. A pair that
shares several buckets counts in the first. Equal vectors are one from the start, and a
large bucket is dealt out as pairs of parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from linkrank.operators.components import connected_components
from linkrank.sources.workspace import Workspace

#: Vectors that a bucket holds on average, and the most in a part of a large bucket.
BUCKET_VECTORS = 1500
PART_VECTORS = 2048
#: The chance that a pair just at the threshold shares no bucket at all.
MISSED = 1e-5
#: Signs in a short code, at least, and by how many standard deviations more than expected two codes may differ.
CODE_SIGNS = 256
CODE_MARGIN = 6


def table_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes in a table, and tables, for so many vectors and pairs of that cosine or more."""
    planes = max(2, math.ceil(math.log2(max(1, vectors / BUCKET_VECTORS))))
    together = (1 - math.acos(min(1.0, cosine)) / math.pi) ** planes
    return planes, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def most_apart(signs: int, cosine: float) -> float:
    """In how many of so many signs two vectors of that cosine or more may differ."""
    apart = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return signs * apart + CODE_MARGIN * math.sqrt(signs * apart * (1 - apart)) + 1


def _classes(embeddings: DataFrame) -> DataFrame:
    """``id``, the vector's values as bytes, and their digest; both null if it can't be compared."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for row in batch.column(1):
                numbers = row.values
                if numbers is None or numbers.null_count:
                    values.append(None)
                    continue
                numbers = numbers.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0  # no negative zeros
                usable = np.isfinite(numbers).all() and numbers.any()
                values.append(numbers.astype(np.float32 if exact else np.float64).tobytes() if usable else None)
            keys = [v if v is None else hashlib.blake2b(v, digest_size=16).digest() for v in values]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(values, pa.binary())], ["id", "key", "vector"])

    exact = embeddings.schema[1].dataType.elementType.typeName() == "float"
    kind = embeddings.schema[0].dataType.simpleString()
    return embeddings.mapInArrow(digest, f"id {kind}, key binary, vector binary")


def _unit(values: list[bytes], single: bool) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.frombuffer(b"".join(values), np.float32 if single else np.float64).reshape(len(values), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # neither tiny nor huge values leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(classes: DataFrame, planes: int, tables: int, single: bool) -> DataFrame:
    """Add ``codes``, the vector's bucket in each table, and ``signs``, the packed sides of all hyperplanes."""
    used = tables * planes
    total = 8 * math.ceil(max(used, CODE_SIGNS) / 8)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            signs = np.zeros((len(vectors), total), bool)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = _unit([vectors[k] for k in rows], single)
                normals = np.random.default_rng(unit.shape[1]).standard_normal((unit.shape[1], total))
                signs[rows] = unit @ normals > 0
            codes = pa.array(list(_codes(signs, planes, tables)), pa.list_(pa.int64()))
            packed = pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary())
            yield batch.append_column("codes", codes).append_column("signs", packed)

    return classes.mapInArrow(sides, "key binary, copies long, vector binary, codes array<long>, signs binary")


def _codes(signs: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The buckets in the first ``tables`` tables, from the sides of their hyperplanes."""
    return signs[:, : tables * planes].reshape(len(signs), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))


def _unpacked(bucket: pa.Table) -> np.ndarray:
    """A row of signs, 0 or 1, for each vector of a bucket."""
    packed = b"".join(bucket.column("signs").to_pylist())
    return np.unpackbits(np.frombuffer(packed, np.uint8).reshape(bucket.num_rows, -1), axis=1)


def _first_links(rows: np.ndarray, least: float, bucket: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Which rows have a product of ``least`` or more, without pairs of one part in a bucket dealt out, and those of earlier tables."""
    across = bucket.column("low")[0].as_py() != bucket.column("high")[0].as_py()
    part = bucket.column("part").to_numpy()
    linked = np.empty((len(rows), len(rows)), bool)
    for start in range(0, len(rows), 512):
        some = slice(start, start + 512)
        linked[some] = rows[some] @ rows.T >= least
        if across:
            linked[some] &= part[some, None] != part
    np.fill_diagonal(linked, False)
    linked |= linked.T  # the two products of a pair may differ in their last bit
    for start in range(0, len(rows), 512):
        one, two = np.nonzero(linked[start : start + 512])
        seen = np.zeros(len(one), bool)
        for earlier in codes.T:
            seen |= earlier[one + start] == earlier[two]
        linked[one[seen] + start, two[seen]] = False
    return linked


def _near_in_bucket(bucket: pa.Table, cosine: float, planes: int) -> pa.Table:
    """The vectors whose short code lies near another's that no earlier table puts beside it."""
    table = bucket.column("table")[0].as_py()
    signs = _unpacked(bucket)
    # the product of two rows of 1 and -1 is the number of equal signs less that of different ones
    least = signs.shape[1] - 2 * most_apart(signs.shape[1], cosine)
    near = _first_links(signs.astype(np.float32) * 2 - 1, least, bucket, _codes(signs, planes, table))
    found = bucket.column("number").take(np.flatnonzero(near.any(axis=1)))
    return pa.table({"number": found, "table": pa.array([table] * len(found), pa.int32())})


def _spanning_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links reach."""
    roots = np.arange(len(linked))
    waiting = linked.any(axis=1)
    while waiting.any():
        root = int(np.argmax(waiting))
        waiting[root] = False
        reached = [root]
        for row in reached:  # grows while it is read
            new = np.flatnonzero(linked[row] & waiting)
            waiting[new] = False
            roots[new] = root
            reached += new.tolist()
    return roots


def _links_in_bucket(bucket: pa.Table, cosine: float, planes: int, single: bool) -> pa.Table:
    """For every vector with links first seen here: how many vectors they lead to, and a vector they reach."""
    codes = _codes(_unpacked(bucket), planes, bucket.column("table")[0].as_py())
    linked = _first_links(_unit(bucket.column("vector").to_pylist(), single), cosine, bucket, codes)
    copies = bucket.column("copies").to_numpy()
    keys, rows = bucket.column("key"), np.flatnonzero(linked.any(axis=1))
    partners = np.array([copies[linked[row]].sum() for row in rows], np.int64)
    return pa.table({"key": keys.take(rows), "n": pa.array(partners, pa.int64()), "root": keys.take(_spanning_roots(linked)[rows])})


def _dealt(placed: DataFrame, work: Workspace, name: str) -> GroupedData:
    """Group vectors by bucket; a large one becomes a group for each pair of its parts, ``low`` and ``high``."""
    bucket = ["table", "code", "size"]
    parts = F.ceil(F.count("*") / PART_VECTORS).alias("parts")
    large = work.write_plain(placed.groupBy(bucket).agg(parts).where("parts > 1"), name)
    dealt = placed.join(large, bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod("number", "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    return dealt.drop("parts", "other").groupBy(*bucket, "low", "high")


def near_duplicates(embeddings: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose vector has that cosine or more with this one;
    the component's id is the smallest that links reach, and that vector is kept. Vectors
    that are null, empty or zero, or hold a null or a non-finite number, link with nothing;
    vectors of different lengths don't link. Repeated rows count as rows of their own.
    Other columns are left out, whatever their names.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "embeddings")
    chosen = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    single = chosen.schema[1].dataType.elementType.typeName() == "float"
    rows = work.write_plain(_classes(chosen), "rows")
    known = rows.where("key is not null")
    classes = known.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    classes = work.write_plain(classes, "classes")
    vectors = known.select("key", "vector").dropDuplicates(["key"]).join(classes, "key")
    planes, tables = table_sizes(classes.count(), cosine)
    hashed = work.write_plain(_hashed(vectors.select("key", "copies", "vector"), planes, tables, single), "hashed")

    hashed = hashed.withColumns({"number": F.xxhash64("key"), "size": F.octet_length("vector")})
    placed = hashed.select("number", "signs", "size", F.posexplode("codes").alias("table", "code"))
    near = _dealt(placed, work, "large").applyInArrow(lambda group: _near_in_bucket(group, cosine, planes), "number long, table int")
    near = work.write_plain(near.groupBy("number").agg(F.collect_set("table").alias("tables")), "near")
    placed = hashed.join(near, "number").withColumn("table", F.explode("tables")).withColumn("code", F.col("codes")[F.col("table")])
    dealt = _dealt(placed.drop("codes", "tables"), work, "large-near")
    links = dealt.applyInArrow(lambda group: _links_in_bucket(group, cosine, planes, single), "key binary, n long, root binary")
    links = work.write_plain(links, "links")

    counts = work.write_plain(links.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    parts = connected_components(links.select("key", "root"), work).withColumnRenamed("id", "key")
    rooted = classes.join(parts, "key", "left").join(counts, "key", "left")
    rooted = work.write_plain(rooted.withColumn("root", F.coalesce("component", "key")), "rooted")
    least = work.write_plain(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "least")
    n_links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    labels = work.write_plain(rooted.join(least, "root").select("key", n_links, "component_id"), "labels")
    work.release(keep=("rows", "labels"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select("id", "key").join(labels, "key", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
