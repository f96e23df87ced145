"""Mine hard negatives: for an anchor and a like row, the unlike rows that score nearly as high.

Scores are exact inner products of whole numbers, found by the method of the Four Russians.
An anchor's components are taken in groups of eight. For each group a table holds the sums of
all 256 subsets. A candidate's components are stored as bit planes: one byte has the same bit
of eight components. That byte looks up the group's part of the product for its plane; the
planes' parts are shifted and added. One lookup serves all anchors of a block at once.

Anchors are a stated part of the rows. They go out in blocks of bounded size, and every block
is scored against all rows where those lie; only the best few rows a task are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace

#: Anchors that are sent to the tasks together.
BLOCK_ANCHORS = 1 << 14
#: Anchors and candidates that are scored in one step.
STEP_ANCHORS, STEP_ROWS = 256, 1024

_NONE = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector with one that is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows x planes x groups of eight components: the bits of each plane, packed; the last plane is the sign's."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Groups x 256 x anchors: for each group of eight components the sum of every subset."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, :, k].T[:, None, :]
    return sums


def scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Candidates x anchors: inner products by table lookups, from the sign's plane down."""
    total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for plane in range(packed.shape[1] - 1, -1, -1):
        total += total
        for group in range(packed.shape[2]):
            np.take(sums[group], packed[:, plane, group], axis=0, out=part)
            if plane == packed.shape[1] - 1:
                total -= part
            else:
                total += part
    return total


@dataclass
class Packed:
    """Rows ready for scoring: a table of id, label and bit planes, with the planes' shape."""

    rows: DataFrame
    planes: int
    groups: int
    kind: type


def pack(embeddings: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str, work: Workspace) -> Packed:
    """Store each row's bit planes; of repeated ids the row with the least label and vector stays."""
    chosen = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector")
    ).na.drop()
    largest = F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1)))
    found = chosen.agg(F.max(largest).alias("largest"), F.max(F.size("vector")).alias("length")).first()
    largest, length = max(found["largest"] or 0, 0), max(found["length"] or 0, 1)
    planes, groups = largest.bit_length() + 1, -(-length // 8)
    bound = length * (largest + 1) ** 2
    if bound >= 1 << 49:  # a score and a place in a step share 64 bits
        raise ValueError(f"components up to {largest} in {length} dimensions give scores that don't fit")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = bit_planes(_padded(batch.column(2), groups), planes)
            size = planes * groups
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(batch), [None, pa.py_buffer(bits.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), data.cast(pa.binary())], ["id", "label", "bits"])

    label = chosen.schema["label"].dataType.simpleString()
    rows = chosen.mapInArrow(packed, f"id long, label {label}, bits binary")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "bits")).alias("row")).select("id", "row.label", "row.bits")
    return Packed(work.write_plain(rows, "packed"), planes, groups, np.int32 if bound < 1 << 31 else np.int64)


def _padded(vectors: pa.Array, groups: int) -> np.ndarray:
    """The vectors as one array, with zeros after the shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(vectors), 8 * groups), np.int64)
    values[np.arange(8 * groups) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return values


def _unpacked(bits: np.ndarray, kind: type) -> np.ndarray:
    """The whole numbers that the bit planes stand for."""
    planes = np.unpackbits(bits, axis=2, bitorder="little").astype(kind)
    worth = kind(1) << np.arange(bits.shape[1], dtype=kind)
    worth[-1] = -worth[-1]
    return np.einsum("rpc,p->rc", planes, worth)


class _Best:
    """The best rows seen so far for every line of a table: higher scores first, then smaller ids."""

    def __init__(self, lines: int, most: int):
        self.most = most
        self.score = np.full((lines, most), _NONE)
        self.id = np.full((lines, most), np.iinfo(np.int64).max)

    def add(self, lines: slice, score: np.ndarray, ids: np.ndarray) -> None:
        score = np.concatenate([self.score[lines], score], axis=1)
        ids = np.concatenate([self.id[lines], ids], axis=1)
        order = np.lexsort((ids, -np.maximum(score, _NONE + 1)), axis=1)[:, : self.most]
        self.score[lines] = np.take_along_axis(score, order, axis=1)
        self.id[lines] = np.take_along_axis(ids, order, axis=1)


def _ranked(keys: np.ndarray, ends: np.ndarray, most: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``most`` keys before each line's end in its sorted keys; too few are filled up."""
    at = ends[:, None] - 1 - np.arange(most)
    found = np.where(at >= 0, np.take_along_axis(keys, np.maximum(at, 0), axis=1), _NONE)
    valid = found != _NONE
    place = len(ids) - 1 - np.where(valid, found % len(ids), 0)
    return np.where(valid, found // len(ids), _NONE), ids[place]


def _search(packed: Packed, block: pa.Table, most: int, least: int | None) -> DataFrame:
    """Each task's best rows for the anchors of a block: anchor_id, other_id, score and what they are for.

    Without ``least`` these are rows of the anchor's label. With it they are rows of other
    labels, for each of the anchor's positives those from that percentage of its score up to it.
    """
    ids, labels = block["id"].to_numpy(), np.array(block["label"].to_pylist())
    bits = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint8).reshape(-1, packed.planes, packed.groups)
    bounds = None
    if least is not None:  # a positive's score for each anchor, or a value that lets nothing through
        lists = block["positives"].to_pylist()
        bounds = np.full((len(ids), max(map(len, lists), default=0)), _NONE)
        for row, found in enumerate(lists):
            bounds[row, : len(found)] = [x["score"] for x in found]
    shape, kind = (-1, packed.planes, packed.groups), packed.kind
    shared = packed.rows.sparkSession.sparkContext.broadcast((ids, labels, bits, bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, bits, bounds = shared.value
        vectors = _unpacked(bits, kind)
        best = [_Best(len(ids), most) for _ in range(1 if bounds is None else bounds.shape[1])]
        steps = [slice(k, k + STEP_ANCHORS) for k in range(0, len(ids), STEP_ANCHORS)]
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            own = batch.column(0).to_numpy()[order]
            kinds = np.array(batch.column(1).to_pylist())[order]
            rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(shape)[order]
            for lines in steps:
                sums = subset_sums(vectors[lines])
                for first in range(0, len(own), STEP_ROWS):
                    part = slice(first, first + STEP_ROWS)
                    size = len(own[part])
                    keys = scores(sums, rows[part]).T.astype(np.int64) * size + np.arange(size - 1, -1, -1)
                    alike = labels[lines][:, None] == kinds[part]
                    out = ~alike | (ids[lines][:, None] == own[part]) if bounds is None else alike
                    keys[out] = _NONE
                    keys.sort(axis=1)
                    if bounds is None:
                        best[0].add(lines, *_ranked(keys, np.full(len(keys), size), most, own[part]))
                        continue
                    for k, found in enumerate(best):
                        top = bounds[lines, k]
                        ends = (keys < np.where(top == _NONE, _NONE, (top + 1) * size)[:, None]).sum(axis=1)
                        score, other = _ranked(keys, ends, most, own[part])
                        known = score != _NONE
                        known[known] = 100 * score[known] >= least * np.broadcast_to(top[:, None], score.shape)[known]
                        found.add(lines, np.where(known, score, _NONE), other)
        for k, found in enumerate(best):
            line, place = np.nonzero(found.score != _NONE)
            columns = [ids[line], found.id[line, place], found.score[line, place], np.full(len(line), k)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "other_id", "score", "positive"])

    return packed.rows.mapInArrow(search, "anchor_id long, other_id long, score long, positive long")


def _first(found: DataFrame, most: int, *of: str) -> DataFrame:
    """The first ``most`` rows for each of those columns, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows whose id is divisible by ``every``. Scores are inner products of
    ``floor(scale * x)``; higher ones come first, then smaller ids. An anchor's positives are
    its first other rows of the same label. For each, the first rows of other labels come back
    whose score is at least ``least`` percent of the positive's, and no higher than it.

    Rows with a null id or label, or a vector that is null or has a component that is null or
    not finite take no part. Shorter vectors count as ending in zeros. An id counts once, with
    its least label and vector. Without any pair that fits there are no rows.
    """
    work = Workspace(embeddings.sparkSession, "negatives")
    packed = pack(embeddings, scale, id_column, vector_column, label_column, work)
    anchors = packed.rows.where(F.col("id") % every == 0)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    anchors = work.write_plain(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))), "anchors")
    results = []
    for block in range(blocks):
        chosen = anchors.where(F.col("block") == block).drop("block")
        like = _first(_search(packed, chosen.toArrow(), positives, None), positives, "anchor_id")
        like = like.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positives"))
        like = work.write_plain(chosen.join(like, F.col("id") == F.col("anchor_id")).select("id", "label", "bits", "positives"), f"positives-{block}")
        found = _first(_search(packed, like.toArrow(), negatives, least), negatives, "anchor_id", "positive")
        joined = found.join(like.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id")
        positive = F.get("positives", F.col("positive").cast("int"))
        columns = [positive["other_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), positive["score"].alias("positive_score")]
        results.append(work.write_plain(joined.select("anchor_id", *columns, F.col("score").alias("negative_score")), f"found/block={block}"))
    if not results:
        work.release()
        return embeddings.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    work.release(keep=tuple(f"found/block={block}" for block in range(blocks)))
    return work.scan("found").drop("block")
