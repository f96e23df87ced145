"""Score documents by how much better a target language model predicts them than a background one.

Both models are n-gram models over the same vocabulary, the 256 byte values, with the same
orders and smoothing; the target's counts come from chosen documents, the background's from
all of them. A document's score is the mean difference of the two models' losses over its
bytes: above zero, it resembles the target more than the corpus does.

The corpus is split in two by a hash of the text, and each half is scored by models of the
other. So no document is judged by counts of its own, nor by those of its exact copies.

The counts are a table with a row for every n-gram, so they grow with the corpus and no two
n-grams share one. A byte's loss depends only on the longest n-gram that ends there. Documents
are therefore packed in blocks, each block asks once for every n-gram it holds, and only those
losses go to the task that scores it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import blocks, returning_memory, text_buffers
from linkrank.sources.workspace import Workspace

#: Bytes in the longest n-gram.
ORDER = 5
#: Weight of the next shorter n-gram's probability, in counts.
BACK_OFF = 4.0

#: An n-gram is a number with a digit of so many bits for each byte, the last byte lowest. Digits
#: are the byte's value plus one, so n-grams of different lengths differ; START is before a text.
DIGIT_BITS = 9
START = 257

#: A block of documents ends at so many bytes of text, or so many different n-grams.
PACKED_BYTES = 32 << 20
PACKED_GRAMS = 2 << 20

#: The models of each half: what the documents of that half are scored by.
MODELS = ["target_0", "background_0", "target_1", "background_1"]

SCORE_SCHEMA = "n_tokens long, loss_target double, loss_background double, score double"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram of ORDER bytes that ends at each byte of the texts."""
    sizes = np.diff(bounds)
    places = np.arange(len(data)) + np.repeat(ORDER * np.arange(1, len(sizes) + 1), sizes)
    digits = np.full(len(data) + ORDER * len(sizes), START, np.int64)
    digits[places] = data
    digits[places] += 1
    total = digits.copy()
    for back in range(1, ORDER):
        total[back:] += digits[:-back] << (DIGIT_BITS * back)
    return total[places]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sums of their counts."""
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else first


def _half(text_column: str) -> Column:
    return F.pmod(F.xxhash64(text_column), F.lit(2)).cast("int")


def _endings(gram: Column) -> Column:
    """The n-gram's last bytes, from none of them to all."""
    return F.explode(F.array(*(gram.bitwiseAND(F.lit((1 << DIGIT_BITS * size) - 1)) for size in range(ORDER + 1))))


def learn_models(documents: DataFrame, target_column: str, text_column: str = "text") -> DataFrame:
    """Count the n-grams of all documents, and of those whose ``target_column`` is true.

    The result has a row for every n-gram of up to ORDER bytes, with its count in each of
    MODELS; the models of one half know the texts of the other. The n-gram of no bytes has the
    number of all bytes. The table lies in the session's checkpoint folder.
    """
    target = F.coalesce(F.col(target_column).cast("int"), F.lit(0))
    chosen = documents.select((2 * _half(text_column) + target).alias("cell"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            grams = pa.array(keys[0] & ((1 << DIGIT_BITS * ORDER) - 1))
            return pa.RecordBatch.from_arrays([grams, pa.array(keys[0] >> DIGIT_BITS * ORDER), pa.array(counts[0])], ["gram", "cell", "n"])

        keys, counts, held = [], [], 0
        for batch in batches:
            cells = batch.column(0).to_numpy().astype(np.int64) << (DIGIT_BITS * ORDER)
            data, bounds = text_buffers(batch.column(1))
            for first, end in blocks(bounds):
                own = bounds[first : end + 1] - bounds[first]
                found = _grams(data[bounds[first] : bounds[end]], own) | np.repeat(cells[first:end], np.diff(own))
                for x, into in zip(np.unique(found, return_counts=True), (keys, counts)):
                    into.append(x)
                held += len(keys[-1])
                if held > 2 * PACKED_GRAMS:
                    keys, counts = ([x] for x in _merged(keys, counts))
                    held = len(keys[0])
                    if held > PACKED_GRAMS:
                        yield rows()
                        keys, counts, held = [], [], 0
        if held:
            keys, counts = ([x] for x in _merged(keys, counts))
            yield rows()

    found = chosen.mapInArrow(returning_memory(count), "gram long, cell long, n long")
    n = {}
    for half in (0, 1):
        other = 2 * (1 - half)
        n[f"target_{half}"] = F.when(F.col("cell") == other + 1, F.col("n")).otherwise(0)
        n[f"background_{half}"] = F.when(F.col("cell").isin(other, other + 1), F.col("n")).otherwise(0)
    longest = found.groupBy("gram").agg(*(F.sum(n[m]).alias(m) for m in MODELS))
    every = longest.select(_endings(F.col("gram")).alias("gram"), *MODELS).groupBy("gram").agg(*(F.sum(m).alias(m) for m in MODELS))
    return Workspace(documents.sparkSession, "models").write_plain(every, "counts")


def _packed(documents: DataFrame) -> DataFrame:
    """Blocks of the documents (id, half, text): the compressed rows, and the different n-grams in them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in parts:
                    out.write_batch(part)
            different = np.unique(np.concatenate(grams))
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([different], pa.list_(pa.int64()))], ["documents", "grams"])

        parts, grams, size, held = [], [], 0, 0
        for batch in batches:
            data, bounds = text_buffers(batch.column(2))
            for first, end in blocks(bounds):
                parts.append(batch.slice(first, end - first))
                grams.append(np.unique(_grams(data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first])))
                size += int(bounds[end] - bounds[first])
                held += len(grams[-1])
                if held > 2 * PACKED_GRAMS:
                    grams = [np.unique(np.concatenate(grams))]
                    held = len(grams[0])
                if size >= PACKED_BYTES or held > PACKED_GRAMS and len(grams) == 1:
                    yield row()
                    parts, grams, size, held = [], [], 0, 0
        if parts:
            yield row()

    packed = documents.mapInArrow(returning_memory(pack), "documents binary, grams array<long>")
    return packed.select(F.monotonically_increasing_id().alias("block"), "documents", "grams")


def _losses(grams: DataFrame, models: DataFrame, work: Workspace) -> DataFrame:
    """The loss of the last byte of every n-gram of ORDER bytes, under each of MODELS.

    Lengths follow one another, each joined to the one before. There an n-gram is the beginning
    or the end of 257 longer ones at most, so no key of these joins has many rows.
    """
    asked = grams.select(_endings(F.col("gram")).alias("gram")).distinct()
    seen = work.write_plain(asked.join(models, "gram", "left").na.fill(0, MODELS), "seen")
    of_size = lambda size: seen.where(F.col("gram").between(1 << DIGIT_BITS * size >> DIGIT_BITS, (1 << DIGIT_BITS * size) - 1))
    chances = of_size(0).select("gram", *(F.lit(1 / 256).alias(m) for m in MODELS))
    for size in range(1, ORDER + 1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << DIGIT_BITS * (size - 1)) - 1))
        longer = of_size(size).select("gram", ending.alias("ending"), F.shiftright("gram", DIGIT_BITS).alias("context"), *MODELS)
        context = of_size(size - 1).select(F.col("gram").alias("context"), *(F.col(m).alias(f"context_{m}") for m in MODELS))
        shorter = chances.select(F.col("gram").alias("ending"), *(F.col(m).alias(f"shorter_{m}") for m in MODELS))
        joined = longer.join(context, "context", "left").join(shorter, "ending")
        chance = {}
        for m in MODELS:
            before = F.coalesce(f"context_{m}", F.lit(0))
            chance[m] = (F.least(m, before) + BACK_OFF * F.col(f"shorter_{m}")) / (before + BACK_OFF)
        chances = joined.select("gram", *(chance[m].alias(m) for m in MODELS))
    return chances.select("gram", *((-F.log(m)).alias(m) for m in MODELS))


def _places(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where each n-gram stands in the sorted ``known``, which has them all."""
    shift = np.uint64(62 - len(known).bit_length())
    slot = lambda x: (x.view(np.uint64) * _SPREAD >> shift).astype(np.int64)
    table = np.zeros(1 << 64 - int(shift), np.int32)
    table[slot(known)] = np.arange(len(known))
    places = table[slot(grams)]
    others = np.flatnonzero(known[places] != grams)  # another n-gram took the slot
    places[others] = np.searchsorted(known, grams[others])
    return places


def score_documents(documents: DataFrame, models: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``loss_target``, ``loss_background`` and ``score``.

    Losses are means in nats a token, and the score is the background's less the target's. A
    null or empty text has no tokens, and nulls for the rest. Repeated rows are scored alike;
    other columns are left out, whatever their names. Intermediate tables go to the session's
    checkpoint folder.
    """
    work = Workspace(documents.sparkSession, "scores")
    chosen = documents.select(F.col(id_column).alias("id"), _half(text_column).alias("half"), F.col(text_column).alias("text"))
    packed = work.write_plain(_packed(chosen), "packed")
    asked = packed.select("block", F.explode("grams").alias("gram"))
    answers = asked.join(_losses(asked.select("gram"), models, work), "gram")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers.column("gram").to_numpy()
        order = np.argsort(known)
        known = known[order]
        losses = np.stack([answers.column(m).to_numpy()[order] for m in MODELS], axis=1).reshape(-1, 2, 2)
        scored = []
        for batch in pa.ipc.open_stream(block.column("documents")[0].as_buffer()):
            data, bounds = text_buffers(batch.column(2))
            sizes, means = np.diff(bounds), np.zeros((batch.num_rows, 2))
            if len(data):
                total = np.zeros((len(data) + 1, 2))
                halves = np.repeat(batch.column(1).to_numpy(), sizes)
                np.cumsum(losses[_places(known, _grams(data, bounds)), halves], axis=0, out=total[1:])
                means = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(sizes, 1)[:, None]
            columns = [means[:, 0], means[:, 1], means[:, 1] - means[:, 0]]
            columns = [pa.array(sizes, pa.int64()), *(pa.array(c, pa.float64(), mask=sizes == 0) for c in columns)]
            scored.append(pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, "n_tokens", "loss_target", "loss_background", "score"]))
        return pa.Table.from_batches(scored)

    kind = chosen.schema[0].dataType.simpleString()
    blocks_and_answers = packed.select(F.col("block").alias("number"), "documents").groupBy("number").cogroup(answers.groupBy("block"))
    return blocks_and_answers.applyInArrow(score, f"`{id_column}` {kind}, {SCORE_SCHEMA}")
