"""Find passages of benchmark items in training documents, and take them out.

The hashes of the benchmark's word windows go to every task, with the benchmark's text;
documents are scanned as they are read, without a shuffle.  A window whose hash is known
is compared word by word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import ALPHANUMERIC, Words, blocks, returning_memory, text_buffers, windows, words

WINDOW_WORDS = 10
#: More benchmark text than this isn't collected, and larger passages aren't broadcast; give such a benchmark in parts.
BENCHMARK_BYTES = 32 << 20
PASSAGE_BYTES = 384 << 20


def _passage(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: int, size: int) -> bytes:
    ranges = zip(start[first : first + size].tolist(), end[first : first + size].tolist())
    return b" ".join(data[a:b].tobytes().lower() for a, b in ranges)


@dataclass
class Hits:
    """What a block of texts shares with the benchmark: hit words, and the items of each text."""

    found: Words
    hit: np.ndarray
    items: list[set[str | None]]


@dataclass
class Windows:
    """Distinct windows of one length, by hash: each one's first word, and its range in ``items``.

    ``slots`` tells for the highest bits of a hash whether any window has them.
    """

    keys: np.ndarray
    first: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    slots: np.ndarray
    shift: np.uint64


class Passages:
    """The windows of all benchmark items, by their length in words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW_WORDS):
        self.names = list(dict.fromkeys(name for name, _ in items))
        numbers = {name: k for k, name in enumerate(self.names)}
        owners = np.array([numbers[name] for name, _ in items], np.int32)
        self.data, bounds = text_buffers(pa.array([text for _, text in items], pa.large_string()))
        starts, ends, total = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
        parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for low, high in blocks(bounds):
            found = words(self.data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], ALPHANUMERIC)
            lengths = np.minimum(np.diff(found.bounds), size)
            for length in np.unique(lengths[lengths > 0]).tolist():
                first, keys = windows(found, length)
                row = np.searchsorted(found.bounds, first, "right") - 1
                own = lengths[row] == length
                parts.setdefault(length, []).append((keys[own], (first[own] + total).astype(np.int32), owners[low + row[own]]))
            starts.append((found.start + bounds[low]).astype(np.int32))
            ends.append((found.end + bounds[low]).astype(np.int32))
            total += len(found.hash)
        self.start, self.end = np.concatenate(starts), np.concatenate(ends)
        self.windows = {length: self._distinct(length, *map(np.concatenate, zip(*found))) for length, found in parts.items()}

    def _distinct(self, length: int, keys: np.ndarray, first: np.ndarray, items: np.ndarray) -> Windows:
        """Group equal windows; different ones with one hash stay apart."""
        order = np.argsort(keys, kind="stable")
        keys, first, items = keys[order], first[order], items[order]
        run = np.searchsorted(keys, keys)
        variant, known = np.zeros(len(keys), np.int32), {}
        for k in np.flatnonzero(run != np.arange(len(keys))).tolist():
            head = int(run[k])
            texts = known.setdefault(head, [_passage(self.data, self.start, self.end, int(first[head]), length)])
            text = _passage(self.data, self.start, self.end, int(first[k]), length)
            if text not in texts:
                texts.append(text)
            variant[k] = texts.index(text)
        order = np.lexsort((items, variant, keys))
        keys, first, items, variant = keys[order], first[order], items[order], variant[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (variant[1:] != variant[:-1]))
        kept = fresh | np.append(True, items[1:] != items[:-1])  # an item counts once for a window
        bounds = np.append(np.flatnonzero(fresh[kept]), kept.sum()).astype(np.int32)
        bits = (4 * len(keys)).bit_length()
        slots, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
        slots[keys >> shift] = True
        return Windows(keys[fresh], first[fresh], bounds, items[kept], slots, shift)

    @property
    def nbytes(self) -> int:
        """Size of all arrays, which every task gets."""
        arrays = [self.data, self.start, self.end]
        for known in self.windows.values():
            arrays += [known.keys, known.first, known.bounds, known.items, known.slots]
        return sum(x.nbytes for x in arrays)

    def scan(self, data: np.ndarray, bounds: np.ndarray) -> Hits:
        """Mark every word inside an occurrence of a window."""
        found = words(data, bounds, ALPHANUMERIC)
        change = np.zeros(len(found.hash) + 1, np.int32)
        items: list[set[str | None]] = [set() for _ in range(len(bounds) - 1)]
        for length, known in self.windows.items():
            first, keys = windows(found, length)
            near = np.flatnonzero(known.slots[keys >> known.shift])
            low, high = (np.searchsorted(known.keys, keys[near], side) for side in ("left", "right"))
            near, low, high = near[low < high], low[low < high], high[low < high]
            text = np.searchsorted(found.bounds, first[near], "right") - 1
            for start, row, a, b in zip(first[near].tolist(), text.tolist(), low.tolist(), high.tolist()):
                passage = _passage(data, found.start, found.end, start, length)
                for k in range(a, b):
                    if passage == _passage(self.data, self.start, self.end, int(known.first[k]), length):
                        items[row].update(self.names[x] for x in known.items[known.bounds[k] : known.bounds[k + 1]].tolist())
                        change[start] += 1
                        change[start + length] -= 1
        return Hits(found, np.cumsum(change[:-1]) > 0, items)


def read_passages(benchmark: DataFrame, size: int = WINDOW_WORDS, id_column: str = "item_id", text_column: str = "text") -> Passages:
    """The benchmark's windows; items without a word have none, and rows of one item add up.

    An item with fewer than ``size`` words is one window. Rows with a text but no id
    count like the others, as one item whose name is null. The texts come to the
    driver, so their total size is checked first; that of the windows is checked, too, as
    every task gets them.
    """
    chosen = benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).where(F.col(text_column).isNotNull())
    length = chosen.select(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    if length > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {length} bytes of text; at most {BENCHMARK_BYTES} are searched at once")
    passages = Passages([(row[0], row[1]) for row in chosen.collect()], size)
    if passages.nbytes > PASSAGE_BYTES:
        raise ValueError(f"the benchmark's windows take {passages.nbytes} bytes; at most {PASSAGE_BYTES} are broadcast")
    return passages


def _spans(data: np.ndarray, hits: Hits, low: int, high: int) -> list[tuple[int, int]]:
    """Byte ranges of the runs of hit words among the words ``low`` to ``high``."""
    edges = np.flatnonzero(np.diff(hits.hit[low:high].astype(np.int8), prepend=0, append=0))
    return [(int(hits.found.start[low + a]), int(hits.found.end[low + b - 1])) for a, b in zip(edges[::2], edges[1::2])]


def find_passages(documents: DataFrame, passages: Passages, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_words, n_hit, the items it shares passages with, and where.

    ``items`` are sorted as strings, and a null at their end stands for all benchmark
    rows without an id; ``spans`` are the runs of hit words as code
    points, end exclusive. A null or empty text has no words. Repeated rows are
    judged alike, and other columns are left out, whatever their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(passages)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            counts, hit_counts, items, spans = [], [], [], []
            for first, end in blocks(bounds):
                part = data[bounds[first] : bounds[end]]
                starts = bounds[first : end + 1] - bounds[first]
                hits = shared.value.scan(part, starts)
                at = hits.found.bounds
                total = np.append(0, np.cumsum(hits.hit))
                counts += np.diff(at).tolist()
                hit_counts += (total[at[1:]] - total[at[:-1]]).tolist()
                items += [sorted(x, key=lambda name: (name is None, name or "")) for x in hits.items]
                for row, names in enumerate(hits.items):
                    places = _spans(part, hits, at[row], at[row + 1]) if names else []
                    if places:
                        chars = np.append(0, np.cumsum((part[starts[row] : starts[row + 1]] & 0xC0) != 0x80))
                        places = [{"start": int(chars[a - starts[row]]), "end": int(chars[b - starts[row]])} for a, b in places]
                    spans.append(places)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(hit_counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_hit", "items", "spans"])

    chosen = documents.select(F.col(id_column), F.col(text_column).alias("__text"))
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(returning_memory(find), f"`{id_column}` {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")


def remove_passages(documents: DataFrame, passages: Passages, text_column: str = "text", whole: bool = True) -> DataFrame:
    """The documents with all their columns, without those that hold a benchmark passage.

    With ``whole=False`` they stay and only the passages are cut from their texts. Null and
    empty texts hold none, ids aren't looked at, and repeated rows stay or go alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(passages)
    place = documents.columns.index(text_column)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column(place))
            for first, end in blocks(bounds):
                part = data[bounds[first] : bounds[end]]
                hits = shared.value.scan(part, bounds[first : end + 1] - bounds[first])
                rows = batch.slice(first, end - first)
                if whole:
                    yield rows.filter(pa.array([not x for x in hits.items], pa.bool_()))
                    continue
                texts = rows.column(place).to_pylist()
                for row in (k for k, x in enumerate(hits.items) if x):
                    at, text = int(bounds[first + row] - bounds[first]), texts[row].encode()
                    for a, b in reversed(_spans(part, hits, *hits.found.bounds[row : row + 2])):
                        text = text[: a - at] + text[b - at :]
                    texts[row] = text.decode()
                yield rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))

    return documents.mapInArrow(returning_memory(remove), documents.schema)
