"""Identify languages, word by word, in texts that may mix several.

A model holds log-probabilities of hashed byte n-grams for every language. Writing
systems narrow the candidates: a language in which a word's script was hardly ever seen
isn't considered for it. A Viterbi search over the words' scores, with a penalty for
every change of language, labels spans; the language of most letters is the text's.

All texts of a block advance together, one word a step, so the search is array work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import WordRule, blocks, returning_memory, text_buffers, words

#: Longest n-gram in bytes, and the number of slots (a power of two) that share the n-grams of each length.
LONGEST = 4
SLOTS = 1 << 16
#: Log-probability lost where a text changes its language.
SWITCH = 12.0
#: Log-probability of a word by itself is bounded from below, so that a strange word decides nothing alone.
WORST = -30.0

#: Writing systems as ranges of code points, by name; letters elsewhere count as "other".
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x77F),),
    "indic": ((0x900, 0xDFF),),
    "thai": ((0xE00, 0xE7F),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}

#: Letters: ASCII letters and everything beyond ASCII.
LETTERS = WordRule(bytes(c for c in range(128) if not chr(c).isalpha()))


def _script_of_leads() -> np.ndarray:
    """The script of a character by its first two UTF-8 bytes; three for the ranges that split there don't matter."""
    table = np.full(1 << 16, len(SCRIPTS), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for low, high in ranges:
            for point in range(low, high + 1, 1 if low < 0x800 else 64):
                lead = chr(point).encode()[:2]
                table[lead[0] << 8 | (lead[1] if len(lead) > 1 else 0)] = number
    return table


_SCRIPT = _script_of_leads()


def _letters_in(column: pa.Array) -> np.ndarray:
    """Whether a text has a letter."""
    return np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()], bool)


class Features:
    """Words of a block of texts with their n-gram slots and scripts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.found = words(data, bounds, LETTERS)
        start, end = self.found.start, self.found.end
        self.sizes = end - start
        # Each word with a zero byte before and after it, one after the other.
        room = self.sizes + 2
        self.first = np.cumsum(room) - room
        self.text = np.zeros(int(room.sum()), np.uint32)
        places = np.arange(int(self.sizes.sum())) + np.repeat(2 * np.arange(len(start)) + 1, self.sizes)
        self.text[places] = data[LETTERS.inside[data]]
        capital = (self.text >= 65) & (self.text <= 90)
        self.text[capital] += 32
        lead = data[start].astype(np.uint16) << 8
        second = data[np.minimum(start + 1, len(data) - 1)] if len(data) else lead
        self.script = _SCRIPT[lead | np.where(data[start] >= 0x80, second, 0)] if len(start) else np.zeros(0, np.uint8)

    def slots(self, size: int) -> np.ndarray:
        """The slot of the n-gram that begins at each byte; those over a word's end are cut off by zeros."""
        total = self.text.copy()
        for k in range(1, size):
            total *= np.uint32(0x01000193)
            total[:-k] += self.text[k:]
        total = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        return (total >> np.uint32(16)) + np.uint32((size - 2) * SLOTS)


class LanguageModel:
    """Scores of n-gram slots and of scripts, for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        total = counts.reshape(LONGEST - 1, SLOTS, len(languages)).astype(np.float64)
        share = (total + 0.5) / (total.sum(axis=1, keepdims=True) + 0.5 * SLOTS)
        centred = np.log(share) - np.log(share).max(axis=2, keepdims=True, initial=-np.inf)
        self.scores = np.ascontiguousarray(centred.reshape(counts.shape) / (LONGEST - 1), np.float32)
        seen = (scripts + 1e-9) / (scripts.sum(axis=0) + 1e-9)
        self.allowed = seen >= 0.001
        self.allowed[~self.allowed.any(axis=1)] = True  # a script that no language uses rules out none

    def _word_scores(self, features: Features) -> np.ndarray:
        total = sum(self.scores[features.slots(size)] for size in range(2, LONGEST + 1))
        scores = np.maximum(np.add.reduceat(total, features.first, axis=0), WORST)
        return np.where(self.allowed[features.script], scores, np.float32(WORST))

    def label(self, data: np.ndarray, bounds: np.ndarray) -> tuple[Features, np.ndarray]:
        """The number of the language of every word of the texts."""
        features = Features(data, bounds)
        number = np.min_scalar_type(len(self.languages))  # came has an entry for every word and language
        if not len(features.sizes):
            return features, np.zeros(0, number)
        scores = self._word_scores(features)
        begins, counts = features.found.bounds[:-1], np.diff(features.found.bounds)
        order = np.argsort(-counts, kind="stable")
        begins, counts = begins[order], counts[order]
        best = np.zeros((len(order), len(self.languages)), np.float32)
        came = np.zeros(scores.shape, number)
        own = np.arange(len(self.languages), dtype=number)
        going = np.searchsorted(-counts, -np.arange(int(counts[0])), "left")  # texts with more words than each step
        for step, rows in enumerate(going.tolist()):
            at, now = begins[:rows] + step, best[:rows]
            top = now.argmax(axis=1)
            change = now[np.arange(rows), top][:, None] - SWITCH
            switched = change > now
            came[at] = np.where(switched, top[:, None], own)
            best[:rows] = np.where(switched, change, now) + scores[at]
        labels = np.zeros(len(scores), number)
        state = best.argmax(axis=1).astype(number)
        for step in range(len(going) - 1, -1, -1):
            rows = int(going[step])
            at = begins[:rows] + step
            labels[at] = state[:rows]
            state[:rows] = came[at, state[:rows]]
        return features, labels


def learn(documents: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count the n-grams of all given documents by language; rows without a text or a language teach nothing.

    Each task adds up its texts before anything is sent; the model's size is fixed. Without any
    such document the model knows no language, and every text is ``und`` to it.
    """
    chosen = documents.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).na.drop()
    languages = sorted(row[0] for row in chosen.select("language").distinct().collect())
    number = {name: k for k, name in enumerate(languages)}
    slots, scripts = (LONGEST - 1) * SLOTS, len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((slots + scripts) * len(languages), np.int64)
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            rows = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for first, end in blocks(bounds):
                features = Features(data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first])
                language = np.repeat(rows[first:end], np.diff(features.found.bounds))
                by_byte = np.repeat(language, features.sizes + 2)
                for size in range(2, LONGEST + 1):
                    places = features.slots(size).astype(np.int64) * len(languages) + by_byte
                    counts += np.bincount(places, minlength=len(counts))
                places = (slots + features.script.astype(np.int64)) * len(languages) + language
                counts += np.bincount(places, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["place", "n"])

    totals = chosen.mapInArrow(returning_memory(count), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((slots + scripts) * len(languages), np.int64)
    counts[totals["place"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape(slots + scripts, len(languages))
    return LanguageModel(languages, counts[:slots], counts[slots:])


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with all their columns, and ``language``, ``language_score`` and ``language_spans``.

    The language is the one with the most bytes of words, the first by name on a tie, and the
    score its share of them; a text that is null or has no letter is ``und`` with score 0. Spans
    are runs of words of one language, with start and end in code points. Repeated rows are
    judged alike; columns of these names are replaced.
    """
    names = ("language", "language_score", "language_spans")
    kept = documents.drop(*names)
    if not model.languages:
        spans = F.array().cast("array<struct<start: long, end: long, language: string>>")
        return kept.select("*", *(c.alias(n) for c, n in zip((F.lit("und"), F.lit(0.0), spans), names)))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index(text_column)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, bounds = text_buffers(batch.column(place))
            for first, end in blocks(bounds):
                rows = batch.slice(first, end - first)
                part, starts = data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
                features, labels = model.label(part, starts)
                at = features.found.bounds
                text = np.repeat(np.arange(end - first), np.diff(at))
                shares = np.bincount(text * len(model.languages) + labels, features.sizes, (end - first) * len(model.languages))
                shares = shares.reshape(end - first, -1)
                known = (shares.sum(axis=1) > 0) & _letters_in(rows.column(place))
                best = shares.argmax(axis=1)
                scores = np.where(known, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1), 0.0)
                languages = [model.languages[k] if ok else "und" for k, ok in zip(best.tolist(), known.tolist())]
                chars = np.append(0, np.cumsum((part & 0xC0) != 0x80))
                begins = np.flatnonzero((np.diff(labels.astype(np.int64), prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                ends = np.append(begins[1:], len(labels)) - 1
                base = chars[starts[text[begins]]]
                fields = [
                    pa.array(chars[features.found.start[begins]] - base, pa.int64()),
                    pa.array(chars[features.found.end[ends]] - base if len(begins) else base, pa.int64()),
                    pa.array([model.languages[k] for k in labels[begins].tolist()], pa.string()),
                ]
                spans = pa.StructArray.from_arrays(fields, fields=list(span))
                cuts = pa.array(np.searchsorted(text[begins], np.arange(end - first + 1)), pa.int32())
                columns = [*rows.columns, pa.array(languages), pa.array(scores), pa.ListArray.from_arrays(cuts, spans)]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(returning_memory(judge), f"{schema}, language string, language_score double, language_spans array<struct<start: long, end: long, language: string>>")
