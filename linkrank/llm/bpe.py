"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are cut into pieces without a regular expression.  Every character gets a
symbol from its Unicode class and its neighbours; every symbol is a transition
function of a small automaton.  Such functions compose associatively, so all
characters of a block are scanned together: column by column over rows of
characters, then over the rows' composed functions.  Pieces are merged by rank
once and then served from a cache.

The pieces are those of the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import blocks, returning_memory, text_buffers

CACHED_PIECES = 200_000
CACHED_LENGTH = 40

OTHER, LETTER, NUMBER, SPACE = range(4)

# States: what the last character left open. SHORT and LONG: one or two letters of a contraction follow.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, PREFIX, SHORT, LONG = range(8)
# Symbols beyond the four classes, in which SPACE is one followed by a further space or the text's end.
LAST_BLANK, LAST_SPACE, QUOTE_1, QUOTE_2, TEXT_END = range(4, 9)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by symbol and state."""
    after, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, run, fresh in (
        (LETTER, LETTERS, LETTERS),
        (NUMBER, NUMBERS, NUMBERS),
        (OTHER, OTHERS, OTHERS),
        (QUOTE_1, OTHERS, SHORT),
        (QUOTE_2, OTHERS, LONG),
    ):
        after[symbol] = fresh
        for state in (run, PREFIX):  # the run goes on, or joins the blank before it
            after[symbol, state], starts[symbol, state] = run, False
    after[LETTER, [SHORT, LONG]], starts[LETTER, [SHORT, LONG]] = [CLOSED, SHORT], False
    after[SPACE], starts[SPACE, SPACES] = SPACES, False
    after[LAST_BLANK] = PREFIX
    after[LAST_SPACE] = after[TEXT_END] = CLOSED
    return after, starts


AFTER, STARTS = _automaton()


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols make, and the number of each after a symbol or another."""
    functions = [tuple(range(8))]
    known = {functions[0]: 0}
    for f in functions:  # grows while it is read
        for step in AFTER:
            g = tuple(int(step[x]) for x in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
    table = np.array(functions, np.uint8)
    number = lambda f: known[tuple(int(x) for x in f)]
    by_symbol = np.array([[number(step[f]) for step in AFTER] for f in table], np.uint16)
    by_function = np.array([[number(g[f]) for g in table] for f in table], np.uint16)
    return table, by_symbol, by_function


FUNCTIONS, THEN_SYMBOL, THEN_FUNCTION = _compositions()


def codepoint_classes() -> np.ndarray:
    """The class of every code point by the Unicode tables of the tiktoken library."""
    single = {bytes([b]): b for b in range(256)}
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = bytes(found.encode_ordinary(everything)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def _symbols(chars: np.ndarray, text_ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    symbols = classes[chars]
    ahead = np.full(len(chars) + 2, ord("\n"), np.uint32)
    ahead[: len(chars)] = chars
    one, two = ahead[1:-1], ahead[2:]
    last = np.flatnonzero((symbols == SPACE) & (np.append(symbols[1:], SPACE) != SPACE))
    quotes = np.flatnonzero(chars == ord("'"))
    one, two = one[quotes], two[quotes]
    symbols[last] = np.where(chars[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    pairs = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[pairs]] = QUOTE_2
    symbols[text_ends] = TEXT_END
    return symbols


def piece_starts(chars: np.ndarray, text_ends: np.ndarray, classes: np.ndarray, width: int = 128) -> np.ndarray:
    """Positions at which a piece starts, and the line breaks at ``text_ends`` that separate the texts."""
    count = len(chars)
    rows = -(-count // width)
    symbols = np.full(rows * width, TEXT_END, np.uint8)
    symbols[:count] = _symbols(chars, text_ends, classes)
    columns = np.ascontiguousarray(symbols.reshape(rows, width).T)
    composed = np.zeros(rows, np.uint16)
    for column in columns:
        composed = THEN_SYMBOL[composed, column]
    reach = 1
    while reach < rows:  # composes ever longer stretches of rows
        composed[reach:] = THEN_FUNCTION[composed[:-reach], composed[reach:]]
        reach *= 2
    state = np.full(rows, CLOSED, np.uint8)
    state[1:] = FUNCTIONS[composed[:-1], CLOSED]
    starts = np.empty((width, rows), bool)
    for k, column in enumerate(columns):
        starts[k] = STARTS[column, state]
        state = AFTER[column, state]
    return np.flatnonzero(starts.T.reshape(-1)[:count])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join a piece's neighbouring parts by lowest rank, leftmost first, until none can be joined.

    A heap of the pairs keeps the time near the piece's length, however long it is.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)

    def offer(i: int, end: int) -> None:
        rank = ranks.get(piece[i:end])
        if rank is not None:
            heapq.heappush(heap, (rank, i, end))

    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if not 0 < middle < n or after[middle] != end:
            continue  # one of the two has been joined otherwise
        after[i], after[middle] = end, 0
        if end < n:
            before[end] = i
            offer(i, after[end])
        if i:
            offer(before[i], end)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """Ranks of joined pairs of tokens, looked up for many pairs at once."""

    NONE = np.int64(1 << 30)

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.keys, self.ranks = np.array([*pairs, (1 << 62, 0)], np.int64).T.copy()

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many short pieces together, one pair of each piece a turn, as ``merge_pairs`` does alone."""
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(ids), self.NONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.of(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            open_ = best < self.NONE << 32
            going = np.repeat(open_, np.diff(first, append=len(ids)))
            done.append((owner[~going], ids[~going]))
            at = best[open_] & 0xFFFFFFFF
            ids[at] = best[open_] >> 32
            going[at + 1] = False
            place = np.cumsum(going) - 1
            ids, owner, rank, at = ids[going], owner[going], rank[going], place[at]
            rank[at] = self.NONE
            for left in (at[at + 1 < len(ids)], at[at > 0] - 1):
                left = left[owner[left] == owner[left + 1]]
                rank[left] = self.of(ids[left], ids[left + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done))
        packed = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes blocks of texts; keeps the token ids of pieces met before, up to a number of them."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.ranks, self.classes, self.pairs = ranks, classes, PairRanks(ranks)
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> list[str]:
        """Make every piece known; returns those too long to be kept."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        raw = [p.encode() for p in new]
        self.known.update((p, self.ranks[r].to_bytes(4, "little")) for p, r in zip(new, raw) if r in self.ranks)
        rest = [(p, r) for p, r in zip(new, raw) if r not in self.ranks]
        short = [x for x in rest if len(x[0]) <= CACHED_LENGTH]
        if short:
            self.known.update(zip([p for p, _ in short], self.pairs.merge([r for _, r in short])))
        long = [x for x in rest if len(x[0]) > CACHED_LENGTH]
        self.known.update((p, np.array(merge_pairs(r, self.ranks), "<u4").tobytes()) for p, r in long)
        return [p for p, _ in long]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as little-endian 32-bit integers."""
        joined = "\n".join(texts) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        cuts = piece_starts(chars, ends, self.classes)
        lasts = np.searchsorted(cuts, ends).tolist()
        cuts = cuts.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        passing = self._learn(set(pieces))
        ids = self.known.__getitem__
        encoded = [b"".join(map(ids, pieces[a:b])) for a, b in zip([0, *(x + 1 for x in lasts)], lasts)]
        for piece in passing:
            del self.known[piece]
        return encoded


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """The tokens' bytes one after the other, to be gathered by id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, each put at its offset less the first one's."""
        if not len(ids):
            return b""
        offsets = offsets.astype(np.int64) - int(offsets[0])
        length = self.length[ids]
        if (offsets[1:] != offsets[:-1] + length[:-1]).any():
            raise ValueError("the offsets are not those of the tokens")
        places = np.arange(offsets[-1] + length[-1])
        return self.data[places + np.repeat(self.start[ids] - offsets, length)].tobytes()


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, whole, without special tokens.

    Returns the id column, ``token_ids`` and ``token_offsets``: binaries of
    little-endian unsigned 32-bit integers, the second with the byte of the UTF-8
    text at which each token begins.  A null text counts as empty and has no
    tokens; repeated rows stay; other columns are left out, whatever their names.
    The vocabulary goes to the tasks as a broadcast of some megabytes.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((ranks, codepoint_classes()))
    chosen = documents.select(F.col(id_column), F.col(text_column).alias("__text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes = shared.value
        encoder, lengths = Encoder(ranks, classes), Vocabulary(ranks).length
        for batch in batches:
            texts = batch.column(1)
            for first, end in blocks(text_buffers(texts)[1]):
                rows = texts.slice(first, end - first).to_pylist()
                ids = encoder.encode([t or "" for t in rows])
                offsets = [_offsets(x, lengths) for x in ids]
                columns = [batch.column(0).slice(first, end - first), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "token_ids", "token_offsets"])

    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(returning_memory(encode), f"`{id_column}` {kind}, token_ids binary, token_offsets binary")


def _offsets(ids: bytes, lengths: np.ndarray) -> bytes:
    sizes = lengths[np.frombuffer(ids, "<u4")]
    return (np.cumsum(sizes) - sizes).astype("<u4").tobytes()


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens, to the result of ``encode_texts``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary(vocabulary.value)
        for batch in batches:
            pairs = zip(batch.column("token_ids"), batch.column("token_offsets"))
            texts = [tokens.decode(*(np.frombuffer(x.as_buffer(), "<u4") for x in pair)) for pair in pairs]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(returning_memory(decode), f"{schema}, decoded binary")
