"""Near-duplicate documents and vectors, connected components and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm import decontamination, embedding_dedup, minhash_dedup
from linkrank.operators.components import connected_components
from linkrank.sources.workspace import Workspace


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def reachable(ids, links) -> dict:
    """The smallest id that links reach, for every id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 3), (7, 7), (200, 201), (201, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()
    real = [x for x in links if x[0] is not None]
    root = reachable({i for link in real for i in link}, real)
    assert {r.id: r.component for r in found} == {i: c for i, c in root.items() if i != c}
    nothing = spark.createDataFrame([], "a long, b long")
    assert connected_components(nothing, Workspace(spark, "test")).count() == 0


def shingles(text: str | None, size: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("part", [minhash_dedup.PART_SHINGLES, 1500])
def test_near_duplicate_documents(spark, monkeypatch, part):
    monkeypatch.setattr(minhash_dedup, "PART_SHINGLES", part)  # the small value deals groups out in parts
    draw = random.Random(11)
    vocabulary = [f"Wort{k}" for k in range(300)]
    texts = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=150)
        for _ in range(15):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4, 9])):
                copy[draw.randrange(150)] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "one\ttwo", texts[3].upper(), texts[3]]
    rows = [(k, t, "x", 0) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id string, component_id int")
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(documents, size=3, percent=85).collect()}
    sets = {k: shingles(t, 3) for k, t in enumerate(texts)}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    root = reachable(sets, [(a, b) for a, b in combinations(sets, 2) if alike(sets[a], sets[b])])
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_pairs_at_the_threshold_share_a_table(percent):
    draw = np.random.default_rng(7)
    sets = []
    for _ in range(10_000):
        both = draw.integers(0, 1 << 64, 100, np.uint64)
        own = (100 - percent) // 2
        sets += [both[own:], np.append(both[:own], both[2 * own :])]
    assert len(np.intersect1d(*sets[:2])) >= percent * len(np.union1d(*sets[:2])) / 100
    bands, values = minhash_dedup.band_sizes(percent)
    found = minhash_dedup._bands(sets, bands, values)
    same = found[::2] == found[1::2]
    missed = ~(same[:, :bands].any(axis=1) & same[:, bands:].any(axis=1))
    assert missed.sum() <= 12  # 3 are expected


def test_repeated_rows_null_ids_and_no_documents(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = minhash_dedup.near_duplicates(documents).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in found) == [(-1, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert minhash_dedup.near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("part", [embedding_dedup.PART_VECTORS, 40])
def test_near_duplicate_vectors(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", part)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((10, 16))
    vectors = [c + spread * draw.standard_normal(16) for c in centres for spread in (0.0, 0.0, 0.1, 0.15, 0.2, 0.25, 0.3) for _ in range(4)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-200] * 16, [1e200] * 16]
    values = [v.tolist() for v in vectors] + odd
    rows = [(k, v, "x") for k, v in enumerate(values)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")).collect()}

    def alike(a, b) -> bool:
        if not a or not b or len(a) != len(b) or None in a or None in b or not np.isfinite([a, b]).all() or not any(a) or not any(b):
            return False
        a, b = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95

    links = [(a, b) for a, b in combinations(range(len(values)), 2) if alike(values[a], values[b])]
    root = reachable(range(len(values)), links)
    counts = {k: sum(k in link for link in links) for k in root}
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in found.items()} == {k: (counts[k], root[k], root[k] == k) for k in root}


def test_short_codes_part_unlike_vectors_and_keep_like_ones():
    draw = np.random.default_rng(9)
    one = draw.standard_normal((20_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = draw.standard_normal(one.shape)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    normals = draw.standard_normal((64, embedding_dedup.CODE_SIGNS))
    limit = embedding_dedup.most_apart(embedding_dedup.CODE_SIGNS, 0.95)
    for cosine, near in ((0.95, True), (0.5, False)):
        turned = cosine * one + np.sqrt(1 - cosine**2) * other
        differing = ((one @ normals > 0) != (turned @ normals > 0)).sum(axis=1)
        assert ((differing <= limit) == near).mean() > (0.9999 if near else 0.99)


def test_benchmark_passages(spark):
    draw = random.Random(4)
    vocabulary = ["Alpha", "beta", "gämma", "delta7", "EPS"]
    text = lambda words: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "--", "\n"]) for _ in range(words))
    items = [(k, text(draw.choice([2, 3, 5, 6, 9]))) for k in range(25)] + [(3, "alpha beta"), (90, None), (91, ""), (None, "eps EPS beta"), (None, "delta7 alpha eps"), (None, None)]
    documents = [(k, text(draw.randint(0, 40)), "x") for k in range(150)] + [(150, None, "x"), (151, "", "x"), (151, "", "x")]
    frame = spark.createDataFrame(documents, "doc_id long, text string, items string")
    passages = decontamination.read_passages(spark.createDataFrame(items, "item_id long, text string"), size=6)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
    expected = []
    for name, document, _ in documents:
        own, hit, names = words(document), set(), set()
        for item, passage in items:
            given = words(passage)
            size = min(6, len(given))
            windows = {tuple(given[k : k + size]) for k in range(len(given) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(item)
        named = sorted(str(item) for item in names if item is not None)
        expected.append((name, len(own), len(hit), named + [None] * (None in names)))
    found = decontamination.find_passages(frame, passages).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)
    for row in found:
        inside = sum(len(words(documents[row.doc_id][1][s.start : s.end])) for s in row.spans)
        assert inside == row.n_hit
    clean = {k for k, _, hits, _ in expected if not hits}
    kept = decontamination.remove_passages(frame, passages)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == clean
    cut = decontamination.remove_passages(frame, passages, whole=False).collect()
    assert len(cut) == len(documents)
    assert sorted((r.doc_id, len(words(r.text))) for r in cut) == sorted((k, n - hits) for k, n, hits, _ in expected)


def test_benchmarks_that_are_too_large_are_refused(spark, monkeypatch):
    draw = random.Random(5)
    texts = [(str(k), " ".join(f"w{draw.randrange(9999)}" for _ in range(500))) for k in range(200)]
    passages = decontamination.Passages(texts)
    assert passages.nbytes < 12 * sum(len(t) for _, t in texts)
    benchmark = spark.createDataFrame(texts, "item_id string, text string")
    for limit in ("BENCHMARK_BYTES", "PASSAGE_BYTES"):
        with monkeypatch.context() as patch, pytest.raises(ValueError, match="at most"):
            patch.setattr(decontamination, limit, 1000)
            decontamination.read_passages(benchmark)


def test_windows_with_one_hash_stay_apart(monkeypatch):
    same = lambda found, size: (windows(found, size)[0], windows(found, size)[1] * np.uint64(0) + np.uint64(7))
    windows = decontamination.windows
    monkeypatch.setattr(decontamination, "windows", same)
    passages = decontamination.Passages([("a", "x y z"), ("b", "y z x y"), ("c", "q r")], size=2)
    texts = [b"y z", b"x y", b"r q", b"q R"]
    hits = passages.scan(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert hits.items == [{"a", "b"}, {"a", "b"}, set(), {"c"}]
