"""Source mixes, hard negatives and rearranged texts against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from linkrank.llm import fill_in_middle, hard_negatives, queries, source_mix
from linkrank.sources.tables import load_table


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def middle_of(doc_id, text: str | None, percent: int = 100) -> tuple:
    """Units, form, text and lengths, cut with Python's own regular expressions."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", text, None, None
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


# Made-up texts with what could upset a cut: other line breaks, characters beyond 16 bits, marks and their halves.
ODD_TEXTS = [None, "", "\n", "\n\n\n", "a", "a\nb\r\nc d\n", "𝔘\n𝔙😀\nx", "has <S> inside\nb\n", "<\nP>\nS>\n<M\n", "$1\n\\2\n" * 9, "é" * 70_000, "k\n" * 50_000]


@pytest.mark.parametrize("percent", [100, 40])
def test_middles_of_odd_texts(spark, percent):
    rows = [(k, t, "mine") for k, t in enumerate(ODD_TEXTS * 6)] + [(None, "a\nb\nc\n", "x")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, fim_form string")
    found = fill_in_middle.fill_in_middle(documents, percent=percent)
    back = fill_in_middle.restored_text(found["fim_text"], found["fim_form"]).alias("back")
    got = found.select("*", back).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.fim_units, r.fim_form, r.fim_text, r.fim_prefix_chars, r.fim_middle_chars) == middle_of(r.doc_id, r.text, percent)
        assert r.back == (r.text or "")


def test_middles_of_all_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in load_table(spark, small_dir, "documents").collect()}
    found = queries.middle_digests(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, text, prefix, middle = middle_of(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(text), sha(texts[r.doc_id] or ""))


def targets_of(words: dict, weights: tuple, share: float, most: float) -> dict:
    """Shares by weight; what is above a source's limit goes to the others until none is."""
    order = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), share * sum(words.values())
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * words[s] for s in full)
        got = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if got[s] > most * words[s]}
        if not over:
            return got | {s: most * words[s] for s in full}
        full |= over


def check_mix(found: list, documents: list[tuple], weights: tuple, share: float, most: int, error: float) -> None:
    """Sizes and targets are exact, copies whole and few, and each source comes near its target."""
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, _ in documents}
    words, taken = {}, {}
    for k, _, s in documents:
        words[s] = words.get(s, 0) + size[k]
    targets = targets_of(words, weights, share, most)
    source = {k: s for k, _, s in documents}
    assert sorted(r.doc_id for r in found) == sorted(source)
    for r in found:
        assert (r.size, r.source_size) == (size[r.doc_id], words[source[r.doc_id]])
        assert math.isclose(r.target, targets[source[r.doc_id]], rel_tol=1e-9)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= most
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= error * target + 1, (s, taken[s], target)


def test_mix_of_uneven_sources(spark):
    draw = random.Random(5)
    documents = []
    for source, count in ((None, 40), ("", 1), ("Z", 700), ("a", 60), ("é", 90), ("tiny", 30), ("empty", 3)):
        for _ in range(count):
            length = 0 if source == "empty" else int(draw.paretovariate(1.1) * 5)
            documents.append((len(documents), " \n".join(["w x"] * min(length, 3000)), source))
    documents.append((len(documents), None, "a"))
    table = spark.createDataFrame(documents, "doc_id long, text string, source string")
    found = source_mix.mix_sources(table, (3, 1, 2), 1.5, 2).collect()
    check_mix([r for r in found], documents, (3, 1, 2), 1.5, 2, 0.25)
    by_source = {}
    for r in found:
        by_source.setdefault(r.target, []).append(r.taken)
    large = [(t, sum(x)) for t, x in by_source.items() if len(x) >= 30]
    assert all(abs(x - t) <= 0.002 * t + 2 for t, x in large)
    again = source_mix.mix_sources(table.repartition(7), (3, 1, 2), 1.5, 2).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_mix_of_nothing_and_of_repeated_rows(spark):
    schema = "doc_id long, text string, source string, copies string"
    assert source_mix.mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", "s", "x")] * 4 + [(None, "c d", "s", "x")] * 2
    found = source_mix.mix_sources(spark.createDataFrame(rows, schema), share=0.5).collect()
    assert len(found) == 6 and sum(r.taken for r in found) == 6


def test_mix_of_all_documents(spark, small_dir):
    documents = [tuple(r) for r in load_table(spark, small_dir, "documents").select("doc_id", "text", "source").collect()]
    check_mix(queries.mixed_sources(spark, small_dir).collect(), documents, (3, 1, 2), 1.5, 2, 0.05)


def negatives_of(rows: list[tuple], every: int = 100) -> set:
    """All anchors with all rows, one after the other."""
    usable = {}
    for k, vector, label in rows:
        if None not in (k, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[k] = (np.array([math.floor(256 * x) for x in vector], object), label)
    found = set()
    for a, (vector, label) in usable.items():
        if a % every:
            continue
        score = {k: int(vector @ v) for k, (v, _) in usable.items() if k != a}
        first = lambda keys: sorted(keys, key=lambda k: (-score[k], k))[:5]
        for p in first(k for k in score if usable[k][1] == label):
            fits = (k for k in score if usable[k][1] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p])
            found |= {(a, p, r, k, score[p], score[k]) for r, k in enumerate(first(fits), 1)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ANCHORS, 3])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)  # the small value makes several blocks
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 64)
    draw = np.random.default_rng(3)
    base = draw.normal(0, 0.2, (12, 13))
    rows = [(k, (base[k % 12] + draw.normal(0, 0.05, 13)).astype(np.float32).tolist(), int(draw.integers(4))) for k in range(900)]
    rows += [(900, rows[0][1], 1), (901, rows[0][1], 2), (902, [0.0] * 13, 0), (1000, None, 1), (1001, [1.0] * 13, None)]
    rows += [(1100, [float("nan")] + [1.0] * 12, 1), (1101, [None] + [1.0] * 12, 1), (1102, [float("-inf")] * 13, 1), (None, [1.0] * 13, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.hard_negatives(table.repartition(3), every=50).collect()
    expected = negatives_of(rows, 50)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    repeated = hard_negatives.hard_negatives(table.union(table.limit(200)), every=50).collect()
    assert {tuple(r) for r in repeated} == expected


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, embedding array<float>, label string, rank int"
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema)).count() == 0
    rows = [(0, [1.0, 2.0], "a", 1), (1, [1.0], "a", 1), (2, [0.5, 0.25], "b", 1), (3, [], "b", 1)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 65536)]
