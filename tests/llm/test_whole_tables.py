"""Every column of the jobs over whole tables, clean and odd ones, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pytest
import tiktoken

from linkrank.llm import bpe, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def rows_of(folder: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{os.path.join(folder, table)}.parquet')").fetchall()


def same(found, columns: str, expected: list[tuple]) -> None:
    rows = [tuple(row) for row in found.select(*columns.split()).collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def components(ids: dict, links) -> dict:
    """The least id of each key's component; ``ids`` gives the id of every key."""
    root = {k: k for k in ids}

    def find(k):
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for a, b in links:
        root[find(a)] = find(b)
    least = {}
    for k, i in ids.items():
        least[find(k)] = min(i, least.get(find(k), i))
    return {k: least[find(k)] for k in ids}


def test_token_digests(spark, folder):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for name, text in rows_of(folder, "documents", "doc_id, text"):
        ids = library.encode_ordinary(text or "")
        expected.append((name, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text or "")))
    same(queries.token_digests(spark, folder), "doc_id n_tokens ids_sha256 decoded_sha256", expected)


def test_secret_spans(spark, folder):
    kinds = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    more = [("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1), ("key_block", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1)]
    expected = []
    for name, text in rows_of(folder, "documents", "doc_id, text"):
        spans = []
        for rank, (kind, pattern, group, least) in enumerate(kinds + more):
            spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        written = lambda chosen: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(chosen))
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        expected.append((name, *counts, sha256(written([s for s in spans if s[1] < 3])), written(spans)))
    same(queries.secret_spans(spark, folder), "doc_id n_assign n_access n_hex base_sha256 spans", expected)


def test_near_duplicate_documents(spark, folder):
    sets, ids, rows = {}, {}, []
    for name, text in rows_of(folder, "documents", "doc_id, text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()
        key = shingles or ("none", name)
        sets[key], ids[key] = shingles, min(name, ids.get(key, name))
        rows.append((name, key))
    full = sorted((k for k in sets if sets[k]), key=len)
    links = [(a, b) for a, b in combinations(full, 2) if 100 * len(a) >= 85 * len(b) and 100 * len(a & b) >= 85 * len(a | b)]
    found = components(ids, links)
    expected = [(name, len(sets[key]), found[key], name == found[key]) for name, key in rows]
    same(queries.near_duplicate_documents(spark, folder), "doc_id n_shingles component_id kept", expected)


def test_near_duplicate_vectors(spark, folder):
    rows = rows_of(folder, "embeddings", "vec_id, embedding")
    usable = {k: np.array(v, float) for k, v in dict(rows).items() if v and None not in v and np.isfinite(v).all() and any(v)}
    names, units = list(usable), np.array([v / np.linalg.norm(v) for v in usable.values()])
    alike = np.triu(units @ units.T >= 0.95, 1)
    links = [(names[a], names[b]) for a, b in np.argwhere(alike)]
    found = components({k: k for k, _ in rows}, links)
    counts = dict(zip(names, (alike | alike.T).sum(axis=1).tolist()))
    expected = [(k, counts.get(k, 0), found[k], found[k] == k) for k, _ in rows]
    same(queries.near_duplicate_vectors(spark, folder), "vec_id n_links component_id kept", expected)


def test_benchmark_overlap(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = {}
    for item, text in rows_of(folder, "benchmark", "item_id, text"):
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[k : k + size]), set()).add(str(item))
    expected = []
    for name, text in rows_of(folder, "documents", "doc_id, text"):
        words, hit, items = split(text), set(), set()
        for size, known in windows.items():
            for k in range(len(words) - size + 1):
                if owners := known.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= owners
        expected.append((name, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    same(queries.benchmark_overlap(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated", expected)


def test_archived_pages(spark, folder):
    rows = [(k, (html or "").encode()) for k, html in rows_of(folder, "pages", "page_id, html")]
    last = {}
    for k, payload in rows:
        last[payload] = max(k, last.get(payload, k))
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = lambda k, first: ("response", None) if k == first else ("revisit", first)
    expected = [(k, len(payload), digest(payload), *kind(k, last[payload])) for k, payload in rows]
    same(queries.archived_pages(spark, folder), "page_id payload_bytes payload_digest record_type refers_to", expected)


def test_document_languages(spark, folder):
    given = rows_of(folder, "documents", "doc_id, text, lang")
    found = queries.document_languages(spark, folder)
    same(found, "doc_id held_out", [(k, zlib.crc32(str(k).encode()) % 4 == 2) for k, *_ in given])
    rows = found.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == "und" for r in rows) == sum(not any(c.isalpha() for c in text or "") for _, text, _ in given)
    labels = {k: lang for k, text, lang in given if lang and any(c.isalpha() for c in text or "")}
    held_out = [r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean(held_out) > 0.95
