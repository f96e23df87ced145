"""Byte-level BPE against the tiktoken library, language identification, and language-model scores."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken

from linkrank.llm import bpe, language_id, lm_scoring

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(spark, ranks):
    draw = random.Random(5)
    parts = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\t", "7", "²", "é", "x", "!", "\u3000", "漢", "\U0001f600", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(500)]
    texts += [None, "", "a" * 3000, " " * 3000, "don't we'll", texts[0], texts[0]]
    # The extra columns have the names of the result's own.
    rows = [(k % 400, t, b"x", 1.5) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, decoded double")
    found = bpe.decode_tokens(bpe.encode_texts(documents, ranks), ranks).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = sorted((k % 400, library.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(texts))
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == expected
    assert bpe.encode_texts(documents.limit(0), ranks).count() == 0


def test_a_slice_of_tokens_decodes_by_its_offsets(ranks):
    encoder, vocabulary = bpe.Encoder(ranks, bpe.codepoint_classes()), bpe.Vocabulary(ranks)
    ids = np.frombuffer(encoder.encode(["The größte 漢字 text"])[0], "<u4")
    sizes = vocabulary.length[ids]
    offsets = np.cumsum(sizes) - sizes
    assert vocabulary.decode(ids[2:], offsets[2:]) == "The größte 漢字 text".encode()[offsets[2] :]
    with pytest.raises(ValueError):
        vocabulary.decode(ids, offsets * 2)


ENGLISH = "the house and the garden are with their trees in that street where we walk every day "
GERMAN = "das haus und der garten mit den bäumen stehen in dieser straße, durch die wir täglich gehen "
GREEK = "το σπίτι και ο κήπος με τα δέντρα είναι στον δρόμο "


def test_languages_of_whole_and_mixed_texts(spark):
    labelled = [("en", ENGLISH * 5), ("de", GERMAN * 5), ("el", GREEK * 5), (None, GERMAN), ("en", None)]
    model = language_id.learn(spark.createDataFrame(labelled, "lang string, text string"))
    assert model.languages == ["de", "el", "en"]
    mixed = ENGLISH + GERMAN + GERMAN
    texts = ["we walk in the garden", "wir gehen durch den garten", "ο κήπος και το σπίτι", mixed, None, "", "12 + 34 !!", "— 7 …"]
    documents = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, language string")
    found = {r.doc_id: r for r in language_id.identify(documents, model).collect()}
    assert [found[k].language for k in range(8)] == ["en", "de", "el", "de", "und", "und", "und", "und"]
    assert [s.language for s in found[3].language_spans] == ["en", "de"]
    first, second = found[3].language_spans
    assert mixed[first.start : first.end] == ENGLISH.strip() and abs(second.start - len(ENGLISH)) < 2
    assert 0.5 < found[3].language_score < 1 and found[4].language_score == 0


def test_held_out_accuracy_of_languages(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.learn(documents.where("doc_id % 4 <> 2"))
    rows = language_id.identify(documents.where("doc_id % 4 = 2"), model).select("lang", "language").collect()
    assert sum(r.lang == r.language for r in rows) >= 0.98 * len(rows)


def test_without_labelled_documents_no_language_is_known(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.learn(documents)
    assert [r.language for r in language_id.identify(documents, model).collect()] == ["und"]


def test_scores_prefer_texts_like_the_target(spark):
    rows = [(k, ENGLISH * 3 + str(k), True, 0.0) for k in range(20)] + [(k, GERMAN * 3 + str(k), None, 0.0) for k in range(20, 60)]
    rows += [(60, "walk with the trees", False, 0.0), (61, "gehen mit den bäumen", False, 0.0), (62, None, True, 0.0), (63, "", False, 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, good boolean, score double")
    models = lm_scoring.learn_models(documents, "good")
    found = {r.doc_id: r for r in lm_scoring.score_documents(documents, models).collect()}
    assert len(found) == 64 and found[60].score > 0 > found[61].score
    assert found[60].score == pytest.approx(found[60].loss_background - found[60].loss_target)
    assert found[62].n_tokens == found[63].n_tokens == 0 and found[62].score is None and found[63].loss_target is None
    empty = lm_scoring.learn_models(documents.limit(0), "good")
    assert lm_scoring.score_documents(documents.limit(0), empty).count() == 0


def test_losses_equal_those_counted_by_hand(spark, monkeypatch):
    """The texts are made up: random bytes have so many n-grams that any two sharing a count would show."""
    monkeypatch.setattr(lm_scoring, "PACKED_BYTES", 2000)  # several blocks in a task
    draw = random.Random(8)
    texts = ["abab", "abab", "ab", "é\0a", "\0", *("".join(chr(draw.randrange(128)) for _ in range(900)) for _ in range(60))]
    rows = [(k, t, k % 3 == 0) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    halves = {r.doc_id: r.half for r in documents.select("doc_id", lm_scoring._half("text").alias("half")).collect()}
    start = (None,) * lm_scoring.ORDER
    whole = lambda text, k, size: (start + tuple(text.encode()))[k + lm_scoring.ORDER + 1 - size : k + lm_scoring.ORDER + 1]
    found = {r.doc_id: r for r in lm_scoring.score_documents(documents, lm_scoring.learn_models(documents, "good")).collect()}
    assert len(found) == len(texts)
    for half in (0, 1):
        for only_good, column in ((True, "loss_target"), (False, "loss_background")):
            known = [t for k, t, good in rows if halves[k] != half and (good or not only_good)]
            seen = Counter(whole(t, k, size) for t in known for k in range(len(t.encode())) for size in range(lm_scoring.ORDER + 1))
            for name, text, _ in (r for r in rows if halves[r[0]] == half):
                loss, length = 0.0, len(text.encode())
                for k in range(length):
                    chance, weight = 1 / 256, lm_scoring.BACK_OFF
                    for size in range(1, lm_scoring.ORDER + 1):
                        context = seen[()] if size == 1 else seen[whole(text, k - 1, size - 1)] if k else 0
                        chance = (min(seen[whole(text, k, size)], context) + weight * chance) / (context + weight)
                    loss -= np.log(chance)
                assert found[name][column] == pytest.approx(loss / length, rel=1e-6)


def test_many_languages_keep_their_names(spark):
    # Made-up languages with words of their own; the ones after the 256th must not take the name of an earlier one.
    languages = [f"l{k:03}" for k in range(260)]
    word = lambda k, n: "".join(chr(0x4E00 + 40 * k + (n * 7 + i) % 40) for i in range(4))
    labelled = [(name, " ".join(word(k, n) for n in range(12))) for k, name in enumerate(languages)]
    model = language_id.learn(spark.createDataFrame(labelled, "lang string, text string").coalesce(1))
    texts = spark.createDataFrame([(k, labelled[k][1]) for k in (0, 3, 255, 256, 259)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.language for r in language_id.identify(texts, model).collect()} == {k: languages[k] for k in (0, 3, 255, 256, 259)}


def test_word_labels_are_the_best_path():
    """The labels of short texts score as high as the best of all ways to label their words."""
    draw = np.random.default_rng(4)
    counts = draw.integers(0, 50, ((language_id.LONGEST - 1) * language_id.SLOTS, 3))
    model = language_id.LanguageModel(["a", "b", "c"], counts, np.ones((len(language_id.SCRIPTS) + 1, 3)))
    texts = [" ".join("".join(draw.choice(list("abcdefgh"), 4)) for _ in range(n)) for n in (5, 1, 6, 0, 6)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    features, labels = model.label(data, bounds)
    scores = model._word_scores(features).astype(np.float64)
    for first, end in zip(features.found.bounds, features.found.bounds[1:]):
        own = scores[first:end]
        value = lambda path: sum(own[k, x] for k, x in enumerate(path)) - language_id.SWITCH * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(3), repeat=end - first)))
        assert abs(value(labels[first:end].tolist()) - best) < 1e-3
