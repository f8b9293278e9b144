"""The language model on made-up texts of two vocabularies."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tabcycle.llm import language_model
from tabcycle.llm.language_model import LogBilinear, count_words, fit, text_scores


def texts(n=600):
    rnd = random.Random(6)
    kinds = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("n", "s")]
    rows = [(i, " ".join(rnd.choices(kinds[i % 2], k=rnd.randint(0, 60)))) for i in range(n)]
    return rows + [(9000, None), (9001, ""), (9002, "Never SEEN words"), (9003, "ban " * 5000)]


@pytest.mark.parametrize("frequent", [20, 100_000])
def test_scores(spark, documents, stored, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = texts()
    got = {r.doc_id: r for r in text_scores(spark, stored(documents=documents(rows))).collect()}
    assert len(got) == len(rows)
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    split = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(w for i, t in split.items() if not held[i] for w in t)
    total = sum(counts.values())
    for i, r in got.items():
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in split[i])
        assert r.base_score == pytest.approx(want) and r.score < 0
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(split[i]), sum(w in counts for w in split[i]), total)
    own, base = (sum(getattr(r, k) for i, r in got.items() if held[i] and i < 9000) for k in ("score", "base_score"))
    assert own > 0.95 * base


def test_probabilities_sum_to_one():
    words = [f"w{i}".encode() for i in range(300)]
    endings = np.arange(language_model.ENDINGS, dtype=float)
    model = LogBilinear(words, np.arange(300.0, 0, -1), endings)
    tokens, before = model.contexts([np.arange(250) % 300, np.array([1, 2, 305])])
    model.group(tokens, before)
    model.train(tokens, before)
    model.prepare()
    everything = np.arange(300 + language_model.ENDINGS)
    for context in before[[0, 7, 251]]:
        assert (10 ** model.log10(everything, np.tile(context, (len(everything), 1)))).sum() == pytest.approx(1, abs=1e-4)


def test_learns_from_every_document(documents):
    docs = documents([(i, f"word{i} the") for i in range(4000)]).repartition(3)
    _, model = fit(docs, count_words(docs))
    start = LogBilinear(model.frequent, model.counts[: len(model.frequent)], np.ones(language_model.ENDINGS))
    start.start()
    learned = (model.words != start.words).any(axis=1)
    assert all(learned[i] for i, word in enumerate(model.frequent) if word != language_model.END)


def test_rows_summed_by_key():
    keys, rows = np.array([7, 2, 7, 9, 2, 7]), np.arange(12.0).reshape(6, 2)
    found, sums = language_model._summed(keys, rows)
    assert found.tolist() == [2, 7, 9]
    assert sums.tolist() == [[10, 12], [14, 17], [6, 7]]


def test_follows_the_words_before():
    """Words that alternate are told apart by their context, far better than by their counts alone."""
    words = [f"w{i}".encode() for i in range(20)]
    model = LogBilinear(words, np.full(20, 1000.0), np.ones(language_model.ENDINGS))
    tokens, before = model.contexts([np.arange(20_000) % 20])
    model.train(tokens, before)
    model.prepare()
    assert model.log10(tokens, before)[10:].mean() > 0.5 * np.log10(1 / 20)


def test_no_documents(spark, documents, stored):
    assert text_scores(spark, stored(documents=documents([]))).count() == 0
