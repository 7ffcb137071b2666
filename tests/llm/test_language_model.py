"""The hidden Markov model against sums over all state paths, and on held-out texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import language_model as lm


@pytest.fixture()
def model():
    rng = np.random.default_rng(1)
    return lm.Model(rng.random(lm.STATES), rng.random((lm.STATES, lm.STATES)), rng.random((7, lm.STATES)))


def test_forward_recursion(model):
    """Likelihood as the sum over every path of states."""
    texts = [[3], [0, 5, 6], [2, 2, 1, 4], [6, 1]]
    ids, ends = np.concatenate(texts), np.cumsum(list(map(len, texts)))
    for text, score in zip(texts, model.score(ids, ends), strict=True):
        total = 0.0
        for path in itertools.product(range(lm.STATES), repeat=len(text)):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
            total += p * math.prod(model.emit[w, s] for w, s in zip(text, path))
        assert score == pytest.approx(math.log10(total))


def test_expected_counts(model):
    """Posterior weights of all state paths of one short text, beside a second text that needs padding."""
    text = [2, 5, 2]
    weights = {path: model.start[path[0]] * model.move[path[0], path[1]] * model.move[path[1], path[2]] * math.prod(model.emit[w, s] for w, s in zip(text, path))
               for path in itertools.product(range(lm.STATES), repeat=3)}
    total, emits, moves = sum(weights.values()), np.zeros((7, lm.STATES)), np.zeros((lm.STATES, lm.STATES))
    for path, p in weights.items():
        for w, s in zip(text, path):
            emits[w, s] += p / total
        for a, b in zip(path, path[1:]):
            moves[a, b] += p / total
    one = model.expect(np.array([1]), np.array([1]))
    start, got_moves, got_emits = model.expect(np.array([*text, 1]), np.array([3, 4]))
    assert np.allclose(got_emits, emits + one[2]) and np.allclose(got_moves, moves)
    assert start.sum() == pytest.approx(2)


def scores(spark, texts: list, **columns):
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    return {r.doc_id: r for r in lm.score_texts(rows, F.col("doc_id") % 7 == 2).collect()}


def test_base_scores(spark):
    """Counts and base scores of odd texts by direct computation."""
    texts = ["The cat\x0b sat", "THE É é", None, "", " \t\n", "new words", "the " * 5000, "the\x1cend \u0085 x", "a b c", "unseen the"] + ["the cat"] * 9
    got = scores(spark, texts)
    tokens = [[w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 7 == 2, len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))


def test_shared_and_joined_words_agree(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(40)) for _ in range(60)]
    whole = {i: r.base_score for i, r in scores(spark, texts).items()}
    monkeypatch.setattr(lm, "COMMON", 50)
    assert {i: r.base_score for i, r in scores(spark, texts).items()} == pytest.approx(whole)


def test_held_out_texts(spark):
    """Texts in two invented languages: knowing the language predicts held-out texts better than single words do."""
    rng = random.Random(6)
    texts = [" ".join(f"{lang}{rng.randint(1, 60)}" for _ in range(rng.randint(5, 90))) for lang in ["en", "xx"] * 150]
    held_out = [r for r in scores(spark, texts).values() if r.held_out]
    assert len(held_out) > 30
    assert sum(r.score for r in held_out) > 0.92 * sum(r.base_score for r in held_out)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.col("doc_id") == 1).count() == 0
