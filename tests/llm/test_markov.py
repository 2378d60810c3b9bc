"""The hidden Markov model sums over all state paths, and predicts held-out text better than word counts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from plantwatch.llm import markov
from plantwatch.llm.markov import END_CLASS, STATES, Model, markov_scores
from tests.llm.texts import ODD_ROWS, lowered, words

SCHEMA = "doc_id long, text string, held_out boolean"


def topical(seed, n=80):
    """Made-up text that stays with one of two topics' words for a while."""
    draw, topic, out = random.Random(seed), seed % 2, []
    for _ in range(n):
        topic = 1 - topic if draw.random() < 0.05 else topic
        out.append(f"t{topic}x{draw.randrange(40)}")
    return " ".join(out)


def test_forward_equals_the_sum_over_all_paths():
    draw = np.random.Generator(np.random.PCG64(1))
    start, moves, emits = draw.random(STATES), draw.random((STATES, STATES)), draw.random((STATES, END_CLASS + 1))
    classes = [5, 9000, 5, END_CLASS]
    paths = 0.0
    for path in itertools.product(range(STATES), repeat=len(classes)):
        p = start[path[0]] * emits[path[0], classes[0]]
        for a, b, c in zip(path, path[1:], classes[1:], strict=False):
            p *= moves[a, b] * emits[b, c]
        paths += p
    _, scales = markov._forward(Model(start, moves, emits), np.array([4]), np.array(classes)[:, None])
    assert scales.prod() == pytest.approx(paths)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(markov, "ROUNDS", 12)
    monkeypatch.setattr(markov, "PRIOR_TOKENS", 10.0)
    # So few words are sent to the tasks that others are joined.
    monkeypatch.setattr(markov, "SENT_WORDS", 50)
    rows = [(i, topical(i), i % 7 == 2) for i in range(300)] + [(*r, False) for r in ODD_ROWS] + [(999, "unseen words only", True)]
    found = {r.doc_id: r for r in markov_scores(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as row", "2 as word")).collect()}
    tokens = {i: [*words(lowered(text)), None] for i, text, _ in rows}
    counts = Counter(w for i, text, held in rows if not held for w in [*words(lowered(text)), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text, held in rows:
        r = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(tokens[i]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert r.base_score == pytest.approx(base)
        assert math.isfinite(r.score) and r.score < 0
    held = [found[i] for i, _, h in rows if h and i < 300]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_every_training_document_counts_in_every_round(spark):
    rows = [(i, topical(i, 400), i % 7 == 2) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    one, many = ({r.doc_id: r for r in markov_scores(docs.repartition(n, "doc_id")).collect()} for n in (1, 7))
    assert [many[i].score for i in range(40)] == pytest.approx([one[i].score for i in range(40)])
    held = [one[i] for i, _, h in rows if h]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_without_training_documents(spark):
    rows = markov_scores(spark.createDataFrame([(1, "a b", True), (2, None, True)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(math.isfinite(r.score) for r in rows)
    assert markov_scores(spark.createDataFrame([], SCHEMA)).isEmpty()
