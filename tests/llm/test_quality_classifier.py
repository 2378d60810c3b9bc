"""The quality classifier separates texts that it hasn't learnt from, and its features equal a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plantwatch.llm import quality_classifier as qc
from plantwatch.sources.tables import read_table
from tests.llm.texts import ODD_ROWS, documents, lowered, prose, words


def area_under_curve(scored):
    """Share of (good, bad) pairs in which the good text scores higher."""
    good, bad = ([s for s, label in scored if label == k] for k in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def expected_sizes(text):
    """How many features of each kind a text has: words, pairs, runs of 3 and 4 bytes."""
    n, raw = len(words(text)), re.sub(rb"[\x09-\x0D]", b" ", (text or "").encode())
    runs = [sum(b" " not in raw[i + 1 : i + k - 1] for i in range(len(raw) - k + 1)) for k in qc.RUNS]
    return [n, max(n - 1, 0), *runs]


def test_features_stay_within_their_text():
    texts = [text for _, text in ODD_ROWS if len(text or "") < 1000] + ["", "a", "ab", "a b", "é", None, "abc", "x"]
    together = qc.text_features(pa.array(texts, pa.large_string()))
    for i, text in enumerate(texts):
        alone = qc.text_features(pa.array([text], pa.large_string()))
        found = [buckets[starts[i] : starts[i + 1]] for buckets, starts in together]
        assert [len(f) for f in found] == expected_sizes(text), text
        for (buckets, _), own in zip(alone, found, strict=True):
            assert buckets.tolist() == own.tolist()


def test_equal_words_share_a_feature_and_repetition_has_its_own():
    (found, _), (pairs, _), *_ = qc.text_features(pa.array(["One two one ONE b b"], pa.large_string()))
    same = Counter(lowered(w) for w in "One two one ONE b b".split())
    assert sorted(Counter(found.tolist()).values()) == sorted(same.values())
    assert pairs[2] == pairs[4] and len(set(pairs.tolist())) == 4


def made_up_texts(first, n, seed):
    """Good prose, and bad texts that are full of symbols or repeat one word; all invented."""
    draw = random.Random(seed)
    out = []
    for i in range(first, first + n):
        text = prose(seed + i, draw.randrange(20, 80))
        if i % 4 == 0:
            text = [w + draw.choice(["$$$", "%%%"]) for w in text]
        elif i % 4 == 1:
            text = [text[0]] * len(text)
        out.append((i, " ".join(text), int(i % 4 > 1)))
    return out


def test_unseen_texts_are_told_apart(spark):
    train = spark.createDataFrame(made_up_texts(0, 300, 1), "key long, text string, label int")
    weights = qc.quality_weights(train)
    assert np.array_equal(weights, qc.quality_weights(train.repartition(5)))
    held = made_up_texts(1000, 200, 2)
    labels = {i: label for i, _, label in held}
    docs = documents(spark, [(i, text) for i, text, _ in held]).withColumn("score", F.lit("other"))
    scored = qc.with_quality_score(docs, weights)
    assert scored.columns == ["doc_id", "lang", "source", "n_chars", "score"]
    assert area_under_curve([(r.score, labels[r.doc_id]) for r in scored.collect()]) > 0.99


def test_odd_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "key long, text string, label int")
    weights = qc.quality_weights(none)
    rows = qc.with_quality_score(documents(spark, ODD_ROWS), weights).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in ODD_ROWS)
    assert {r.score for r in rows} == {0.5}
    assert qc.with_quality_score(documents(spark, []), weights).isEmpty()


def test_training_rows_are_bounded_and_labels_checked(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(50)])
    labels = spark.createDataFrame([(i, i % 3) for i in range(50)] + [(None, 1), (7, None)], "doc_id long, label int")
    assert qc.labelled_documents(docs, labels, 10).count() == 10
    every = qc.labelled_documents(docs, labels, 100).collect()
    assert sorted(r.text for r in every) == sorted(f"text {i}" for i in range(50) if i % 3 < 2)


def test_given_documents(spark, medium_dir):
    found = qc.document_quality_scores(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels").select("doc_id", "quality")
    held = found.where("held_out").join(labels, "doc_id").collect()
    assert area_under_curve([(r.score, r.quality) for r in held]) > 0.9
    assert found.count() == read_table(spark, medium_dir, "documents").count()
