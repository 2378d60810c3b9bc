"""The mix of sources meets its targets, agrees between runs and repeats whole documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from plantwatch.llm.mixing import MOST_REPEATED, SHARE, WEIGHTS, mixed_documents, source_mix, source_targets
from tests.llm.texts import ODD_ROWS, documents, prose, words


def shared_out(sizes):
    """Targets by handing the excess of full sources on until none is left; null comes last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    total, full = SHARE * sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        open_weight = sum(w for s, w in weight.items() if s not in full)
        targets = full | {s: rest * w / open_weight for s, w in weight.items() if s not in full}
        over = {s: MOST_REPEATED * sizes[s] for s, t in targets.items() if s not in full and t > MOST_REPEATED * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {name: draw.randrange(1, 10 ** draw.randrange(1, 6)) for name in [None, "", "A", "a", "ä", "web", "𝒳"][: draw.randrange(1, 8)]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = shared_out(sizes)
    assert {r.source: r.target for r in found} == pytest.approx(expected)


def test_taken_words_come_near_the_targets(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    assert sorted(rows) == sorted(source_mix(spark, medium_dir).collect())
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    # Documents are taken whole, so that the largest one limits how near the sum can come.
    for source, words_wanted in target.items():
        assert abs(taken[source] - words_wanted) < largest[source]


def test_documents_are_repeated_whole(spark):
    rows = [(i, " ".join(prose(i, 40)), None if i % 5 == 0 else "abc"[i % 3]) for i in range(200)]
    docs = documents(spark, [*rows, *ODD_ROWS]).selectExpr("*", "1 as size", "2 as copies", "3 as target", "4 as seed")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts, copies = dict(r[:2] for r in rows), Counter()
    for r in mixed.where("doc_id < 900").collect():
        assert r.text == texts[r.doc_id] and (r.size, r.seed) == (1, 4)
        copies[r.doc_id] += 1
    assert max(copies.values()) <= MOST_REPEATED
    assert sum(len(words(r.text)) for r in mixed.collect()) == pytest.approx(SHARE * (200 * 40 + 80), rel=0.05)


def test_tables_without_words(spark):
    assert mixed_documents(documents(spark, [])).isEmpty()
    assert mixed_documents(documents(spark, [(1, None), (2, "")])).isEmpty()
