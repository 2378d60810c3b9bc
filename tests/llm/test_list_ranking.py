"""Sums along a spread linked list equal those of a walk from its head."""

from __future__ import annotations

import random

import pytest

from plantwatch.llm import list_ranking
from plantwatch.llm.list_ranking import END, sums_before


@pytest.mark.parametrize(("order", "n"), [("near", 500), ("shuffled", 300), ("near", 1)])
def test_sums_equal_a_walk(spark, monkeypatch, order, n):
    monkeypatch.setattr(list_ranking, "SLICE_ITEMS", 64)
    draw = random.Random(n)
    items = draw.sample(range(3 * n), n)
    items = sorted(items) if order == "near" else items
    rows, expected, x, y = [], [], 0, 0
    for item, following in zip(items, [*items[1:], END], strict=True):
        a, b = draw.randrange(10), draw.randrange(-5, 10**12)
        rows.append((item, following, a, b))
        expected.append((item, x, y))
        x, y = x + a, y + b
    draw.shuffle(rows)
    found = sums_before(spark.createDataFrame(rows, "item long, next long, x long, y long"), ["x", "y"])
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_list(spark):
    assert sums_before(spark.createDataFrame([], "item long, next long, x long"), ["x"]).isEmpty()
