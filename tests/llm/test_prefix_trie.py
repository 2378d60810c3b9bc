"""The trie's nodes and totals equal those counted prefix by prefix. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from plantwatch.llm import list_ranking
from plantwatch.llm.prefix_trie import numbered_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "n_nodes"]
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows of COLUMNS from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(m not in parents for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest(),
            len(below),
        ))
    return sorted(rows, key=str)


def found(spark, rows, members):
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(i,) for i in members], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, ids).select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_count(spark, monkeypatch, seed):
    monkeypatch.setattr(list_ranking, "SLICE_ITEMS", 100)
    draw = random.Random(seed)
    conversations = {}
    for c in draw.sample(range(10_000), 120):
        length = draw.choice([0, 1, 2, 3, 6])
        # Few different turns, so that many conversations begin alike.
        conversations[c] = [(draw.choice(["user", ""]), draw.choice(["", "hi", "höher 💡"])) for _ in range(length)]
    conversations[20_000] = [("user", f"turn {i}") for i in range(150)]
    rows = [(c, 10 * i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    assert found(spark, rows, [*conversations, None, 20_000]) == plain_trie(conversations)


def test_one_popular_opening(spark):
    conversations = {c: [("user", "hello"), ("assistant", f"answer {c}")] for c in range(400)} | {7: [("user", "hello")]}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (None, 1, "user", "x")]
    assert found(spark, rows, [1]) == plain_trie({1: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_without_turns_or_members(spark):
    assert found(spark, [], [3, 4]) == plain_trie({3: [], 4: []})
    assert found(spark, [], []) == []
