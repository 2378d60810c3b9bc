"""Near-duplicate groups equal those from comparing every two documents."""

from __future__ import annotations

import pytest

from plantwatch.llm import near_duplicates
from plantwatch.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from plantwatch.sources.tables import read_table
from tests.llm.texts import ODD_ROWS, documents, lowered, prose, words


def compared_in_full(rows, width, percent):
    """(doc_id, n_shingles, component_id) by comparing every two documents."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(lowered(text))
        shingles = {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
        sets.setdefault(doc_id, []).append(shingles)
    ids = sorted(sets)
    group = {i: i for i in ids}

    def linked(a, b):
        return any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])

    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, max(map(len, sets[i])), group[i]) for i in ids)


def found(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def changed(text, *places):
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def rows():
    base, shared = prose(1, 200), prose(2, 60)
    out = [(i, " ".join(changed(base, i * 3))) for i in range(30)]
    out += [(100 + i, " ".join(shared + prose(100 + i, 10 + i))) for i in range(40)]
    # A chain in which neighbours are alike and the ends are not.
    text = prose(3, 300)
    out += [(200 + i, " ".join(text[8 * i : 8 * i + 200])) for i in range(10)]
    out += [(300 + i, " ".join(prose(300 + i, 30))) for i in range(20)]
    out += [(400 + i, " ".join(base).upper()) for i in range(3)]
    return out + ODD_ROWS


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_a_full_comparison(spark, rows, width):
    result = near_duplicate_groups(documents(spark, rows), width=width)
    assert found(result) == compared_in_full(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result.collect())


def test_large_buckets_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    assert found(near_duplicate_groups(documents(spark, rows), width=4)) == compared_in_full(rows, 4, 80)


def test_groups_of_the_given_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicate_groups(docs, width=4)) == compared_in_full(rows, 4, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(prose(5, 50))
    docs = documents(spark, [(1, text), (2, text), (3, "other words here"), (3, "other words here"), (None, text), (4, None), (5, None)])
    docs = docs.selectExpr("*", "7 as component_id", "8 as id", "'x' as key")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id, r.id) for r in kept.collect()) == [(i, 7, 8) for i in (1, 3, 4, 5)]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert near_duplicate_groups(docs).isEmpty() and without_near_duplicates(docs).isEmpty()


def test_shared_and_missing_ids_lose_no_text(spark):
    one, two, three = (" ".join(prose(i, 60)) for i in (1, 2, 3))
    rows = [(1, one), (1, two), (1, one), (None, three), (None, three), (None, three + " more"), (None, two), (None, None), (2, None), (None, None)]
    kept = without_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:200]) for r in kept if r.text and r.doc_id) == sorted([(1, one[:200]), (1, two[:200])])
    without_id = [r.text for r in kept if r.doc_id is None]
    assert len(without_id) == 2 and None in without_id and any(t and t.startswith(three) for t in without_id)
