"""Matrix rows give back every document, and the segment tree finds what a full search finds."""

from __future__ import annotations

import random
from collections import defaultdict

from plantwatch.llm.token_matrices import PADDING_ID, best_fit_decreasing, token_matrix_rows
from tests.llm.test_packing import encoded
from tests.llm.texts import ODD_ROWS, documents, prose, tokenizer_file


def searched(sizes, capacity):
    """Free room of the rows by best-fit-decreasing, looking at every row for each size."""
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(free) if room >= size]
        if not fits:
            free.append(capacity - size)
        else:
            free[min(fits, key=free.__getitem__)] -= size
    return sorted(free)


def test_best_fit_equals_a_full_search():
    draw = random.Random(3)
    for capacity in (1, 2, 7, 8, 64, 100):
        for n in (0, 1, 5, 200):
            sizes = [draw.randrange(1, capacity + 1) for _ in range(n)]
            rows = best_fit_decreasing(sizes, capacity)
            assert sorted(i for row in rows for i in row) == list(range(n))
            assert sorted(capacity - sum(sizes[i] for i in row) for row in rows) == searched(sizes, capacity)


def test_documents_come_back_from_the_matrix(spark):
    rows = [(i, " ".join(prose(i, 1 + i * 7 % 300))) for i in range(80)] + [r for r in ODD_ROWS if r[0] != 905]
    docs = documents(spark, rows).repartition(2).selectExpr("*", "1 as ids", "2 as row_id")
    parts = defaultdict(list)
    for r in token_matrix_rows(docs, tokenizer_file(), row_tokens=256).collect():
        assert len(r.ids) == len(r.positions) == 256 and r.segment_ends[-1] == r.n_tokens
        assert set(r.ids[r.n_tokens :]) <= {PADDING_ID}
        assert r.positions[r.n_tokens :] == list(range(256 - r.n_tokens))
        for doc_id, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:], strict=False):
            assert r.positions[a:b] == list(range(b - a))
            parts[doc_id].append((start, r.ids[a:b]))
    found = {doc_id: [i for _, ids in sorted(some) for i in ids] for doc_id, some in parts.items()}
    assert found == dict(zip([r[0] for r in rows], encoded([r[1] for r in rows]), strict=True))
    assert token_matrix_rows(documents(spark, []), tokenizer_file()).isEmpty()
