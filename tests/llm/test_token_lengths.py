"""The length histogram answers every context limit as a pass over all documents would."""

from __future__ import annotations

from plantwatch.llm.token_lengths import encoded_lengths, length_histogram, length_quantile, tokens_within
from tests.llm.test_packing import encoded
from tests.llm.texts import ODD_ROWS, documents, prose, tokenizer_file


def test_sums_equal_a_pass_over_all_lengths(spark):
    lengths = [1 + (i * i) % 5000 for i in range(700)] + [3] * 500 + [1_000_000]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long"))
    rows = histogram.collect()
    assert len(rows) == len(set(lengths))
    for r in rows[::20]:
        longer = [n for n in lengths if n >= r.length]
        assert (r.documents, r.documents_from, r.tokens_from) == (lengths.count(r.length), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    limits = [0, 1, 4, 4096, 10**7]
    found = {r.context_limit: r.tokens for r in tokens_within(histogram, limits).collect()}
    assert found == {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert length_quantile(histogram, 0.5).first().length == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_lengths_of_texts(spark):
    rows = [*ODD_ROWS, *((i, " ".join(prose(i, i))) for i in range(40))]
    found = encoded_lengths(documents(spark, rows), tokenizer_file()).collect()
    assert sorted(r.length for r in found) == sorted(map(len, encoded([r[1] for r in rows])))


def test_empty_table(spark):
    histogram = length_histogram(spark.createDataFrame([], "length long"))
    assert histogram.isEmpty() and length_quantile(histogram, 0.5).first().length is None
    assert [r.tokens for r in tokens_within(histogram, [10]).collect()] == [0]
