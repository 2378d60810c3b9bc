"""Each stage of the pipeline takes effect, and the packed result holds what the stages kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantwatch.llm.secrets import REPLACEMENT
from plantwatch.sources.tables import read_table
from tests.llm.texts import SCHEMA, documents, prose, tokenizer_file


def test_stages_keep_clean_documents_and_their_columns(spark, small_dir):
    text = " ".join(prose(1, 150))
    # The password is made up for the test.
    clean = [(i, " ".join(prose(i, 120))) for i in range(10, 50)]
    docs = documents(spark, [*clean, (1, text), (2, text), (3, None), (4, "# $ " * 100), (5, f"password=hunter2222 {' '.join(prose(5, 120))}")])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == {1, 5, *range(10, 50)}
    assert rows[5].text.startswith(REPLACEMENT) and all(r.n_chars == len(r.text) for r in rows.values())


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_pipeline_over_given_documents(spark, request, table):
    tokenizer_file()
    folder = request.getfixturevalue(table)
    pieces = corpus_pipeline.run(spark, folder)
    ids = read_table(spark, folder, "documents").select("doc_id")
    assert not pieces.isEmpty() and pieces.select("doc_id").exceptAll(pieces.select("doc_id").join(ids, "doc_id", "left_semi")).isEmpty()
    assert pieces.agg(F.max(F.col("offset") + F.col("length") - F.col("context_size"))).first()[0] <= 0


def test_empty_table(spark, tmp_path):
    tokenizer_file()
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
