"""Exact token counts of a corpus for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.tokens import encoder, vocabulary_path
from plantwatch.llm.words import text_blocks
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

#: Lengths whose sums are first taken together, so that no task orders the whole histogram.
LENGTHS_PER_BLOCK = 1024


def encoded_lengths(docs: DataFrame, path: str) -> DataFrame:
    """``length`` of each document of ``text``: its ids and one end-of-document id; 1 for a null text."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                sizes = [len(ids) for ids in encoder(path).documents(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["length"])

    send_package(docs.sparkSession)
    return docs.select("text").mapInArrow(lengths, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per document length, with sums over all documents at least as long.

    ``documents`` have exactly this ``length``; ``documents_from`` and ``tokens_from``
    count the documents of this length or more and their tokens. ``truncated_tokens`` is
    what remains of the corpus if every document is cut to this length, and
    ``share_up_to`` the share of documents that aren't cut. Empty for an empty table.
    """
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents")).withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    counts = materialize(counts.withColumn("tokens", F.col("length") * F.col("documents")), "length_counts")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every).alias("all_documents"),
        F.sum("t").over(every).alias("all_tokens"),
    )
    here = Window.partitionBy("block").orderBy(F.desc("length"))
    summed = counts.join(blocks, "block").select(
        "length",
        "documents",
        (F.sum("documents").over(here) + F.col("later_documents")).alias("documents_from"),
        (F.sum("tokens").over(here) + F.col("later_tokens")).alias("tokens_from"),
        "all_documents",
        "all_tokens",
    )
    kept = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    uncut = (F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")
    return summed.select(
        "length", "documents", "documents_from", "tokens_from", kept.alias("truncated_tokens"), uncut.alias("share_up_to"), "all_tokens"
    )


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit`` and ``tokens`` left if documents are cut to it, for any limits; 0 for an empty histogram."""
    longer = [F.min_by(F.struct("documents_from", "tokens_from"), F.when(F.col("length") > n, F.col("length"))) for n in limits]
    found = histogram.agg(F.max("all_tokens").alias("total"), F.array(*longer).alias("longer"))
    found = found.select("total", F.posexplode("longer").alias("at", "x"))
    limit = F.element_at(F.array(*(F.lit(n).cast("long") for n in limits)), F.col("at") + 1)
    cut = F.coalesce(F.col("x.tokens_from") - limit * F.col("x.documents_from"), F.lit(0))
    return found.select(limit.alias("context_limit"), (F.coalesce("total", F.lit(0)) - cut).alias("tokens"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """``length``: the smallest that at least this share of the documents doesn't exceed; null for an empty histogram."""
    return histogram.agg(F.min(F.when(F.col("share_up_to") >= share, F.col("length"))).alias("length"))


def document_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the token lengths of all documents."""
    return length_histogram(encoded_lengths(read_table(spark, data_dir, "documents"), vocabulary_path()))
