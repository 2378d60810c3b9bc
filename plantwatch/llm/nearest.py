"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

A score is the sum of partial scores over SLICES ranges of dimensions. First, every part
of the vectors lists its best partial scores per range and, from them, its best scores.
The k-th best of all parts is a cutoff that the final results can't fall below. What a
part didn't list scores no more than its lowest listed partial scores together; where
that reaches the cutoff, the part is searched again. A score at the cutoff needs a
partial score of at least cutoff / SLICES in some range, so that only vectors with one
are collected and have their remaining partial scores added up.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

SLICES = 4
#: Vectors that a part lists per query and range.
LISTED = 256
#: Rows of one part of the vectors, of one block of the queries, and queries scored at a time.
PART_ROWS, BLOCK_ROWS, STEP_ROWS = 8192, 4096, 256


def _matrices(*columns: pd.Series) -> list[np.ndarray]:
    """Integer vectors as rows of equally wide matrices, exact in their inner products."""
    width = max(SLICES, *(len(v) for column in columns for v in column))
    rows = [np.array([np.pad(v, (0, width - len(v))) for v in column], np.int64) for column in columns]
    largest = [max(int(m.max()), -int(m.min())) for m in rows]
    # Doubles multiply faster and are exact below 2**53.
    return [m.astype(np.float64) for m in rows] if math.prod(largest) * width < 1 << 53 else rows


def _partial_scores(queries: pd.DataFrame, vectors: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Some queries at a time, and their partial scores by range, query and vector."""
    q, v = _matrices(queries["codes"], vectors["codes"])
    cuts = np.linspace(0, q.shape[1], SLICES + 1).astype(int)
    for first in range(0, len(q), STEP_ROWS):
        some = slice(first, first + STEP_ROWS)
        yield some, np.stack([q[some, a:b] @ v[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[list[int], list[int]]:
    """Ids and scores of the k best, ties by smaller id."""
    best = np.lexsort((ids, -scores))[:k]
    return ids[best].tolist(), scores[best].astype(np.int64).tolist()


def _local_lists(k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per query, the part's k best listed vectors, and the most that an unlisted one can score (null if all are listed)."""

    def of(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            for some, partial in _partial_scores(queries, vectors):
                for i, query in enumerate(queries["id"].to_numpy()[some]):
                    others = np.flatnonzero(ids != query)
                    own, listed, most = partial[:, i, others], np.arange(len(others)), None
                    if len(others) > LISTED:
                        cut = len(others) - LISTED
                        order = np.argpartition(own, cut, axis=1)
                        most = int(np.take_along_axis(own, order[:, cut : cut + 1], 1).sum())
                        listed = np.unique(order[:, cut:])
                    found.append((query, key[0], most, *_best(ids[others[listed]], own[:, listed].sum(axis=0), k)))
        return pd.DataFrame(found, columns=["id", "part", "most", "ids", "scores"]).astype({"most": "Int64"})

    return of


def _sufficient(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per query, the part's k best vectors at or above the cutoff."""

    def of(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            for some, partial in _partial_scores(queries, vectors):
                for i, (query, cutoff) in enumerate(queries[["id", "cutoff"]].iloc[some].itertuples(index=False)):
                    at = np.flatnonzero((ids != query) & (partial[:, i] * SLICES >= cutoff).any(axis=0))
                    found += [(query, *pair) for pair in zip(*_best(ids[at], partial[:, i, at].sum(axis=0), k), strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return of


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has a long ``id`` and ``codes``, an array of longs; every row is a
    candidate for every query but itself. Ties go to the smaller id, and a query with
    fewer candidates gets all. A shorter vector counts as filled up with zeros. Rows with
    a null id or null codes take no part. Scores must fit 64 bits. Rows that share an id
    are candidates each, but not for a query of that id.

    The vectors are split into parts and the queries into blocks; each task holds one of
    either, whatever the size of the table.
    """
    send_package(vectors.sparkSession)
    vectors = materialize(vectors.select("id", "codes").where("id is not null and codes is not null"), "vector_codes")
    sizes = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    parts, blocks = max(1, -(-sizes["rows"] // PART_ROWS)), max(1, -(-sizes["queries"] // BLOCK_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    parted = vectors.withColumn("part", dealt(parts)).withColumn("block", every(blocks)).groupBy("part", "block")
    queries = materialize(vectors.where(is_query).dropDuplicates(["id"]).withColumn("block", dealt(blocks)), "query_codes")
    asked = queries.withColumn("part", every(parts)).groupBy("part", "block")
    lists = materialize(asked.cogroup(parted).applyInPandas(_local_lists(k), "id long, part int, most long, ids array<long>, scores array<long>"), "score_lists")
    by_score = Window.partitionBy("id").orderBy(F.desc("cutoff"))
    cutoffs = lists.select("id", F.explode("scores").alias("cutoff")).withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k)
    unsure = materialize(lists.join(cutoffs, "id").where("most >= cutoff").select("id", "part", "cutoff"), "open_parts")
    sure = lists.join(unsure, ["id", "part"], "left_anti").select(F.col("id").alias("query_id"), F.inline(F.arrays_zip("ids", "scores")))
    again = queries.join(unsure, "id")
    asked_again = again.select("part", F.col("block").alias("asking")).distinct()
    searched = vectors.withColumn("part", dealt(parts)).join(asked_again, "part").groupBy("part", "asking")
    collected = again.groupBy("part", "block").cogroup(searched).applyInPandas(_sufficient(k), "query_id long, vec_id long, score long")
    found = sure.toDF("query_id", "vec_id", "score").union(collected)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, on components in steps of 1/256.

    Vectors that are null or have null or non-finite components take no part.
    """
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("e", lambda x: F.floor(x * 256).cast("long"))
    return nearest_vectors(rows.where(finite).select("id", codes.alias("codes")), F.col("id") % 50 == 0, 5)
