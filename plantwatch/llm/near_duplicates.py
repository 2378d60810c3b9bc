"""Near-duplicate groups of documents by circulant MinHash.

Two permutations give every coordinate of a signature: the first places the
shingles on a circle of 2**32 positions, the second, turned by one position per
coordinate, orders them. Bands of coordinates propose pairs; the full shingle sets
confirm them.

Documents with equal sets are folded into one before the search. In a bucket of the
band index every member is compared with the bucket's first member, which joins a
group of copies with as many comparisons as it has members. Only buckets that still
hold several groups are then compared in full, in blocks of bounded size, each of
which returns no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.components import connected_components
from plantwatch.llm.executors import send_package
from plantwatch.llm.words import mixed, text_blocks, word_hashes
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

#: A pair with a similarity of exactly 0.8 shares no band with a probability of
#: (1 - 0.8**5)**32, about 3 in a million.
BANDS, ROWS_PER_BAND = 32, 5
#: Shingles (8 MB) and documents in one block of a bucket that is compared in full.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 20, 1024
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


def _chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mixed(hashes * _CHAIN + following)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text of fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    runs = mixed(words)
    for k in range(1, width):
        runs = _chained(runs[: max(len(words) - k, 0)], words[k:])
    sets = []
    for first, end in zip(starts[:-1], starts[1:], strict=True):
        if end - first >= width:
            sets.append(np.unique(runs[first : end - width + 1]))
        elif end > first:
            run = mixed(words[first : first + 1])
            for k in range(first + 1, end):
                run = _chained(run, words[k : k + 1])
            sets.append(run + np.uint64(end - first))
        else:
            sets.append(words[:0])
    return sets


def _second_permutation(positions: np.ndarray) -> np.ndarray:
    x = positions ^ (positions >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit bucket key per non-empty set and band."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    circle = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for turn in range(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND):
            lowest = np.minimum.reduceat(_second_permutation(circle + np.uint32(turn)), starts)
            key = _chained(key, lowest.astype(np.uint64))
        keys[:, band] = key
    return keys.view(np.int64)


def _signatures(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, width)
                keys: list = [None] * len(sets)
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    for i, row in zip(full, band_keys([sets[i] for i in full]), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "sum_a", "sum_b", "keys"],
                )

    return of


def _binary_sets(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(sets, pa.binary())], ["id", "shingles"])

    return of


def _similar(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def _confirmed(percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                linked.append(_similar(len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right), percent))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return of


def _block_links(percent: int):
    """Links between the different groups of one pair of blocks: a spanning forest of them."""

    def of(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["id", "shingles"])
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several documents can be common to two.
        shared = np.cumsum(counts > 1) - 1
        row, kept = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
        row, column = row[kept], shared[column[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        step = max(1, (1 << 24) // len(sets))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            part = slice(*np.searchsorted(column, [low, low + step]))
            has = np.zeros((len(sets), min(step, int(column[-1]) + 1 - low)), np.float32)
            has[row[part], column[part] - low] = 1
            common += has @ has.T
        linked = _similar(common.astype(np.int64), sizes[:, None], sizes[None, :], percent)
        ids, group = block["id"].to_numpy(), block["component"].to_numpy().copy()
        links = []
        for i in range(len(ids)):
            others = np.flatnonzero(linked[i] & (group != group[i]))
            for g, j in dict(zip(group[others], others, strict=True)).items():
                links.append((ids[i], ids[j]))
                group[group == g] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return of


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs a long ``doc_id`` and a string ``text``; other columns are not
    read. Two documents are linked if the sets of their distinct ``width``-word
    shingles have an intersection of at least ``percent`` per cent of their union.
    ``component_id`` is the smallest id reachable by links, the document's own
    included, and ``kept`` is true for the document that has this id.

    A null text or one without words has no shingles and no links. Rows that share an
    id count as one document, with the links of each row and the largest set's size;
    rows without an id are left out. An empty table gives an empty result.
    """
    send_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    signed = materialize(
        docs.mapInArrow(_signatures(width), "id long, n_shingles long, sum_a long, sum_b long, keys array<long>"), "shingle_signatures"
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("first")), "equal_sets")
    members = materialize(signed.drop("keys").join(classes, same, "left"), "equal_set_members")
    entries = signed.join(classes.withColumnRenamed("first", "id"), [*same, "id"]).select("id", F.explode("keys").alias("key")).distinct()
    entries = materialize(entries, "band_entries")

    buckets = entries.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    bucketed = materialize(entries.join(materialize(buckets, "band_buckets"), "key"), "bucket_members")
    candidates = materialize(bucketed.select("id").distinct(), "candidate_ids")
    sets = materialize(docs.join(candidates, "id").mapInArrow(_binary_sets(width), "id long, shingles binary"), "candidate_sets")

    pairs = bucketed.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    with_b = materialize(pairs, "star_pairs").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    with_both = with_b.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    links = materialize(with_both.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a long, b long"), "star_links")

    rest = _links_within_buckets(bucketed, connected_components(links), sets, percent)
    repeated = members.where("first is not null and id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    shared_ids = repeated.join(classes.select(F.col("first").alias("a")).distinct(), "a", "left_semi")
    groups = connected_components(links.union(rest).union(shared_ids)).withColumnRenamed("node", "first")
    found = members.join(groups, "first", "left").groupBy(F.col("id").alias("doc_id"))
    return (
        found.agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "first", "id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group and all documents without a twin, with the columns of ``docs``.

    The document with the smallest id stays, and one without an id only if no other is
    in its group. Rows that share an id stay or go together; of those with equal texts,
    one stays.
    """
    # Rows without an id are told apart by their texts, under numbers above all ids in use.
    text_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.select("*", F.coalesce(F.col("doc_id").cast("long"), text_id).alias("document key"), F.xxhash64("text").alias("text key"))
    groups = near_duplicate_groups(keyed.select(F.col("document key").alias("doc_id"), "text"), width, percent)
    kept = materialize(groups.where("kept").select(F.col("doc_id").alias("document key")), "kept_documents")
    return keyed.join(kept, "document key", "left_semi").dropDuplicates(["document key", "text key"]).select(docs.columns)


def _links_within_buckets(bucketed: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members, other than the first, of buckets that hold several groups.

    Each such bucket is cut into blocks by its shingles, and every two blocks are
    compared once. Buckets of several bands with the same members are compared once.
    """
    grouped = bucketed.where("id <> leader").join(groups.withColumnRenamed("node", "id"), "id", "left")
    grouped = materialize(
        grouped.select("key", "id", F.coalesce("component", "id").alias("component"))
        .join(sets.select("id", (F.length("shingles") / 8).cast("long").alias("size")), "id"),
        "grouped_members",
    )
    split = grouped.groupBy("key").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.sum("size").alias("volume"),
        F.count("*").alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"),
    )
    split = split.where("low < high").groupBy("n", "members").agg(F.min(F.struct("key", "volume")).alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("bucket.volume") / BLOCK_SHINGLES, F.col("n") / BLOCK_DOCUMENTS)).cast("long")
    open_buckets = materialize(split.select("bucket.key", blocks.alias("blocks")), "open_buckets")
    placed = grouped.join(open_buckets, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component")
    compared = placed.join(sets, "id").groupBy("key", "low", "high")
    return materialize(compared.applyInPandas(_block_links(percent), "a long, b long").distinct(), "block_links")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their 4-word shingles, at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4)
