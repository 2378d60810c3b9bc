"""Quality of whole texts by supervised subword embeddings.

Every word, word pair and run of three or four bytes within a word is hashed to one of
a fixed number of learned vectors. A document is the average of its vectors; a softmax
layer turns it into the probability of good quality. Vectors and layer are trained
together by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.words import SEPARATORS, mixed, text_blocks, word_hashes
from plantwatch.sources.tables import read_table

#: Learned vectors, and numbers in each.
BUCKETS, DIMENSIONS = 1 << 18, 8
EPOCHS, LEARNING_RATE, SEED = 6, 4.0, 20240229
#: Labelled documents that the model is trained on at most; which ones depends on a hash of their ids.
MOST_TRAINING_DOCUMENTS = 8_000
#: Features without a meaning that every text has besides its own, so that a few words alone prove little.
NEUTRAL_FEATURES = 16
#: Lengths in bytes of the runs within words.
RUNS = (3, 4)

_IS_GAP = np.zeros(256, bool)
_IS_GAP[list(SEPARATORS)] = True
_TO_BUCKET = np.uint64(64 - BUCKETS.bit_length() + 1)


def _word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, starts = word_hashes(texts)
    yield words >> _TO_BUCKET, starts
    # A word that follows itself gives the same pair whatever the word, so that repetition can be learnt.
    pairs = mixed(words[1:] * np.uint64(3) - words[:-1] * np.uint64(3) + np.uint64(1)) >> _TO_BUCKET
    same_text = np.ones(len(words), bool)
    same_text[starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(words))] - 1] = False
    within = same_text[: len(pairs)]
    yield pairs[within], np.concatenate([[0], np.cumsum(within)])[np.minimum(starts, len(pairs))]


def _run_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    gap = _IS_GAP[raw]
    letters = np.where(gap, np.uint8(32), raw).astype(np.uint64)
    for n in RUNS:
        count = max(len(raw) - n + 1, 0)
        key = np.full(count, n, np.uint64)
        inside = np.ones(count, bool)
        for i in range(n):
            key = (key << np.uint64(8)) | letters[i : i + count]
            if 0 < i < n - 1:
                inside &= ~gap[i : i + count]
        for i in range(1, n):
            cut = ends[1:] - i
            inside[cut[(cut >= 0) & (cut < count)]] = False
        yield mixed(key[inside]) >> _TO_BUCKET, np.concatenate([[0], np.cumsum(inside)])[np.minimum(ends, count)]


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all features of each kind, and where each text's start (one entry more than texts).

    ``texts`` is a large_string array; a null text has no features.
    """
    texts = texts.fill_null("")
    return [*_word_features(texts), *_run_features(texts)]


def trained_weights(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """What each bucket adds to the log odds of label 1, and last the odds of a text without features.

    A document is its distinct buckets, the share of its features that each has, and its
    label, 0 or 1. The order of documents is drawn anew for each epoch from a fixed seed.
    """
    draw = np.random.default_rng(SEED)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(documents)):
            buckets, shares, label = documents[i]
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            mean = shares @ vectors[buckets]
            scores = layer @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * np.float32(0.01) * error
            vectors[buckets] -= np.outer(rate * shares, back)
            done += 1
    odds = vectors @ (layer[1] - layer[0])
    return np.append(odds, bias[1] - bias[0]).astype(np.float32)


def quality_weights(labelled: DataFrame) -> np.ndarray:
    """Trains on ``key``, ``text`` and ``label`` (0 or 1) of a bounded number of documents.

    Texts become features where they are read; one task then trains on the features.
    ``key`` only fixes the order. Without documents every text gets the probability 0.5.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                kinds = text_features(texts)
                found = []
                for i in range(len(texts)):
                    own = np.concatenate([buckets[starts[i] : starts[i + 1]] for buckets, starts in kinds])
                    buckets, counts = np.unique(own, return_counts=True)
                    shares = counts / (len(own) + NEUTRAL_FEATURES)
                    found.append((buckets.astype("<u4").tobytes(), shares.astype("<f4").tobytes()))
                rows = [batch.column(0).slice(first, len(texts)), *(pa.array(x, pa.binary()) for x in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([*rows, batch.column(2).slice(first, len(texts))], names)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        documents = [(np.frombuffer(b, "<u4"), np.frombuffer(s, "<f4"), label) for _, b, s, label in rows]
        yield pa.RecordBatch.from_arrays([pa.array([trained_weights(documents).astype("<f4").tobytes()], pa.binary())], ["weights"])

    names = ["key", "buckets", "shares", "label"]
    send_package(labelled.sparkSession)
    rows = labelled.select(F.col("key").cast("long"), "text", F.col("label").cast("int"))
    features = rows.mapInArrow(featured, "key long, buckets binary, shares binary, label int")
    found = features.repartition(1).mapInArrow(trained, "weights binary").first()
    return np.zeros(BUCKETS + 1, np.float32) if found is None else np.frombuffer(found["weights"], "<f4")


def with_quality_score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` without its text and with ``score``, the probability that the whole text is good.

    A null or empty text gets the score of a text without features. Other columns pass
    through unread; one named ``score`` is replaced. Repeated rows are scored alike.
    """
    kept = [c for c in docs.columns if c not in ("text", "score")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in text_blocks(batch.column(len(kept))):
                total, count = np.zeros(len(texts)), np.zeros(len(texts))
                for buckets, starts in text_features(texts):
                    sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
                    total += sums[starts[1:]] - sums[starts[:-1]]
                    count += np.diff(starts)
                scores.append(1 / (1 + np.exp(-(total / (count + NEUTRAL_FEATURES) + table[-1]))))
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], [*kept, "score"])

    send_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(weights)
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    return docs.select(*kept, "text").mapInArrow(scored, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_DOCUMENTS) -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``most`` labels, the lowest by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``; rows with another label than 0 or 1 don't count.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label", F.xxhash64("doc_id").alias("key"))
    chosen = drawn.orderBy("key", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("key", "text", "label")


def _remainder(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from ``labels``; every fifth document by hash is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality_weights(labelled_documents(docs, labels.where(_remainder(5) != 0)))
    return with_quality_score(docs, weights).select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
