"""A hidden Markov language model over whole documents.

Frequent words are emission classes of their own, the others share TAIL_CLASSES by
hash, in which a word's share follows its count. Hidden states emit classes, so a
state's parameters have a fixed size whatever the vocabulary. Word counts stay a Spark
table: a fixed number of frequent words is sent to the tasks, and the counts of all
others are joined.

Baum-Welch adds up expected counts over the partitions, in every round from all
training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.words import text_blocks, word_hashes
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

STATES = 6
#: Own classes, and tail classes: a power of two.
OWN_CLASSES, TAIL_CLASSES = 8192, 4096
END_CLASS = OWN_CLASSES + TAIL_CLASSES
#: Most frequent words whose counts every task holds (4 MB).
SENT_WORDS = 1 << 18
#: Baum-Welch rounds.
ROUNDS = 7
#: Weight of the corpus-wide class distribution in a state's own, in tokens.
PRIOR_TOKENS = 1000.0
#: Tokens of equally long documents that are processed side by side.
BATCH_TOKENS = 1 << 18


@dataclass
class Vocabulary:
    """Counts of frequent words by hash in sorted order, and totals of the training tokens."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    documents: int

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())


@dataclass
class Model:
    """Start probabilities, transitions and emissions by class of the hidden states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _tail_class(words: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + (words & (TAIL_CLASSES - 1))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` hashes with their ``count``, added up in each task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [word_hashes(texts)[0] for _, texts in text_blocks(batch.column(0))]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *blocks]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    # Only words at or above a count that few enough words reach leave the executors.
    reached = F.sum("words").over(Window.orderBy(F.desc("count")))
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("reached", reached)
    lowest = sizes.where(F.col("reached") <= SENT_WORDS).agg(F.min("count")).first()[0]
    frequent = counts.where(F.col("count") >= F.lit(lowest)).toPandas().sort_values(["count", "word"], ascending=[False, True])
    words, n = frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)
    classes = np.where(np.arange(len(words)) < OWN_CLASSES, np.arange(len(words)), _tail_class(words))
    of_tail = F.col("word").bitwiseAND(F.lit(TAIL_CLASSES - 1)).cast("int")
    tokens, distinct = np.zeros(END_CLASS + 1, np.int64), np.zeros(END_CLASS + 1, np.int64)
    for row in counts.groupBy(of_tail.alias("tail")).agg(F.sum("count").alias("n"), F.count("*").alias("d")).collect():
        tokens[OWN_CLASSES + row["tail"]], distinct[OWN_CLASSES + row["tail"]] = row["n"], row["d"]
    own = slice(0, min(OWN_CLASSES, len(words)))
    np.subtract.at(tokens, _tail_class(words[own]), n[own])
    np.subtract.at(distinct, _tail_class(words[own]), 1)
    tokens[classes[own]], distinct[classes[own]] = n[own], 1
    tokens[END_CLASS], distinct[END_CLASS] = documents, int(documents > 0)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], tokens, distinct, documents)


ENCODED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
    "log_counts double, log_tail_counts double, classes binary, rare array<long>"
)


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Documents as emission classes, with what the frequent words contribute to the scores."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = sent.value, TaskContext.get().partitionId() << 36
        logs = np.log10(known.counts + 1.0)
        end_log = np.log10(known.documents + 1.0)
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                hashes, starts = word_hashes(texts)
                words = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known.words, words), max(len(known.words) - 1, 0))
                found = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
                classes, log = _tail_class(words), np.zeros(len(words))
                classes[found], log[found] = known.classes[at[found]], logs[at[found]]
                sums = [np.append(0, np.cumsum(x)) for x in (found, log, np.where(classes >= OWN_CLASSES, log, 0.0))]
                n_known, log_counts, log_tail = (s[starts[1:]] - s[starts[:-1]] for s in sums)
                packed = classes.astype("<u2")
                spans = list(zip(starts[:-1], starts[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(texts))),
                        batch.column(0).slice(first, len(texts)),
                        batch.column(1).slice(first, len(texts)),
                        pa.array(np.diff(starts) + 1),
                        pa.array(n_known.astype(np.int64) + int(known.documents > 0)),
                        pa.array(log_counts + end_log),
                        pa.array(log_tail.astype(float)),
                        pa.array([packed[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([words[a:b][~found[a:b]] for a, b in spans], pa.list_(pa.int64())),
                    ],
                    [field.split()[0] for field in ENCODED.split(", ")],
                )
                row += len(texts)

    return materialize(docs.select("doc_id", "held_out", "text").mapInArrow(encode, ENCODED), "encoded_documents")


def _batches(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side: their indexes, lengths and classes by position."""
    lengths = np.array([len(s) for s in sequences])
    order, first = np.argsort(-lengths, kind="stable"), 0
    while first < len(order):
        longest = lengths[order[first]]
        some = order[first : first + max(1, BATCH_TOKENS // longest)]
        classes = np.full((longest, len(some)), END_CLASS, np.int64)
        for column, i in enumerate(some):
            classes[: lengths[i], column] = sequences[i]
        yield some, lengths[some], classes
        first += len(some)


def _forward(model: Model, lengths: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the text so far, and the scale of each position; both by position."""
    states, scales = np.zeros((*classes.shape, STATES)), np.ones(classes.shape)
    emits, active = np.ascontiguousarray(model.emits.T), np.searchsorted(-lengths, -np.arange(len(classes)), side="left")
    for t in range(len(classes)):
        n = active[t]
        prior = states[t - 1, :n] @ model.moves if t else model.start
        joint = prior * emits[classes[t, :n]]
        scales[t, :n] = joint.sum(axis=1)
        states[t, :n] = joint / scales[t, :n, None]
    return states, scales


def _expected(model: Model, lengths: np.ndarray, classes: np.ndarray, sums: Model) -> None:
    """Add the expected starts, moves and emissions of a batch to ``sums``."""
    states, scales = _forward(model, lengths, classes)
    emits, active = np.ascontiguousarray(model.emits.T), np.searchsorted(-lengths, -np.arange(len(classes)), side="left")
    later = np.ones((len(lengths), STATES))
    for t in range(len(classes) - 1, -1, -1):
        n, follows = active[t], active[t + 1] if t + 1 < len(classes) else 0
        if follows:
            ahead = emits[classes[t + 1, :follows]] * later[:follows] / scales[t + 1, :follows, None]
            sums.moves += model.moves * (states[t, :follows].T @ ahead)
            later[:follows] = ahead @ model.moves.T
        states[t, :n] *= later[:n]
    sums.start += states[0].sum(axis=0)
    inside = np.arange(len(classes))[:, None] < lengths
    for state in range(STATES):
        sums.emits[state] += np.bincount(classes[inside], states[..., state][inside], END_CLASS + 1)


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.append(np.frombuffer(x.as_buffer(), "<u2"), END_CLASS).astype(np.int64) for x in column]


def _normalised(sums: Model, background: np.ndarray) -> Model:
    emits = sums.emits + PRIOR_TOKENS * background
    moves, start = sums.moves + 1.0, sums.start + 1.0
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def _trained(encoded: DataFrame, vocabulary: Vocabulary) -> Model:
    background = (vocabulary.class_tokens + 1.0) / (vocabulary.class_tokens + 1.0).sum()
    noise = np.random.Generator(np.random.PCG64(7)).gamma(1.0, size=(STATES, END_CLASS + 1))
    emits = background * noise
    moves = np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1))
    model = Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))
    context = encoded.sparkSession.sparkContext
    training = encoded.where(~F.col("held_out")).select("classes")
    for _ in range(ROUNDS if vocabulary.documents else 0):
        sent = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            sums = Model(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, END_CLASS + 1)))
            for batch in batches:
                for _, lengths, classes in _batches(_sequences(batch.column(0))):
                    _expected(sent.value, lengths, classes, sums)
            values = np.concatenate([sums.start, sums.moves.ravel(), sums.emits.ravel()])
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values[at])], ["at", "value"])

        counts = training.mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        values = np.zeros(STATES + STATES**2 + STATES * (END_CLASS + 1))
        values[counts["at"]] = counts["value"]
        start, moves, emits = np.split(values, [STATES, STATES + STATES**2])
        model = _normalised(Model(start, moves.reshape(STATES, STATES), emits.reshape(STATES, -1)), background)
    return model


def _class_scores(encoded: DataFrame, model: Model, vocabulary: Vocabulary) -> DataFrame:
    """Each row's log10 probability of its classes, less the size of the tail classes it uses."""
    sizes = np.zeros(END_CLASS + 1)
    tail = slice(OWN_CLASSES, END_CLASS)
    sizes[tail] = np.log10(vocabulary.class_tokens[tail] + vocabulary.class_words[tail] + 1.0)
    sent = encoded.sparkSession.sparkContext.broadcast((model, sizes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sizes = sent.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for some, lengths, classes in _batches(_sequences(batch.column(1))):
                _, scales = _forward(model, lengths, classes)
                scores[some] = np.log10(scales).sum(axis=0) - sizes[classes].sum(axis=0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "class_score"])

    return encoded.select("row", "classes").mapInArrow(score, "row long, class_score double")


def markov_scores(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole documents by the model and by word counts alone.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``held_out``; the model and the
    counts come from the other rows. Tokens are the words and one end per document; a
    null or empty text has only the end. Returned per row: doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one unigram) and
    score. Without training documents both scores come from uniform classes.
    """
    send_package(docs.sparkSession)
    training = docs.where(~F.col("held_out"))
    counts = materialize(_word_counts(training), "word_counts")
    vocabulary = _vocabulary(counts, training.count())
    encoded = _encoded(docs, vocabulary)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    scores = _class_scores(encoded, _trained(encoded, vocabulary), vocabulary)
    joined = encoded.drop("classes", "rare").join(scores, "row").join(rare, "row", "left")
    more = F.coalesce("rare_logs", F.lit(0.0))
    unit = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("class_score") + F.col("log_tail_counts") + more).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; every seventh or so, by a checksum of its id, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return markov_scores(docs.withColumn("held_out", held_out))
