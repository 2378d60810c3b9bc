"""Hierarchical packing of documents into training sequences of several context sizes.

A document goes to the smallest context size that holds it. The longest sequences are
packed first: what a document leaves free is filled from the shorter sizes, largest
documents first, and the last gap by cutting a document there. Sequences of one size
are dealt into step groups of similar attention cost, so that workers that train on a
group finish together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.tokens import encoded_chunks, vocabulary_path
from plantwatch.sources.tables import read_table

CONTEXT_SIZES = (512, 1024, 2048, 4096)
#: Sequences that are trained on in one step.
STEP_SEQUENCES = 8
#: Ids that a task packs at a time (16 MB).
CHUNK_TOKENS = 1 << 22

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context_size long, step_group long"
)
#: A document's id, the position of a piece in it, the piece's ids and the document's length.
Piece = tuple[int | None, int, np.ndarray, int]


class Tiers:
    """Pieces that wait for a sequence, by the smallest context size that holds them."""

    def __init__(self) -> None:
        self.waiting: list[list[Piece]] = [[] for _ in CONTEXT_SIZES]
        self.tokens = [0] * len(CONTEXT_SIZES)

    def add(self, piece: Piece) -> None:
        """Queue a piece, cut into parts of the largest context size."""
        doc_id, start, ids, total = piece
        for at in range(0, len(ids), CONTEXT_SIZES[-1]):
            part = ids[at : at + CONTEXT_SIZES[-1]]
            tier = next(i for i, size in enumerate(CONTEXT_SIZES) if len(part) <= size)
            self.waiting[tier].append((doc_id, start + at, part, total))
            self.tokens[tier] += len(part)

    def take(self, tier: int) -> Piece:
        piece = self.waiting[tier].pop()
        self.tokens[tier] -= len(piece[2])
        return piece

    def fill(self, tier: int, size: int) -> list[Piece]:
        """A sequence of ``size`` ids: the tier's next piece, whole shorter ones, and a cut one in the last gap."""
        sequence, room = [], size
        for t in range(tier, -1, -1):
            while room and self.waiting[t] and len(self.waiting[t][-1][2]) <= room:
                sequence.append(self.take(t))
                room -= len(sequence[-1][2])
        while room and sum(self.tokens[: tier + 1]):
            doc_id, start, ids, total = self.take(next(t for t in range(tier + 1) if self.waiting[t]))
            sequence.append((doc_id, start, ids[:room], total))
            self.add((doc_id, start + room, ids[room:], total))
            room -= len(sequence[-1][2])
        return sequence

    def sequences(self, last: bool) -> Iterator[tuple[int, list[Piece]]]:
        """Sequences and their context size, longest first; all are full but, with ``last``, the final one.

        Without ``last``, less than one window of the largest size may stay for later.
        """
        for pieces in self.waiting:
            pieces.sort(key=lambda p: len(p[2]))
        for tier in reversed(range(len(CONTEXT_SIZES))):
            while self.waiting[tier] and sum(self.tokens[: tier + 1]) >= CONTEXT_SIZES[tier]:
                yield CONTEXT_SIZES[tier], self.fill(tier, CONTEXT_SIZES[tier])
        while last and (left := sum(self.tokens)):
            size = max((s for s in CONTEXT_SIZES if s <= left), default=CONTEXT_SIZES[-1])
            yield size, self.fill(len(CONTEXT_SIZES) - 1, min(size, left))


def _step_groups(sequences: list[tuple[int, list[Piece]]]) -> list[int]:
    """A group number per sequence: those of one context size, dealt back and forth by attention cost."""
    groups, used = [0] * len(sequences), 0
    for size in CONTEXT_SIZES:
        cost = {i: sum(len(p[2]) ** 2 for p in pieces) for i, (s, pieces) in enumerate(sequences) if s == size}
        n = -(-len(cost) // STEP_SEQUENCES)
        for place, i in enumerate(sorted(cost, key=cost.__getitem__, reverse=True)):
            lap, at = divmod(place, n)
            groups[i] = used + (at if lap % 2 == 0 else n - 1 - at)
        used += n
    return groups


def packed_pieces(docs: DataFrame, path: str) -> DataFrame:
    """The pieces of packed training sequences, as the columns of SCHEMA.

    ``docs`` needs a long ``doc_id`` and a string ``text``; other columns are not read.
    A document is its ids and one end-of-document id; a null or empty text has only
    that one. Each id lies in exactly one piece: ``start`` counts the document's ids
    before the piece and ``offset`` the sequence's. ``ids`` holds little-endian unsigned
    32-bit numbers. Every sequence fills its ``context_size`` but the last of each input
    partition, which is padded to the largest. Repeated rows are packed as often as they
    occur, and rows without an id keep a null ``doc_id``.

    Each input partition is packed for itself, in chunks of bounded size and without a
    shuffle. Sequence and group numbers contain the partition's number, so a repeated
    task gives the same rows as long as its input has the same order, as files have.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiers, numbers = Tiers(), TaskContext.get().partitionId() << 36
        groups = numbers

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal numbers, groups
            sequences = list(tiers.sequences(last))
            columns: list[list] = [[] for _ in range(9)]
            dealt = _step_groups(sequences)
            for (size, pieces), group in zip(sequences, dealt, strict=True):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    row = (doc_id, start, len(ids), ids.tobytes(), total, numbers, offset, size, groups + group)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(ids)
                numbers += 1
            groups += max(dealt, default=-1) + 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for chunk in encoded_chunks(batches, path, CHUNK_TOKENS):
            for doc_id, ids in chunk:
                tiers.add((doc_id, 0, ids, len(ids)))
            yield rows(last=False)
        yield rows(last=True)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    send_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, with a checksum of each piece's ids."""
    pieces = packed_pieces(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
