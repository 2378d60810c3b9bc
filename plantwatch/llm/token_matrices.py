"""Documents as rows of packed token-id matrices, by best-fit-decreasing packing.

Documents longer than a row are split without loss. All parts are then placed largest
first, each into the row with the least free room that still holds it; a segment tree
over the amounts of free room finds that row in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.tokens import encoded_chunks, vocabulary_path
from plantwatch.sources.tables import read_table

ROW_TOKENS = 2048
PADDING_ID = 0
#: Ids that a task packs at a time (16 MB).
CHUNK_TOKENS = 1 << 22

SCHEMA = (
    "row_id long, ids array<int>, segment_ends array<int>, positions array<int>, "
    "doc_ids array<long>, doc_starts array<long>, n_tokens int"
)


class FreeRoom:
    """Open rows by free room, with the smallest sufficient room found through a segment tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        while not self.open[node]:
            # To the right neighbour; from a right child this leads over the parent.
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Rows of indexes of ``sizes``, none of them over ``capacity`` in sum; no size may be over it itself."""
    rows: list[list[int]] = []
    free = FreeRoom(capacity)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, room = free.take(sizes[i]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.put(row, room - sizes[i])
    return rows


def token_matrix_rows(docs: DataFrame, path: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Matrix rows of ``row_tokens`` ids each, as the columns of SCHEMA.

    ``segment_ends`` are the cumulative lengths of a row's documents, from 0;
    ``positions`` restart at 0 with each document. ``doc_ids`` and ``doc_starts`` tell
    which document a segment comes from and how many of its ids come before. The
    ``n_tokens`` first ids count, the rest is PADDING_ID at positions from 0. A null or
    empty text is its end-of-document id alone. Repeated rows are packed as often as
    they occur; rows without an id keep a null. Each input partition is packed for
    itself, in chunks of bounded size.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 36
        for chunk in encoded_chunks(batches, path, CHUNK_TOKENS):
            parts = [(d, at, ids[at : at + row_tokens]) for d, ids in chunk for at in range(0, len(ids), row_tokens)]
            rows = best_fit_decreasing([len(p[2]) for p in parts], row_tokens)
            for first in range(0, len(rows), 512):
                some = rows[first : first + 512]
                matrix = np.full((len(some), row_tokens), PADDING_ID, np.int32)
                positions, ends, used = np.zeros_like(matrix), [], []
                for r, row in enumerate(some):
                    ends.append(np.cumsum([0, *(len(parts[i][2]) for i in row)], dtype=np.int32))
                    used.append(int(ends[-1][-1]))
                    matrix[r, : used[-1]] = np.concatenate([parts[i][2] for i in row])
                    starts = np.append(ends[-1][:-1], used[-1])
                    lengths = np.diff(np.append(starts, row_tokens))
                    positions[r] = np.arange(row_tokens) - np.repeat(starts, lengths)
                cuts = pa.array(np.arange(0, matrix.size + 1, row_tokens, dtype=np.int32))
                columns = [
                    pa.array(np.arange(row_id, row_id + len(some))),
                    pa.ListArray.from_arrays(cuts, pa.array(matrix.ravel())),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(cuts, pa.array(positions.ravel())),
                    pa.array([[parts[i][0] for i in row] for row in some], pa.list_(pa.int64())),
                    pa.array([[parts[i][1] for i in row] for row in some], pa.list_(pa.int64())),
                    pa.array(used, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                row_id += len(some)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    send_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def document_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrix rows of token ids."""
    return token_matrix_rows(read_table(spark, data_dir, "documents"), vocabulary_path())
