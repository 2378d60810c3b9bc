"""Packed sequences give back every document, with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantwatch.llm.packing import CONTEXT_SIZES, packed_documents, packed_pieces
from plantwatch.llm.tokens import END_OF_DOCUMENT
from plantwatch.sources.tables import read_table
from tests.llm.texts import ODD_ROWS, documents, prose, tokenizer_file


def encoded(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END_OF_DOCUMENT] for t in texts]


def unpacked(pieces):
    """The ids of each document, after checking that sequences have no gaps."""
    documents_, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        documents_[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length, p.context_size))
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    out = {}
    for doc_id, parts in documents_.items():
        ids = []
        for start, some, total in sorted(parts):
            assert start == len(ids)
            ids += some
        assert len(ids) == total
        out[doc_id] = ids
    return out, sequences


def padding(sequences):
    """Share of padding if a sequence is filled up to the largest size, or not at all at a power of two."""
    used = [sum(length for _, length, _ in parts) for parts in sequences.values()]
    return sum(CONTEXT_SIZES[-1] - n for n in used if n & (n - 1)) / sum(used)


def test_documents_come_back_from_their_pieces(spark):
    rows = [(i, " ".join(prose(i, 1 + i * i % 2500))) for i in range(120)]
    rows += [r for r in ODD_ROWS if r[0] != 905]
    rows += [(950, "Don't STOP, naïve café's 12.5% — 日本語 <|endoftext|> !!\x00  x\ttab"), (951, "word " * 30_000)]
    docs = documents(spark, rows).repartition(3).selectExpr("*", "1 as start", "2 as ids", "3 as length")
    found, sequences = unpacked(packed_pieces(docs, tokenizer_file()).collect())
    assert found == dict(zip([r[0] for r in rows], encoded([r[1] for r in rows]), strict=True))
    assert padding(sequences) < 0.1


def test_given_documents(spark, medium_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, medium_dir, "documents").collect()}
    ids = dict(zip(texts, encoded(texts.values()), strict=True))
    rows = packed_documents(spark, medium_dir).collect()
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_repeated_rows_and_rows_without_an_id_are_packed_each(spark):
    pieces = packed_pieces(documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]).coalesce(1), tokenizer_file()).collect()
    assert sorted((p.doc_id or 0, p.length) for p in pieces) == [(0, 2), (1, 3), (1, 3)]
    assert packed_pieces(documents(spark, []), tokenizer_file()).isEmpty()


@pytest.mark.parametrize("size", CONTEXT_SIZES)
def test_a_document_of_a_context_size_fills_its_sequence(spark, size):
    pieces = packed_pieces(documents(spark, [(1, "word " * (size - 1))]), tokenizer_file()).collect()
    assert [(p.length, p.context_size, p.offset) for p in pieces] == [(size, size, 0)]
