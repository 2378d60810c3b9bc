"""Proofs equal those of a plain recursive tree, and a changed row no longer leads to the root."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from plantwatch.llm import manifest
from plantwatch.llm.manifest import dataset_manifest, root_from, row_digest, siblings_in_order
from tests.llm.texts import ODD_ROWS, documents

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_digest(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The root, and for each leaf its siblings' digests in order."""
    proofs, nodes, place = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, p in zip(proofs, place, strict=True):
            proof += [nodes[i] for i in range(p - p % 3, min(p - p % 3 + 3, len(nodes))) if i != p]
        nodes = [hashed(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        place = [p // 3 for p in place]
    return nodes[0], proofs


def plain_manifest(rows):
    """Sorted (doc_id, leaf, subroot, root, siblings) of rows with the columns COLUMNS."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_digest(r)), r[0]) for r in rows if r[1] == source)
        trees.append((leaves, *plain_tree([key[2] for key, _ in leaves])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    out = []
    for (leaves, subroot, proofs), rest in zip(trees, above, strict=True):
        out += [(i, key[2], subroot, root, "".join(proof + rest)) for (key, i), proof in zip(leaves, proofs, strict=True)]
    return sorted(out, key=str)


def found(docs):
    rows = dataset_manifest(docs.withColumn("digest", row_digest(*COLUMNS)))
    assert rows.where(root_from(F.col("digest"), F.col("path")) != F.col("root")).isEmpty()
    shown = rows.select("doc_id", F.hex("digest"), F.hex("subroot"), F.hex("root"), siblings_in_order(F.col("path")))
    return sorted(((r[0], r[1].lower(), r[2].lower(), r[3].lower(), r[4]) for r in shown.collect()), key=str)


@pytest.mark.parametrize(("levels", "broadcast"), [(6, 20_000), (2, 0)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels, broadcast):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BROADCAST_NODES", broadcast)
    draw = random.Random(levels)
    sizes = {"big": 400, "nine": 9, "ten": 10, "one": 1, None: 28, "Übung": 3, "": 2}
    rows = [(draw.randrange(10**9), f"text {i}\n", source) for source, n in sizes.items() for i in range(n)]
    docs = documents(spark, rows + ODD_ROWS + [(None, "no id")]).withColumn("path", F.lit("other"))
    expected = plain_manifest([tuple(r[c] for c in COLUMNS) for r in docs.collect()])
    assert found(docs) == expected


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_small_datasets(spark, n):
    docs = documents(spark, [(i, f"text {i}") for i in range(n)])
    assert found(docs) == plain_manifest([tuple(r[c] for c in COLUMNS) for r in docs.collect()])


def test_empty_dataset(spark):
    assert found(documents(spark, [])) == []


def test_a_changed_row_leads_to_another_root(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(50)])
    altered = F.when(F.col("doc_id") == 7, "text seven").otherwise(F.col("text"))
    rows = docs.select("*", row_digest(*COLUMNS).alias("digest"), row_digest(*COLUMNS[:-1], altered).alias("received"))
    wrong = dataset_manifest(rows).where(root_from(F.col("received"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]
