"""Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a source form a tree, and the sources' roots form the
tree above them, so that one digest vouches for the whole dataset. A row's proof is its
siblings on the way to the root: with it, anyone can check the row without the others.

Proofs are found by pointer jumping. At first every node knows its own siblings and
points to its parent. Each self-join appends what the node pointed to knows, which
doubles the distance covered, until every leaf has reached the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.operators.sequences import sequence_index
from plantwatch.plans.workspace import materialize

#: Consecutive nodes that share a parent.
FAN_OUT = 3
#: Levels that one task builds at a time, over a block of FAN_OUT**BLOCK_LEVELS neighbours.
BLOCK_LEVELS = 6
#: Nodes that are sent to all executors at most; with their paths they hold about 30 MB.
BROADCAST_NODES = 20_000

#: Siblings on one level, as joined digests to the left and right of the path.
_SIBLINGS = pa.struct([("before", pa.binary()), ("after", pa.binary())])
_NODE = {"level": pa.int32(), "place": pa.int64(), "digest": pa.binary(), "parent": pa.int64(), "path": pa.list_(_SIBLINGS)}
_NODE_SCHEMA = "level int, place long, digest binary, parent long, path array<struct<before: binary, after: binary>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value's length in UTF-8 bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def in_hex(digests: Column) -> Column:
    """Joined digests as lower-case text, the form in which they are hashed again."""
    return F.lower(F.hex(digests))


def root_from(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda d, s: F.unhex(F.sha2(F.concat(in_hex(s["before"]), in_hex(d), in_hex(s["after"])), 256)))


def siblings_in_order(path: Column) -> Column:
    """All digests of a proof as text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda s: in_hex(F.concat(s["before"], s["after"]))), "")


def climb(level: int, block: int, digests: list[bytes], levels: int) -> list[tuple]:
    """Nodes of a block of neighbours and of up to ``levels`` levels above them, as rows of _NODE.

    Only the first block can hold a whole tree; it does so if a single node is left, the
    root, which has an empty path. The nodes that the next call goes on with have none.
    """
    rows, first = [], block * FAN_OUT**levels
    for step in range(levels):
        if block == 0 and len(digests) == 1:
            return [*rows, (level + step, 0, digests[0], None, [])]
        runs = [digests[i : i + FAN_OUT] for i in range(0, len(digests), FAN_OUT)]
        for i, digest in enumerate(digests):
            run, at = runs[i // FAN_OUT], i % FAN_OUT
            siblings = {"before": b"".join(run[:at]), "after": b"".join(run[at + 1 :])}
            rows.append((level + step, first + i, digest, (first + i) // FAN_OUT, [siblings]))
        digests = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
        first //= FAN_OUT
    return rows + [(level + levels, first + i, digest, None, None) for i, digest in enumerate(digests)]


def _all_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes of every tree, leaves first, each with its siblings and its parent's place."""
    leaf_type = leaves.schema["leaf"].dataType.simpleString()
    tree_type = leaves.schema["tree"].dataType.simpleString()
    found, level = [], 0

    def built_from(level: int) -> Callable[[pa.Table], pa.Table]:
        def built(block: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            rows = climb(level, block["place"][0].as_py() // FAN_OUT**BLOCK_LEVELS, block["digest"].to_pylist(), BLOCK_LEVELS)
            leaf, tree = block["leaf"].combine_chunks(), block["tree"].combine_chunks()
            above = len(rows) - len(leaf)
            columns = {
                "tree": pa.concat_arrays([tree.slice(0, 1)] * len(rows)),
                "leaf": pa.concat_arrays([leaf, pa.nulls(above, leaf.type)]),
                **{name: pa.array(c, t) for (name, t), c in zip(_NODE.items(), zip(*rows, strict=True), strict=True)},
            }
            return pa.table(columns)

        return built

    while True:
        blocks = leaves.groupBy("tree", F.floor(F.col("place") / FAN_OUT**BLOCK_LEVELS).alias("block"))
        nodes = materialize(blocks.applyInArrow(built_from(level), f"tree {tree_type}, leaf {leaf_type}, {_NODE_SCHEMA}"), "manifest_nodes")
        found.append(nodes.where("path is not null"))
        leaves, level = nodes.where("path is null"), level + BLOCK_LEVELS
        if leaves.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def tree_proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every leaf's path to the root of its tree, and the roots.

    ``leaves`` has ``tree`` (null is a tree), ``place`` from 0 without gaps, ``digest`` and
    a struct ``leaf`` that is passed on. The first result has ``tree``, ``leaf``, ``digest``
    and ``path``, the second one ``tree`` and ``digest``.
    """
    nodes = _all_nodes(leaves)
    roots = nodes.where("parent is null").select("tree", "digest")
    height, distance = nodes.agg(F.max("level")).first()[0] or 0, 1
    while distance < height:
        # Later rounds meet only levels that are multiples of the distance then covered.
        lower = nodes.where(F.col("level") % (2 * distance) == 0).alias("l")
        upper = nodes.where(F.col("level") % (2 * distance) == distance).select("tree", "level", "place", "parent", "path")
        # Either few nodes are pointed to, or so many that none of them is pointed to by a large share.
        upper = (F.broadcast(upper) if upper.count() <= BROADCAST_NODES else upper).alias("u")
        met = (
            F.col("l.tree").eqNullSafe(F.col("u.tree"))
            & (F.col("l.parent") == F.col("u.place"))
            & (F.col("l.level") + distance == F.col("u.level"))
        )
        beyond = F.coalesce(F.col("u.path"), F.array().cast(nodes.schema["path"].dataType))
        jumped = lower.join(upper, met, "left").select(
            "l.tree", "l.leaf", "l.level", "l.place", "l.digest", "u.parent", F.concat("l.path", beyond).alias("path")
        )
        distance *= 2
        nodes = materialize(jumped, "manifest_paths") if distance < height else jumped
    return nodes.where("level = 0").select("tree", "leaf", "digest", "path"), roots


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """``rows`` with the digests ``subroot`` (its source's) and ``root`` (the dataset's) and the proof ``path``.

    ``rows`` needs ``source``, ``doc_id`` and ``digest``, as from ``row_digest``. Leaves lie
    in the order of their ids, null first; of equal ids, in that of their digests, so
    that repeated rows are leaves of their own. While a tree has several nodes, every
    three neighbours are hashed to one. Sources are ordered by their UTF-8 bytes, null
    first. Further columns are passed on; those named as a result are replaced. An empty
    table gives an empty manifest.
    """
    send_package(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest")]
    # Written first, so that the rows are hashed once and not for each pass that puts them in order.
    hashed = materialize(rows.select(F.col("source").alias("tree"), "doc_id", "digest", F.struct(*kept).alias("leaf")), "manifest_leaves")
    leaves = sequence_index(hashed, ["tree"], order, "place")
    documents, subroots = tree_proofs(leaves.withColumn("place", F.col("place") - 1))
    sources = sequence_index(subroots, [], [F.col("tree").asc_nulls_first()], "place")
    above, roots = tree_proofs(sources.select(F.lit(0).alias("tree"), F.col("place") - 1, "digest", F.struct("tree").alias("leaf")).toDF("tree", "place", "digest", "leaf"))
    root = roots.first()
    by_source = above.select(F.col("leaf.tree").alias("name"), F.col("digest").alias("subroot"), F.col("path").alias("path_above"))
    by_source = F.broadcast(by_source) if subroots.count() <= BROADCAST_NODES else by_source
    return documents.join(by_source, F.col("tree").eqNullSafe(F.col("name"))).select(
        "leaf.*", "subroot", F.lit(None if root is None else bytes(root["digest"])).cast("binary").alias("root"), F.concat("path", "path_above").alias("path")
    )
