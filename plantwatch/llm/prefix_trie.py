"""Trie of the turns that conversations begin with, and what sharing them saves.

Conversations that begin with the same turns share a path from the root. An Euler tour
enters and leaves every node once; sums along the tour, taken where it enters and leaves
a node, give the totals of the node's subtree, however deep or uneven the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.llm.list_ranking import END, sums_before
from plantwatch.operators.sequences import running_totals, sequence_index
from plantwatch.plans.workspace import materialize

_HALF = (1 << 32) - 1
_PARTS = ["s1", "s2", "s3", "s4"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``position`` in the conversation from 1, hashes of role and text, and ``n_chars``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, null first, and equal ones by their hashes; repeated rows are turns of their
    own. A null role or text counts as empty. Rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(text, F.lit(1), role).alias("hash2"),
        F.char_length(text).cast("long").alias("n_chars"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("hash1"), F.col("hash2")]
    return sequence_index(turns, ["conv_id"], order, "position").drop("turn")


def _halves(*columns: str) -> list[Column]:
    """128 bits of hash as four numbers that can be added without overflow."""
    one, two = F.xxhash64(*columns), F.xxhash64(F.lit(2), *columns)
    return [part for h in (one, two) for part in (h.bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(h, 32))]


def _name(sums: list[Column], depth: Column) -> list[Column]:
    return [F.xxhash64(*sums, depth), F.xxhash64(F.lit(3), *sums, depth)]


def _openings(turns: DataFrame) -> DataFrame:
    """For each turn, the names of the sequence that ends with it (``a``, ``b``) and of the one before (``up_a``, ``up_b``)."""
    own = turns.select("conv_id", "position", "n_chars", *(h.alias(f"own_{p}") for h, p in zip(_halves("hash1", "hash2", "position"), _PARTS, strict=True)))
    summed = running_totals(own, ["conv_id"], [F.col("position")], {p: F.col(f"own_{p}") for p in _PARTS})
    here = _name([F.col(p) for p in _PARTS], F.col("position"))
    above = _name([F.col(p) - F.col(f"own_{p}") for p in _PARTS], F.col("position") - 1)
    columns = [c.alias(n) for c, n in zip([*here, *above], ["a", "b", "up_a", "up_b"], strict=True)]
    return summed.select("conv_id", F.col("position").alias("depth"), "n_chars", *columns)


def _rows(names: list[str], *rows: list[Column]) -> Column:
    """Several rows of long columns from one."""
    return F.inline(F.array(*(F.struct(*(c.cast("long").alias(n) for c, n in zip(row, names, strict=True))) for row in rows)))


def _linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent`` and ``parent_conv_id``, ``first_child``, ``next_sibling`` and ``n_children``.

    Every node is sorted to the head of its children. The rows are cut into even slices,
    so that a node with very many children is spread over several tasks; what a slice
    needs to know of its neighbours is one row each.
    """
    head = nodes.select("a", "b", F.lit(0).cast("long").alias("child"), F.struct("number", "conv_id").alias("head"))
    child = nodes.where("depth > 0").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), F.col("number").alias("child"), F.lit(None).cast(head.schema["head"].dataType))
    slices = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(head.union(child).repartitionByRange(slices, "a", "b", "child").withColumn("slice", F.spark_partition_id()), "trie_families")
    place = F.struct("a", "b", "child")
    edges = rows.groupBy("slice").agg(F.min(place).alias("lowest"), F.max(F.when(F.col("head").isNotNull(), F.struct("a", "b", "head"))).alias("last_head"))
    in_order = Window.orderBy("slice")
    edges = edges.select(
        "slice",
        F.lead("lowest").over(in_order).alias("next_lowest"),
        F.last("last_head.head", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_head"),
    )
    here = Window.partitionBy("slice").orderBy("a", "b", "child")
    placed = rows.select(
        "*", F.lead(place).over(here).alias("next_here"), F.last("head", ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, 0)).alias("head_here")
    )
    placed = placed.join(F.broadcast(edges), "slice").withColumn("following", F.coalesce("next_here", "next_lowest")).withColumn("above", F.coalesce("head_here", "earlier_head"))
    following = F.when((F.col("following.a") == F.col("a")) & (F.col("following.b") == F.col("b")), F.col("following.child"))
    none = F.lit(None).cast("long")
    is_head = F.col("child") == 0
    found = ["first_child", "next_sibling", "parent", "parent_conv_id"]
    told = _rows(
        ["number", *found, "n_children"],
        [
            F.when(is_head, F.col("head.number")).otherwise(F.col("child")),
            F.when(is_head, following),
            F.when(~is_head, following),
            F.when(~is_head, F.col("above.number")),
            F.when(~is_head, F.col("above.conv_id")),
            F.lit(0),
        ],
        [F.when(~is_head, F.col("above.number")), none, none, none, none, F.lit(1)],
    )
    facts = placed.select(told).where("number is not null")
    links = facts.groupBy("number").agg(*(F.max(c).alias(c) for c in found), F.sum("n_children").alias("n_children"))
    return nodes.join(links, "number")


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``number``, ``n_nodes``, ``n_leaves`` and ``saved_tokens`` of each node's subtree, from sums along the Euler tour."""
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    down = F.coalesce(F.col("first_child") * 2, leave)
    on = F.coalesce(F.col("next_sibling") * 2, F.col("parent") * 2 + 1, F.lit(END))
    totals = ["n_nodes", "n_leaves", "saved_tokens"]
    arcs = _rows(
        ["item", "next", *totals],
        [enter, down, F.lit(1), (F.col("n_children") == 0), F.col("saved")],
        [leave, on, F.lit(0), F.lit(0), F.lit(0)],
    )
    sums = sums_before(nodes.select(arcs), totals)
    sign = F.when(F.col("item") % 2 == 1, 1).otherwise(-1)
    return sums.groupBy(F.floor(F.col("item") / 2).alias("number")).agg(*(F.sum(sign * F.col(f"before_{t}")).alias(t) for t in totals))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    A digest is sequential, so one task reads a node's ids, one batch at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, hashlib.sha256()
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(ids)]
            done = []
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if start == stop:
                    continue
                node = (int(a[start]), int(b[start]))
                if node != open_node:
                    done += [(*open_node, digest.hexdigest())] if open_node else []
                    open_node, digest = node, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids[start:stop].tolist())).encode())
            yield as_rows(done)
        yield as_rows([(*open_node, digest.hexdigest())] if open_node else [])

    def as_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["a", "b", "ends_sha256"])

    sorted_ends = ends.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return sorted_ends.mapInArrow(digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one.

    ``turns`` has the columns of ``numbered_turns``, with positions from 1 without gaps.
    ``members`` lists in ``conv_id`` all conversations, also those without turns;
    repeated ids count once, null ones not at all. Without members the result is empty.

    A node is named by its smallest member (``conv_id``) and its ``depth``. ``n_convs`` counts
    the conversations that begin with it, ``n_children`` the turns that follow. Over the
    node and all below it, ``n_leaves`` counts nodes without children, ``n_nodes`` all, and
    ``saved_tokens`` adds the characters of each node's last text for every conversation
    but one that shares it. ``ends_sha256`` digests the ids of the conversations that end
    at the node, ascending and joined by commas.
    """
    send_package(turns.sparkSession)
    members = materialize(members.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), "trie_members")
    openings = materialize(_openings(turns), "trie_openings")
    no_sums = [F.lit(0).cast("long")] * len(_PARTS)
    root = dict(zip("ab", _name(no_sums, F.lit(0).cast("long")), strict=True))
    saved = (F.count("*") - 1) * F.max("n_chars")
    shared = openings.groupBy("a", "b", "up_a", "up_b", "depth").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), saved.alias("saved"))
    zero = F.lit(0).cast("long")
    top = members.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = top.select(root["a"].alias("a"), root["b"].alias("b"), zero.alias("up_a"), zero.alias("up_b"), zero.alias("depth"), "n_convs", "conv_id", zero.alias("saved"))
    nodes = materialize(sequence_index(shared.union(top), [], [F.col("conv_id"), F.col("depth")], "number"), "trie_nodes")
    nodes = materialize(_linked(nodes), "trie_links")
    last = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", root[c]).alias(c) for c in "ab"))
    result = nodes.join(_subtree_totals(nodes), "number").join(_end_digests(ends), ["a", "b"], "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "n_nodes"
    )
