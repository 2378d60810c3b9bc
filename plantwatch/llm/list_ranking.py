"""Prefix sums along a linked list that is spread over a cluster.

Items are dealt into slices. A task joins the items of its slice that follow one another
into chains and keeps each chain's first item for the next round, which therefore ranks
a shorter list. When one item is left, the sums before the chains are handed back down.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.executors import send_package
from plantwatch.plans.workspace import materialize

#: Items that a task joins at a time, about.
SLICE_ITEMS = 1 << 16
#: ``next`` of the list's last item.
END = -1


def chains(items: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joins items that follow one another: each item's chain, the weights before it there, and for
    each item that begins a chain what follows the chain and the chain's weights.

    ``items`` is sorted and ``weights`` has a row per item. Chains are named by the index
    of their first item.
    """
    at = np.minimum(np.searchsorted(items, following), len(items) - 1)
    inside = items[at] == following
    first = np.arange(len(items))
    first[at[inside]] = np.flatnonzero(inside)
    before = np.where((first == np.arange(len(items)))[:, None], 0, weights[first])
    while True:
        # Each step doubles the distance to the item looked back at; first items look at themselves.
        further = first[first]
        if np.array_equal(further, first):
            break
        before, first = before + before[first], further
    after, total = np.full(len(items), END), np.zeros_like(weights)
    last = ~inside
    after[first[last]] = following[last]
    total[first[last]] = before[last] + weights[last]
    return first, before, after, total


def sums_before(linked: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Each ``item`` of a linked list with the sums of ``weights`` over all items before it.

    ``linked`` has the long columns ``item`` (unique and from 0), ``next`` (END for the last
    item) and ``weights``. Items with near numbers should mostly be near in the list: then
    few rounds do. If they aren't, chance still joins about a quarter of the items in
    each round but the first. An empty list gives an empty result.
    """
    names = ["item", "first", *(f"before_{w}" for w in weights), "next", *weights]

    def joined(part: pa.Table) -> pa.Table:
        part = part.sort_by("item")
        items = part["item"].to_numpy()
        values = np.stack([part[w].to_numpy() for w in weights], 1)
        first, before, after, total = chains(items, part["next"].to_numpy(), values)
        return pa.table(dict(zip(names, [items, items[first], *before.T, after, *total.T], strict=True)))

    send_package(linked.sparkSession)
    rounds: list[DataFrame] = []
    items = materialize(linked.select("item", "next", *weights), "list_items")
    found = items.agg(F.count("*"), F.max("item")).first()
    left, span = found[0], (found[1] or 0) + 1
    while True:
        slices = -(-left // SLICE_ITEMS) or 1
        width = -(-span // slices)
        # After the first round, half of the items go where the next one is, in case it stays there.
        moves = (F.col("next") != END) & (F.xxhash64("item", F.lit(len(rounds))) % 2 == 0) if rounds else F.lit(False)
        part = F.floor(F.when(moves, F.col("next")).otherwise(F.col("item")) / width)
        kinds = ", ".join(f"{name} long" for name in names)
        rounds.append(materialize(items.groupBy(part.alias("part")).applyInArrow(joined, kinds), "list_chains"))
        items = rounds[-1].where("item = first").select("item", "next", *weights)
        left = items.count()
        if left <= 1:
            break
    sums = rounds.pop().select("item", *(f"before_{w}" for w in weights))
    while rounds:
        chained = rounds.pop().select("item", "first", *(F.col(f"before_{w}").alias(f"own_{w}") for w in weights))
        starts = sums.withColumnRenamed("item", "first")
        sums = chained.join(starts, "first").select("item", *((F.col(f"own_{w}") + F.col(f"before_{w}")).alias(f"before_{w}") for w in weights))
    return sums
