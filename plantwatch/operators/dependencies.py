"""Dependency graph of the asset register: chains to roots, cycles, groups, downstream load.

Each registered equipment depends on at most one other (``depends_on``), so the
graph is a forest of in-trees whose roots may be replaced by a cycle. All
algorithms are pointer doubling: every round is one self-join of an
n-row table, a chain of length d needs about log2(d) rounds, and no pairs of
equipment are ever enumerated. Each round is written to the shared
checkpoint folder and read back, so lineage stays short and a lost executor
only repeats a round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import normalised
from plantwatch.plans.workspace import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "dependency_rounds")


def registry_links(registry: DataFrame) -> DataFrame:
    """(id, parent, dangling) per registered equipment, IDs normalised.

    parent is the normalised ``depends_on`` when that equipment is registered;
    a link to an unregistered ID is dangling and leaves parent NULL. If two
    register rows normalise to the same ID, the most recently updated wins.
    """
    reg = (
        registry.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("id"))
        .agg(
            F.max_by(F.struct(normalised("depends_on").alias("target")), F.col("updated_at"))
            .getField("target")
            .alias("target")
        )
    )
    known = reg.select(F.col("id").alias("target"), F.lit(True).alias("_known"))
    return reg.join(known, "target", "left").select(
        "id",
        F.when(F.col("_known"), F.col("target")).alias("parent"),
        (F.col("target").isNotNull() & F.col("_known").isNull()).alias("dangling"),
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Per equipment: root, depth and dangling end of its chain, or that it runs into a cycle.

    Columns: id, root, depth, dangling_end, cycle_bound, component, on_cycle.
    ``component`` is the root for chains that end, and the smallest ID on the
    cycle for chains that run into one, so it names the connected group;
    ``on_cycle`` marks the members of a cycle itself.
    """
    # ``end`` is set as soon as ``anc`` is a root. Such rows take no further part in the
    # jumps, so that a root with many dependents is joined only once, here.
    roots = links.where(F.col("parent").isNull()).select(F.col("id").alias("parent"), F.struct("id", "dangling").alias("above"))
    start = _cut(
        links.join(roots, "parent", "left").select(
            "id",
            F.coalesce("parent", "id").alias("anc"),
            F.col("parent").isNotNull().cast("bigint").alias("dist"),
            F.when(F.col("parent").isNull(), F.struct("id", "dangling")).otherwise(F.col("above")).alias("end"),
        )
    )
    finished, active, previous = start.where("end is not null"), start.where("end is null"), None
    while (count := active.count()) and count != previous:
        previous = count
        ancestors = finished.unionByName(active).select(
            F.col("id").alias("anc"), F.col("anc").alias("next"), F.col("dist").alias("more"), F.col("end").alias("next_end")
        )
        moved = _cut(
            active.join(ancestors, "anc").select(
                "id", F.col("next").alias("anc"), (F.col("dist") + F.col("more")).alias("dist"), F.col("next_end").alias("end")
            )
        )
        finished, active = finished.unionByName(moved.where("end is not null")), moved.where("end is null")
    ends = finished.select(
        "id",
        F.col("end.id").alias("root"),
        F.col("dist").cast("int").alias("depth"),
        F.col("end.dangling").alias("dangling_end"),
        F.lit(False).alias("cycle_bound"),
        F.col("end.id").alias("component"),
        F.lit(False).alias("on_cycle"),
    )
    cyc = _cycle_components(links.join(active.select("id"), "id"))
    looped = cyc.select(
        "id",
        F.lit(None).cast("string").alias("root"),
        F.lit(None).cast("int").alias("depth"),
        F.lit(False).alias("dangling_end"),
        F.lit(True).alias("cycle_bound"),
        "component",
        "on_cycle",
    )
    return ends.unionByName(looped)


def _cycle_components(cyclic: DataFrame) -> DataFrame:
    """For chains that run into a cycle: (id, component, on_cycle), component = min ID on the cycle.

    Rows are the cycle-bound equipment with their parent (also cycle-bound).
    Jumping 2^K >= n steps lands every chain on its cycle; the cycle's minimum
    is then found by doubling along the cycle.
    """
    n = cyclic.count()
    if n == 0:
        return cyclic.select("id", F.col("id").alias("component"), F.lit(True).alias("on_cycle"))
    rounds = max(1, math.ceil(math.log2(n + 1)))
    state = _cut(cyclic.select("id", F.col("parent").alias("p")))
    for _ in range(rounds):
        t = state.select(F.col("id").alias("p"), F.col("p").alias("pp"))
        state = _cut(state.join(t, "p").select("id", F.col("pp").alias("p")))
    members = state.select(F.col("p").alias("id")).distinct()
    ring = _cut(
        members.join(cyclic, "id").select("id", F.col("parent").alias("p"), F.col("id").alias("mn"))
    )
    for _ in range(rounds):
        t = ring.select(F.col("id").alias("p"), F.col("p").alias("pp"), F.col("mn").alias("mn2"))
        ring = _cut(
            ring.join(t, "p").select("id", F.col("pp").alias("p"), F.least("mn", "mn2").alias("mn"))
        )
    rep = ring.select(F.col("id").alias("p"), F.col("mn").alias("component"))
    return (
        state.join(rep, "p")
        .join(members.withColumn("on_cycle", F.lit(True)), "id", "left")
        .select("id", "component", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"))
    )


def dependency_roots(registry: DataFrame) -> DataFrame:
    """Per registered equipment: root of its chain, depth, dangling end, and whether it loops."""
    chains = resolve_chains(registry_links(registry))
    return chains.select(
        F.col("id").alias("equipment_id"),
        F.col("root").alias("root_id"),
        "depth",
        F.col("dangling_end").alias("dangling"),
        F.col("cycle_bound").alias("in_cycle"),
    ).orderBy("equipment_id")


def dependency_groups(registry: DataFrame) -> DataFrame:
    """Connected groups of the dependency graph (direction ignored, dangling links ignored)."""
    chains = resolve_chains(registry_links(registry))
    groups = chains.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        chains.join(groups, "component")
        .select(F.col("id").alias("equipment_id"), "group_id", "group_size")
        .orderBy("equipment_id")
    )


def downstream_equipment_counts(registry: DataFrame, silver: DataFrame) -> DataFrame:
    """Per registered equipment: equipment depending on it directly or transitively, and the
    faulty readings (fault_detected = 1) of it and all of them.

    Subtree totals use doubling on exact-distance ancestors: with J_k(w) the
    ancestor 2^k links above w, D_{k+1}(u) = D_k(u) + sum of D_k(w) over w with
    J_k(w) = u. Cycles are cut at their smallest member first; every member of
    a cycle then reports the totals of its whole group.
    """
    links = registry_links(registry)
    comp = _cut(resolve_chains(links))
    reps = comp.where(F.col("on_cycle") & (F.col("id") == F.col("component"))).select(
        "id", F.lit(True).alias("_cut")
    )
    forest = links.join(reps, "id", "left").select(
        "id", F.when(F.col("_cut").isNull(), F.col("parent")).alias("jump")
    )
    faults = (
        silver.where(F.col("equipment_id").isNotNull() & (F.col("fault_detected") == 1))
        .groupBy(normalised("equipment_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("f"))
    )
    state = _cut(
        forest.join(faults, "id", "left").select(
            "id",
            "jump",
            F.lit(1).cast("bigint").alias("cnt"),
            F.coalesce("f", F.lit(0)).cast("bigint").alias("faults"),
        )
    )
    while not state.where(F.col("jump").isNotNull()).isEmpty():
        contrib = (
            state.where(F.col("jump").isNotNull())
            .groupBy(F.col("jump").alias("id"))
            .agg(F.sum("cnt").alias("c_add"), F.sum("faults").alias("f_add"))
        )
        # Only jumps that lead on are looked up: most of a large group's jumps already end at its root.
        hop = state.where(F.col("jump").isNotNull()).select(F.col("id").alias("jump"), F.col("jump").alias("jump2"))
        onward = state.join(hop, "jump").select("id", "jump2")
        state = _cut(
            state.join(contrib, "id", "left")
            .join(onward, "id", "left")
            .select(
                "id",
                F.col("jump2").alias("jump"),
                (F.col("cnt") + F.coalesce("c_add", F.lit(0))).alias("cnt"),
                (F.col("faults") + F.coalesce("f_add", F.lit(0))).alias("faults"),
            )
        )
    on_cycle = comp.where("on_cycle").select("id", "component")
    group_tot = state.select(
        F.col("id").alias("component"), F.col("cnt").alias("g_cnt"), F.col("faults").alias("g_faults")
    )
    cycle_tot = on_cycle.join(group_tot, "component").select("id", "g_cnt", "g_faults")
    return (
        state.join(cycle_tot, "id", "left")
        .select(
            F.col("id").alias("equipment_id"),
            (F.coalesce("g_cnt", "cnt") - 1).cast("bigint").alias("downstream_count"),
            F.coalesce("g_faults", "faults").cast("bigint").alias("faults"),
        )
        .orderBy("equipment_id")
    )
