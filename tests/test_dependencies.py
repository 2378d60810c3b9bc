"""Dependency graph jobs against a plain-Python walk of the same links."""

from __future__ import annotations

import datetime as dt

import pytest

from plantwatch import jobs
from plantwatch.operators import dependencies
from plantwatch.operators.conform import silver_table
from plantwatch.schema import OBSERVATION_SCHEMA
from plantwatch.sources.tables import read_observations, read_registry


def _norm(s):
    return None if s is None else s.strip(" ").upper()


def brute_force(reg_rows, obs_rows):
    parent_raw = {}
    for eid, dep in reg_rows:
        if eid is not None:
            parent_raw[_norm(eid)] = _norm(dep)
    ids = set(parent_raw)
    parent = {i: (p if p in ids else None) for i, p in parent_raw.items()}
    dangling = {i: (p is not None and p not in ids) for i, p in parent_raw.items()}
    roots = {}
    for i in ids:
        seen, cur, depth = {i}, i, 0
        while parent[cur] is not None:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                roots[i] = (None, None, False, True)
                break
            seen.add(cur)
        else:
            roots[i] = (cur, depth, dangling[cur], False)
    # groups: undirected connectivity
    adj = {i: set() for i in ids}
    for i, p in parent.items():
        if p is not None:
            adj[i].add(p)
            adj[p].add(i)
    group = {}
    for i in sorted(ids):
        if i in group:
            continue
        stack, comp = [i], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack.extend(adj[x] - comp)
        for x in comp:
            group[x] = (min(comp), len(comp))
    faults = {}
    for eid, fd in obs_rows:
        if eid is not None and fd == 1:
            faults[_norm(eid)] = faults.get(_norm(eid), 0) + 1
    reach = {}
    for b in ids:
        seen, cur = set(), b
        while parent[cur] is not None and parent[cur] not in seen:
            cur = parent[cur]
            seen.add(cur)
        reach[b] = seen - {b}
    down = {a: set() for a in ids}
    for b, anc in reach.items():
        for a in anc:
            down[a].add(b)
    downstream = {a: (len(down[a]), faults.get(a, 0) + sum(faults.get(b, 0) for b in down[a])) for a in ids}
    return roots, group, downstream


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_graph_jobs_match_walk(spark, request, which):
    d = request.getfixturevalue(which)
    reg_rows = [(r.equipment_id, r.depends_on) for r in read_registry(spark, d).collect()]
    obs_rows = [(r.equipment_id, r.fault_detected) for r in read_observations(spark, d).collect()]
    roots, group, downstream = brute_force(reg_rows, obs_rows)
    got_roots = {r.equipment_id: (r.root_id, r.depth, r.dangling, r.in_cycle)
                 for r in jobs.dependency_roots(spark, d).collect()}
    assert got_roots == roots
    got_groups = {r.equipment_id: (r.group_id, r.group_size) for r in jobs.dependency_groups(spark, d).collect()}
    assert got_groups == group
    got_down = {r.equipment_id: (r.downstream_count, r.faults)
                for r in jobs.downstream_equipment_counts(spark, d).collect()}
    assert got_down == downstream


def test_cycles_long_chain_and_dangling(spark):
    # made-up register: a 40-long chain, a 3-cycle with a tail, a dangling link
    rows = [(f"C{i:02d}", f"C{i - 1:02d}" if i else None) for i in range(40)]
    rows += [("R1", "R2"), ("R2", "R3"), ("R3", "R1"), ("T1", "R2"), ("T0", "T1"), ("D1", "nowhere")]
    t = dt.datetime(2024, 1, 1)
    reg = spark.createDataFrame(
        [(a, b, t) for a, b in rows], "equipment_id string, depends_on string, updated_at timestamp"
    )
    obs = silver_table(spark.createDataFrame([], OBSERVATION_SCHEMA))
    roots, group, downstream = brute_force(rows, [])
    got = {r.equipment_id: (r.root_id, r.depth, r.dangling, r.in_cycle)
           for r in dependencies.dependency_roots(reg).collect()}
    assert got == roots
    assert got["C39"] == ("C00", 39, False, False)
    assert got["T0"][3] and got["D1"] == ("D1", 0, True, False)
    down = {r.equipment_id: (r.downstream_count, r.faults)
            for r in dependencies.downstream_equipment_counts(reg, obs).collect()}
    assert down == downstream
    assert down["R1"] == (4, 0) and down["C00"] == (39, 0)
