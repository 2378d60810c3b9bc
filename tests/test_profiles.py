"""Profiles without a plain-SQL statement, checked against brute force over the same rows."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs
from plantwatch.schema import NUMERIC_MEASURES, OBSERVATION_SCHEMA
from plantwatch.sources.tables import read_observations


def _rank_ok(sorted_vals, value, q, tol):
    """True when ``value`` occurs at a 1-based rank within tol * n of ceil(q * n)."""
    n = len(sorted_vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tol * n, 0) + 1e-9


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_numeric_summary(spark, request, which):
    d = request.getfixturevalue(which)
    silver = jobs.silver_table(spark, d)
    out = {r.column_name: r for r in jobs.numeric_summary(spark, d).collect()}
    assert list(out) == NUMERIC_MEASURES
    for c in NUMERIC_MEASURES:
        vals = sorted(float(r[0]) for r in silver.select(c).collect() if r[0] is not None)
        r = out[c]
        assert r["count"] == len(vals)
        assert math.isclose(r.mean, statistics.fmean(vals), rel_tol=1e-9)
        assert math.isclose(r.stddev, statistics.stdev(vals), rel_tol=1e-9)
        assert (r["min"], r["max"]) == (vals[0], vals[-1])
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert _rank_ok(vals, v, q, 0.0001), (c, q, v)


def test_numeric_summary_small_and_empty(spark):
    from plantwatch.operators.conform import silver_table
    from plantwatch.operators.profiling import numeric_summary

    names = OBSERVATION_SCHEMA.fieldNames()
    rows = []
    for t in (1, 2, 3, 4):
        d = dict.fromkeys(names)
        d["temperature_c"] = t
        rows.append(tuple(d[n] for n in names))
    out = {r.column_name: r for r in numeric_summary(
        silver_table(spark.createDataFrame(rows, OBSERVATION_SCHEMA))).collect()}
    assert out["temperature_c"].p50 == 2.0
    assert out["voltage_v"]["count"] == 0 and out["voltage_v"].mean is None
    one = numeric_summary(silver_table(spark.createDataFrame(rows[:1], OBSERVATION_SCHEMA)))
    assert {r.column_name: r for r in one.collect()}["temperature_c"].stddev is None


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_approx_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    silver = jobs.silver_table(spark, d)
    by_type = {}
    for r in silver.select("failure_type", "vibration_ms2").collect():
        if r.vibration_ms2 is not None:
            by_type.setdefault(r.failure_type, []).append(r.vibration_ms2)
    out = {r.failure_type: r for r in jobs.approx_vibration_quantiles(spark, d).collect()}
    for ft, vals in by_type.items():
        vals.sort()
        r = out[ft]
        assert r.readings == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q, 0.001), (ft, q, v)


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_approx_distinct_sensors_error_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {}
    for r in read_observations(spark, d).where(F.col("equipment_id").isNotNull()).select(
        F.upper(F.trim("equipment_id")).alias("e"), "sensor_id"
    ).collect():
        s = exact.setdefault(r.e, set())
        if r.sensor_id is not None:
            s.add(r.sensor_id)
    got = {r.equipment_id: r.approx_sensors for r in jobs.approx_distinct_sensors_per_equipment(spark, d).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for e, sensors in exact.items():
        n = len(sensors)
        if n <= 10:
            assert got[e] == n
        if abs(got[e] - n) <= 1 or abs(got[e] - n) <= 0.05 * n:
            close += 1
    assert close >= 0.95 * len(exact)


def test_schema_and_partition_profiles(spark, medium_dir):
    rows = jobs.schema_report(spark, medium_dir).collect()
    df = read_observations(spark, medium_dir)
    assert [(r.position, r.name, r.data_type, r.nullable) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(df.schema.fields)
    ]
    parts = jobs.partition_profile(spark, medium_dir).collect()
    assert sum(r.rows for r in parts) == df.count() and all(r.rows > 0 for r in parts)
