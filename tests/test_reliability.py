"""Time-series jobs against brute-force window SQL, and the sequence primitive on a hot key."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs
from plantwatch.operators import reliability
from plantwatch.operators.sequences import running_totals
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("daily_equipment_trends", reliability.DAILY_EQUIPMENT_TRENDS_SQL, False),
    ("monthly_fault_rate", reliability.MONTHLY_FAULT_RATE_SQL, False),
    ("mean_time_between_faults", reliability.MEAN_TIME_BETWEEN_FAULTS_SQL, True),
    ("days_since_last_maintenance", reliability.DAYS_SINCE_LAST_MAINTENANCE_SQL, True),
    ("equipment_health_snapshot", reliability.EQUIPMENT_HEALTH_SNAPSHOT_SQL, True),
    ("sensor_first_last_seen", reliability.SENSOR_FIRST_LAST_SEEN_SQL, True),
    ("fault_streaks", reliability.FAULT_STREAKS_SQL, True),
    ("sensor_reporting_gaps", reliability.SENSOR_REPORTING_GAPS_SQL, True),
    ("rolling_vibration_zscores", reliability.ROLLING_VIBRATION_ZSCORES_SQL, False),
    ("equipment_attribute_history", reliability.EQUIPMENT_ATTRIBUTE_HISTORY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_matches_sql(spark, request, name, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered, rel=1e-7)


def test_running_totals_on_one_hot_key(spark):
    # one key holds nearly all rows; the result must equal a plain cumulative sum
    rows = [("hot", i, i % 3) for i in range(3000)] + [("cold", i, 1) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = running_totals(df, ["k"], [F.col("t").asc()], {"cum": F.col("v")}, num_slices=16)
    got = {(r.k, r.t): r.cum for r in out.collect()}
    running = {}
    for k, t, v in sorted(rows):
        running[k] = running.get(k, 0) + v
        assert got[(k, t)] == running[k]


def test_next_rows_and_totals_across_slices(spark):
    """Keys within one slice, keys over many slices and the NULL key; only slices' edges are joined, by broadcast."""
    rows = [(k, t) for k, n in (("a", 1), ("hot", 900), ("z", 3), (None, 40)) for t in range(0, 2 * n, 2)]
    df = spark.createDataFrame(rows, "k string, t int")
    out = running_totals(df, ["k"], [F.col("t").asc()], {"cum": F.col("t")}, 16, {"later": F.col("t")})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    last = {"a": 0, "hot": 1798, "z": 4, None: 78}
    want = {(k, t): (t // 2 * (t // 2 + 1), None if t == last[k] else t + 2) for k, t in rows}
    assert {(r.k, r.t): (r.cum, r.later) for r in out.collect()} == want


def test_gaps_of_a_hot_sensor_take_no_join_of_readings(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    hours = [h * 30 if h % 3 else h * 30 + 10 for h in range(600)]
    rows = [("hot", start + dt.timedelta(hours=h)) for h in hours for _ in range(2)] + [("one", start), (None, start), ("hot", None)]
    plans, write = [], reliability.materialize
    monkeypatch.setattr(reliability, "materialize", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, label))
    found = reliability.sensor_reporting_gaps(spark.createDataFrame(rows, "sensor_id string, timestamp timestamp")).collect()
    want = [("hot", start + dt.timedelta(hours=a), start + dt.timedelta(hours=b), float(b - a)) for a, b in zip(hours, hours[1:]) if b - a > 24]
    assert [tuple(r) for r in found] == want
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_streak_and_history_small_case(spark):
    from plantwatch.schema import OBSERVATION_SCHEMA
    from plantwatch.operators.conform import silver_table

    base = dict.fromkeys(OBSERVATION_SCHEMA.fieldNames())
    t0 = dt.datetime(2024, 1, 1)
    specs = [(0, 1, "High"), (1, 1, "High"), (2, 0, " high"), (3, 1, "Low"), (4, 1, "Low"),
             (5, 1, "Low"), (5, 1, "Low"), (6, None, "High")]
    rows = []
    for h, fd, crit in specs:
        d = dict(base, equipment_id=" eq-1", timestamp=t0 + dt.timedelta(hours=h),
                 fault_detected=fd, equipment_criticality=crit)
        rows.append(tuple(d[c] for c in OBSERVATION_SCHEMA.fieldNames()))
    silver = silver_table(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    s = reliability.fault_streaks(silver).collect()[0]
    assert (s.equipment_id, s.reading_times, s.longest_streak) == ("EQ-1", 7, 3)
    assert s.streak_start == t0 + dt.timedelta(hours=3)
    hist = [(r.equipment_criticality, r.readings) for r in reliability.equipment_attribute_history(silver).collect()]
    assert hist == [("HIGH", 3), ("LOW", 4), ("HIGH", 1)]


def test_only_keys_whose_values_overlap_are_put_in_order(spark, monkeypatch):
    """Keys that keep a value, change it for good (also at one shared time), return to it, or mix two at one time."""
    start = dt.datetime(2024, 1, 1)
    readings = {
        "kept": [(0, "A"), (1, "A"), (1, "A")],
        "changed": [(0, "B"), (3, "B"), (4, "A"), (9, "C")],
        "touching": [(0, "A"), (2, "A"), (2, "B"), (3, "B")],
        "returned": [(0, "A"), (1, "B"), (2, "A"), (2, "A")],
        "crossing": [(0, "B"), (2, "A"), (2, "B"), (3, "A")],
    }
    want = {
        "kept": [(0, "A", None, 3)],
        "changed": [(0, "B", 4, 2), (4, "A", 9, 1), (9, "C", None, 1)],
        "touching": [(0, "A", 2, 2), (2, "B", None, 2)],
        "returned": [(0, "A", 1, 1), (1, "B", 2, 1), (2, "A", None, 2)],
        "crossing": [(0, "B", 2, 1), (2, "A", 2, 1), (2, "B", 3, 1), (3, "A", None, 1)],
    }
    ordered, index = set(), reliability.sequence_index

    def noted(df, keys, *more):
        ordered.update(r.k for r in df.select("k").distinct().collect())
        return index(df, keys, *more)

    monkeypatch.setattr(reliability, "sequence_index", noted)
    rows = [(k, start + dt.timedelta(hours=h), v) for k, found in readings.items() for h, v in found]
    runs = reliability.value_runs(spark.createDataFrame(rows, "k string, timestamp timestamp, v string"), "k", "v").collect()

    def hour(t):
        return None if t is None else (t - start) // dt.timedelta(hours=1)

    got = sorted((r.k, hour(r.valid_from), r.v, hour(r.valid_to) or -1, r.readings, r.is_first) for r in runs)
    assert got == sorted((k, a, v, b or -1, n, i == 0) for k, found in want.items() for i, (a, v, b, n) in enumerate(found))
    assert ordered == {"returned", "crossing"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sensor_reassignment_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = jobs.sensor_reassignment(spark, folder).collect()
    assert found
    assert_same_rows(found, duck_for(folder).execute(reliability.SENSOR_REASSIGNMENT_SQL).fetchall())


def test_rolling_scores_equal_sql_at_looser_limits(spark, odd_dir):
    """At the usual limits the tables give no rows, so that both are lowered here."""
    sql = reliability.ROLLING_VIBRATION_ZSCORES_SQL.replace("window_rows >= 5", "window_rows >= 2").replace("> 3\n", "> 0.5\n")
    want = duck_for(odd_dir).execute(sql).fetchall()
    silver = jobs.silver_table(spark, odd_dir)
    assert len(want) > 100
    assert_same_rows(reliability.rolling_vibration_zscores(silver, min_rows=2, threshold=0.5).collect(), want)
