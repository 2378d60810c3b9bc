"""Daily summaries answer for every reading as a direct comparison with all events does."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plantwatch.operators import event_windows as ew
from plantwatch.sources.tables import read_monitor_readings, read_observations, read_registry
from tests.compare import assert_same_rows
from tests.conftest import duck_for

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)
SCHEMA = "equipment_id string, timestamp timestamp, fault_detected int, predictive_maintenance_trigger int, last_maintenance_date date"


@pytest.fixture(params=["small_dir", "medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_propagation_equals_sql(spark, folder):
    got = ew.dependency_fault_propagation(read_registry(spark, folder), read_observations(spark, folder))
    assert_same_rows(got.collect(), duck_for(folder).execute(ew.DEPENDENCY_FAULT_PROPAGATION_SQL).fetchall())


def test_alarm_quality_equals_sql(spark, folder):
    got = ew.trigger_alarm_quality(read_observations(spark, folder))
    assert_same_rows(got.collect(), duck_for(folder).execute(ew.TRIGGER_ALARM_QUALITY_SQL).fetchall())


def test_maintenance_effect_equals_sql(spark, folder):
    got = ew.maintenance_effect_window(read_monitor_readings(spark, folder))
    assert_same_rows(got.collect(), duck_for(folder).execute(ew.MAINTENANCE_EFFECT_WINDOW_SQL).fetchall())


def events(seed):
    """Readings whose times often lie exactly, or a microsecond off, 24 hours or 7 days apart."""
    draw, rows = random.Random(seed), []
    for _ in range(300):
        time = dt.datetime(2025, 3, 1, tzinfo=UTC) + draw.randrange(25) * DAY + draw.choice([0, 1, 12]) * DAY / 24
        time += dt.timedelta(microseconds=draw.choice([-1, 0, 0, 1]))
        indicators = [draw.choice([0, 0, 0, 1, 2, None]) for _ in range(2)]
        rows.append((draw.choice(["A", " a", "B"]), time, *indicators, None))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_edges_of_the_windows(spark, seed):
    rows = events(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    plain = [(e.strip().upper(), t, f == 1, a == 1) for e, t, f, a, _ in rows]
    faults, alarms = ({(e, t) for e, t, *flags in plain if flags[i]} for i in (0, 1))

    links = spark.createDataFrame([("A", "b"), ("B", "B "), ("C", "A"), ("A", None)], "equipment_id string, depends_on string")
    expected = []
    for e, d in (("A", "B"), ("B", "B"), ("C", "A")):
        own = [(any(t - DAY <= x < t for o, x in faults if o == d), fault) for o, t, fault, _ in plain if o == e]
        expected.append((e, d, *(n for side in (True, False) for n in (sum(x == side for x, _ in own), sum(x == side and f for x, f in own)))))
    assert_same_rows(ew.dependency_fault_propagation(links, df).collect(), expected)

    expected = []
    for e in sorted({e for e, _ in faults | alarms}):
        f, a = ([t for o, t in times if o == e] for times in (faults, alarms))
        confirmed = sum(any(t < x <= t + 7 * DAY for x in f) for t in a)
        announced = sum(any(t - 7 * DAY <= x < t for x in a) for t in f)
        expected.append((e, len(a), confirmed, len(f), announced))
    assert_same_rows(ew.trigger_alarm_quality(df).collect(), expected)
