"""Silver and Gold summaries against their plain-SQL statements, plus fixed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from plantwatch import jobs
from plantwatch.operators import conform, summaries
from plantwatch.schema import OBSERVATION_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (jobs.equipment_summary, summaries.EQUIPMENT_SUMMARY_SQL, True),
    (jobs.failure_summary, summaries.FAILURE_SUMMARY_SQL, True),
    (jobs.criticality_report, summaries.CRITICALITY_REPORT_SQL, True),
    (jobs.summary_preview, summaries.SUMMARY_PREVIEW_SQL, True),
    (jobs.silver_table, conform.SILVER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).collect()
    want = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def _obs(spark, rows):
    full = []
    base = dict.fromkeys(OBSERVATION_SCHEMA.fieldNames())
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[c] for c in OBSERVATION_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_flags_sum_and_rate_on_odd_indicators(spark):
    raw = _obs(spark, [
        {"equipment_id": "E1", "fault_detected": v, "temperature_c": 10, "ambient_temperature_c": a}
        for v, a in [(1, 25), (0, None), (None, 25), (2, 25)]
    ])
    silver = conform.silver_table(raw)
    flags = [r.fault_flag for r in silver.collect()]
    assert flags == ["Yes", "No", "No", "No"]
    assert [r.temperature_difference_c for r in silver.collect()] == [-15, None, -15, -15]
    row = summaries.equipment_summary(silver).collect()[0]
    assert row.total_faults == 3
    assert row.fault_rate_pct == 75.0


def test_two_fault_rate_formulas(spark):
    raw = _obs(spark, [{"equipment_id": "E", "equipment_criticality": "High",
                        "fault_detected": 1 if i < 23 else 0} for i in range(160)])
    silver = conform.silver_table(raw)
    assert summaries.equipment_summary(silver).collect()[0].fault_rate_pct == 14.37
    rep = summaries.criticality_report(spark, silver).collect()[0]
    assert str(rep.fault_rate_pct) == "14.38"


def test_half_up_rounding_of_means(spark):
    raw = _obs(spark, [{"equipment_id": "E", "repair_time_hrs": 2 if i == 0 else 1}
                       for i in range(200)] + [{"equipment_id": "V", "vibration_ms2": v}
                                               for v in (1.23, 1.24, 0.5, 1.97)])
    rows = {r.equipment_id: r for r in summaries.equipment_summary(conform.silver_table(raw)).collect()}
    assert rows["E"].avg_repair_time_hours == 1.01
    # (1.23 + 1.24 + 0.5 + 1.97) / 4 = 1.235 exactly, which rounds up
    assert rows["V"].avg_vibration_ms2 == 1.24


def test_ids_sort_as_text_with_null_first(spark):
    raw = _obs(spark, [{"equipment_id": e} for e in ["E2", "E10", None, "E1"]])
    ids = [r.equipment_id for r in summaries.equipment_summary(conform.silver_table(raw)).collect()]
    assert ids == [None, "E1", "E10", "E2"]


def test_empty_input_keeps_schema(spark):
    raw = spark.createDataFrame([], OBSERVATION_SCHEMA)
    silver = conform.silver_table(raw)
    assert len(silver.columns) == 30
    eq = summaries.equipment_summary(silver)
    assert eq.count() == 0 and eq.columns == summaries.EQUIPMENT_SUMMARY_COLUMNS
    assert summaries.failure_summary(silver).columns == summaries.FAILURE_SUMMARY_COLUMNS


def test_name_rules():
    assert conform.silver_name("Temperature (°C)") == "temperature_c"
    assert conform.silver_name("Humidity (%)") == "humidity_pct"
    assert conform.silver_name("Flow (m/s)") == "flow_m/s"
    assert conform.silver_name("Vibration (m/s²)") == "vibration_ms2"
    assert conform.silver_name("Repair Time (hrs)") == "repair_time_hours"
    with pytest.raises(conform.ColumnNameCollision, match="A b"):
        conform.silver_names(["A b", "a_b"])


def test_timestamp_survives_silver(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    raw = _obs(spark, [{"timestamp": ts}])
    assert conform.silver_table(raw).collect()[0].timestamp == ts


def test_column_name_map_of_the_table(spark, small_dir):
    rows = jobs.normalized_column_names(spark, small_dir).collect()
    changed = {r.raw_name: r.silver_name for r in rows if r.raw_name != r.silver_name}
    assert changed == {"repair_time_hrs": "repair_time_hours", "maintenance_costs_usd": "maintenance_cost_usd"}
    assert [r.position for r in rows] == list(range(1, 28))
