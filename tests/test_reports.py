"""Profiling, dashboard and breakdown jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from plantwatch import jobs
from plantwatch.operators import breakdowns, dashboard, diagnostics, profiling
from tests.compare import assert_same_rows
from tests.conftest import duck_for

F = profiling.frequencies_sql
CASES = [
    ("sample_rows", profiling.SAMPLE_ROWS_SQL, True),
    ("row_count", profiling.ROW_COUNT_SQL, False),
    ("null_counts", profiling.NULL_COUNTS_SQL, False),
    ("duplicate_rows", profiling.DUPLICATE_ROWS_SQL, False),
    ("id_cardinality", profiling.ID_CARDINALITY_SQL, False),
    ("observations_per_sensor", F("sensor_id"), True),
    ("observations_per_equipment", F("equipment_id"), True),
    ("equipment_criticality_counts", F("equipment_id", "equipment_criticality"), True),
    ("fault_status_counts", F("fault_status", sort=False), False),
    ("failure_type_counts", F("failure_type", sort=False), False),
    ("fault_status_by_failure_type", F("fault_status", "failure_type"), True),
    ("fault_by_trigger", F("fault_detected", "predictive_maintenance_trigger"), True),
    ("failure_type_by_trigger", F("failure_type", "predictive_maintenance_trigger"), True),
    ("fault_indicator_domain", F("fault_detected", sort=False), False),
    ("trigger_indicator_domain", F("predictive_maintenance_trigger", sort=False), False),
    ("categorical_profile", profiling.CATEGORICAL_PROFILE_SQL, True),
    ("kpi_total_faults", dashboard.KPI_TOTAL_FAULTS_SQL, False),
    ("kpi_maintenance_triggers", dashboard.KPI_MAINTENANCE_TRIGGERS_SQL, False),
    ("kpi_average_fault_rate", dashboard.KPI_AVERAGE_FAULT_RATE_SQL, False),
    ("kpi_average_maintenance_cost", dashboard.KPI_AVERAGE_MAINTENANCE_COST_SQL, False),
    ("criticality_slice", dashboard.CRITICALITY_SLICE_SQL, False),
    ("faults_by_equipment", dashboard.FAULTS_BY_EQUIPMENT_SQL, True),
    ("failure_type_distribution", dashboard.FAILURE_TYPE_DISTRIBUTION_SQL, True),
    ("cost_by_criticality", dashboard.COST_BY_CRITICALITY_SQL, True),
    ("repair_time_by_failure_type", dashboard.failure_measure_sql("avg_repair_time_hours"), True),
    ("vibration_by_failure_type", dashboard.failure_measure_sql("avg_vibration_ms2"), True),
    ("temperature_by_failure_type", dashboard.failure_measure_sql("avg_temperature_c"), True),
    ("triggers_by_failure_type", dashboard.failure_measure_sql("maintenance_triggers"), True),
    ("maintenance_cost_rank", breakdowns.MAINTENANCE_COST_RANK_SQL, False),
    ("top_fault_equipment", breakdowns.TOP_FAULT_EQUIPMENT_SQL, True),
    ("fault_rate_by_external_factor", breakdowns.FAULT_RATE_BY_EXTERNAL_FACTOR_SQL, False),
    ("fault_rate_by_operational_status", breakdowns.FAULT_RATE_BY_OPERATIONAL_STATUS_SQL, True),
    ("fault_totals_rollup", breakdowns.FAULT_TOTALS_ROLLUP_SQL, False),
    ("criticality_failure_pivot", breakdowns.CRITICALITY_FAILURE_PIVOT_SQL, True),
    ("fault_density_by_location", breakdowns.FAULT_DENSITY_BY_LOCATION_SQL, True),
    ("sensor_correlation_matrix", breakdowns.SENSOR_CORRELATION_MATRIX_SQL, False),
    ("temperature_difference_summary", breakdowns.TEMPERATURE_DIFFERENCE_SUMMARY_SQL, True),
    ("power_consistency", diagnostics.POWER_CONSISTENCY_SQL, True),
    ("maintenance_type_fault_rate", diagnostics.MAINTENANCE_TYPE_FAULT_RATE_SQL, True),
    ("voltage_glitch_counts", diagnostics.VOLTAGE_GLITCH_COUNTS_SQL, True),
    ("sensor_drift_by_month", diagnostics.SENSOR_DRIFT_BY_MONTH_SQL, True),
    ("registry_criticality_drift", diagnostics.REGISTRY_CRITICALITY_DRIFT_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_matches_sql(spark, request, name, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_overview_page_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = jobs.sliced_overview_page(spark, folder).collect()
    assert_same_rows(found, duck_for(folder).execute(dashboard.SLICED_OVERVIEW_PAGE_SQL).fetchall())
