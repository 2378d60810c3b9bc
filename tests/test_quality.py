"""Quality rules, quarantine, conflicts and reconciliation against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs
from plantwatch.operators import quality, summaries
from plantwatch.plans import quality_gate
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("quality_rule_violations", quality.QUALITY_RULE_VIOLATIONS_SQL, False),
    ("criticality_conflicts", quality.CRITICALITY_CONFLICTS_SQL, True),
    ("fault_status_consistency", quality.FAULT_STATUS_CONSISTENCY_SQL, True),
    ("equipment_id_variants", quality.EQUIPMENT_ID_VARIANTS_SQL, True),
    ("registry_conformance", quality.REGISTRY_CONFORMANCE_SQL, True),
    ("layer_reconciliation", quality.LAYER_RECONCILIATION_SQL, True),
    ("dedup_observations", quality.DEDUP_OBSERVATIONS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_matches_sql(spark, request, name, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_valid_and_quarantined_rows_are_the_input(spark, request, which, tmp_path):
    silver = jobs.silver_table(spark, request.getfixturevalue(which))
    schema = quality_gate.write_quarantine_split(silver, str(tmp_path / "gate"))
    valid, refused = (quality_gate.read_gate(spark, str(tmp_path / "gate"), schema, valid=v) for v in (True, False))
    assert valid.columns == silver.columns and valid.count() > 0
    assert_same_rows(valid.union(refused.drop("failed_rules")).collect(), silver.collect())
    assert all(r.failed_rows == 0 for r in quality.rule_violations(valid).collect())


def test_reconciliation_names_the_layer_that_disagrees(spark, small_dir):
    silver = jobs.silver_table(spark, small_dir)
    layers = [summaries.equipment_summary(silver), summaries.failure_summary(silver), summaries.criticality_report(spark, silver)]
    layers[1] = layers[1].withColumn("total_faults", F.col("total_faults") + 1)
    rows = {r.measure: r for r in quality.reconcile_layers(silver, *layers).collect()}
    wrong = [r for r in rows.values() if not r.consistent]
    assert len(rows) == 3 and len(wrong) == 1
    assert wrong[0].failure_summary > wrong[0].silver == wrong[0].equipment_summary == wrong[0].criticality_report


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_quarantine_plus_valid_is_input(spark, request, which):
    data_dir = request.getfixturevalue(which)
    quarantine = jobs.quarantine_split(spark, data_dir).collect()
    silver_rows = jobs.silver_table(spark, data_dir).count()
    violations = {r.rule_name: r.failed_rows for r in jobs.quality_rule_violations(spark, data_dir).collect()}
    assert all(r.failed_rules == sorted(r.failed_rules) and r.failed_rules for r in quarantine)
    for rule, n in violations.items():
        assert sum(rule in r.failed_rules for r in quarantine) == n
    assert len(quarantine) <= silver_rows
    assert len(jobs.quarantine_split(spark, data_dir).columns) == 31
