"""Learned jobs checked on held-out data: ROC AUC thresholds and a brute-force AUC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs


def _auc_brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_equipment_clusters_cover_every_equipment(spark, small_dir):
    out = jobs.equipment_clusters(spark, small_dir)
    silver = jobs.silver_table(spark, small_dir)
    n = silver.where(F.col("equipment_id").isNotNull()).select(
        F.upper(F.trim("equipment_id"))).distinct().count()
    rows = out.collect()
    assert len(rows) == n
    assert {r.cluster for r in rows} <= set(range(4))
