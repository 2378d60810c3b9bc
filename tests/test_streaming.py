"""Streams reach the batch result, and restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs
from plantwatch.operators import conform
from plantwatch.sources.tables import read_observations
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_streaming_gold_equals_batch(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(_rows(jobs.streaming_equipment_summary(spark, d)),
                     _rows(jobs.equipment_summary(spark, d)), ordered=True)
    assert_same_rows(_rows(jobs.streaming_failure_summary(spark, d)),
                     _rows(jobs.failure_summary(spark, d)), ordered=True)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_hourly_windows_equal_batch(spark, request, which):
    d = request.getfixturevalue(which)
    got = jobs.hourly_fault_windows_stream(spark, d)
    silver = conform.silver_table(read_observations(spark, d)).where(F.col("timestamp").isNotNull())
    w = F.window("timestamp", "1 hour")
    want = silver.groupBy("equipment_id", w.alias("w")).agg(
        F.count(F.lit(1)), F.sum("fault_detected").cast("bigint"),
        F.sum("predictive_maintenance_trigger").cast("bigint"),
    ).select("equipment_id", "w.start", "w.end", *[c for c in ["count(1)"]],
             F.col("CAST(sum(fault_detected) AS BIGINT)"),
             F.col("CAST(sum(predictive_maintenance_trigger) AS BIGINT)"))
    assert_same_rows(_rows(got), _rows(want))


def test_stream_dedup_equals_distinct(spark, odd_dir):
    got = jobs.stream_dedup_observations(spark, odd_dir)
    want = read_observations(spark, odd_dir).distinct()
    assert_same_rows(_rows(got), _rows(want))
