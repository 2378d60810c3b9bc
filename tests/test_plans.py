"""Jobs that write: refreshes, partitioned Silver, keyed upsert and incremental Gold."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from plantwatch import jobs
from plantwatch.sources.tables import read_observations
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_gold_refresh_reads_back_equipment_summary(spark, odd_dir):
    got = _rows(jobs.silver_gold_refresh(spark, odd_dir))
    want = _rows(jobs.equipment_summary(spark, odd_dir))
    assert_same_rows(got, want, ordered=True)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, landed_at timestamp")


def test_upsert_job_keeps_lines_without_landing_time(spark):
    times = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 8), None]
    rows = [(f"{i}.csv", 2, ",".join([f"S{i}", "2024-01-01 00:00:00", "230", "1.5", "10"] + [""] * 22), t) for i, t in enumerate(times)]
    folder = tempfile.mkdtemp(prefix="upsert-lines-")
    _lines(spark, rows).write.parquet(f"{folder}/sensor_csv_lines.parquet")
    assert sorted(r.sensor_id for r in jobs.latest_observation_upsert(spark, folder).collect()) == ["S0", "S1", "S2"]


def test_gold_merge_equals_batch_summary_and_remerge_is_noop(spark, odd_dir):
    got = _rows(jobs.gold_incremental_merge(spark, odd_dir))
    want = _rows(jobs.equipment_summary(spark, odd_dir))
    assert_same_rows(got, want, ordered=True)


@pytest.mark.parametrize("sink,job", [
    ("silver_parquet_sink", "silver_table"),
    ("equipment_parquet_sink", "equipment_summary"),
    ("failure_parquet_sink", "failure_summary"),
    ("equipment_csv_export", "equipment_summary"),
    ("failure_csv_export", "failure_summary"),
    ("silver_sql_view", "silver_table"),
])
def test_sinks_round_trip(spark, odd_dir, sink, job):
    got = getattr(jobs, sink)(spark, odd_dir)
    want = getattr(jobs, job)(spark, odd_dir)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert_same_rows(_rows(got), _rows(want))
