"""Stored tables survive unreadable files, cut-short writes and odd values."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from plantwatch.functions import exact_mean
from plantwatch.operators.reliability import rolling_vibration_zscores
from plantwatch.plans.workspace import read_if_written


def _damage(folder) -> None:
    """Overwrite a stored data file with text, made up to be unreadable."""
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(root, name), "wb") as file:
                    file.write(b"not a table")
                crc = os.path.join(root, f".{name}.crc")
                if os.path.exists(crc):
                    with open(crc, "wb") as file:
                        file.write(b"")
                return


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_if_written(spark, path) is None
    spark.range(3).write.parquet(path)
    assert read_if_written(spark, path).count() == 3
    _damage(path)
    with pytest.raises(Exception):
        read_if_written(spark, path).collect()


def test_mean_keeps_values_beyond_the_exact_range(spark):
    values = spark.createDataFrame([(1e30,), (3e30,), (None,)], "x double")
    assert values.agg(exact_mean("x", "double")).first()[0] == pytest.approx(2e30)


def test_rolling_scores_see_a_small_spread(spark):
    start = dt.datetime(2024, 1, 1, 22)
    readings = [1.0, 1.0001, 1.0, 1.0, 1.0, 5.0]
    rows = [("S", start + dt.timedelta(hours=i), v) for i, v in enumerate(readings)]
    silver = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, vibration_ms2 double")
    found = rolling_vibration_zscores(silver).collect()
    assert [(r.vibration_ms2, r.window_rows) for r in found] == [(5.0, 5)]


def test_rolling_scores_of_equal_values_and_of_a_dense_sensor(spark):
    start = dt.datetime(2024, 1, 1)
    schema = "sensor_id string, timestamp timestamp, vibration_ms2 double"
    # Ten equal readings over two days have no spread, so that the last one has no score.
    level = [("L", start + dt.timedelta(hours=3 * i), 0.1) for i in range(10)] + [("L", start + dt.timedelta(hours=30), 9.0)]
    assert rolling_vibration_zscores(spark.createDataFrame(level, schema)).isEmpty()
    dense = spark.range(100_000).select(
        F.lit("D").alias("sensor_id"),
        F.timestamp_micros(F.lit(1_704_103_200_000_000) + F.col("id") * 1_000_000).alias("timestamp"),
        F.when(F.col("id") == 99_999, 50.0).otherwise(F.col("id") % 7).cast("double").alias("vibration_ms2"),
    )
    (found,) = rolling_vibration_zscores(dense).collect()
    window = [float(i % 7) for i in range(99_999 - 86_400, 99_999)]
    assert found.vibration_ms2 == 50 and found.window_rows == 86_400
    assert found.window_mean == pytest.approx(statistics.fmean(window))
    assert found.window_std == pytest.approx(statistics.stdev(window))
