"""The weekly forecast is worth something and uses nothing from the week it is about, or later."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from plantwatch.operators.forecast import FEATURES, UNKNOWN, weekly_fault_forecast, weekly_readings, with_known_features
from plantwatch.sources.tables import read_monitor_readings

FIRST_WEEK = dt.date(2025, 6, 30)
SCHEMA = "equipment_id string, timestamp timestamp, temperature_c int, vibration_ms2 double, last_maintenance_date date, fault_detected int"


def at(day, hour=12):
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)


def forecasts(df):
    return {(r.equipment_id, r.week_start): r.fault_probability for r in df.collect()}


def test_forecast_separates_faulty_weeks(spark, medium_dir):
    found = weekly_fault_forecast(read_monitor_readings(spark, medium_dir), FIRST_WEEK)
    judge = BinaryClassificationEvaluator(rawPredictionCol="fault_probability", labelCol="faulted")
    assert judge.evaluate(found) >= 0.65
    assert found.where("fault_probability is null or fault_probability < 0 or fault_probability > 1").isEmpty()


def test_observed_weeks_equal_a_plain_count(spark, small_dir):
    readings = read_monitor_readings(spark, small_dir)
    seen = defaultdict(set)
    for r in readings.withColumn("micros", F.unix_micros("timestamp")).collect():
        if r.equipment_id is None or r.micros is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.micros // 86_400_000_000)
        seen[r.equipment_id.strip(" ").upper(), day - dt.timedelta(days=day.weekday())].add(r.fault_detected)
    expected = {key: int(1 in values) for key, values in seen.items() if key[1] >= FIRST_WEEK and values & {0, 1}}
    rows = weekly_fault_forecast(readings, FIRST_WEEK).collect()
    assert {(r.equipment_id, r.week_start): r.faulted for r in rows} == expected and len(rows) == len(expected)


def test_later_readings_change_no_forecast(spark, small_dir):
    readings = read_monitor_readings(spark, small_dir)
    week = dt.date(2025, 9, 1)
    later = F.unix_micros("timestamp") >= int(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    altered = readings.withColumns({
        "vibration_ms2": F.when(later, 99.0).otherwise(F.col("vibration_ms2")),
        "temperature_c": F.when(later, -5).otherwise(F.col("temperature_c")),
        "fault_detected": F.when(later, 1).otherwise(F.col("fault_detected")),
        "last_maintenance_date": F.when(later, F.to_date("timestamp")).otherwise(F.col("last_maintenance_date")),
    })
    before, after = (forecasts(weekly_fault_forecast(r, FIRST_WEEK)) for r in (readings, altered))
    compared = [k for k in before if k[1] <= week]
    assert compared and all(before[k] == after[k] for k in compared)


def test_features_are_those_of_earlier_weeks(spark):
    rows = [
        ("eq-1 ", at("2025-01-01"), 20, 1.0, dt.date(2024, 12, 20), 1),
        ("EQ-1", at("2025-01-03"), 30, 2.0, dt.date(2025, 2, 1), 0),
        ("EQ-1", at("2025-01-13"), 50, 9.0, dt.date(2025, 1, 10), 1),
        ("EQ-1", None, 1, 1.0, None, 1),
    ]
    found = with_known_features(weekly_readings(spark.createDataFrame(rows, SCHEMA))).orderBy("week_start").collect()
    assert [r.week_start for r in found] == [dt.date(2024, 12, 30), dt.date(2025, 1, 13)]
    assert all(found[0][f] == UNKNOWN for f in FEATURES)
    assert [found[1][f] for f in FEATURES] == [24, 2, 2, 0.5, 1.5, 2, 25, 0.5, 1.5, 25]


def test_without_anything_to_learn_from(spark):
    rows = [("EQ-1", at("2025-07-01"), 20, 1.0, None, 0)]
    assert [r.fault_probability for r in weekly_fault_forecast(spark.createDataFrame(rows, SCHEMA), FIRST_WEEK).collect()] == [0.5]
    rows.append(("EQ-2", at("2025-01-01"), 20, 1.0, None, 0))
    assert [r.fault_probability for r in weekly_fault_forecast(spark.createDataFrame(rows, SCHEMA), FIRST_WEEK).collect()] == [0.0]
    assert weekly_fault_forecast(spark.createDataFrame([], SCHEMA), FIRST_WEEK).isEmpty()
