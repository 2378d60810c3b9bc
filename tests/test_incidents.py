"""Incidents kept by a stream equal those found over the whole table, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plantwatch.sources.tables import read_observations, stream_table
from plantwatch.streaming.incidents import FAULT_INCIDENTS_SQL, current_incidents, faults_to_incidents
from tests.compare import assert_same_rows
from tests.conftest import duck_for

SCHEMA = "equipment_id string, timestamp timestamp, sensor_id string, vibration_ms2 double, fault_detected int"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_many_batches_equal_the_whole_table(spark, tmp_path, request, folder):
    folder = request.getfixturevalue(folder)
    arriving = tmp_path / "sensor_observations.parquet"
    # Dealt by a hash, so that every batch brings readings of the whole time covered.
    dealt = read_observations(spark, folder).withColumn("part", F.pmod(F.xxhash64("timestamp", "sensor_id"), F.lit(4)))
    for part in range(4):
        dealt.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(arriving))
    stream = stream_table(spark, str(tmp_path), "sensor_observations", max_files_per_trigger=1)
    faults_to_incidents(stream, str(tmp_path / "table"), str(tmp_path / "progress"))
    assert spark.read.parquet(str(tmp_path / "table")).select("batch_id").distinct().count() > 1
    found = current_incidents(spark, str(tmp_path / "table"))
    assert_same_rows(found.collect(), duck_for(folder).execute(FAULT_INCIDENTS_SQL).fetchall())


def plain_incidents(rows):
    out = []
    for e in {r[0] for r in rows}:
        run = []
        for r in [*sorted((r for r in rows if r[0] == e), key=lambda r: r[1]), None]:
            if run and (r is None or r[1] - run[-1][1] > dt.timedelta(hours=24)):
                out.append((e, run[0][1], run[-1][1], len(run), len({x[2] for x in run}), max(x[3] for x in run)))
                run = []
            run.append(r)
    return out


def test_late_readings_extend_and_join(spark, tmp_path):
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (draw.choice("AB"), start + dt.timedelta(hours=12 * draw.randrange(150)), f"s{draw.randrange(3)}", float(i), 1)
        for i in range(90)
    ]
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    for done in range(0, 90, 15):
        part = spark.createDataFrame(rows[done : done + 15], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "readings.parquet"))
        faults_to_incidents(stream_table(spark, str(tmp_path), "readings"), table, progress)
        assert_same_rows(current_incidents(spark, table).collect(), plain_incidents(rows[: done + 15]))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    readings, table, progress = tmp_path / "readings.parquet", str(tmp_path / "table"), tmp_path / "progress"
    for day in (0, 2, 1):
        row = ("A", start + dt.timedelta(days=day), "s", 1.0, 1)
        spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(str(readings))
        faults_to_incidents(stream_table(spark, str(tmp_path), "readings"), table, str(progress))
    before = current_incidents(spark, table).collect()
    assert [r.faulty_readings for r in before] == [3]
    # As if the stream had stopped after writing its last batch and before noting that.
    for note in (progress / "commits").glob("*2*"):
        note.unlink()
    faults_to_incidents(stream_table(spark, str(tmp_path), "readings"), table, str(progress))
    assert current_incidents(spark, table).collect() == before


def test_no_readings(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    table = str(tmp_path / "table")
    faults_to_incidents(stream_table(spark, str(tmp_path), "readings"), table, str(tmp_path / "progress"))
    assert current_incidents(spark, table).isEmpty()
