"""Fault incidents kept up to date by a stream, however late readings arrive.

An incident is a run of an equipment's faulty readings at most 24 hours apart. The table
is a log of changes: each micro-batch writes the incidents that it starts, extends or
joins, and marks those that went into another one. All other incidents are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.functions import normalised, utc_date
from plantwatch.plans.workspace import read_if_written

#: Faulty readings further apart than this belong to different incidents.
GAP_MICROS = 24 * 3_600_000_000

_INCIDENT = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
    T.StructField("faulty_readings", T.LongType()),
    T.StructField("max_vibration_ms2", T.DoubleType()),
    T.StructField("sensor_ids", T.ArrayType(T.StringType())),
])
_LOG = T.StructType([*_INCIDENT.fields, T.StructField("gone", T.BooleanType()), T.StructField("batch_id", T.LongType())])


def daily_faults(readings: DataFrame) -> DataFrame:
    """Faulty readings per normalised equipment ID and UTC day, which always belong to one incident."""
    faulty = readings.where("fault_detected = 1 and equipment_id is not null and timestamp is not null")
    micros = F.unix_micros("timestamp")
    return (
        faulty.groupBy(normalised("equipment_id").alias("equipment_id"), utc_date("timestamp").alias("day"))
        .agg(
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            F.count(F.lit(1)).alias("faulty_readings"),
            F.max("vibration_ms2").alias("max_vibration_ms2"),
            F.collect_set("sensor_id").alias("sensor_ids"),
        )
        .drop("day")
    )


def _current(log: DataFrame) -> DataFrame:
    """The incidents as of the log's last batch: for each equipment and start, what was written last."""
    value = F.struct(*[c for c in log.columns if c not in ("equipment_id", "first", "batch_id")])
    latest = log.groupBy("equipment_id", "first").agg(F.max_by(value, "batch_id").alias("latest"))
    return latest.select("equipment_id", "first", "latest.*").where("not gone").select(*_INCIDENT.fieldNames())


def changed_incidents(known: DataFrame, faults: DataFrame) -> DataFrame:
    """What ``faults`` (from ``daily_faults``) change in the ``known`` incidents, as rows with ``gone``.

    Only incidents of the same equipment near the new faults are looked at. Per
    equipment these are at most one row per day of the time covered, because incidents
    are a day apart.
    """
    reach = faults.groupBy("equipment_id").agg((F.min("first") - GAP_MICROS).alias("from"), (F.max("last") + GAP_MICROS).alias("to"))
    near = known.join(reach, "equipment_id").where("last >= from and first <= to").select(*_INCIDENT.fieldNames(), F.col("first").alias("known_first"))
    parts = near.unionByName(faults, allowMissingColumns=True)
    in_time = Window.partitionBy("equipment_id").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first") - before > GAP_MICROS).cast("int"), F.lit(1))
    runs = parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (
        runs.groupBy("equipment_id", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("faulty_readings").alias("faulty_readings"),
            F.max("max_vibration_ms2").alias("max_vibration_ms2"),
            F.array_distinct(F.flatten(F.collect_list("sensor_ids"))).alias("sensor_ids"),
            F.collect_list("known_first").alias("absorbed"),
            F.bool_or(F.col("known_first").isNull()).alias("changed"),
        )
        .where("changed")
    )
    names = [*_INCIDENT.fieldNames(), "gone"]
    moved = F.filter("absorbed", lambda start: start != F.col("first"))
    kept = F.struct(*_INCIDENT.fieldNames(), F.lit(False).alias("gone"))
    empty = [F.lit(None).cast(_INCIDENT[c].dataType).alias(c) for c in names[2:-1]]
    dropped = F.transform(moved, lambda start: F.struct(F.col("equipment_id"), start.alias("first"), *empty, F.lit(True).alias("gone")))
    return merged.select(F.inline(F.concat(F.array(kept), dropped)))


def faults_to_incidents(observations_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Bring the incident table at ``table_path`` up to date with all readings that have arrived.

    Each batch has a folder of its own. A batch repeated after a stop starts from the
    batches before it and replaces its folder, so that nothing is lost or counted twice.
    """
    spark = observations_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        log = read_if_written(batch.sparkSession, table_path, _LOG)
        log = batch.sparkSession.createDataFrame([], _LOG) if log is None else log.where(F.col("batch_id") < batch_id)
        changes = changed_incidents(_current(log), daily_faults(batch))
        changes.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    stream = observations_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    stream.start().awaitTermination()
    if read_if_written(spark, table_path, _LOG) is None:
        spark.createDataFrame([], _LOG).drop("batch_id").write.parquet(f"{table_path}/batch_id=-1")


def current_incidents(spark: SparkSession, table_path: str) -> DataFrame:
    """The incidents in the table: start, end, readings, distinct sensors and highest vibration."""
    incidents = _current(spark.read.schema(_LOG).parquet(table_path))
    return incidents.select(
        "equipment_id",
        F.timestamp_micros("first").alias("incident_start"),
        F.timestamp_micros("last").alias("incident_end"),
        "faulty_readings",
        F.size("sensor_ids").cast("bigint").alias("sensors"),
        "max_vibration_ms2",
    )


# The same incidents in plain SQL over the whole table (DuckDB).
FAULT_INCIDENTS_SQL = """
WITH f AS (
  SELECT upper(trim(equipment_id, ' ')) AS equipment_id, "timestamp" AS seen, sensor_id, vibration_ms2
  FROM sensor_observations WHERE fault_detected = 1 AND equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
),
b AS (
  SELECT *, coalesce(seen - lag(seen) OVER w > INTERVAL 24 HOUR, true) AS begins
  FROM f WINDOW w AS (PARTITION BY equipment_id ORDER BY seen)
),
g AS (SELECT *, sum(begins::INT) OVER (PARTITION BY equipment_id ORDER BY seen ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT equipment_id, min(seen) AS incident_start, max(seen) AS incident_end, count(*) AS faulty_readings,
       count(DISTINCT sensor_id) AS sensors, max(vibration_ms2) AS max_vibration_ms2
FROM g GROUP BY equipment_id, run
"""
