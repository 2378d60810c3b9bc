"""Sensor and maintenance diagnostics: electrical consistency, maintenance effectiveness,
supply dropouts and glitches.

All are single-pass hash aggregates over Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import (
    exact_mean,
    hundredths,
    normalised,
    round2,
    sum_or_null,
    utc_date,
    utc_month,
)
from plantwatch.functions import sqltext as _q
from plantwatch.operators.conform import SILVER_SQL as _SILVER

# Supply voltage values that mean "no reading": a dropout to zero and the
# logger's glitch marker.
VOLTAGE_DROPOUT = 0
VOLTAGE_GLITCH = 9999


def power_consistency(silver: DataFrame, tolerance_pct: float = 10.0) -> DataFrame:
    """Per equipment: readings whose measured power departs from voltage x current.

    Checked readings have voltage, current and power and a positive
    voltage x current; a reading is inconsistent when the relative deviation
    exceeds ``tolerance_pct``.
    """
    expected = F.col("voltage_v").cast("double") * F.col("current_a")
    deviation = F.abs(F.col("power_w") - expected) / expected * 100
    checked = (
        F.col("voltage_v").isNotNull()
        & F.col("current_a").isNotNull()
        & F.col("power_w").isNotNull()
        & (expected > 0)
    )
    return (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(
            F.count_if(checked).cast("bigint").alias("checked_readings"),
            F.count_if(checked & (deviation > tolerance_pct)).cast("bigint").alias("inconsistent_readings"),
            round2(F.max(F.when(checked, deviation))).alias("max_deviation_pct"),
        )
        .orderBy("equipment_id")
    )


def maintenance_type_fault_rate(silver: DataFrame) -> DataFrame:
    """Per (maintenance type, criticality) as stored: rows, faults, fault rate, repair time and cost."""
    return (
        silver.groupBy("maintenance_type", "equipment_criticality")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_or_null("fault_detected").alias("faults"),
            round2(exact_mean("repair_time_hours", "int")).alias("avg_repair_time_hours"),
            round2(exact_mean("maintenance_cost_usd", "int")).alias("avg_maintenance_cost_usd"),
        )
        .withColumn("fault_rate_pct", round2(F.col("faults") / F.col("rows") * 100))
        .select(
            "maintenance_type", "equipment_criticality", "rows", "faults", "fault_rate_pct",
            "avg_repair_time_hours", "avg_maintenance_cost_usd",
        )
        .orderBy(
            F.col("maintenance_type").asc_nulls_first(),
            F.col("equipment_criticality").asc_nulls_first(),
        )
    )


def voltage_glitch_counts(silver: DataFrame) -> DataFrame:
    """Per (equipment, UTC day) with any dropout or glitch: readings, dropouts and glitches."""
    v = F.col("voltage_v")
    return (
        silver.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"), utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(v == VOLTAGE_DROPOUT).cast("bigint").alias("dropouts"),
            F.count_if(v == VOLTAGE_GLITCH).cast("bigint").alias("glitches"),
        )
        .where((F.col("dropouts") > 0) | (F.col("glitches") > 0))
        .orderBy("equipment_id", "day")
    )


def sensor_drift_by_month(silver: DataFrame) -> DataFrame:
    """Per sensor and UTC month: readings, mean vibration and temperature (two places), and
    their change from the sensor's first month with a value, to flag drifting sensors.

    Changes are differences of the reported two-place means, taken in exact
    hundredths.
    """
    monthly = (
        silver.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("sensor_id", utc_month("timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            round2(exact_mean("vibration_ms2", "double")).alias("avg_vibration_ms2"),
            round2(exact_mean("temperature_c", "int")).alias("avg_temperature_c"),
        )
    )

    def first_value(c: str) -> F.Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("month"))).alias(f"_first_{c}")

    first = monthly.groupBy("sensor_id").agg(
        first_value("avg_vibration_ms2"), first_value("avg_temperature_c")
    )

    def change(c: str) -> F.Column:
        return ((hundredths(c) - hundredths(f"_first_{c}")) / 100).cast("double")

    return (
        monthly.join(first, "sensor_id")
        .select(
            "sensor_id",
            "month",
            "readings",
            "avg_vibration_ms2",
            "avg_temperature_c",
            change("avg_vibration_ms2").alias("vibration_change"),
            change("avg_temperature_c").alias("temperature_change"),
        )
        .orderBy("sensor_id", "month")
    )


def registry_criticality_drift(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered equipment whose readings report another criticality than the register.

    IDs and criticalities are compared trimmed and upper-cased; readings
    without a criticality are not compared. The readings are aggregated per
    equipment before the join, so the register meets one row per equipment.
    """
    reg = (
        registry.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(F.max_by(normalised("equipment_criticality"), F.col("updated_at")).alias("registered"))
        .where(F.col("registered").isNotNull())
    )
    obs = (
        silver.where(
            F.col("equipment_id").isNotNull() & F.col("equipment_criticality").isNotNull()
        )
        .select(
            normalised("equipment_id").alias("equipment_id"),
            normalised("equipment_criticality").alias("reported"),
            "timestamp",
        )
        .groupBy("equipment_id", "reported")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    joined = obs.join(reg, "equipment_id").where(F.col("reported") != F.col("registered"))
    return (
        joined.groupBy("equipment_id", "registered")
        .agg(
            F.sum("n").cast("bigint").alias("disagreeing_readings"),
            F.array_sort(F.collect_set("reported")).alias("reported_criticalities"),
            F.min("first_seen").alias("first_disagreement"),
            F.max("last_seen").alias("last_disagreement"),
        )
        .withColumnRenamed("registered", "registered_criticality")
        .orderBy("equipment_id")
    )


# --- The same results in plain SQL (DuckDB dialect) --------------------------

_EXPECTED = "CAST(voltage_v AS DOUBLE) * current_a"
_DEV = f"abs(power_w - {_EXPECTED}) / ({_EXPECTED}) * 100"
_CHECKED = (
    f"voltage_v IS NOT NULL AND current_a IS NOT NULL AND power_w IS NOT NULL AND {_EXPECTED} > 0"
)
POWER_CONSISTENCY_SQL = f"""WITH silver AS ({_SILVER})
SELECT {_q.norm('equipment_id')} AS equipment_id,
       COUNT(*) FILTER (WHERE {_CHECKED}) AS checked_readings,
       COUNT(*) FILTER (WHERE {_CHECKED} AND {_DEV} > 10) AS inconsistent_readings,
       {_q.round2(f'MAX(CASE WHEN {_CHECKED} THEN {_DEV} END)')} AS max_deviation_pct
FROM silver WHERE equipment_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

MAINTENANCE_TYPE_FAULT_RATE_SQL = f"""WITH silver AS ({_SILVER})
SELECT maintenance_type, equipment_criticality, COUNT(*) AS rows,
       {_q.isum('fault_detected')} AS faults,
       {_q.round2('SUM(fault_detected) / COUNT(*) * 100')} AS fault_rate_pct,
       {_q.round2('AVG(repair_time_hours)')} AS avg_repair_time_hours,
       {_q.round2('AVG(maintenance_cost_usd)')} AS avg_maintenance_cost_usd
FROM silver GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

VOLTAGE_GLITCH_COUNTS_SQL = f"""WITH silver AS ({_SILVER})
SELECT {_q.norm('equipment_id')} AS equipment_id, {_q.utc_date('"timestamp"')} AS day,
       COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE voltage_v = 0) AS dropouts,
       COUNT(*) FILTER (WHERE voltage_v = 9999) AS glitches
FROM silver WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE voltage_v IN (0, 9999)) > 0 ORDER BY 1, 2"""

SENSOR_DRIFT_BY_MONTH_SQL = f"""WITH silver AS ({_SILVER}),
m AS (SELECT sensor_id, CAST(date_trunc('month', {_q.utc_date('"timestamp"')}) AS DATE) AS month,
             COUNT(*) AS readings, {_q.round2_exact_avg('vibration_ms2')} AS vib,
             {_q.round2('AVG(temperature_c)')} AS temp
      FROM silver WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
f AS (SELECT sensor_id, arg_min(vib, month) AS vib0, arg_min(temp, month) AS temp0 FROM m GROUP BY 1)
SELECT m.sensor_id, month, readings, vib AS avg_vibration_ms2, temp AS avg_temperature_c,
       (round(vib * 100) - round(vib0 * 100)) / 100 AS vibration_change,
       (round(temp * 100) - round(temp0 * 100)) / 100 AS temperature_change
FROM m JOIN f USING (sensor_id) ORDER BY 1, 2"""

REGISTRY_CRITICALITY_DRIFT_SQL = f"""WITH silver AS ({_SILVER}),
reg AS (SELECT {_q.norm('equipment_id')} AS equipment_id,
               arg_max({_q.norm('equipment_criticality')}, updated_at) AS registered
        FROM equipment_registry WHERE equipment_id IS NOT NULL GROUP BY 1),
obs AS (SELECT {_q.norm('equipment_id')} AS equipment_id,
               {_q.norm('equipment_criticality')} AS reported, "timestamp"
        FROM silver WHERE equipment_id IS NOT NULL AND equipment_criticality IS NOT NULL)
SELECT obs.equipment_id, registered AS registered_criticality,
       COUNT(*) AS disagreeing_readings, list_sort(list_distinct(list(reported))) AS reported_criticalities,
       MIN("timestamp") AS first_disagreement, MAX("timestamp") AS last_disagreement
FROM obs JOIN reg USING (equipment_id)
WHERE registered IS NOT NULL AND reported <> registered
GROUP BY 1, 2 ORDER BY 1"""
