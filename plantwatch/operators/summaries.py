"""Gold layer: reliability summaries per equipment, per failure type and per criticality.

Each is one hash aggregate (partial aggregation before the shuffle, so a hot
equipment costs one pre-aggregated row per partition) followed by a sort of the
already-small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions import exact_mean, half_up_ratio_decimal, round2, sum_or_null
from plantwatch.functions import sqltext as _q
from plantwatch.operators.conform import SILVER_SQL as _SILVER

EQUIPMENT_KEYS = ["equipment_id", "equipment_criticality"]

EQUIPMENT_SUMMARY_COLUMNS = [
    "equipment_id",
    "equipment_criticality",
    "total_observations",
    "total_faults",
    "fault_rate_pct",
    "maintenance_triggers",
    "avg_temperature_c",
    "avg_vibration_ms2",
    "avg_maintenance_cost_usd",
    "avg_repair_time_hours",
]

FAILURE_SUMMARY_COLUMNS = [
    "failure_type",
    "total_records",
    "total_faults",
    "maintenance_triggers",
    "avg_temperature_c",
    "avg_vibration_ms2",
    "avg_repair_time_hours",
    "avg_maintenance_cost_usd",
]

# Averaged measures: (Silver column, output column, type of the column).
_AVERAGED = {
    "temperature_c": ("avg_temperature_c", "int"),
    "vibration_ms2": ("avg_vibration_ms2", "double"),
    "maintenance_cost_usd": ("avg_maintenance_cost_usd", "int"),
    "repair_time_hours": ("avg_repair_time_hours", "int"),
}


def _rounded_mean(column: str) -> F.Column:
    out, dtype = _AVERAGED[column]
    return round2(exact_mean(column, dtype)).alias(out)


def fault_rate_pct(faults: str, rows: str) -> F.Column:
    """round(faults / rows * 100, 2) in double arithmetic, NULL when faults is NULL."""
    return round2(F.col(faults) / F.col(rows) * 100)


def equipment_summary(silver: DataFrame) -> DataFrame:
    """One row per (equipment_id, equipment_criticality) with counts, fault rate and averages.

    Keys are compared exactly (no trimming or case folding) and NULL is a group.
    Totals add the indicators as stored, so an indicator of 2 adds 2.
    Sorted by equipment_id then criticality, NULL first.
    """
    agg = silver.groupBy(*EQUIPMENT_KEYS).agg(
        F.count(F.lit(1)).alias("total_observations"),
        sum_or_null("fault_detected").alias("total_faults"),
        sum_or_null("predictive_maintenance_trigger").alias("maintenance_triggers"),
        _rounded_mean("temperature_c"),
        _rounded_mean("vibration_ms2"),
        _rounded_mean("maintenance_cost_usd"),
        _rounded_mean("repair_time_hours"),
    )
    return agg.withColumn(
        "fault_rate_pct", fault_rate_pct("total_faults", "total_observations")
    ).select(*EQUIPMENT_SUMMARY_COLUMNS).orderBy(
        F.col("equipment_id").asc_nulls_first(),
        F.col("equipment_criticality").asc_nulls_first(),
    )


def failure_summary(silver: DataFrame) -> DataFrame:
    """One row per failure_type as stored ('None' is a value, NULL its own group)."""
    return (
        silver.groupBy("failure_type")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            sum_or_null("fault_detected").alias("total_faults"),
            sum_or_null("predictive_maintenance_trigger").alias("maintenance_triggers"),
            _rounded_mean("temperature_c"),
            _rounded_mean("vibration_ms2"),
            _rounded_mean("repair_time_hours"),
            _rounded_mean("maintenance_cost_usd"),
        )
        .select(*FAILURE_SUMMARY_COLUMNS)
        .orderBy(F.col("failure_type").asc_nulls_first())
    )


SILVER_VIEW = "sensor_maintenance"

# The criticality report as Spark SQL over Silver (bound as ``{silver}``). The
# fault rate is the exact decimal faults * 100 / records rounded half up to two
# places, computed in whole numbers so that no intermediate rounding can move it.
CRITICALITY_REPORT_SPARK_SQL = f"""
SELECT
  equipment_criticality,
  total_records,
  total_faults,
  CASE WHEN total_faults IS NULL THEN NULL
       ELSE CAST(CAST((CASE WHEN total_faults < 0 THEN -1 ELSE 1 END)
                      * div(abs(total_faults) * 20000 + total_records, 2 * total_records)
                      AS DECIMAL(38,0)) / 100 AS DECIMAL(27,2))
  END AS fault_rate_pct,
  maintenance_triggers
FROM (
  SELECT equipment_criticality,
         COUNT(*) AS total_records,
         SUM(CAST(fault_detected AS BIGINT)) AS total_faults,
         SUM(CAST(predictive_maintenance_trigger AS BIGINT)) AS maintenance_triggers
  FROM {{silver}}
  GROUP BY equipment_criticality
)
ORDER BY equipment_criticality ASC NULLS FIRST
"""


def register_silver_view(silver: DataFrame, name: str = SILVER_VIEW) -> None:
    """Expose Silver to SQL as a session temporary view."""
    silver.createOrReplaceTempView(name)


def criticality_report(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """SQL report per equipment_criticality: records, faults, decimal fault rate, triggers.

    Silver is also exposed as the session view ``sensor_maintenance`` for ad-hoc
    SQL; the report itself binds the DataFrame directly, so concurrent jobs in
    one session cannot see each other's view.
    """
    register_silver_view(silver)
    return spark.sql(CRITICALITY_REPORT_SPARK_SQL, silver=silver)


def criticality_report_df(silver: DataFrame) -> DataFrame:
    """The criticality report with the DataFrame API (no session view needed)."""
    return (
        silver.groupBy("equipment_criticality")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            sum_or_null("fault_detected").alias("total_faults"),
            sum_or_null("predictive_maintenance_trigger").alias("maintenance_triggers"),
        )
        .withColumn(
            "fault_rate_pct", half_up_ratio_decimal("total_faults", "total_records")
        )
        .select(
            "equipment_criticality",
            "total_records",
            "total_faults",
            "fault_rate_pct",
            "maintenance_triggers",
        )
        .orderBy(F.col("equipment_criticality").asc_nulls_first())
    )


def summary_preview(summary: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` rows of the equipment summary in key order (a top-k, not a full sort)."""
    return summary.orderBy(
        F.col("equipment_id").asc_nulls_first(),
        F.col("equipment_criticality").asc_nulls_first(),
    ).limit(n)


# --- The same results in plain SQL (DuckDB dialect) --------------------------

EQUIPMENT_SUMMARY_SQL = f"""
WITH silver AS ({_SILVER}),
g AS (
  SELECT equipment_id, equipment_criticality,
         COUNT(*) AS total_observations,
         {_q.isum('fault_detected')} AS total_faults,
         {_q.isum('predictive_maintenance_trigger')} AS maintenance_triggers,
         {_q.round2('AVG(temperature_c)')} AS avg_temperature_c,
         {_q.round2_exact_avg('vibration_ms2')} AS avg_vibration_ms2,
         {_q.round2('AVG(maintenance_cost_usd)')} AS avg_maintenance_cost_usd,
         {_q.round2('AVG(repair_time_hours)')} AS avg_repair_time_hours
  FROM silver GROUP BY equipment_id, equipment_criticality
)
SELECT equipment_id, equipment_criticality, total_observations, total_faults,
       {_q.round2('total_faults / total_observations * 100')} AS fault_rate_pct,
       maintenance_triggers, avg_temperature_c, avg_vibration_ms2,
       avg_maintenance_cost_usd, avg_repair_time_hours
FROM g ORDER BY equipment_id NULLS FIRST, equipment_criticality NULLS FIRST
"""

FAILURE_SUMMARY_SQL = f"""
WITH silver AS ({_SILVER})
SELECT failure_type, COUNT(*) AS total_records,
       {_q.isum('fault_detected')} AS total_faults,
       {_q.isum('predictive_maintenance_trigger')} AS maintenance_triggers,
       {_q.round2('AVG(temperature_c)')} AS avg_temperature_c,
       {_q.round2_exact_avg('vibration_ms2')} AS avg_vibration_ms2,
       {_q.round2('AVG(repair_time_hours)')} AS avg_repair_time_hours,
       {_q.round2('AVG(maintenance_cost_usd)')} AS avg_maintenance_cost_usd
FROM silver GROUP BY failure_type ORDER BY failure_type NULLS FIRST
"""

CRITICALITY_REPORT_SQL = f"""
WITH silver AS ({_SILVER}),
g AS (
  SELECT equipment_criticality, COUNT(*) AS total_records,
         {_q.isum('fault_detected')} AS total_faults,
         {_q.isum('predictive_maintenance_trigger')} AS maintenance_triggers
  FROM silver GROUP BY equipment_criticality
)
SELECT equipment_criticality, total_records, total_faults,
       CAST((total_faults * 20000 + total_records) // (2 * total_records) AS DOUBLE) / 100
         AS fault_rate_pct,
       maintenance_triggers
FROM g ORDER BY equipment_criticality NULLS FIRST
"""

SUMMARY_PREVIEW_SQL = f"""
SELECT * FROM ({EQUIPMENT_SUMMARY_SQL}) AS s
ORDER BY equipment_id NULLS FIRST, equipment_criticality NULLS FIRST
LIMIT 50
"""
