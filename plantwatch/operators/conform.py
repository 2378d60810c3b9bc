"""Silver layer: normalised column names and the three derived columns.

The rename is a single ``toDF`` so that Catalyst sees one projection, and the
derived columns are one ``withColumns``; the step never filters, trims or
de-duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Character rewrites applied to every lower-cased column name, in this order.
NAME_REPLACEMENTS: list[tuple[str, str]] = [
    (" ", "_"),
    ("(", ""),
    (")", ""),
    ("%", "pct"),
    ("°", ""),
    ("²", "2"),
]

# Names fixed up after the character rewrites.
NAME_OVERRIDES: dict[str, str] = {
    "vibration_m/s2": "vibration_ms2",
    "repair_time_hrs": "repair_time_hours",
    "maintenance_costs_usd": "maintenance_cost_usd",
}


class ColumnNameCollision(ValueError):
    """Two input columns would get the same Silver name."""


def silver_name(raw_name: str) -> str:
    """Silver name of one column: lower-case, rewrite characters, apply the overrides.

    Every character not rewritten, ``/`` included, is kept: ``Flow (m/s)`` gives
    ``flow_m/s``.
    """
    name = raw_name.lower()
    for old, new in NAME_REPLACEMENTS:
        name = name.replace(old, new)
    return NAME_OVERRIDES.get(name, name)


def silver_names(raw_names: list[str]) -> list[str]:
    """Silver names for a list of columns; raises if two of them collide."""
    seen: dict[str, str] = {}
    out = []
    for raw in raw_names:
        new = silver_name(raw)
        if new in seen:
            raise ColumnNameCollision(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}"
            )
        seen[new] = raw
        out.append(new)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of any DataFrame to its Silver name in one projection."""
    return df.toDF(*silver_names(df.columns))


def column_name_map(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, raw_name, silver_name) for each column of ``df``, 1-based."""
    rows = [
        (i + 1, raw, new)
        for i, (raw, new) in enumerate(zip(df.columns, silver_names(df.columns)))
    ]
    return spark.createDataFrame(
        rows, "position int, raw_name string, silver_name string"
    )


def add_silver_columns(df: DataFrame) -> DataFrame:
    """Append fault_flag, maintenance_trigger_flag and temperature_difference_c.

    A flag is 'Yes' only for an indicator equal to 1; NULL, 0 and 2 give 'No'.
    The difference is signed and NULL when either temperature is NULL.
    """
    return df.withColumns(
        {
            "fault_flag": F.when(F.col("fault_detected") == 1, "Yes").otherwise("No"),
            "maintenance_trigger_flag": F.when(
                F.col("predictive_maintenance_trigger") == 1, "Yes"
            ).otherwise("No"),
            "temperature_difference_c": F.col("temperature_c")
            - F.col("ambient_temperature_c"),
        }
    )


def silver_table(raw: DataFrame) -> DataFrame:
    """Raw observations (export names or their snake-case form) to the 30-column Silver table."""
    return add_silver_columns(normalize_column_names(raw))


# Silver in plain SQL over the typed observations table (DuckDB dialect).
SILVER_SQL = """
SELECT sensor_id, "timestamp", voltage_v, current_a, temperature_c, power_w,
       humidity_pct, vibration_ms2, equipment_id, operational_status, fault_status,
       failure_type, last_maintenance_date, maintenance_type, failure_history,
       repair_time_hrs AS repair_time_hours, maintenance_costs_usd AS maintenance_cost_usd,
       ambient_temperature_c, ambient_humidity_pct, external_factors, x, y, z,
       equipment_relationship, equipment_criticality, fault_detected,
       predictive_maintenance_trigger,
       CASE WHEN fault_detected = 1 THEN 'Yes' ELSE 'No' END AS fault_flag,
       CASE WHEN predictive_maintenance_trigger = 1 THEN 'Yes' ELSE 'No' END
         AS maintenance_trigger_flag,
       temperature_c - ambient_temperature_c AS temperature_difference_c
FROM sensor_observations
"""
