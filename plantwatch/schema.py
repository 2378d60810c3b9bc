"""Column model of the equipment telemetry data.

One table drives every schema in the library: the raw CSV export header, the
typed observation table (snake-case export names) and the Silver names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of the CSV export, in file order:
# (export header name, typed table name, Spark type).
EXPORT_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("Sensor_ID", "sensor_id", T.StringType()),
    ("Timestamp", "timestamp", T.TimestampType()),
    ("Voltage (V)", "voltage_v", T.IntegerType()),
    ("Current (A)", "current_a", T.DoubleType()),
    ("Temperature (°C)", "temperature_c", T.IntegerType()),
    ("Power (W)", "power_w", T.DoubleType()),
    ("Humidity (%)", "humidity_pct", T.IntegerType()),
    ("Vibration (m/s²)", "vibration_ms2", T.DoubleType()),
    ("Equipment_ID", "equipment_id", T.StringType()),
    ("Operational Status", "operational_status", T.StringType()),
    ("Fault Status", "fault_status", T.StringType()),
    ("Failure Type", "failure_type", T.StringType()),
    ("Last Maintenance Date", "last_maintenance_date", T.DateType()),
    ("Maintenance Type", "maintenance_type", T.StringType()),
    ("Failure History", "failure_history", T.StringType()),
    ("Repair Time (hrs)", "repair_time_hrs", T.IntegerType()),
    ("Maintenance Costs (USD)", "maintenance_costs_usd", T.IntegerType()),
    ("Ambient Temperature (°C)", "ambient_temperature_c", T.IntegerType()),
    ("Ambient Humidity (%)", "ambient_humidity_pct", T.IntegerType()),
    ("External Factors", "external_factors", T.StringType()),
    ("X", "x", T.IntegerType()),
    ("Y", "y", T.IntegerType()),
    ("Z", "z", T.IntegerType()),
    ("Equipment Relationship", "equipment_relationship", T.StringType()),
    ("Equipment Criticality", "equipment_criticality", T.StringType()),
    ("Fault Detected", "fault_detected", T.IntegerType()),
    ("Predictive Maintenance Trigger", "predictive_maintenance_trigger", T.IntegerType()),
]

EXPORT_HEADER: list[str] = [c[0] for c in EXPORT_COLUMNS]
OBSERVATION_COLUMNS: list[str] = [c[1] for c in EXPORT_COLUMNS]

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for _, name, dtype in EXPORT_COLUMNS]
)
RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(header, dtype, True) for header, _, dtype in EXPORT_COLUMNS]
)

# Columns Silver appends after the 27 renamed ones.
DERIVED_SILVER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("fault_flag", T.StringType()),
    ("maintenance_trigger_flag", T.StringType()),
    ("temperature_difference_c", T.IntegerType()),
]

# Numeric Silver measures profiled by the summary statistics and correlations.
NUMERIC_MEASURES: list[str] = [
    "voltage_v",
    "current_a",
    "temperature_c",
    "power_w",
    "humidity_pct",
    "vibration_ms2",
    "repair_time_hours",
    "maintenance_cost_usd",
]

# Categorical Silver columns profiled by value counts.
CATEGORICAL_COLUMNS: list[str] = [
    "operational_status",
    "fault_status",
    "failure_type",
    "maintenance_type",
    "failure_history",
    "external_factors",
    "equipment_relationship",
    "equipment_criticality",
]

# Sensor measurements a fault model may learn from (labels and their proxies excluded).
MODEL_FEATURES: list[str] = [
    "voltage_v",
    "current_a",
    "temperature_c",
    "power_w",
    "humidity_pct",
    "vibration_ms2",
    "ambient_temperature_c",
    "ambient_humidity_pct",
]
