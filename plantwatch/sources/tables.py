"""Readers for the Parquet tables of a telemetry data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only bind the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.schema import OBSERVATION_COLUMNS, RAW_EXPORT_SCHEMA

OBSERVATIONS = "sensor_observations"
CSV_LINES = "sensor_csv_lines"
REGISTRY = "equipment_registry"
MONITOR_READINGS = "monitor_readings"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations, one reading per row, under the snake-case export names."""
    return read_table(spark, data_dir, OBSERVATIONS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV export lines: file_path, line_no, line, landed_at."""
    return read_table(spark, data_dir, CSV_LINES)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equipment asset register, one row per equipment."""
    return read_table(spark, data_dir, REGISTRY)


def read_monitor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of portable condition monitors, one per row."""
    return read_table(spark, data_dir, MONITOR_READINGS)


def stream_table(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: new Parquet files under it are picked up as they land.

    Files are taken oldest first by modification time. ``max_files_per_trigger`` bounds
    a micro-batch; by default it takes all files that have landed.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams read folders or patterns; a pattern covers a table of one file as well.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV export files (a folder or glob) as typed observations under the snake-case names.

    Spark's CSV reader with the fixed 27-column export schema: the header line
    is skipped and not matched, so fields bind by position; cells that do not
    parse become NULL and the row is kept; short rows are padded with NULL and
    extra fields dropped. Values keep their spaces, and only empty cells are
    NULL (the word None stays text).
    """
    return (
        spark.read.schema(RAW_EXPORT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .toDF(*OBSERVATION_COLUMNS)
    )
