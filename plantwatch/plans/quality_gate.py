"""Quality gate: write valid Silver rows and quarantined rows to separate partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.operators.quality import with_failed_rules


def write_quarantine_split(silver: DataFrame, path: str) -> T.StructType:
    """Tag every Silver row once and write it under ``is_valid=true`` or ``is_valid=false``.

    The input is read and evaluated once; valid rows carry an empty
    failed_rules list. Returns the written schema for reading back.
    """
    tagged = with_failed_rules(silver).withColumn("is_valid", F.size("failed_rules") == 0)
    tagged.write.mode("overwrite").partitionBy("is_valid").parquet(path)
    return tagged.schema


def read_gate(spark: SparkSession, path: str, schema: T.StructType, valid: bool) -> DataFrame:
    """Valid rows (Silver columns) or quarantined rows (Silver columns plus failed_rules)."""
    rows = spark.read.schema(schema).parquet(path).where(F.col("is_valid") == F.lit(valid))
    cols = [c for c in schema.fieldNames() if c != "is_valid"]
    if valid:
        cols.remove("failed_rules")
    return rows.select(*cols)
