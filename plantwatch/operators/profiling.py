"""Profiling of any flat DataFrame: samples, schema, counts, cardinalities, distributions.

Every profile is a single aggregate over one scan. Value counts use the generic
``frequencies`` (a hash aggregate, so repeated values are combined map-side
before the shuffle); wide profiles unpivot first and aggregate once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators.conform import SILVER_SQL as _SILVER
from plantwatch.operators.quantiles import counted_values, quantile
from plantwatch.schema import CATEGORICAL_COLUMNS, NUMERIC_MEASURES, OBSERVATION_COLUMNS


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows ordered by every column in table order, ascending, NULL first.

    Sorting on all columns makes the sample repeatable; Spark plans it as a
    top-k (TakeOrderedAndProject), not a full sort.
    """
    return df.orderBy(*[_c(c).asc_nulls_first() for c in df.columns]).limit(n)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, name, data_type, nullable) for each column, position from 1."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, name string, data_type string, nullable boolean"
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty input partition, to show how evenly the scan is split."""
    return (
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("partition_id")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: for every column, how many rows hold NULL (0 on empty input)."""
    return df.agg(
        *[F.count_if(_c(c).isNull()).cast("bigint").alias(c) for c in df.columns]
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Total rows, distinct whole rows (NULL equals NULL) and their difference."""
    per_row = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def _distinct_with_null(name: str) -> F.Column:
    return F.count_distinct(_c(name)) + F.max(_c(name).isNull().cast("int")).cast("bigint")


def id_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct sensor and equipment IDs; NULL counts as one value if present."""
    return df.agg(
        F.coalesce(_distinct_with_null("sensor_id"), F.lit(0)).cast("bigint").alias("distinct_sensors"),
        F.coalesce(_distinct_with_null("equipment_id"), F.lit(0)).cast("bigint").alias("distinct_equipment"),
    )


def frequencies(df: DataFrame, *keys: str, sort: bool = True) -> DataFrame:
    """Rows per observed combination of ``keys`` (values exact, NULL a value) as ``count``.

    Works even if the input has its own column called ``count``: only the keys
    are kept before counting.
    """
    out = df.select(*[_c(k) for k in keys]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count")
    )
    if sort:
        out = out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return out


def numeric_summary(silver: DataFrame, columns: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Typed count, mean, sample stddev, min, quartiles and max per column, in the order of ``columns``.

    Quartiles are actual values of the column (the median of 1,2,3,4 is 2).
    """
    values = silver.select(
        F.explode(F.array(*(F.struct(F.lit(i).alias("place"), _c(c).cast("double").alias("value")) for i, c in enumerate(columns)))).alias("cell")
    ).select("cell.*")
    x, n = F.col("value"), F.col("n")
    found = counted_values(values, "place", "value").groupBy("place").agg(
        F.sum("n").alias("count"),
        F.first("mean").alias("mean"),
        F.when(F.sum("n") > 1, F.sqrt(F.sum(n * (x - F.col("mean")) ** 2) / (F.sum("n") - 1))).alias("stddev"),
        F.min(x).alias("min"),
        *(quantile("value", p).alias(f"p{p}") for p in (25, 50, 75)),
        F.max(x).alias("max"),
    )
    every = silver.sparkSession.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    return every.join(found, "place", "left").orderBy("place").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def categorical_profile(silver: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Long table of value counts for several columns: (column_name, value, count).

    One unpivot and one aggregate; partial aggregation runs right after the
    unpivot, so only distinct values per partition are shuffled.
    """
    long = silver.select(*[_c(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(
            F.col("column_name").asc(),
            F.col("count").desc(),
            F.col("value").asc_nulls_first(),
        )
    )


# --- The same results in plain SQL (DuckDB dialect) --------------------------

_ALL = ", ".join(f'"{c}"' for c in OBSERVATION_COLUMNS)

SAMPLE_ROWS_SQL = (
    "SELECT * FROM sensor_observations ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in OBSERVATION_COLUMNS)
    + " LIMIT 10"
)

ROW_COUNT_SQL = "SELECT COUNT(*) AS total_rows FROM sensor_observations"

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f'CAST(COUNT(*) - COUNT("{c}") AS BIGINT) AS "{c}"' for c in OBSERVATION_COLUMNS
) + " FROM sensor_observations"

DUPLICATE_ROWS_SQL = f"""
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows FROM (
  SELECT (SELECT COUNT(*) FROM sensor_observations) AS total_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT {_ALL} FROM sensor_observations)) AS distinct_rows)
"""

ID_CARDINALITY_SQL = """
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT sensor_id FROM sensor_observations)) AS distinct_sensors,
       (SELECT COUNT(*) FROM (SELECT DISTINCT equipment_id FROM sensor_observations)) AS distinct_equipment
"""


def frequencies_sql(*keys: str, sort: bool = True, source: str = "sensor_observations") -> str:
    cols = ", ".join(f'"{k}"' for k in keys)
    order = (" ORDER BY " + ", ".join(f'"{k}" NULLS FIRST' for k in keys)) if sort else ""
    return f'SELECT {cols}, COUNT(*) AS "count" FROM {source} GROUP BY {cols}{order}'


CATEGORICAL_PROFILE_SQL = f"WITH silver AS ({_SILVER}), long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM silver"
    for c in CATEGORICAL_COLUMNS
) + """)
SELECT column_name, value, COUNT(*) AS count FROM long GROUP BY column_name, value
ORDER BY column_name, count DESC, value NULLS FIRST"""

