"""Fleet breakdowns over Silver: rankings, rates by dimension, rollups, grids, correlations.

All of them are single-pass hash aggregates (partial aggregation before the
shuffle absorbs hot keys); rankings avoid one-task-per-group windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import normalised, round2, sum_or_null
from plantwatch.functions import sqltext as _q
from plantwatch.operators.conform import SILVER_SQL as _SILVER
from plantwatch.operators.quantiles import counted_values, quantile
from plantwatch.operators.ranking import dense_rank_within
from plantwatch.operators.summaries import EQUIPMENT_SUMMARY_SQL
from plantwatch.schema import NUMERIC_MEASURES

# Failure types the reports publish, in the order the pivot shows them.
PUBLISHED_FAILURE_TYPES = ["Overload", "Overheating", "None"]


def _rate(faults: str, rows: str) -> F.Column:
    return round2(F.col(faults) / F.col(rows) * 100)


def maintenance_cost_rank(a1: DataFrame) -> DataFrame:
    """Dense rank of equipment by average maintenance cost (highest 1) within each criticality."""
    rows = a1.select("equipment_id", "equipment_criticality", "avg_maintenance_cost_usd").where(
        F.col("avg_maintenance_cost_usd").isNotNull()
    )
    return dense_rank_within(
        rows, "equipment_criticality", "avg_maintenance_cost_usd", "cost_rank"
    ).orderBy(
        F.col("equipment_criticality").asc_nulls_first(), "cost_rank", "equipment_id"
    )


def top_fault_equipment(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` equipment (normalised IDs) with most readings where fault_detected = 1."""
    per_eq = (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("fault_detected") == 1).cast("bigint").alias("faults"),
        )
    )
    top = per_eq.orderBy(F.col("faults").desc(), F.col("equipment_id").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("faults").desc(), F.col("equipment_id").asc()))
        .cast("int")
        .alias("fault_rank"),
        "equipment_id",
        "faults",
        "readings",
        _rate("faults", "readings").alias("fault_rate_pct"),
    )


def fault_rate_by_external_factor(silver: DataFrame) -> DataFrame:
    """Rows, faults and fault rate per external factor; a reading counts once per listed factor."""
    pieces = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("external_factors"), ",", -1), lambda p: normalised(p)),
            lambda p: p != "",
        )
    )
    factors = F.when(F.col("external_factors").isNull(), F.array(F.lit(None).cast("string"))).otherwise(pieces)
    return (
        silver.select(F.explode(factors).alias("factor"), "fault_detected")
        .groupBy("factor")
        .agg(F.count(F.lit(1)).alias("rows"), sum_or_null("fault_detected").alias("faults"))
        .withColumn("fault_rate_pct", _rate("faults", "rows"))
        .orderBy(F.col("factor").asc_nulls_first())
    )


def fault_rate_by_operational_status(silver: DataFrame) -> DataFrame:
    """Rows, faults, triggers and fault rate per operational status as stored."""
    return (
        silver.groupBy("operational_status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_or_null("fault_detected").alias("faults"),
            sum_or_null("predictive_maintenance_trigger").alias("triggers"),
        )
        .withColumn("fault_rate_pct", _rate("faults", "rows"))
        .orderBy(F.col("operational_status").asc_nulls_first())
    )


def fault_totals_rollup(silver: DataFrame) -> DataFrame:
    """Rows, faults and triggers by criticality and failure type, with subtotals and a grand total.

    grouping_level 0 is a (criticality, failure type) cell, 1 a criticality
    subtotal and 2 the grand total; a NULL key at level 0 is a stored NULL.
    """
    return (
        silver.rollup("equipment_criticality", "failure_type")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("rows"),
            sum_or_null("fault_detected").alias("faults"),
            sum_or_null("predictive_maintenance_trigger").alias("triggers"),
        )
        .select(
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("grouping_level"),
            "equipment_criticality",
            "failure_type",
            "rows",
            "faults",
            "triggers",
        )
        .orderBy(
            "grouping_level",
            F.col("equipment_criticality").asc_nulls_first(),
            F.col("failure_type").asc_nulls_first(),
        )
    )


def criticality_failure_pivot(silver: DataFrame) -> DataFrame:
    """Rows per criticality with one column per published failure type and one for the rest."""
    ft = F.col("failure_type")
    counts = [
        F.count_if(ft == t).cast("bigint").alias(f"{t.lower()}_rows")
        for t in PUBLISHED_FAILURE_TYPES
    ]
    out = silver.groupBy("equipment_criticality").agg(
        F.count(F.lit(1)).alias("_rows"), *counts
    )
    named = [f"{t.lower()}_rows" for t in PUBLISHED_FAILURE_TYPES]
    other = F.col("_rows")
    for c in named:
        other = other - F.col(c)
    return out.select(
        "equipment_criticality", *named, other.alias("other_rows")
    ).orderBy(F.col("equipment_criticality").asc_nulls_first())


def fault_density_by_location(silver: DataFrame, cell: int = 50) -> DataFrame:
    """Rows, faults and distinct equipment per ``cell`` x ``cell`` square of the site grid."""
    return (
        silver.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy(
            F.floor(F.col("x") / cell).cast("int").alias("cell_x"),
            F.floor(F.col("y") / cell).cast("int").alias("cell_y"),
        )
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_or_null("fault_detected").alias("faults"),
            F.count_distinct(normalised("equipment_id")).alias("equipment"),
        )
        .orderBy("cell_x", "cell_y")
    )


def sensor_correlation_matrix(silver: DataFrame, columns: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Pearson correlation and pair count for every pair of measures, in one pass.

    Each row is unfolded into one (pair, x, y) row per pair inside the scan
    stage and aggregated per pair, so the shuffle carries one partial
    aggregate per pair and partition.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    long = silver.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("col_a"),
                        F.lit(b).alias("col_b"),
                        F.lit(i).alias("pair"),
                        F.col(a).cast("double").alias("x"),
                        F.col(b).cast("double").alias("y"),
                    )
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        )
    )
    r = F.corr("x", "y")
    return (
        long.groupBy("pair", "col_a", "col_b")
        .agg(
            F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).cast("bigint").alias("pairs"),
            F.when(F.isnan(r), None).otherwise(r).alias("correlation"),
        )
        .orderBy("pair")
        .select("col_a", "col_b", "pairs", "correlation")
    )


def temperature_difference_summary(silver: DataFrame) -> DataFrame:
    """Per equipment: readings, measured differences and their mean, minimum and maximum."""
    d = F.col("temperature_difference_c")
    return (
        silver.groupBy("equipment_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(d).alias("measured"),
            round2(F.avg(d)).alias("avg_difference_c"),
            F.min(d).alias("min_difference_c"),
            F.max(d).alias("max_difference_c"),
        )
        .orderBy(F.col("equipment_id").asc_nulls_first())
    )


def approx_distinct_sensors_per_equipment(silver: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct sensors per normalised equipment with mergeable HLL sketches.

    Sketches are built map-side and merged after the shuffle, so a hot equipment
    costs one small sketch per partition; small counts come out exact.
    """
    return (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("sensor_id"), lg_config_k)).alias("approx_sensors"))
        .orderBy("equipment_id")
    )


def approx_vibration_quantiles(silver: DataFrame) -> DataFrame:
    """Readings, median, 90th and 99th percentile of vibration per failure type (actual values)."""
    found = counted_values(silver, "failure_type", "vibration_ms2").groupBy("failure_type").agg(
        *(quantile("vibration_ms2", p).alias(f"p{p}") for p in (50, 90, 99))
    )
    types = silver.groupBy(F.col("failure_type").alias("type")).agg(F.count("vibration_ms2").alias("readings"))
    return (
        types.join(found, F.col("type").eqNullSafe(F.col("failure_type")), "left")
        .select(F.col("type").alias("failure_type"), "readings", "p50", "p90", "p99")
        .orderBy(F.col("failure_type").asc_nulls_first())
    )


# --- The same results in plain SQL (DuckDB dialect) --------------------------

MAINTENANCE_COST_RANK_SQL = f"""WITH a1 AS ({EQUIPMENT_SUMMARY_SQL})
SELECT equipment_id, equipment_criticality, avg_maintenance_cost_usd,
       CAST(DENSE_RANK() OVER (PARTITION BY equipment_criticality
                               ORDER BY avg_maintenance_cost_usd DESC) AS INTEGER) AS cost_rank
FROM a1 WHERE avg_maintenance_cost_usd IS NOT NULL"""

TOP_FAULT_EQUIPMENT_SQL = f"""WITH silver AS ({_SILVER}),
e AS (SELECT {_q.norm('equipment_id')} AS equipment_id, COUNT(*) AS readings,
             CAST(COUNT(*) FILTER (WHERE fault_detected = 1) AS BIGINT) AS faults
      FROM silver WHERE equipment_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY faults DESC, equipment_id) AS INTEGER) AS fault_rank,
       equipment_id, faults, readings, {_q.round2('faults / readings * 100')} AS fault_rate_pct
FROM e ORDER BY faults DESC, equipment_id LIMIT 10"""

FAULT_RATE_BY_EXTERNAL_FACTOR_SQL = f"""WITH silver AS ({_SILVER}),
f AS (
  SELECT NULL AS factor, fault_detected FROM silver WHERE external_factors IS NULL
  UNION ALL
  SELECT unnest(factors) AS factor, fault_detected FROM (
    SELECT list_distinct(list_filter(
             list_transform(string_split(external_factors, ','), lambda p: {_q.norm('p')}),
             lambda p: p <> '')) AS factors, fault_detected
    FROM silver WHERE external_factors IS NOT NULL))
SELECT factor, COUNT(*) AS rows, {_q.isum('fault_detected')} AS faults,
       {_q.round2('SUM(fault_detected) / COUNT(*) * 100')} AS fault_rate_pct
FROM f GROUP BY factor ORDER BY factor NULLS FIRST"""

FAULT_RATE_BY_OPERATIONAL_STATUS_SQL = f"""WITH silver AS ({_SILVER})
SELECT operational_status, COUNT(*) AS rows, {_q.isum('fault_detected')} AS faults,
       {_q.isum('predictive_maintenance_trigger')} AS triggers,
       {_q.round2('SUM(fault_detected) / COUNT(*) * 100')} AS fault_rate_pct
FROM silver GROUP BY operational_status ORDER BY operational_status NULLS FIRST"""

FAULT_TOTALS_ROLLUP_SQL = f"""WITH silver AS ({_SILVER})
SELECT CAST(CASE GROUPING(equipment_criticality, failure_type) WHEN 0 THEN 0 WHEN 1 THEN 1
            ELSE 2 END AS INTEGER) AS grouping_level,
       equipment_criticality, failure_type, COUNT(*) AS rows,
       {_q.isum('fault_detected')} AS faults, {_q.isum('predictive_maintenance_trigger')} AS triggers
FROM silver GROUP BY ROLLUP (equipment_criticality, failure_type)
ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST"""

CRITICALITY_FAILURE_PIVOT_SQL = f"""WITH silver AS ({_SILVER})
SELECT equipment_criticality,
       COUNT(*) FILTER (WHERE failure_type = 'Overload') AS overload_rows,
       COUNT(*) FILTER (WHERE failure_type = 'Overheating') AS overheating_rows,
       COUNT(*) FILTER (WHERE failure_type = 'None') AS none_rows,
       COUNT(*) FILTER (WHERE failure_type IS NULL
                        OR failure_type NOT IN ('Overload', 'Overheating', 'None')) AS other_rows
FROM silver GROUP BY equipment_criticality ORDER BY equipment_criticality NULLS FIRST"""

FAULT_DENSITY_BY_LOCATION_SQL = f"""WITH silver AS ({_SILVER})
SELECT CAST(floor(x / 50) AS INTEGER) AS cell_x, CAST(floor(y / 50) AS INTEGER) AS cell_y,
       COUNT(*) AS rows, {_q.isum('fault_detected')} AS faults,
       COUNT(DISTINCT {_q.norm('equipment_id')}) AS equipment
FROM silver WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

SENSOR_CORRELATION_MATRIX_SQL = f"WITH silver AS ({_SILVER})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs,
       CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS correlation
FROM silver"""
    for i, a in enumerate(NUMERIC_MEASURES)
    for b in NUMERIC_MEASURES[i + 1:]
)

TEMPERATURE_DIFFERENCE_SUMMARY_SQL = f"""WITH silver AS ({_SILVER})
SELECT equipment_id, COUNT(*) AS readings, COUNT(temperature_difference_c) AS measured,
       {_q.round2('AVG(temperature_difference_c)')} AS avg_difference_c,
       MIN(temperature_difference_c) AS min_difference_c,
       MAX(temperature_difference_c) AS max_difference_c
FROM silver GROUP BY equipment_id ORDER BY equipment_id NULLS FIRST"""
