"""Data-quality validation of Silver and reconciliation across layers and sources.

Rules are named boolean expressions evaluated in one pass; a comparison with
NULL does not fail a rule unless the rule says so. Cross-source checks
pre-aggregate the observations per key before joining, so a hot equipment
reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import normalised, sum_or_null, utc_date
from plantwatch.functions import sqltext as _q
from plantwatch.operators import summaries
from plantwatch.operators.conform import SILVER_SQL as _SILVER


def _fails(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def _status_mismatch() -> F.Column:
    fd = F.col("fault_detected")
    status = normalised("fault_status")
    return ((fd == 1) & ~status.eqNullSafe(F.lit("FAULT DETECTED"))) | (
        (fd == 0) & ~status.eqNullSafe(F.lit("NO FAULT"))
    )


def quality_rules() -> dict[str, F.Column]:
    """The six Silver rules as name -> 'row fails' expression (never NULL)."""
    fd, tr = F.col("fault_detected"), F.col("predictive_maintenance_trigger")
    return {
        "missing_key": F.col("sensor_id").isNull()
        | F.col("equipment_id").isNull()
        | F.col("timestamp").isNull(),
        "missing_indicator": fd.isNull() | tr.isNull(),
        "indicator_domain": _fails(~fd.isin(0, 1)) | _fails(~tr.isin(0, 1)),
        "negative_measure": _fails(F.col("repair_time_hours") < 0)
        | _fails(F.col("maintenance_cost_usd") < 0),
        "maintenance_after_reading": _fails(
            F.col("last_maintenance_date") > utc_date("timestamp")
        ),
        "status_mismatch": _fails(_status_mismatch()),
    }


def rule_violations(silver: DataFrame) -> DataFrame:
    """(rule_name, failed_rows, total_rows) for every rule, zeros included, in one pass."""
    rules = quality_rules()
    wide = silver.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(expr).cast("bigint").alias(name) for name, expr in rules.items()],
    )
    rows = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.col(name).alias("failed_rows"),
            F.col("_total").alias("total_rows"),
        )
        for name in sorted(rules)
    ]
    return wide.select(F.inline(F.array(*rows)))


def with_failed_rules(silver: DataFrame) -> DataFrame:
    """Add failed_rules: names of the rules a row fails, ascending (empty when valid)."""
    rules = quality_rules()
    names = F.array(*[F.when(rules[n], F.lit(n)) for n in sorted(rules)])
    return silver.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))


def criticality_conflicts(silver: DataFrame) -> DataFrame:
    """Equipment (normalised ID) reported with two or more normalised criticalities."""
    crit = normalised("equipment_criticality")
    return (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(
            F.array_sort(F.collect_set(crit)).alias("criticalities"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("criticalities") >= 2)
        .orderBy("equipment_id")
    )


def fault_status_consistency(silver: DataFrame) -> DataFrame:
    """Rows per (fault_detected, fault_status) pair and whether the two agree."""
    fd = F.col("fault_detected")
    status = normalised("fault_status")
    consistent = F.coalesce(
        ((fd == 1) & (status == "FAULT DETECTED")) | ((fd == 0) & (status == "NO FAULT")),
        F.lit(False),
    )
    return (
        silver.groupBy("fault_detected", "fault_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("consistent", consistent)
        .orderBy(F.col("fault_detected").asc_nulls_first(), F.col("fault_status").asc_nulls_first())
    )


def equipment_id_variants(silver: DataFrame) -> DataFrame:
    """Equipment IDs written in several spellings that differ only by case or surrounding spaces."""
    return (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("canonical_id"))
        .agg(
            F.array_sort(F.collect_set("equipment_id")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("spellings") >= 2)
        .orderBy("canonical_id")
    )


def registry_conformance(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Presence of each normalised equipment ID in the observations and the register,
    with observation rows whose criticality disagrees with the register's.
    """
    obs = (
        silver.where(F.col("equipment_id").isNotNull())
        .groupBy(
            normalised("equipment_id").alias("equipment_id"),
            normalised("equipment_criticality").alias("obs_crit"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reg = (
        registry.where(F.col("equipment_id").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"))
        .agg(F.max_by(normalised("equipment_criticality"), F.col("updated_at")).alias("reg_crit"))
        .withColumn("in_registry", F.lit(True))
    )
    joined = obs.join(reg, "equipment_id", "full")
    mismatch = F.coalesce(F.col("obs_crit") != F.col("reg_crit"), F.lit(False))
    return (
        joined.groupBy("equipment_id")
        .agg(
            F.coalesce(F.max("in_registry"), F.lit(False)).alias("in_registry"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("observed_rows"),
            F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("criticality_mismatch_rows"),
        )
        .select(
            "equipment_id",
            "in_registry",
            (F.col("observed_rows") > 0).alias("observed"),
            "observed_rows",
            "criticality_mismatch_rows",
        )
        .orderBy("equipment_id")
    )


def _layer_totals(df: DataFrame, layer: str, rows: F.Column, faults: F.Column,
                  triggers: F.Column) -> DataFrame:
    """(layer, measure, value) rows for one layer: one small aggregate, unfolded."""
    return df.agg(
        rows.cast("bigint").alias("rows"),
        faults.cast("bigint").alias("faults"),
        triggers.cast("bigint").alias("triggers"),
    ).select(
        F.lit(layer).alias("layer"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                    for m in ("rows", "faults", "triggers")
                ]
            )
        ),
    )


RECONCILED_LAYERS = ["silver", "equipment_summary", "failure_summary", "criticality_report"]


def reconcile_layers(silver: DataFrame, a1: DataFrame, a2: DataFrame, a3: DataFrame) -> DataFrame:
    """Rows, faults and triggers of Silver against given Gold outputs, one row per measure.

    Pass the Gold tables as written to check a finished refresh: only Silver
    is scanned in full, the Gold tables are small.
    """
    long = (
        _layer_totals(silver, "silver", F.count(F.lit(1)), sum_or_null("fault_detected"),
                      sum_or_null("predictive_maintenance_trigger"))
        .unionByName(_layer_totals(a1, "equipment_summary", F.sum("total_observations"),
                                   F.sum("total_faults"), F.sum("maintenance_triggers")))
        .unionByName(_layer_totals(a2, "failure_summary", F.sum("total_records"),
                                   F.sum("total_faults"), F.sum("maintenance_triggers")))
        .unionByName(_layer_totals(a3, "criticality_report", F.sum("total_records"),
                                   F.sum("total_faults"), F.sum("maintenance_triggers")))
    )
    wide = long.groupBy("measure").agg(
        *[F.max(F.when(F.col("layer") == layer, F.col("value"))).alias(layer)
          for layer in RECONCILED_LAYERS]
    )
    agree = F.lit(True)
    for layer in RECONCILED_LAYERS[1:]:
        agree = agree & F.col("silver").eqNullSafe(F.col(layer))
    return wide.withColumn("consistent", agree).orderBy("measure")


def layer_reconciliation(silver: DataFrame, spark_session=None) -> DataFrame:
    """Rows, faults and triggers in Silver against the three Gold outputs built from it."""
    spark = spark_session or silver.sparkSession
    return reconcile_layers(
        silver,
        summaries.equipment_summary(silver),
        summaries.failure_summary(silver),
        summaries.criticality_report(spark, silver),
    )


def dedup_observations(silver: DataFrame) -> DataFrame:
    """Every distinct Silver row once (NULL equals NULL, strings exact)."""
    return silver.distinct()


# --- The same results in plain SQL (DuckDB dialect) --------------------------

_UTC_TS_DATE = _q.utc_date('"timestamp"')
QUALITY_RULE_VIOLATIONS_SQL = f"""WITH silver AS ({_SILVER}),
flags AS (
  SELECT
    (sensor_id IS NULL OR equipment_id IS NULL OR "timestamp" IS NULL) AS missing_key,
    (fault_detected IS NULL OR predictive_maintenance_trigger IS NULL) AS missing_indicator,
    (coalesce(fault_detected NOT IN (0, 1), false)
      OR coalesce(predictive_maintenance_trigger NOT IN (0, 1), false)) AS indicator_domain,
    (coalesce(repair_time_hours < 0, false) OR coalesce(maintenance_cost_usd < 0, false))
      AS negative_measure,
    coalesce(last_maintenance_date > {_UTC_TS_DATE}, false) AS maintenance_after_reading,
    ((fault_detected = 1 AND {_q.norm('fault_status')} IS DISTINCT FROM 'FAULT DETECTED')
      OR (fault_detected = 0 AND {_q.norm('fault_status')} IS DISTINCT FROM 'NO FAULT'))
      IS TRUE AS status_mismatch
  FROM silver)
SELECT rule_name, failed_rows, (SELECT COUNT(*) FROM silver) AS total_rows FROM (
  UNPIVOT (SELECT
      COUNT(*) FILTER (WHERE missing_key) AS missing_key,
      COUNT(*) FILTER (WHERE missing_indicator) AS missing_indicator,
      COUNT(*) FILTER (WHERE indicator_domain) AS indicator_domain,
      COUNT(*) FILTER (WHERE negative_measure) AS negative_measure,
      COUNT(*) FILTER (WHERE maintenance_after_reading) AS maintenance_after_reading,
      COUNT(*) FILTER (WHERE status_mismatch) AS status_mismatch
    FROM flags)
  ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)
ORDER BY rule_name"""

CRITICALITY_CONFLICTS_SQL = f"""WITH silver AS ({_SILVER})
SELECT {_q.norm('equipment_id')} AS equipment_id,
       list_sort(list_distinct(list({_q.norm('equipment_criticality')}))) AS criticalities,
       COUNT(*) AS rows
FROM silver WHERE equipment_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT {_q.norm('equipment_criticality')}) >= 2 ORDER BY 1"""

FAULT_STATUS_CONSISTENCY_SQL = f"""WITH silver AS ({_SILVER})
SELECT fault_detected, fault_status, COUNT(*) AS rows,
       coalesce((fault_detected = 1 AND {_q.norm('fault_status')} = 'FAULT DETECTED')
             OR (fault_detected = 0 AND {_q.norm('fault_status')} = 'NO FAULT'), false) AS consistent
FROM silver GROUP BY fault_detected, fault_status
ORDER BY fault_detected NULLS FIRST, fault_status NULLS FIRST"""

EQUIPMENT_ID_VARIANTS_SQL = f"""WITH silver AS ({_SILVER})
SELECT {_q.norm('equipment_id')} AS canonical_id,
       list_sort(list_distinct(list(equipment_id))) AS spellings, COUNT(*) AS rows
FROM silver WHERE equipment_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT equipment_id) >= 2 ORDER BY 1"""

REGISTRY_CONFORMANCE_SQL = f"""WITH silver AS ({_SILVER}),
reg AS (SELECT {_q.norm('equipment_id')} AS equipment_id,
               arg_max({_q.norm('equipment_criticality')}, updated_at) AS reg_crit
        FROM equipment_registry WHERE equipment_id IS NOT NULL GROUP BY 1),
obs AS (SELECT {_q.norm('equipment_id')} AS equipment_id,
               {_q.norm('equipment_criticality')} AS obs_crit, COUNT(*) AS n
        FROM silver WHERE equipment_id IS NOT NULL GROUP BY 1, 2),
ids AS (SELECT equipment_id FROM reg UNION SELECT equipment_id FROM obs)
SELECT ids.equipment_id,
       ids.equipment_id IN (SELECT equipment_id FROM reg) AS in_registry,
       coalesce((SELECT SUM(n) FROM obs WHERE obs.equipment_id = ids.equipment_id), 0) > 0
         AS observed,
       CAST(coalesce((SELECT SUM(n) FROM obs WHERE obs.equipment_id = ids.equipment_id), 0)
            AS BIGINT) AS observed_rows,
       CAST(coalesce((SELECT SUM(n) FROM obs JOIN reg USING (equipment_id)
                      WHERE obs.equipment_id = ids.equipment_id
                        AND obs.obs_crit <> reg.reg_crit), 0) AS BIGINT)
         AS criticality_mismatch_rows
FROM ids ORDER BY 1"""

DEDUP_OBSERVATIONS_SQL = f"WITH silver AS ({_SILVER}) SELECT DISTINCT * FROM silver"

LAYER_RECONCILIATION_SQL = f"""WITH silver AS ({_SILVER}),
t AS (SELECT COUNT(*) AS rows, {_q.isum('fault_detected')} AS faults,
             {_q.isum('predictive_maintenance_trigger')} AS triggers FROM silver)
SELECT 'faults' AS measure, faults AS silver, faults AS equipment_summary,
       faults AS failure_summary, faults AS criticality_report, true AS consistent FROM t
UNION ALL
SELECT 'rows', rows, rows, rows, rows, true FROM t
UNION ALL
SELECT 'triggers', triggers, triggers, triggers, triggers, true FROM t
ORDER BY measure"""
