"""Dashboard figures computed from the Gold summaries.

The KPI cards, slicer and charts of the operations dashboard as Spark queries
over the equipment summary (A1) or the failure summary (A2). Means of values
that are already rounded to two places are taken exactly, in integer
hundredths, so they do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import mean_of_hundredths, round2
from plantwatch.functions import sqltext as _q
from plantwatch.operators.summaries import EQUIPMENT_SUMMARY_SQL, FAILURE_SUMMARY_SQL
from plantwatch.plans.workspace import materialize


def _total_faults() -> F.Column:
    return F.sum("total_faults").cast("bigint").alias("total_faults")


def _total_triggers() -> F.Column:
    return F.sum("maintenance_triggers").cast("bigint").alias("maintenance_triggers")


def _avg_rate() -> F.Column:
    return mean_of_hundredths("fault_rate_pct").alias("avg_fault_rate_pct")


def _pooled_rate() -> F.Column:
    return round2(F.sum("total_faults") / F.sum("total_observations") * 100).alias(
        "pooled_fault_rate_pct"
    )


def _avg_cost() -> F.Column:
    return mean_of_hundredths("avg_maintenance_cost_usd").alias("avg_maintenance_cost_usd")


def kpi_total_faults(a1: DataFrame) -> DataFrame:
    """Fleet fault total: the sum of the per-equipment totals."""
    return a1.agg(_total_faults())


def kpi_maintenance_triggers(a1: DataFrame) -> DataFrame:
    """Fleet predictive-maintenance trigger total."""
    return a1.agg(_total_triggers())


def kpi_average_fault_rate(a1: DataFrame) -> DataFrame:
    """Mean of per-equipment fault rates, and the pooled rate beside it."""
    return a1.agg(_avg_rate(), _pooled_rate())


def kpi_average_maintenance_cost(a1: DataFrame) -> DataFrame:
    """Mean of the per-equipment average maintenance costs."""
    return a1.agg(_avg_cost())


def slice_by_criticality(a1: DataFrame, values: Sequence[str] | None) -> DataFrame:
    """Keep equipment rows whose criticality is one of ``values`` (exact text).

    No selection keeps every row, as a dashboard slicer with nothing picked does.
    """
    if not values:
        return a1
    return a1.where(F.col("equipment_criticality").isin(list(values)))


def criticality_slice(a1: DataFrame, values: Sequence[str] | None = ("High",)) -> DataFrame:
    """The four fleet KPIs on the equipment rows of the chosen criticalities."""
    return slice_by_criticality(a1, values).agg(
        _total_faults(), _total_triggers(), _avg_rate(), _pooled_rate(), _avg_cost()
    )


def faults_by_equipment(a1: DataFrame) -> DataFrame:
    """Faults per equipment over all its criticalities, highest first."""
    return (
        a1.groupBy("equipment_id")
        .agg(F.sum("total_faults").cast("bigint").alias("faults"))
        .orderBy(F.col("faults").desc_nulls_last(), F.col("equipment_id").asc_nulls_first())
    )


def failure_type_distribution(a2: DataFrame) -> DataFrame:
    """Records per failure type and its percentage share of all records.

    The grand total is a scalar subquery, so no join or single-partition window
    is needed.
    """
    total = a2.agg(F.sum("total_records")).scalar()
    return a2.select(
        "failure_type",
        "total_records",
        round2(F.col("total_records") * 100 / total).alias("share_pct"),
    ).orderBy(F.col("failure_type").asc_nulls_first())


def cost_by_criticality(a1: DataFrame) -> DataFrame:
    """Equipment rows and mean per-equipment maintenance cost per criticality."""
    return (
        a1.groupBy("equipment_criticality")
        .agg(F.count(F.lit(1)).alias("equipment_rows"), _avg_cost())
        .orderBy(F.col("equipment_criticality").asc_nulls_first())
    )


def overview_page(a1: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """The overview page's KPI cards and equipment charts under its slicer, one row per figure and item.

    KPIs have no item; the charts have one per equipment and per criticality. All figures
    are those of the functions above, on the equipment rows of the chosen ``values``.
    """
    # Written once, so that the page's parts don't each aggregate the observations.
    chosen = materialize(slice_by_criticality(a1, values), "overview_equipment")

    def figures(rows: DataFrame, item: F.Column, named: dict[str, str]) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("figure"), item.cast("string").alias("item"), F.col(c).cast("double").alias("value")) for n, c in named.items()]
        return rows.select(F.inline(F.array(*cells)))

    kpis = {
        "total_faults": "total_faults",
        "maintenance_triggers": "maintenance_triggers",
        "average_fault_rate": "avg_fault_rate_pct",
        "average_maintenance_cost": "avg_maintenance_cost_usd",
    }
    return (
        figures(criticality_slice(chosen, None), F.lit(None), kpis)
        .union(figures(faults_by_equipment(chosen), F.col("equipment_id"), {"faults_by_equipment": "faults"}))
        .union(figures(cost_by_criticality(chosen), F.col("equipment_criticality"), {"cost_by_criticality": "avg_maintenance_cost_usd"}))
    )


def failure_measure(a2: DataFrame, measure: str) -> DataFrame:
    """One measure of the failure summary per failure type, sorted by type."""
    return a2.select("failure_type", measure).orderBy(F.col("failure_type").asc_nulls_first())


# --- The same results in plain SQL (DuckDB dialect) --------------------------

_A1 = f"a1 AS ({EQUIPMENT_SUMMARY_SQL})"
_A2 = f"a2 AS ({FAILURE_SUMMARY_SQL})"

KPI_TOTAL_FAULTS_SQL = f"WITH {_A1} SELECT {_q.isum('total_faults')} AS total_faults FROM a1"
KPI_MAINTENANCE_TRIGGERS_SQL = (
    f"WITH {_A1} SELECT {_q.isum('maintenance_triggers')} AS maintenance_triggers FROM a1"
)
_POOLED = _q.round2("SUM(total_faults) / SUM(total_observations) * 100")
KPI_AVERAGE_FAULT_RATE_SQL = f"""WITH {_A1}
SELECT {_q.mean_of_hundredths('fault_rate_pct')} AS avg_fault_rate_pct,
       {_POOLED} AS pooled_fault_rate_pct FROM a1"""
KPI_AVERAGE_MAINTENANCE_COST_SQL = f"""WITH {_A1}
SELECT {_q.mean_of_hundredths('avg_maintenance_cost_usd')} AS avg_maintenance_cost_usd FROM a1"""
CRITICALITY_SLICE_SQL = f"""WITH {_A1}
SELECT {_q.isum('total_faults')} AS total_faults,
       {_q.isum('maintenance_triggers')} AS maintenance_triggers,
       {_q.mean_of_hundredths('fault_rate_pct')} AS avg_fault_rate_pct,
       {_POOLED} AS pooled_fault_rate_pct,
       {_q.mean_of_hundredths('avg_maintenance_cost_usd')} AS avg_maintenance_cost_usd
FROM a1 WHERE equipment_criticality = 'High'"""
FAULTS_BY_EQUIPMENT_SQL = f"""WITH {_A1}
SELECT equipment_id, {_q.isum('total_faults')} AS faults FROM a1 GROUP BY equipment_id
ORDER BY faults DESC NULLS LAST, equipment_id NULLS FIRST"""
FAILURE_TYPE_DISTRIBUTION_SQL = f"""WITH {_A2}
SELECT failure_type, total_records,
       {_q.round2('total_records * 100 / (SELECT SUM(total_records) FROM a2)')} AS share_pct
FROM a2 ORDER BY failure_type NULLS FIRST"""
COST_BY_CRITICALITY_SQL = f"""WITH {_A1}
SELECT equipment_criticality, COUNT(*) AS equipment_rows,
       {_q.mean_of_hundredths('avg_maintenance_cost_usd')} AS avg_maintenance_cost_usd
FROM a1 GROUP BY equipment_criticality ORDER BY equipment_criticality NULLS FIRST"""


def failure_measure_sql(measure: str) -> str:
    return f"WITH {_A2} SELECT failure_type, {measure} FROM a2 ORDER BY failure_type NULLS FIRST"
SLICED_OVERVIEW_PAGE_SQL = f"""WITH {_A1},
chosen AS (SELECT * FROM a1 WHERE equipment_criticality IN ('High', 'Medium'))
SELECT 'total_faults' AS figure, NULL AS item, CAST({_q.isum('total_faults')} AS DOUBLE) AS value FROM chosen
UNION ALL SELECT 'maintenance_triggers', NULL, {_q.isum('maintenance_triggers')} FROM chosen
UNION ALL SELECT 'average_fault_rate', NULL, {_q.mean_of_hundredths('fault_rate_pct')} FROM chosen
UNION ALL SELECT 'average_maintenance_cost', NULL, {_q.mean_of_hundredths('avg_maintenance_cost_usd')} FROM chosen
UNION ALL SELECT 'faults_by_equipment', equipment_id, {_q.isum('total_faults')} FROM chosen GROUP BY equipment_id
UNION ALL SELECT 'cost_by_criticality', equipment_criticality, {_q.mean_of_hundredths('avg_maintenance_cost_usd')}
FROM chosen GROUP BY equipment_criticality"""
