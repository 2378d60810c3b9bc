"""A star of daily facts and two dimensions for BI tools, loaded again and again.

``equipment`` and ``failure_type`` give every member, NULL included, a surrogate key that
it keeps in all later loads. ``facts`` holds sums and counts per day and pair of keys, so
that tools can add them up over any selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.functions import normalised, utc_date
from plantwatch.operators.sequences import sequence_index
from plantwatch.plans.publication import Publication

#: Summed columns of the observations, their names in the facts, and the type of the sum.
_SUMMED = {
    "temperature_c": ("temperature_c", "bigint"),
    "vibration_ms2": ("vibration_ms2", "double"),
    "repair_time_hrs": ("repair_time_hours", "bigint"),
    "maintenance_costs_usd": ("maintenance_cost_usd", "bigint"),
}


def keyed_members(members: DataFrame, name: str, known: DataFrame | None) -> DataFrame:
    """``<name>_key`` and ``name`` of all known members and of those that ``members`` adds.

    New members get the keys after the highest known one, in order of their names.
    """
    key, highest, new = f"{name.removesuffix('_id')}_key", 0, members.distinct()
    if known is not None:
        highest = known.agg(F.max(key)).first()[0] or 0
        new = new.alias("m").join(known.alias("k"), F.col(f"m.{name}").eqNullSafe(F.col(f"k.{name}")), "left_anti")
    numbered = sequence_index(new, [], [F.col(name).asc_nulls_first()], key).select((F.col(key) + highest).alias(key), name)
    return numbered if known is None else known.select(key, name).unionByName(numbered)


def registered_equipment(registry: DataFrame) -> DataFrame:
    """One row per normalised id in the register: the latest, then the first id as stored. Rows without an id are left out."""
    latest = Window.partitionBy("id").orderBy(F.col("updated_at").desc_nulls_last(), "equipment_id", "equipment_criticality")
    rows = registry.where(F.col("equipment_id").isNotNull()).withColumn("id", normalised("equipment_id"))
    return rows.withColumn("place", F.row_number().over(latest)).where("place = 1").select(
        "id", F.lit(True).alias("registered"), normalised("equipment_criticality").alias("registered_criticality")
    )


def daily_facts(observations: DataFrame) -> DataFrame:
    """Readings, faults, triggers, sums and counts per UTC day, equipment and failure type, NULL being a value of each."""
    sums = [
        column
        for stored, (name, dtype) in _SUMMED.items()
        for column in (F.sum(F.col(stored).cast(dtype)).alias(f"sum_{name}"), F.count(stored).alias(f"count_{name}"))
    ]
    return observations.groupBy(
        utc_date("timestamp").alias("day"), normalised("equipment_id").alias("equipment_id"), normalised("failure_type").alias("failure_type")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("fault_detected").cast("bigint")).alias("faults"),
        F.sum(F.col("predictive_maintenance_trigger").cast("bigint")).alias("triggers"),
        *sums,
    )


def _with_dimension(facts: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    named = dimension.withColumnRenamed(name, "member")
    return facts.join(named, F.col(name).eqNullSafe(F.col("member")), "left").drop("member")


def load_star(spark: SparkSession, observations: DataFrame, registry: DataFrame, store: str) -> DataFrame:
    """Load the star kept in ``store`` with all ``observations``; the facts joined to their dimensions.

    The three tables are published together, after a check that every fact has its keys and
    that the readings add up to the observations. If it fails, the earlier load stays.
    """
    publication = Publication(spark, store)
    earlier = publication.current()
    with publication.new_run() as folder:

        def stored(table: DataFrame, name: str) -> DataFrame:
            table.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        def known(name: str) -> DataFrame | None:
            return spark.read.parquet(f"{earlier}/{name}") if earlier else None

        daily, register = stored(daily_facts(observations), "daily_readings"), registered_equipment(registry)
        seen = daily.select("equipment_id").union(register.select("id"))
        members = keyed_members(seen, "equipment_id", known("equipment"))
        equipment = members.join(register, F.col("equipment_id") == F.col("id"), "left").drop("id")
        equipment = stored(equipment.withColumn("registered", F.coalesce("registered", F.lit(False))), "equipment")
        types = stored(keyed_members(daily.select("failure_type"), "failure_type", known("failure_type")), "failure_type")
        keyed = _with_dimension(_with_dimension(daily, equipment.select("equipment_key", "equipment_id"), "equipment_id"), types, "failure_type")
        measures = [c for c in daily.columns if c not in ("day", "equipment_id", "failure_type")]
        facts = stored(keyed.select("day", "equipment_key", "failure_type_key", *measures), "facts")
        joined = facts.join(equipment, "equipment_key", "left").join(types, "failure_type_key", "left")
        lost = F.count_if(F.col("equipment_key").isNull() | F.col("failure_type_key").isNull())
        without_key, readings = facts.agg(lost, F.coalesce(F.sum("readings"), F.lit(0))).first()
        if without_key or readings != observations.count():
            raise ValueError(f"{without_key} facts lack a key, and the facts hold {readings} readings")
    return joined.select(
        "day", "equipment_id", "failure_type", "equipment_key", "failure_type_key", "registered", "registered_criticality", *measures
    )


# --- The facts with their names in plain SQL (DuckDB dialect), without surrogate keys ---

STAR_FACTS_SQL = """WITH register AS (
  SELECT upper(trim(equipment_id, ' ')) AS id, upper(trim(equipment_criticality, ' ')) AS criticality
  FROM equipment_registry WHERE equipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, equipment_id, equipment_criticality) = 1),
daily AS (
  SELECT CAST(timestamp AS DATE) AS day, upper(trim(equipment_id, ' ')) AS equipment_id,
         upper(trim(failure_type, ' ')) AS failure_type, count(*) AS readings,
         sum(fault_detected)::BIGINT AS faults, sum(predictive_maintenance_trigger)::BIGINT AS triggers,
         sum(temperature_c)::BIGINT, count(temperature_c), sum(vibration_ms2), count(vibration_ms2),
         sum(repair_time_hrs)::BIGINT, count(repair_time_hrs), sum(maintenance_costs_usd)::BIGINT, count(maintenance_costs_usd)
  FROM sensor_observations GROUP BY ALL)
SELECT day, equipment_id, failure_type, id IS NOT NULL AS registered, criticality AS registered_criticality,
       daily.* EXCLUDE (day, equipment_id, failure_type)
FROM daily LEFT JOIN register ON id = equipment_id"""
