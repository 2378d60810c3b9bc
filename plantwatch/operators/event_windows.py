"""What happens within days before or after an event: faults that spread, alarms, maintenance.

Comparing every reading with every event near it would grow with the square of a busy
equipment's readings. Windows of whole days (24 hours, 7 days) need less: an event lies
in the window if it is the earliest or latest of the window's first or last UTC day and
on the right side of the reading's time, or anywhere on a day between. One row per
equipment and day is therefore enough to answer for every reading exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import normalised, round2, utc_date

_DAY_MICROS = 86_400_000_000


def _timed(readings: DataFrame) -> DataFrame:
    """Readings with known equipment and time, with a normalised ID and ``micros`` and ``day`` (UTC) since 1970."""
    known = readings.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
    return known.withColumns({
        "equipment_id": normalised("equipment_id"),
        "micros": F.unix_micros("timestamp"),
        "day": F.floor(F.unix_micros("timestamp") / _DAY_MICROS),
    })


def dependency_fault_propagation(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Per dependency link, readings and faults within 24 hours after a fault of the equipment depended on, and the rest.

    A reading is exposed if the other equipment was faulty in the 24 hours before it,
    not counting its own instant: after that day's first fault, or up to 24 hours after
    the last fault of the day before. The readings meet their link by equipment and
    day, so that a busy equipment is spread over its days.
    """
    links = registry.where("depends_on is not null and equipment_id is not null").select(
        normalised("equipment_id").alias("equipment_id"), normalised("depends_on").alias("depends_on")
    ).distinct()
    rows = _timed(readings)
    daily = rows.where("fault_detected = 1").groupBy(F.col("equipment_id").alias("depends_on"), "day").agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    none = F.lit(None).cast("bigint")
    spreading = (
        daily.select("depends_on", "day", F.col("first").alias("after"), none.alias("until"))
        .union(daily.select("depends_on", F.col("day") + 1, none, F.col("last") + _DAY_MICROS))
        .groupBy("depends_on", "day")
        .agg(F.max("after").alias("after"), F.max("until").alias("until"))
    )
    exposures = links.join(spreading, "depends_on").select("equipment_id", "depends_on", "day", "after", "until")
    exposed = F.coalesce(F.col("micros") > F.col("after"), F.lit(False)) | F.coalesce(F.col("micros") <= F.col("until"), F.lit(False))
    fault = F.col("fault_detected") == 1
    struck = (
        rows.select("equipment_id", "day", "micros", "fault_detected")
        .join(exposures, ["equipment_id", "day"])
        .where(exposed)
        .groupBy("equipment_id", "depends_on")
        .agg(F.count(F.lit(1)).alias("exposed_readings"), F.count_if(fault).alias("exposed_faults"))
    )
    totals = rows.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("readings"), F.count_if(fault).alias("faults"))
    counted = links.join(struck, ["equipment_id", "depends_on"], "left").join(totals, "equipment_id", "left")
    counted = counted.fillna(0, ["exposed_readings", "exposed_faults", "readings", "faults"])
    return counted.select(
        "equipment_id",
        "depends_on",
        "exposed_readings",
        "exposed_faults",
        (F.col("readings") - F.col("exposed_readings")).alias("other_readings"),
        (F.col("faults") - F.col("exposed_faults")).alias("other_faults"),
    )


def trigger_alarm_quality(readings: DataFrame, days: int = 7) -> DataFrame:
    """Per equipment, alarm times that a fault followed within ``days``, and fault times that an alarm announced.

    Alarms and faults are distinct times of readings with the maintenance trigger or the
    fault indicator at 1. An event at the other's own instant neither confirms nor
    announces it.
    """
    alarm, fault = F.col("predictive_maintenance_trigger") == 1, F.col("fault_detected") == 1
    times = _timed(readings).where(alarm | fault).groupBy("equipment_id", "day", "micros").agg(
        F.coalesce(F.bool_or(alarm), F.lit(False)).alias("alarm"), F.coalesce(F.bool_or(fault), F.lit(False)).alias("fault")
    )
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    daily = times.groupBy("equipment_id", "day").agg(
        F.max(F.when(F.col("fault"), F.col("micros"))).alias("last_fault"),
        F.min(F.when(F.col("fault"), F.col("micros"))).alias("first_fault"),
        F.max(F.when(F.col("alarm"), F.col("micros"))).alias("last_alarm"),
        F.min(F.when(F.col("alarm"), F.col("micros"))).alias("first_alarm"),
    )
    near = daily.select(
        "equipment_id",
        "day",
        "last_fault",
        "first_alarm",
        F.max("last_fault").over(by_day.rangeBetween(1, days - 1)).alias("fault_between"),
        F.max("first_fault").over(by_day.rangeBetween(days, days)).alias("fault_at_end"),
        F.max("last_alarm").over(by_day.rangeBetween(1 - days, -1)).alias("alarm_between"),
        F.max("last_alarm").over(by_day.rangeBetween(-days, -days)).alias("alarm_at_start"),
    )
    span = days * _DAY_MICROS

    def holds(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    followed = holds(F.col("last_fault") > F.col("micros")) | F.col("fault_between").isNotNull() | holds(F.col("fault_at_end") <= F.col("micros") + span)
    announced = holds(F.col("first_alarm") < F.col("micros")) | F.col("alarm_between").isNotNull() | holds(F.col("alarm_at_start") >= F.col("micros") - span)
    return times.join(near, ["equipment_id", "day"]).groupBy("equipment_id").agg(
        F.count_if("alarm").alias("alarms"),
        F.count_if(F.col("alarm") & followed).alias("confirmed_alarms"),
        F.count_if("fault").alias("faults"),
        F.count_if(F.col("fault") & announced).alias("announced_faults"),
    )


def maintenance_effect_window(readings: DataFrame, days: int = 7) -> DataFrame:
    """Per equipment and maintenance date, readings and fault rate in the ``days`` before and after it.

    The date itself counts on neither side. Maintenance dates are those that readings
    carry, unless they lie after the reading. Readings are added up per day once, so
    that dates close to one another share the sums instead of copying readings.
    """
    rows = _timed(readings)
    daily = rows.groupBy("equipment_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("fault_detected").cast("bigint")).alias("faults")
    )
    maintained = F.datediff("last_maintenance_date", F.lit("1970-01-01")).cast("bigint")
    dates = rows.where(maintained <= F.col("day")).select("equipment_id", maintained.alias("day")).distinct()
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    marked = daily.withColumn("date", F.lit(False)).union(dates.select("equipment_id", "day", zero, none, F.lit(True)))
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(1, days)
    sums = marked.select(
        "equipment_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("maintenance_date"),
        "date",
        *(
            F.coalesce(F.sum(c).over(w), zero if c == "readings" else none).alias(f"{c}_{side}")
            for side, w in (("before", before), ("after", after))
            for c in ("readings", "faults")
        ),
    ).where("date")

    def rate(side: str) -> Column:
        return F.when(F.col(f"readings_{side}") > 0, round2(F.col(f"faults_{side}") / F.col(f"readings_{side}") * 100))

    rated = sums.withColumns({f"fault_rate_{side}_pct": rate(side) for side in ("before", "after")})
    change = round2(F.col("fault_rate_after_pct") - F.col("fault_rate_before_pct"))
    return rated.select(
        "equipment_id",
        "maintenance_date",
        "readings_before",
        "readings_after",
        "fault_rate_before_pct",
        "fault_rate_after_pct",
        change.alias("fault_rate_change"),
    )


# The same results in plain SQL (DuckDB), comparing readings with events directly.

_READINGS_SQL = """
  SELECT upper(trim(equipment_id, ' ')) AS equipment_id, * EXCLUDE (equipment_id)
  FROM {table} WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

DEPENDENCY_FAULT_PROPAGATION_SQL = f"""
WITH r AS ({_READINGS_SQL.format(table="sensor_observations")}),
links AS (
  SELECT DISTINCT upper(trim(equipment_id, ' ')) AS equipment_id, upper(trim(depends_on, ' ')) AS depends_on
  FROM equipment_registry WHERE depends_on IS NOT NULL AND equipment_id IS NOT NULL
),
faults AS (SELECT DISTINCT equipment_id, "timestamp" AS at FROM r WHERE fault_detected = 1),
judged AS (
  SELECT l.equipment_id, l.depends_on, r.fault_detected, r."timestamp" IS NOT NULL AS present,
         f.at IS NOT NULL AND r."timestamp" - f.at <= INTERVAL 24 HOUR AS exposed
  FROM links l LEFT JOIN r ON r.equipment_id = l.equipment_id
  ASOF LEFT JOIN faults f ON f.equipment_id = l.depends_on AND f.at < r."timestamp"
)
SELECT equipment_id, depends_on,
       count(*) FILTER (present AND exposed) AS exposed_readings,
       count(*) FILTER (present AND exposed AND fault_detected = 1) AS exposed_faults,
       count(*) FILTER (present AND NOT exposed) AS other_readings,
       count(*) FILTER (present AND NOT exposed AND fault_detected = 1) AS other_faults
FROM judged GROUP BY ALL
"""

TRIGGER_ALARM_QUALITY_SQL = f"""
WITH r AS ({_READINGS_SQL.format(table="sensor_observations")}),
alarms AS (SELECT DISTINCT equipment_id, "timestamp" AS at FROM r WHERE predictive_maintenance_trigger = 1),
faults AS (SELECT DISTINCT equipment_id, "timestamp" AS at FROM r WHERE fault_detected = 1),
a AS (
  SELECT a.equipment_id, count(*) AS alarms, count(*) FILTER (f.at <= a.at + INTERVAL 168 HOUR) AS confirmed_alarms
  FROM alarms a ASOF LEFT JOIN faults f ON f.equipment_id = a.equipment_id AND f.at > a.at GROUP BY 1
),
f AS (
  SELECT f.equipment_id, count(*) AS faults, count(*) FILTER (a.at >= f.at - INTERVAL 168 HOUR) AS announced_faults
  FROM faults f ASOF LEFT JOIN alarms a ON a.equipment_id = f.equipment_id AND a.at < f.at GROUP BY 1
)
SELECT coalesce(a.equipment_id, f.equipment_id) AS equipment_id, coalesce(alarms, 0) AS alarms,
       coalesce(confirmed_alarms, 0) AS confirmed_alarms, coalesce(faults, 0) AS faults,
       coalesce(announced_faults, 0) AS announced_faults
FROM a FULL JOIN f ON a.equipment_id = f.equipment_id
"""

MAINTENANCE_EFFECT_WINDOW_SQL = f"""
WITH r AS (
  SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_READINGS_SQL.format(table="monitor_readings")})
),
dates AS (SELECT DISTINCT equipment_id, last_maintenance_date AS d FROM r WHERE last_maintenance_date <= day),
counted AS (
  SELECT dates.equipment_id, d,
         count(r.day) FILTER (r.day < d) AS readings_before, count(r.day) FILTER (r.day > d) AS readings_after,
         sum(fault_detected) FILTER (r.day < d) AS faults_before, sum(fault_detected) FILTER (r.day > d) AS faults_after
  FROM dates LEFT JOIN r ON r.equipment_id = dates.equipment_id AND r.day BETWEEN d - 7 AND d + 7
  GROUP BY ALL
),
rated AS (
  SELECT *, round(faults_before::DOUBLE / nullif(readings_before, 0) * 100, 2) AS before_pct,
         round(faults_after::DOUBLE / nullif(readings_after, 0) * 100, 2) AS after_pct
  FROM counted
)
SELECT equipment_id, d AS maintenance_date, readings_before, readings_after, before_pct AS fault_rate_before_pct,
       after_pct AS fault_rate_after_pct, round(after_pct - before_pct, 2) AS fault_rate_change
FROM rated
"""
