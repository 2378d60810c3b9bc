"""Time-series reliability views: daily and monthly trends, time between faults,
maintenance recency, latest state, fault streaks, reporting gaps, rolling
anomaly scores and the history of reported criticality.

Plain per-key statistics are hash aggregates. Anything that depends on the
order of readings within a sensor or equipment is built on
``sequences.running_totals``, so no key is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantwatch.functions import exact_mean, normalised, round2, sum_or_null, utc_date, utc_month
from plantwatch.functions import sqltext as _q
from plantwatch.functions.timeutil import utc_hours_between
from plantwatch.operators.conform import SILVER_SQL as _SILVER
from plantwatch.operators.sequences import running_totals, sequence_index
from plantwatch.plans.workspace import materialize

_HOUR_MICROS = 3_600_000_000


def daily_equipment_trends(silver: DataFrame) -> DataFrame:
    """Per (equipment as stored, UTC day): readings, faults, mean temperature and vibration, peak vibration."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy("equipment_id", utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            sum_or_null("fault_detected").alias("faults"),
            round2(exact_mean("temperature_c", "int")).alias("avg_temperature_c"),
            round2(exact_mean("vibration_ms2", "double")).alias("avg_vibration_ms2"),
            F.max("vibration_ms2").alias("max_vibration_ms2"),
        )
        .orderBy(F.col("equipment_id").asc_nulls_first(), "day")
    )


def monthly_fault_rate(silver: DataFrame) -> DataFrame:
    """Per (UTC month, criticality as stored): rows, faults and fault rate."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy(utc_month("timestamp").alias("month"), "equipment_criticality")
        .agg(F.count(F.lit(1)).alias("rows"), sum_or_null("fault_detected").alias("faults"))
        .withColumn("fault_rate_pct", round2(F.col("faults") / F.col("rows") * 100))
        .orderBy("month", F.col("equipment_criticality").asc_nulls_first())
    )


def _keyed(silver: DataFrame) -> DataFrame:
    """Rows with an equipment ID and a time, the ID normalised."""
    return silver.where(
        F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("equipment_id", normalised("equipment_id"))


def mean_time_between_faults(silver: DataFrame) -> DataFrame:
    """Per equipment: distinct fault times, first and last, and mean hours between them."""
    faults = _keyed(silver).where(F.col("fault_detected") == 1)
    agg = faults.groupBy("equipment_id").agg(
        F.count_distinct("timestamp").alias("fault_times"),
        F.min("timestamp").alias("first_fault"),
        F.max("timestamp").alias("last_fault"),
    )
    return agg.withColumn(
        "mtbf_hours",
        F.when(
            F.col("fault_times") > 1,
            round2(utc_hours_between("last_fault", "first_fault") / (F.col("fault_times") - 1)),
        ),
    ).orderBy("equipment_id")


def days_since_last_maintenance(silver: DataFrame) -> DataFrame:
    """Per equipment: latest reading, latest maintenance not after its reading, days between."""
    rows = _keyed(silver)
    valid_maintenance = F.when(
        F.col("last_maintenance_date") <= utc_date("timestamp"), F.col("last_maintenance_date")
    )
    agg = rows.groupBy("equipment_id").agg(
        F.max("timestamp").alias("latest_reading"),
        F.max(valid_maintenance).alias("last_maintenance"),
    )
    return agg.withColumn(
        "days_since", F.datediff(utc_date("latest_reading"), F.col("last_maintenance")).cast("int")
    ).orderBy("equipment_id")


def equipment_health_snapshot(silver: DataFrame) -> DataFrame:
    """The latest reading of each equipment, ties broken by sensor, then highest readings.

    The latest time per equipment comes from a hash aggregate; ties are then broken
    on the readings of that time only.
    """
    def desc_nulls_last(c: str) -> list[F.Column]:
        return [F.col(c).isNull(), -F.col(c)]

    def asc_nulls_last(c: str) -> list[F.Column]:
        return [F.col(c).isNull(), F.col(c)]

    order_key = F.struct(
        *asc_nulls_last("sensor_id"),
        *desc_nulls_last("temperature_c"),
        *desc_nulls_last("vibration_ms2"),
        *desc_nulls_last("fault_detected"),
        *asc_nulls_last("operational_status"),
    )
    picked = F.struct(
        "timestamp", "sensor_id", "temperature_c", "vibration_ms2", "fault_detected",
        "operational_status",
    )
    readings = _keyed(silver)
    latest = readings.groupBy("equipment_id").agg(F.max("timestamp").alias("timestamp"))
    return (
        readings.join(latest, ["equipment_id", "timestamp"])
        .groupBy("equipment_id")
        .agg(F.min_by(picked, order_key).alias("r"))
        .select("equipment_id", "r.*")
        .orderBy("equipment_id")
    )


def sensor_first_last_seen(silver: DataFrame) -> DataFrame:
    """Per sensor: readings, first and last reading time, equipment it was reported under."""
    return (
        silver.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_distinct(normalised("equipment_id")).alias("equipment_count"),
        )
        .orderBy("sensor_id")
    )


def fault_streaks(silver: DataFrame) -> DataFrame:
    """Per equipment: distinct reading times, longest run of consecutive faulty times and its start.

    A time is faulty if any reading at it has fault_detected = 1. Runs are
    islands: for a faulty time, position minus the count of faulty times so
    far is constant along a run.
    """
    times = _keyed(silver).groupBy("equipment_id", "timestamp").agg(
        F.max((F.col("fault_detected") == 1).cast("int")).alias("faulty")
    ).withColumn("faulty", F.coalesce("faulty", F.lit(0)))
    positioned = running_totals(
        times,
        ["equipment_id"],
        [F.col("timestamp").asc()],
        {"pos": F.lit(1).cast("bigint"), "faults_so_far": F.col("faulty").cast("bigint")},
    )
    # One pass over the positioned times: faulty times grouped by island, all
    # other times in one NULL-island group per equipment; positions give the count.
    island = F.when(F.col("faulty") == 1, F.col("pos") - F.col("faults_so_far"))
    groups = positioned.groupBy("equipment_id", island.alias("island")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("timestamp").alias("start"),
        F.max("pos").alias("last_pos"),
    )
    is_run = F.col("island").isNotNull()
    return (
        groups.groupBy("equipment_id")
        .agg(
            F.max("last_pos").alias("reading_times"),
            F.coalesce(F.max(F.when(is_run, F.col("length"))), F.lit(0))
            .cast("bigint")
            .alias("longest_streak"),
            F.min_by(
                F.when(is_run, F.col("start")),
                F.when(is_run, F.struct(-F.col("length"), F.col("start"))),
            ).alias("streak_start"),
        )
        .orderBy("equipment_id")
    )


def sensor_reporting_gaps(silver: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Consecutive distinct reading times of a sensor more than ``min_hours`` apart."""
    times = (
        silver.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", "timestamp")
        .distinct()
    )
    time = F.col("timestamp")
    readings = sequence_index(times, ["sensor_id"], [time.asc()], "pos", following={"gap_end": time})
    pairs = readings.select("sensor_id", time.alias("gap_start"), "gap_end")
    hours = utc_hours_between("gap_end", "gap_start")
    # Written once: sorting reads the gaps twice, first for a sample.
    gaps = materialize(pairs.where(hours > min_hours), "sensor_gaps")
    return gaps.orderBy("sensor_id", "gap_start").withColumn("gap_hours", hours)


def _spread(x: Column, over: WindowSpec) -> Column:
    """Count, sum, mean, sum of squared deviations and range of the values in a window."""
    n = F.count(x).over(over)
    return F.struct(
        n.alias("n"),
        F.coalesce(F.sum(x).over(over), F.lit(0.0)).alias("total"),
        F.avg(x).over(over).alias("mean"),
        F.coalesce(F.var_pop(x).over(over) * n, F.lit(0.0)).alias("squares"),
        F.min(x).over(over).alias("low"),
        F.max(x).over(over).alias("high"),
    )


def rolling_vibration_zscores(
    silver: DataFrame, window_hours: int = 24, min_rows: int = 5, threshold: float = 3.0
) -> DataFrame:
    """Readings whose vibration is more than ``threshold`` sample deviations from the mean
    of the same sensor's readings in the preceding ``window_hours`` (current time excluded).

    Time is cut into blocks as long as the window, so a window is the end of one block and
    the start of the next. Both are running statistics: their cost per reading doesn't
    depend on how densely a sensor reports. Each task needs one sensor and block with the
    readings of the block before it. One scan and one shuffle.
    """
    length = window_hours * _HOUR_MICROS
    rows = silver.where("sensor_id is not null and timestamp is not null and vibration_ms2 is not null").select(
        "sensor_id", "timestamp", "vibration_ms2", F.unix_micros("timestamp").alias("t")
    )
    # A reading enters the windows right after its own time, and leaves them in the next block after t + length.
    events = rows.withColumn("earlier", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "at", F.when(F.col("earlier"), F.col("t") + length).otherwise(F.col("t"))
    )
    block = Window.partitionBy("sensor_id", F.floor(F.col("at") / length))
    not_left = block.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    entered = block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    parts = events.select(
        "*",
        _spread(F.when(F.col("earlier"), F.col("vibration_ms2")), not_left).alias("a"),
        _spread(F.when(~F.col("earlier"), F.col("vibration_ms2")), entered).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    n = a["n"] + b["n"]
    between = F.when((a["n"] > 0) & (b["n"] > 0), (a["mean"] - b["mean"]) ** 2 * a["n"] * b["n"] / n).otherwise(0.0)
    # Rounding could leave equal values with a tiny spread, so that their range decides.
    differ = F.least(a["low"], b["low"]) < F.greatest(a["high"], b["high"])
    scored = (
        parts.where(~F.col("earlier") & (n >= max(min_rows, 2)) & differ)
        .withColumn("window_rows", n)
        .withColumn("window_mean", (a["total"] + b["total"]) / n)
        .withColumn("window_std", F.sqrt((a["squares"] + b["squares"] + between) / (n - 1)))
        .withColumn("z_score", (F.col("vibration_ms2") - F.col("window_mean")) / F.col("window_std"))
    )
    return scored.where(F.abs("z_score") > threshold).select(
        "sensor_id", "timestamp", "vibration_ms2", "window_rows", "window_mean", "window_std",
        "z_score",
    ).orderBy("sensor_id", "timestamp")


def value_runs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Maximal runs of one ``value`` per ``key`` in the order of (timestamp, value).

    ``rows`` has one row per reading, without NULLs. A run is valid from its first time until
    the next one starts (``valid_to``, NULL for the last); ``is_first`` marks a key's first run.

    If no value of a key begins before the one before it has ended, each value is one run and
    an aggregate gives them all. Only the rows of other keys have to be put in order.
    """
    of_key = Window.partitionBy(key)
    by_time = of_key.orderBy("valid_from", value)
    last, next_from, next_value = F.col("last"), F.lead("valid_from").over(by_time), F.lead(value).over(by_time)
    spans = (
        rows.groupBy(key, value)
        .agg(F.min("timestamp").alias("valid_from"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("readings"))
        .withColumns(
            {
                "valid_to": next_from,
                "is_first": F.row_number().over(by_time) == 1,
                "overlaps": (last > next_from) | ((last == next_from) & (F.col(value) > next_value)),
            }
        )
        .withColumn("mixed", F.coalesce(F.max("overlaps").over(of_key), F.lit(False)))
    )
    spans = materialize(spans, "value_spans")
    # Written so that its real size decides how it is joined.
    mixed = materialize(spans.where("mixed").select(key).distinct(), "mixed_keys")
    columns = [key, "valid_from", value, "valid_to", "readings", "is_first"]
    ordered = _ordered_runs(rows.join(mixed, key, "left_semi"), key, value)
    return spans.where("not mixed").select(*columns).unionByName(ordered.select(*columns))


def _ordered_runs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The runs of ``value_runs`` from the position of each distinct (timestamp, value) within its key."""
    counts = rows.groupBy(key, "timestamp", value).agg(F.count(F.lit(1)).alias("n"))
    pos = sequence_index(counts, [key], [F.col("timestamp").asc(), F.col(value).asc()], "pos")
    both = sequence_index(pos, [key, value], [F.col("timestamp").asc()], "pos_in_value")
    # One row per run; written once because it is read twice (runs and their successors).
    runs = materialize(
        both.groupBy(key, value, (F.col("pos") - F.col("pos_in_value")).alias("island")).agg(
            F.min("timestamp").alias("valid_from"),
            F.sum("n").cast("bigint").alias("readings"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        ),
        "value_runs",
    )
    nxt = runs.select(key, (F.col("first_pos") - 1).alias("last_pos"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, [key, "last_pos"], "left").withColumn("is_first", F.col("first_pos") == 1)


def equipment_attribute_history(silver: DataFrame) -> DataFrame:
    """Validity intervals of each equipment's reported criticality (normalised text).

    Readings ordered by (time, criticality) are cut into maximal runs of equal
    criticality; a run is valid from its first time until the next run starts.
    """
    rows = (
        _keyed(silver)
        .where(F.col("equipment_criticality").isNotNull())
        .select("equipment_id", "timestamp", normalised("equipment_criticality").alias("equipment_criticality"))
    )
    runs = value_runs(rows, "equipment_id", "equipment_criticality").drop("is_first")
    return runs.orderBy("equipment_id", "valid_from", "equipment_criticality")


def sensor_reassignment(readings: DataFrame) -> DataFrame:
    """Validity intervals of the equipment that a sensor is reported under, for sensors with more than one.

    Sensors are compared exactly and equipment by normalised ID. A single reading under
    another equipment is an interval too, and a return to an earlier equipment a new one.
    """
    rows = _keyed(readings).where(F.col("sensor_id").isNotNull()).select("sensor_id", "timestamp", "equipment_id")
    runs = value_runs(rows, "sensor_id", "equipment_id")
    moved = ~F.col("is_first") | F.col("valid_to").isNotNull()
    return runs.where(moved).drop("is_first").orderBy("sensor_id", "valid_from", "equipment_id")


# --- The same results in plain SQL (DuckDB dialect) --------------------------

_NORM_ID = _q.norm("equipment_id")
_KEYED = f"""keyed AS (SELECT * REPLACE ({_NORM_ID} AS equipment_id) FROM silver
           WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL)"""

DAILY_EQUIPMENT_TRENDS_SQL = f"""WITH silver AS ({_SILVER})
SELECT equipment_id, {_q.utc_date('"timestamp"')} AS day, COUNT(*) AS readings,
       {_q.isum('fault_detected')} AS faults,
       {_q.round2('AVG(temperature_c)')} AS avg_temperature_c,
       {_q.round2_exact_avg('vibration_ms2')} AS avg_vibration_ms2,
       MAX(vibration_ms2) AS max_vibration_ms2
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

MONTHLY_FAULT_RATE_SQL = f"""WITH silver AS ({_SILVER})
SELECT CAST(date_trunc('month', {_q.utc_date('"timestamp"')}) AS DATE) AS month, equipment_criticality,
       COUNT(*) AS rows, {_q.isum('fault_detected')} AS faults,
       {_q.round2('SUM(fault_detected) / COUNT(*) * 100')} AS fault_rate_pct
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""

MEAN_TIME_BETWEEN_FAULTS_SQL = f"""WITH silver AS ({_SILVER}), {_KEYED}
SELECT equipment_id, COUNT(DISTINCT "timestamp") AS fault_times,
       MIN("timestamp") AS first_fault, MAX("timestamp") AS last_fault,
       CASE WHEN COUNT(DISTINCT "timestamp") > 1 THEN
         {_q.round2('(epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 3600000000.0 / (COUNT(DISTINCT "timestamp") - 1)')}
       END AS mtbf_hours
FROM keyed WHERE fault_detected = 1 GROUP BY 1 ORDER BY 1"""

DAYS_SINCE_LAST_MAINTENANCE_SQL = f"""WITH silver AS ({_SILVER}), {_KEYED}
SELECT equipment_id, MAX("timestamp") AS latest_reading,
       MAX(CASE WHEN last_maintenance_date <= {_q.utc_date('"timestamp"')}
                THEN last_maintenance_date END) AS last_maintenance,
       CAST({_q.utc_date('MAX("timestamp")')} - MAX(CASE WHEN last_maintenance_date <=
            {_q.utc_date('"timestamp"')} THEN last_maintenance_date END) AS INTEGER) AS days_since
FROM keyed GROUP BY 1 ORDER BY 1"""

EQUIPMENT_HEALTH_SNAPSHOT_SQL = f"""WITH silver AS ({_SILVER}), {_KEYED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY
             "timestamp" DESC, sensor_id ASC NULLS LAST, temperature_c DESC NULLS LAST,
             vibration_ms2 DESC NULLS LAST, fault_detected DESC NULLS LAST,
             operational_status ASC NULLS LAST) AS rn FROM keyed)
SELECT equipment_id, "timestamp", sensor_id, temperature_c, vibration_ms2, fault_detected,
       operational_status FROM ranked WHERE rn = 1 ORDER BY 1"""

SENSOR_FIRST_LAST_SEEN_SQL = f"""WITH silver AS ({_SILVER})
SELECT sensor_id, COUNT(*) AS readings, MIN("timestamp") AS first_seen,
       MAX("timestamp") AS last_seen, COUNT(DISTINCT {_NORM_ID}) AS equipment_count
FROM silver WHERE sensor_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

FAULT_STREAKS_SQL = f"""WITH silver AS ({_SILVER}), {_KEYED},
t AS (SELECT equipment_id, "timestamp", coalesce(MAX(CASE WHEN fault_detected = 1 THEN 1 ELSE 0 END), 0) AS faulty
      FROM keyed GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY "timestamp") AS pos,
             SUM(faulty) OVER (PARTITION BY equipment_id ORDER BY "timestamp"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fsf FROM t),
runs AS (SELECT equipment_id, pos - fsf AS island, COUNT(*) AS len, MIN("timestamp") AS start
         FROM p WHERE faulty = 1 GROUP BY 1, 2),
best AS (SELECT equipment_id, MAX(len) AS longest, arg_min(start, (-len, start)) AS start
         FROM runs GROUP BY 1)
SELECT c.equipment_id, c.reading_times, CAST(coalesce(b.longest, 0) AS BIGINT) AS longest_streak,
       b.start AS streak_start
FROM (SELECT equipment_id, COUNT(*) AS reading_times FROM t GROUP BY 1) c
LEFT JOIN best b USING (equipment_id) ORDER BY 1"""

SENSOR_REPORTING_GAPS_SQL = f"""WITH silver AS ({_SILVER}),
t AS (SELECT DISTINCT sensor_id, "timestamp" FROM silver
      WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT sensor_id, "timestamp" AS gap_start,
             lead("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM p WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
ORDER BY 1, 2"""

ROLLING_VIBRATION_ZSCORES_SQL = f"""WITH silver AS ({_SILVER}),
r AS (SELECT sensor_id, "timestamp", vibration_ms2 FROM silver
      WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND vibration_ms2 IS NOT NULL),
w AS (SELECT r.*,
        COUNT(*) OVER win AS window_rows, AVG(vibration_ms2) OVER win AS window_mean,
        STDDEV_SAMP(vibration_ms2) OVER win AS window_std
      FROM r WINDOW win AS (PARTITION BY sensor_id ORDER BY "timestamp"
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT sensor_id, "timestamp", vibration_ms2, window_rows, window_mean, window_std,
       (vibration_ms2 - window_mean) / window_std AS z_score
FROM w WHERE window_rows >= 5 AND window_std > 1e-9
  AND abs((vibration_ms2 - window_mean) / window_std) > 3
ORDER BY 1, 2"""

EQUIPMENT_ATTRIBUTE_HISTORY_SQL = f"""WITH silver AS ({_SILVER}), {_KEYED},
t AS (SELECT equipment_id, "timestamp", {_q.norm('equipment_criticality')} AS crit, COUNT(*) AS n
      FROM keyed WHERE equipment_criticality IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY "timestamp", crit)
                - row_number() OVER (PARTITION BY equipment_id, crit ORDER BY "timestamp") AS island
      FROM t),
runs AS (SELECT equipment_id, crit, island, MIN("timestamp") AS valid_from, SUM(n) AS readings
         FROM p GROUP BY 1, 2, 3)
SELECT equipment_id, valid_from, crit AS equipment_criticality,
       lead(valid_from) OVER (PARTITION BY equipment_id ORDER BY valid_from, crit) AS valid_to,
       CAST(readings AS BIGINT) AS readings
FROM runs ORDER BY 1, 2, 3"""

SENSOR_REASSIGNMENT_SQL = f"""
WITH r AS (
  SELECT sensor_id, "timestamp" AS seen, {_NORM_ID} AS equipment_id FROM monitor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND equipment_id IS NOT NULL
),
b AS (
  SELECT *, coalesce(equipment_id <> lag(equipment_id) OVER (PARTITION BY sensor_id ORDER BY seen, equipment_id), true) AS begins
  FROM r
),
g AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY sensor_id ORDER BY seen, equipment_id ROWS UNBOUNDED PRECEDING) AS run FROM b
),
runs AS (
  SELECT sensor_id, run, min(seen) AS valid_from, any_value(equipment_id) AS equipment_id, count(*) AS readings
  FROM g GROUP BY sensor_id, run
)
SELECT sensor_id, valid_from, equipment_id, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY run) AS valid_to, readings
FROM runs QUALIFY count(*) OVER (PARTITION BY sensor_id) > 1
"""
