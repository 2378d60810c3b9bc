"""Weekly fault forecast per equipment, from what was known before each week began.

Readings become one row per equipment and week. A week's features are windows over the
equipment's earlier rows only, so the same code gives the training rows and the
forecasts and neither can see the week it is about. An equipment has at most one row
per calendar week, however many readings it sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import hundredths, normalised, utc_date
from plantwatch.operators.learning import MOST_TRAINING_ROWS, training_sample
from plantwatch.plans.workspace import materialize

FEATURES = [
    "days_since_maintenance",
    "weeks_since_reading",
    "recent_readings",
    "recent_fault_share",
    "recent_vibration",
    "recent_peak_vibration",
    "recent_temperature",
    "earlier_fault_share",
    "earlier_vibration",
    "earlier_temperature",
]
#: Weeks that count as recent.
RECENT_WEEKS = 4
#: Stands for a feature without a value; no feature can take it.
UNKNOWN = -1000.0


def weekly_readings(readings: DataFrame) -> DataFrame:
    """Counts, sums and the latest known maintenance per normalised equipment ID and Monday.

    Rows without equipment or time are left out, and so are maintenance dates that lie
    after their reading. Vibration is added up in whole hundredths, so that no feature
    depends on the order of rows.
    """
    day, fault = utc_date("timestamp"), F.col("fault_detected")
    return (
        readings.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(normalised("equipment_id").alias("equipment_id"), F.trunc(day, "week").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(fault.isin(0, 1)).alias("judged"),
            F.count_if(fault == 1).alias("faults"),
            F.sum(hundredths("vibration_ms2")).alias("vibration"),
            F.count("vibration_ms2").alias("vibrations"),
            F.max("vibration_ms2").alias("peak_vibration"),
            F.sum(F.col("temperature_c").cast("bigint")).alias("temperature"),
            F.count("temperature_c").alias("temperatures"),
            F.max(F.when(F.col("last_maintenance_date") <= day, F.col("last_maintenance_date"))).alias("maintained_on"),
        )
    )


def with_known_features(weekly: DataFrame) -> DataFrame:
    """Add FEATURES to each week, computed from the equipment's earlier weeks alone."""
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7).cast("int")
    by_week = Window.partitionBy("equipment_id").orderBy("week")
    earlier = by_week.rangeBetween(Window.unboundedPreceding, -1)
    recent = by_week.rangeBetween(-RECENT_WEEKS, -1)

    def share(part: str, whole: str, window, scale: float = 1.0) -> F.Column:
        total = F.sum(whole).over(window)
        return F.when(total > 0, F.coalesce(F.sum(part).over(window), F.lit(0)) / total / scale)

    features = [
        F.datediff("week_start", F.max("maintained_on").over(earlier)),
        F.col("week") - F.max("week").over(earlier),
        F.sum("readings").over(recent),
        share("faults", "judged", recent),
        share("vibration", "vibrations", recent, 100.0),
        F.max("peak_vibration").over(recent),
        share("temperature", "temperatures", recent),
        share("faults", "judged", earlier),
        share("vibration", "vibrations", earlier, 100.0),
        share("temperature", "temperatures", earlier),
    ]
    known = [F.coalesce(f.cast("double"), F.lit(UNKNOWN)).alias(name) for name, f in zip(FEATURES, features, strict=True)]
    return weekly.withColumn("week", week).select("equipment_id", "week_start", "judged", "faults", *known)


def weekly_fault_forecast(
    readings: DataFrame, first_week: dt.date, most_training_rows: int = MOST_TRAINING_ROWS, seed: int = 7
) -> DataFrame:
    """Probability that an equipment is seen faulty in a week, for all weeks from ``first_week`` (a Monday) on.

    Returns a row for each equipment and week with at least one reading that says faulty
    or not; ``faulted`` is what was then observed. Boosted trees learn from the weeks
    before ``first_week``; beyond ``most_training_rows`` weeks, from a random sample of
    about that size. Equipment without earlier readings gets the forecast of unknown
    features. If the earlier weeks show only faults or none, every forecast is their
    share of faults, and 0.5 without earlier weeks.
    """
    weeks = with_known_features(weekly_readings(readings)).where("judged > 0")
    weeks = materialize(weeks.withColumn("faulted", (F.col("faults") > 0).cast("int")), "forecast_weeks")
    train, ahead = weeks.where(F.col("week_start") < first_week), weeks.where(F.col("week_start") >= first_week)
    result = ["equipment_id", "week_start", "faulted"]
    share = train.agg(F.avg("faulted")).first()[0]
    if share in (None, 0.0, 1.0):
        return ahead.select(*result, F.lit(0.5 if share is None else share).alias("fault_probability"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="faulted", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(training_sample(train, most_training_rows))
    return model.transform(ahead).select(*result, vector_to_array("probability")[1].alias("fault_probability"))
