"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

These are the library's entry points for schedulers and notebooks. Each reads
the tables it needs from ``data_dir`` (``<table>.parquet``), runs the operators
and returns the lazy result; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators import (
    breakdowns,
    conform,
    dashboard,
    dependencies,
    diagnostics,
    event_windows,
    forecast,
    learning,
    profiling,
    quality,
    reliability,
    summaries,
)
from plantwatch.plans import change_feed, incremental, quality_gate, refresh, trusted, warehouse
from plantwatch.plans.publication import Publication
from plantwatch.plans.workspace import materialize, new_output_root
from plantwatch.schema import OBSERVATION_COLUMNS
from plantwatch.sources import csv_lines
from plantwatch.sources.tables import (
    CSV_LINES,
    OBSERVATIONS,
    read_csv_lines,
    read_monitor_readings,
    read_observations,
    read_registry,
    stream_table,
)
from plantwatch.streaming import incidents, streams


#: The first of the two refreshes of ``gold_change_feed`` takes what landed before.
FIRST_REFRESH_UNTIL = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

#: Monday from which on ``weekly_fault_forecast`` forecasts; earlier weeks train it.
FIRST_FORECAST_WEEK = dt.date(2025, 6, 30)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.silver_table(read_observations(spark, data_dir))


def _silver_from_lines(lines: DataFrame) -> DataFrame:
    return conform.silver_table(csv_lines.scan_typed(lines).select(*OBSERVATION_COLUMNS))


# --- Silver and Gold -------------------------------------------------------


def normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw name to Silver name for every column of the observations table."""
    return conform.column_name_map(spark, read_observations(spark, data_dir))


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations conformed to Silver: renamed columns plus flags and temperature difference."""
    return _silver(spark, data_dir)


def equipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold reliability summary per equipment and criticality."""
    return summaries.equipment_summary(_silver(spark, data_dir))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold summary per failure type."""
    return summaries.failure_summary(_silver(spark, data_dir))


def criticality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL report per equipment criticality with a two-place decimal fault rate."""
    return summaries.criticality_report(spark, _silver(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 50 rows of the equipment summary in key order."""
    return summaries.summary_preview(summaries.equipment_summary(_silver(spark, data_dir)))


# --- Profiling of the raw observations ---------------------------------------


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample: first 10 raw rows ordered by all columns."""
    return profiling.sample_rows(read_observations(spark, data_dir), 10)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each observation column."""
    return profiling.schema_report(spark, read_observations(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total raw observation rows."""
    return read_observations(spark, data_dir).agg(F.count(F.lit(1)).alias("total_rows"))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty input partition of the observation scan."""
    return profiling.partition_profile(read_observations(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per raw column in one wide row."""
    return profiling.null_counts(read_observations(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct and repeated whole rows."""
    return profiling.duplicate_rows(read_observations(spark, data_dir))


def id_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct sensor and equipment IDs."""
    return profiling.id_cardinality(read_observations(spark, data_dir))


def _freq(*keys: str, sort: bool = True):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return profiling.frequencies(read_observations(spark, data_dir), *keys, sort=sort)

    return job


observations_per_sensor = _freq("sensor_id")
observations_per_sensor.__doc__ = "Raw observations per sensor ID, sorted."
observations_per_equipment = _freq("equipment_id")
observations_per_equipment.__doc__ = "Raw observations per equipment ID, sorted."
equipment_criticality_counts = _freq("equipment_id", "equipment_criticality")
equipment_criticality_counts.__doc__ = "Rows per (equipment, criticality) pair."
fault_status_counts = _freq("fault_status", sort=False)
fault_status_counts.__doc__ = "Rows per fault status text."
failure_type_counts = _freq("failure_type", sort=False)
failure_type_counts.__doc__ = "Rows per failure type text."
fault_status_by_failure_type = _freq("fault_status", "failure_type")
fault_status_by_failure_type.__doc__ = "Contingency of fault status against failure type."
fault_by_trigger = _freq("fault_detected", "predictive_maintenance_trigger")
fault_by_trigger.__doc__ = "Contingency of fault indicator against maintenance trigger."
failure_type_by_trigger = _freq("failure_type", "predictive_maintenance_trigger")
failure_type_by_trigger.__doc__ = "Contingency of failure type against maintenance trigger."
fault_indicator_domain = _freq("fault_detected", sort=False)
fault_indicator_domain.__doc__ = "Rows per value of the fault indicator."
trigger_indicator_domain = _freq("predictive_maintenance_trigger", sort=False)
trigger_indicator_domain.__doc__ = "Rows per value of the maintenance trigger."


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed descriptive statistics of eight numeric Silver measures."""
    return profiling.numeric_summary(_silver(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of eight categorical Silver columns in one long table."""
    return profiling.categorical_profile(_silver(spark, data_dir))


# --- Dashboard figures --------------------------------------------------------


def _a1(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.equipment_summary(_silver(spark, data_dir))


def _a2(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.failure_summary(_silver(spark, data_dir))


def kpi_total_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet fault total."""
    return dashboard.kpi_total_faults(_a1(spark, data_dir))


def kpi_maintenance_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet maintenance trigger total."""
    return dashboard.kpi_maintenance_triggers(_a1(spark, data_dir))


def kpi_average_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-equipment fault rate and pooled fault rate."""
    return dashboard.kpi_average_fault_rate(_a1(spark, data_dir))


def kpi_average_maintenance_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-equipment average maintenance costs."""
    return dashboard.kpi_average_maintenance_cost(_a1(spark, data_dir))


def criticality_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet KPIs restricted to High-criticality equipment."""
    return dashboard.criticality_slice(_a1(spark, data_dir), ["High"])


def sliced_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page's KPIs and equipment charts restricted to High and Medium criticality."""
    return dashboard.overview_page(_a1(spark, data_dir), ["High", "Medium"])


def faults_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults per equipment, highest first."""
    return dashboard.faults_by_equipment(_a1(spark, data_dir))


def failure_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and percentage share per failure type."""
    return dashboard.failure_type_distribution(_a2(spark, data_dir))


def cost_by_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-equipment maintenance cost per criticality."""
    return dashboard.cost_by_criticality(_a1(spark, data_dir))


def repair_time_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average repair time per failure type."""
    return dashboard.failure_measure(_a2(spark, data_dir), "avg_repair_time_hours")


def vibration_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average vibration per failure type."""
    return dashboard.failure_measure(_a2(spark, data_dir), "avg_vibration_ms2")


def temperature_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature per failure type."""
    return dashboard.failure_measure(_a2(spark, data_dir), "avg_temperature_c")


def triggers_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance triggers per failure type."""
    return dashboard.failure_measure(_a2(spark, data_dir), "maintenance_triggers")


# --- Breakdowns ----------------------------------------------------------------


def maintenance_cost_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank by average maintenance cost within each criticality."""
    return breakdowns.maintenance_cost_rank(_a1(spark, data_dir))


def top_fault_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 equipment by faulty readings."""
    return breakdowns.top_fault_equipment(_silver(spark, data_dir), 10)


def fault_rate_by_external_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault rate per listed external factor."""
    return breakdowns.fault_rate_by_external_factor(_silver(spark, data_dir))


def fault_rate_by_operational_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault rate and triggers per operational status."""
    return breakdowns.fault_rate_by_operational_status(_silver(spark, data_dir))


def fault_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, faults and triggers by criticality and failure type with subtotals."""
    return breakdowns.fault_totals_rollup(_silver(spark, data_dir))


def criticality_failure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per criticality pivoted by published failure type."""
    return breakdowns.criticality_failure_pivot(_silver(spark, data_dir))


def fault_density_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults and equipment per 50 x 50 site-grid cell."""
    return breakdowns.fault_density_by_location(_silver(spark, data_dir), 50)


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between eight numeric measures."""
    return breakdowns.sensor_correlation_matrix(_silver(spark, data_dir))


def temperature_difference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment: mean, minimum and maximum of temperature above ambient."""
    return breakdowns.temperature_difference_summary(_silver(spark, data_dir))


def approx_distinct_sensors_per_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors per equipment."""
    return breakdowns.approx_distinct_sensors_per_equipment(_silver(spark, data_dir))


def approx_vibration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vibration median, p90 and p99 per failure type."""
    return breakdowns.approx_vibration_quantiles(_silver(spark, data_dir))


# --- Landed CSV lines ----------------------------------------------------------


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV data lines parsed by position into the 27 typed columns."""
    return csv_lines.scan_typed(read_csv_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type per CSV position, with the first landed header's names."""
    return csv_lines.inferred_types(read_csv_lines(spark, data_dir))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines with a wrong field count or unparsable cells."""
    return csv_lines.malformed_lines(read_csv_lines(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header line of each landed file against the export header."""
    return csv_lines.header_check(read_csv_lines(spark, data_dir))


def repeated_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier delivery."""
    return csv_lines.repeated_files(read_csv_lines(spark, data_dir))


def late_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: data lines, late lines and lines without a parsable time."""
    return csv_lines.late_rows(read_csv_lines(spark, data_dir), 24)


# --- Data quality ----------------------------------------------------------------


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of the six Silver quality rules."""
    return quality.rule_violations(_silver(spark, data_dir))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined Silver rows; return the quarantine as written."""
    path = new_output_root(spark, "quarantine_split")
    schema = quality_gate.write_quarantine_split(_silver(spark, data_dir), path)
    return quality_gate.read_gate(spark, path, schema, valid=False)


def criticality_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment reported with more than one criticality."""
    return quality.criticality_conflicts(_silver(spark, data_dir))


def fault_status_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault status text against the fault indicator."""
    return quality.fault_status_consistency(_silver(spark, data_dir))


def equipment_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment IDs spelled several ways."""
    return quality.equipment_id_variants(_silver(spark, data_dir))


def registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed equipment reconciled with the asset register."""
    return quality.registry_conformance(_silver(spark, data_dir), read_registry(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, fault and trigger totals of Silver against the Gold outputs."""
    return quality.layer_reconciliation(_silver(spark, data_dir), spark)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Silver rows."""
    return quality.dedup_observations(_silver(spark, data_dir))


# --- Time series and reliability --------------------------------------------------


def daily_equipment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings, faults, mean and peak measures per equipment."""
    return reliability.daily_equipment_trends(_silver(spark, data_dir))


def monthly_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fault rate per criticality."""
    return reliability.monthly_fault_rate(_silver(spark, data_dir))


def mean_time_between_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours between distinct fault times per equipment."""
    return reliability.mean_time_between_faults(_silver(spark, data_dir))


def days_since_last_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest maintenance and days to the latest reading per equipment."""
    return reliability.days_since_last_maintenance(_silver(spark, data_dir))


def equipment_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per equipment."""
    return reliability.equipment_health_snapshot(_silver(spark, data_dir))


def fault_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive faulty reading times per equipment."""
    return reliability.fault_streaks(_silver(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than 24 hours between consecutive readings of a sensor."""
    return reliability.sensor_reporting_gaps(_silver(spark, data_dir), 24.0)


def sensor_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading, readings and equipment per sensor."""
    return reliability.sensor_first_last_seen(_silver(spark, data_dir))


def rolling_vibration_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from the same sensor's previous 24 hours of vibration."""
    return reliability.rolling_vibration_zscores(_silver(spark, data_dir), 24, 5, 3.0)


def equipment_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each equipment's reported criticality."""
    return reliability.equipment_attribute_history(_silver(spark, data_dir))


def dependency_fault_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dependency link: readings and faults within 24 hours after the other equipment's fault, and the rest."""
    return event_windows.dependency_fault_propagation(read_registry(spark, data_dir), read_observations(spark, data_dir))


def trigger_alarm_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment: maintenance alarms that a fault followed within 7 days, and faults that one announced."""
    return event_windows.trigger_alarm_quality(read_observations(spark, data_dir), 7)


def maintenance_effect_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault rate in the 7 days before and after each maintenance of monitored equipment."""
    return event_windows.maintenance_effect_window(read_monitor_readings(spark, data_dir), 7)


def sensor_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors reported under more than one equipment, with the validity interval of each assignment."""
    return reliability.sensor_reassignment(read_monitor_readings(spark, data_dir))


# --- Dependency graph of the asset register ---------------------------------------


def dependency_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth, dangling end and cycles of each registered dependency chain."""
    return dependencies.dependency_roots(read_registry(spark, data_dir))


def downstream_equipment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment depending on each registered equipment, and their faults."""
    return dependencies.downstream_equipment_counts(
        read_registry(spark, data_dir), _silver(spark, data_dir)
    )


def dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of the dependency graph."""
    return dependencies.dependency_groups(read_registry(spark, data_dir))


# --- Batch refreshes and incremental maintenance -------------------------------------


def _publication(spark: SparkSession, job: str, store: str | None) -> Publication:
    """Where a job publishes its outputs: ``store``, or else a new place."""
    return Publication(spark, store or new_output_root(spark, job))


def full_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Landed CSV to Silver and Gold with all outputs written; returns the criticality report.

    In a ``store`` folder the outputs stay, and the next run replaces them all at once.
    """
    with _publication(spark, "full_refresh", store).new_run() as folder:
        return refresh.full_refresh(spark, read_csv_lines(spark, data_dir), folder)


def csv_folder_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A folder of CSV export files to Silver and Gold with all outputs written; returns Silver as stored.

    Here ``data_dir`` holds the export files, in folders of any depth. In a ``store``
    folder the outputs stay, and the next run replaces them all at once.
    """
    with _publication(spark, "csv_folder_refresh", store).new_run() as folder:
        return refresh.csv_folder_refresh(spark, data_dir, folder)


def silver_parquet_sink(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Silver written as Parquet (replacing earlier output in ``store``) and read back."""
    with _publication(spark, "silver_parquet_sink", store).new_run() as folder:
        return refresh.write_parquet(_silver(spark, data_dir), refresh.RefreshPaths(folder).silver)


def equipment_parquet_sink(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Equipment summary written as Parquet (replacing earlier output in ``store``) and read back in key order."""
    with _publication(spark, "equipment_parquet_sink", store).new_run() as folder:
        back = refresh.write_parquet(_a1(spark, data_dir), refresh.RefreshPaths(folder).equipment)
    return back.orderBy(*[F.col(k).asc_nulls_first() for k in summaries.EQUIPMENT_KEYS])


def failure_parquet_sink(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Failure summary written as Parquet (replacing earlier output in ``store``) and read back in key order."""
    with _publication(spark, "failure_parquet_sink", store).new_run() as folder:
        back = refresh.write_parquet(_a2(spark, data_dir), refresh.RefreshPaths(folder).failure)
    return back.orderBy(F.col("failure_type").asc_nulls_first())


def equipment_csv_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Equipment summary exported as one headered, sorted CSV file (replacing the one in ``store``) and read back."""
    a1 = _a1(spark, data_dir)
    with _publication(spark, "equipment_csv_export", store).new_run() as folder:
        path = refresh.RefreshPaths(folder).equipment_csv
        refresh.export_csv(a1, path, summaries.EQUIPMENT_KEYS)
    return refresh.read_csv_export(spark, path, a1)


def failure_csv_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Failure summary exported as one headered, sorted CSV file (replacing the one in ``store``) and read back."""
    a2 = _a2(spark, data_dir)
    with _publication(spark, "failure_csv_export", store).new_run() as folder:
        path = refresh.RefreshPaths(folder).failure_csv
        refresh.export_csv(a2, path, ["failure_type"])
    return refresh.read_csv_export(spark, path, a2)


def trusted_gold_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Equipment summary over landed lines without repeated files, bad lines and corrected readings.

    Also publishes the kept lines, those set aside with reasons, the skipped files and how
    many lines met each fate. In a ``store`` folder the next run replaces them all.
    """
    return trusted.trusted_refresh(spark, read_csv_lines(spark, data_dir), store or new_output_root(spark, "trusted_gold_refresh"))


def gold_change_feed(
    spark: SparkSession, data_dir: str, store: str | None = None, landed_before: dt.datetime = FIRST_REFRESH_UNTIL
) -> DataFrame:
    """Rows of the equipment summary that a second refresh adds or changes, for downstream consumers.

    The first refresh takes the lines that landed before ``landed_before``, the second one
    all lines. Lines without a landing time belong to the second only.
    """
    place, lines = store or new_output_root(spark, "gold_change_feed"), read_csv_lines(spark, data_dir)
    change_feed.refresh_with_changes(spark, _silver_from_lines(lines.where(F.col("landed_at") < landed_before)), place)
    return change_feed.refresh_with_changes(spark, _silver_from_lines(lines), place)


def warehouse_star_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Observations loaded into daily facts with equipment and failure type dimensions; the facts with their names.

    In a ``store`` folder the star stays, and later loads keep every member's surrogate key.
    """
    place = store or new_output_root(spark, "warehouse_star_load")
    return warehouse.load_star(spark, read_observations(spark, data_dir), read_registry(spark, data_dir), place)


def silver_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver exposed to SQL as the session view sensor_maintenance, queried back."""
    summaries.register_silver_view(_silver(spark, data_dir))
    return spark.sql(f"SELECT * FROM {summaries.SILVER_VIEW}")


def silver_gold_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed observations to Silver and Gold; returns the equipment summary as written.

    In a ``store`` folder the outputs stay, and the next run replaces them all at once.
    """
    with _publication(spark, "silver_gold_refresh", store).new_run() as folder:
        return refresh.silver_gold_refresh(spark, read_observations(spark, data_dir), folder)


def partitioned_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written partitioned by UTC observation date; rows per partition as read back."""
    path = new_output_root(spark, "partitioned_silver")
    silver = _silver(spark, data_dir)
    incremental.write_partitioned_silver(silver, path)
    table = incremental.read_partitioned_silver(spark, path, silver.schema)
    return incremental.partition_row_counts(table)


def latest_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines merged into a Silver table keyed by sensor and time; the latest line wins.

    Two deliveries are merged one after the other: the files that landed in the first
    half of the time covered, and the later ones. Lines without a landing time belong to
    the first delivery.
    """
    path = new_output_root(spark, "latest_observation_upsert")
    lines = read_csv_lines(spark, data_dir)
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is None or first == last:
        return incremental.upsert_latest(spark, lines, path)
    half = first + (last - first) / 2
    later = F.coalesce(F.col("landed_at") > half, F.lit(False))
    incremental.upsert_latest(spark, lines.where(~later), path)
    return incremental.upsert_latest(spark, lines.where(later), path)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment summary kept as per-key sums, merged one UTC day at a time.

    Silver is read once into per-day partial sums (written to the checkpoint
    folder); the days are merged in two passes and the first pass is then
    offered again, which the batch log turns into a no-op.
    """
    store = incremental.GoldStore(spark, new_output_root(spark, "gold_incremental_merge"))
    partials = materialize(incremental.GoldStore.daily_partials(_silver(spark, data_dir)), "daily_partials")
    ids = incremental.partial_batch_ids(partials)
    half = len(ids) // 2
    store.merge_partials(partials, ids[:half])
    store.merge_partials(partials, ids[half:])
    store.merge_partials(partials, ids[:half])
    return store.summary()


# --- Streaming ------------------------------------------------------------------------


def incremental_silver_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Landed lines streamed into an append-only Silver table; the table as it stands after.

    With a ``store`` folder the table and the stream's progress stay there, and the
    next run takes only files that have landed since.
    """
    root = store or new_output_root(spark, "incremental_silver_stream")
    lines = stream_table(spark, data_dir, CSV_LINES)
    streams.ingest_silver(lines, f"{root}/silver", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/silver")


def streaming_equipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment summary maintained by a complete-mode stream; the table after the stream."""
    root = new_output_root(spark, "streaming_equipment_summary")
    streams.complete_gold(
        stream_table(spark, data_dir, OBSERVATIONS),
        summaries.EQUIPMENT_KEYS,
        streams.equipment_summary_from_sums,
        f"{root}/gold",
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/gold").orderBy(
        F.col("equipment_id").asc_nulls_first(), F.col("equipment_criticality").asc_nulls_first()
    )


def streaming_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure summary maintained by a complete-mode stream; the table after the stream."""
    root = new_output_root(spark, "streaming_failure_summary")
    streams.complete_gold(
        stream_table(spark, data_dir, OBSERVATIONS),
        ["failure_type"],
        streams.failure_summary_from_sums,
        f"{root}/gold",
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/gold").orderBy(F.col("failure_type").asc_nulls_first())


def hourly_fault_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings, faults and triggers per equipment from an event-time stream.

    Late readings are never dropped: each micro-batch appends per-window
    partial counts and the table sums them.
    """
    root = new_output_root(spark, "hourly_fault_windows_stream")
    silver = conform.silver_table(stream_table(spark, data_dir, OBSERVATIONS))
    streams.window_partials_to_table(silver, f"{root}/partials", f"{root}/checkpoint")
    return streams.current_windows(spark, f"{root}/partials")


def stream_dedup_observations(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Observations de-duplicated as they stream in; the table after the stream.

    A ``store`` folder keeps the table and the stream's progress for the next run.
    """
    root = store or new_output_root(spark, "stream_dedup_observations")
    streams.dedup_stream(stream_table(spark, data_dir, OBSERVATIONS), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def fault_incident_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Faulty readings grouped into incidents as they stream in; all incidents after the stream.

    A ``store`` folder keeps the incidents and the stream's progress for the next run.
    """
    root = store or new_output_root(spark, "fault_incident_stream")
    incidents.faults_to_incidents(stream_table(spark, data_dir, OBSERVATIONS), f"{root}/incidents", f"{root}/checkpoint")
    return incidents.current_incidents(spark, f"{root}/incidents")


# --- Learned jobs ------------------------------------------------------------------------


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault probability for readings after the time cut-off, from a model trained before it."""
    return learning.fault_classifier(_silver(spark, data_dir))


def weekly_fault_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a fault per monitored equipment and week, from what was known before the week."""
    return forecast.weekly_fault_forecast(read_monitor_readings(spark, data_dir), FIRST_FORECAST_WEEK)


def trigger_leakage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of trigger models without and with failure type."""
    return learning.trigger_leakage_model(_silver(spark, data_dir))


def equipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of equipment reading profiles."""
    return learning.equipment_clusters(_silver(spark, data_dir), 4)


# --- Diagnostics ---------------------------------------------------------------------------


def power_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per equipment whose power departs from voltage x current by over 10%."""
    return diagnostics.power_consistency(_silver(spark, data_dir), 10.0)


def maintenance_type_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault rate, repair time and cost per maintenance type and criticality."""
    return diagnostics.maintenance_type_fault_rate(_silver(spark, data_dir))


def voltage_glitch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltage dropouts and glitches per equipment and day."""
    return diagnostics.voltage_glitch_counts(_silver(spark, data_dir))


def sensor_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vibration and temperature per sensor against its first month."""
    return diagnostics.sensor_drift_by_month(_silver(spark, data_dir))


def registry_criticality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment whose readings report another criticality than the register."""
    return diagnostics.registry_criticality_drift(
        _silver(spark, data_dir), read_registry(spark, data_dir)
    )
