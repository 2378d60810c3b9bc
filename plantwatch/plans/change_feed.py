"""Rows of a summary that are new or different since the refresh before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators import summaries
from plantwatch.plans.publication import Publication


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows by which ``after`` differs from ``before``: its columns and ``change``.

    Rows are matched by ``keys``, unique in each table, and null equals null everywhere.
    ``change`` is 'insert' for a new key and 'update' if any other column differs; both
    carry the later row. 'delete' carries a key that is gone, with nulls. Applying
    the changes by key to ``before`` gives ``after``.
    """
    values = [c for c in after.columns if c not in keys]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*keys).alias(f"{name}_key"), F.struct(*values).alias(name))

    both = side(before, "old").join(side(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    key = F.coalesce("new_key", "old_key")
    return (
        both.where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*(key[k].alias(k) for k in keys), change.alias("change"), "old", *(F.col("new")[v].alias(v) for v in values))
    )


def refresh_with_changes(spark: SparkSession, silver: DataFrame, store: str) -> DataFrame:
    """Replace the equipment summary kept in ``store`` and publish what changed; the changes as written.

    Both tables of a run are published together. Against an empty store every row is an
    insert. ``previous_observations`` is the observations the key had before.
    """
    publication = Publication(spark, store)
    earlier = publication.current()
    with publication.new_run() as folder:
        summaries.equipment_summary(silver).write.parquet(f"{folder}/equipment_summary")
        summary = spark.read.parquet(f"{folder}/equipment_summary")
        before = spark.read.parquet(f"{earlier}/equipment_summary") if earlier else summary.limit(0)
        changes = table_changes(before, summary, summaries.EQUIPMENT_KEYS)
        changes = changes.withColumn("previous_observations", F.col("old.total_observations"))
        measures = [c for c in summary.columns if c not in summaries.EQUIPMENT_KEYS]
        changes.select(*summaries.EQUIPMENT_KEYS, "change", "previous_observations", *measures).write.parquet(f"{folder}/changes")
    return spark.read.parquet(f"{folder}/changes")
