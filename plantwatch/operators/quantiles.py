"""Exact quantiles per key without a task that sees all values of a key.

Equal values are counted before they are shuffled, and the counts added up in value
order over balanced slices. A quantile is the first value whose running count reaches
its rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.sequences import running_totals


def counted_values(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Each distinct non-NULL ``value`` of a ``key`` (NULL is a key) with its place among the key's values.

    Columns: key, value, ``n`` rows with this value, ``upto`` rows with this or a smaller one,
    and the key's ``total`` rows and ``mean``.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, [key], [F.col(value).asc()], {"upto": F.col("n")})
    totals = placed.groupBy(F.col(key).alias("total_key")).agg(
        F.sum("n").alias("total"), (F.sum(F.col(value) * F.col("n")) / F.sum("n")).alias("mean")
    )
    return placed.join(totals, F.col(key).eqNullSafe(F.col("total_key"))).drop("total_key")


def quantile(value: str, percent: int) -> Column:
    """Aggregate over ``counted_values``: the value whose ascending rank is ``percent`` % of all, rounded up."""
    return F.min(F.when(F.col("upto") >= F.floor((F.col("total") * percent + 99) / 100), F.col(value)))
