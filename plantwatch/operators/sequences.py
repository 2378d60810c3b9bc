"""Running totals and positions within a key, without one task per key.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task,
which fails when one sensor or equipment holds a large share of the data.
``running_totals`` range-partitions the rows on (key, order) into balanced
slices, computes running sums inside each (slice, key), and adds the totals of
the key's earlier slices. Only the first and last key of a slice can reach into
others, so that this takes at most two rows per slice, however large the data.
Positions, islands of consecutive values and the time of the next row are all
built on it.

The sliced rows are checkpointed to the session's shared checkpoint folder:
range bounds come from a random sample, so the slice numbers must be fixed
once for the two passes that read them, and the upstream work is not redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.plans.workspace import checkpoint_root


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: dict[str, Column],
    num_slices: int | None = None,
    following: dict[str, Column] | None = None,
) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that expression within ``keys``.

    Rows are ordered by ``order`` (ascending columns; ties are summed in an
    arbitrary order, so make (keys, order) unique when that matters). The
    running sum includes the current row.

    For each name in ``following``, add that expression's value in the key's next row (NULL
    in the last row). In the order of the rows it must never fall, and it must not be NULL.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    following = following or {}
    checkpoint_root(spark)
    sliced = (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_order = Window.partitionBy("_slice", *keys).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select(
        "*",
        *[F.sum(expr).over(so_far).alias(f"_local_{name}") for name, expr in values.items()],
        *[F.lead(expr).over(in_order).alias(f"_next_{name}") for name, expr in following.items()],
    )
    totals = sliced.groupBy("_slice", *keys).agg(
        *[F.sum(expr).alias(f"_t_{name}") for name, expr in values.items()],
        *[F.min(expr).alias(f"_first_{name}") for name, expr in following.items()],
    )
    slices = Window.partitionBy(*keys).orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    # Keys that lie in one slice need nothing from others.
    others = totals.select(
        "_slice",
        *keys,
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_slices"),
        *[F.sum(f"_t_{name}").over(earlier).alias(f"_off_{name}") for name in values],
        *[F.lead(f"_first_{name}").over(slices).alias(f"_first_{name}") for name in following],
    ).where("_slices > 1")
    same_part = F.lit(True)
    for c in ["_slice", *keys]:
        same_part &= F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    joined = local.alias("l").join(F.broadcast(others).alias("r"), same_part, "left")
    return joined.select(
        *[F.col(f"l.{c}") for c in df.columns],
        *[
            (F.col(f"l._local_{name}") + F.coalesce(F.col(f"r._off_{name}"), F.lit(0))).alias(name)
            for name in values
        ],
        *[F.coalesce(f"l._next_{name}", f"r._first_{name}").alias(name) for name in following],
    )


def sequence_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    following: dict[str, Column] | None = None,
) -> DataFrame:
    """1-based position of each row within its key in ``order`` (rows unique in (keys, order)).

    ``following`` adds values of the next row, as in ``running_totals``.
    """
    one = {name: F.lit(1).cast("bigint")}
    return running_totals(df, keys, order, one, following=following).withColumn(name, F.col(name).cast("bigint"))
