"""Ranking within groups without sending a whole group to one task.

A window partitioned by a low-cardinality key (criticality, say) puts every
row of a key into a single task. ``dense_rank_within`` ranks the distinct
(group, value) pairs with ``sequences.sequence_index``, which works on
balanced range slices, and joins the ranks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.sequences import sequence_index


def dense_rank_within(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col`` within ``group_col`` (NULL group allowed).

    Rows with a NULL value get a NULL rank. Equal values share a rank.
    """
    v = F.col(value_col)
    pairs = df.select(group_col, value_col).where(v.isNotNull()).distinct()
    ranked = sequence_index(pairs, [group_col], [v.desc() if descending else v.asc()], rank_col)
    return df.alias("d").join(
        ranked.alias("r"),
        F.col(f"d.{group_col}").eqNullSafe(F.col(f"r.{group_col}"))
        & (F.col(f"d.{value_col}") == F.col(f"r.{value_col}")),
        "left",
    ).select("d.*", F.col(f"r.{rank_col}").cast("int").alias(rank_col))
