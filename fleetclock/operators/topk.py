"""Exact top-k per group without sorting a whole group in one task.

Rows are first spread over ``salts`` sub-groups by a hash of the row; each
sub-group keeps its best ``k``.  The true top ``k`` of a group is among
those candidates, so the final ranking sorts at most ``k * salts`` rows per
group, however large or skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salts: int = 32) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties)."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    salted = df.withColumn("__salt", salt)
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("__salt", "__r")
    )
