"""Top-k reports, globally and per group, with a 1-based ``rank`` column.

The global form is ``orderBy().limit(k)``, which Spark plans as ``TakeOrderedAndProject``: each
task keeps its own k best rows and only those reach the final merge, so no full sort happens.
The rank is numbered after the limit, over at most k rows.

The per-group form filters ``row_number() <= k``; Spark inserts a partial ``WindowGroupLimit``
before the shuffle, so a hot group ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), numbered 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k within the group."""
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    return ranked.select(*groups, rank_col, *[c for c in df.columns if c not in groups])
