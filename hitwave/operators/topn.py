"""Ranked top-n, overall and per group.

``top_n`` orders and limits first, so Spark plans a per-partition top-k followed by
one small merge (``TakeOrderedAndProject``); the rank is numbered over the n kept
rows only.  ``top_n_per_group`` numbers rows with ``row_number`` and keeps rank <= n;
Spark inserts a ``WindowGroupLimit`` before the shuffle, so each map task sends at
most n rows per group and a hot group never reaches a reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with ``rank_col`` = 1..n (a bigint)."""
    kept = df.orderBy(*order).limit(n)
    # The window sees at most n rows, so one partition is the right size for it.
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows with ``rank_col`` 1..n within each group, in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_col) <= n)
