"""Ranked top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``rank``.

    ``order_by`` must be total (add the keys as tie-breakers) or the limit may
    pick different rows between runs. The limit is planned as a per-partition
    top-k merged in one small final step (TakeOrderedAndProject); the rank is
    numbered over those at most ``k`` rows only.
    """
    top = df.orderBy(*order_by).limit(k)
    numbered = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
    return top.select(numbered.cast("long").alias(rank), *df.columns)


def preview(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by``, projected to the ``columns`` the
    frame has (absent ones are skipped)."""
    present = [c for c in columns if c in df.columns]
    return df.orderBy(*order_by).limit(n).select(*present)
