"""Keep-first deduplication and its audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_first_rank"


def _order(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], skip_if_missing: bool = False
) -> DataFrame:
    """Keep the first row per key in an explicit order; NULL keys form one group.

    ``row_number() == 1`` over the key lets Spark plan a partial group limit
    before the shuffle, so each map task sends at most one row per key per
    partition: a key repeated across a third of the input still ships one row
    per task. The order must be total up to identical copies, otherwise the
    kept row would be arbitrary; there is no fallback to arrival order. With
    ``skip_if_missing``, a frame lacking a key column is returned unchanged.
    """
    if not order_by:
        raise ValueError("dedup_first needs an explicit order")
    if skip_if_missing and not set(keys) <= set(df.columns):
        return df
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_audit(df: DataFrame, key: str) -> DataFrame:
    """Rows before and after keeping one row per ``key``; a NULL key is one value."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        (F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("long"))).alias("rows_after"),
    ).select(
        F.col("rows_before").cast("long"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
    )
