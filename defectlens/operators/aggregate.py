"""Grouped summaries. All are hash aggregates with a partial (map-side) phase,
so a hot group key costs one partial row per map task, not one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.metrics import SEVERITY_BASE, SEVERITY_WEIGHTS, ratio_half_up, round_half_even, severity

FRAME = "frame"
SQL = "sql"


def with_severity(
    df: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    base: float = SEVERITY_BASE,
    out: str = "severity",
) -> DataFrame:
    return df.withColumn(out, severity(weights, base))


def risk_summary(
    rows: DataFrame,
    keys: Sequence[str] = ("model_clean", "component"),
    severity_col: str = "severity",
    dialect: str = FRAME,
) -> DataFrame:
    """Per group: ``frequency`` (rows), ``risk_score`` (sum of severity) and
    ``avg_severity`` (mean to 2 decimals).

    ``frame``: NULL groups are dropped and the mean rounds halves to even on the
    double mean. ``sql``: NULL values form their own groups and the exact mean
    rounds halves away from zero.
    """
    keys = list(keys)
    if dialect == FRAME:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    elif dialect != SQL:
        raise ValueError(f"unknown dialect {dialect!r}")
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum(severity_col).cast("long").alias("risk_score"),
    )
    if dialect == FRAME:
        avg = round_half_even(F.col("risk_score") / F.col("frequency"), 2)
    else:
        avg = ratio_half_up("risk_score", "frequency", 2)
    return grouped.select(*keys, "frequency", "risk_score", avg.alias("avg_severity"))


def lag_summary(lag: DataFrame, key: str = "model", dialect: str = FRAME) -> DataFrame:
    """Per ``key``: matched recalls, mean lag to 1 decimal and longest lag."""
    grouped = lag.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_recalls"),
        F.sum("lag_days").cast("long").alias("_total"),
        F.avg("lag_days").alias("_mean"),
        F.max("lag_days").cast("long").alias("max_lag_days"),
    )
    if dialect == FRAME:
        avg = round_half_even("_mean", 1)
    elif dialect == SQL:
        avg = ratio_half_up("_total", "n_recalls", 1)
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    return grouped.select(key, "n_recalls", avg.alias("avg_lag_days"), "max_lag_days")


def lag_stats(lag: DataFrame) -> DataFrame:
    """One row of overall lag figures, or none for no input: count, mean to 1
    decimal (halves to even), exact median truncated toward zero, min and max.

    The exact median keeps one counter per distinct lag value; lag values are
    bounded by the calendar (days), so this buffer stays small at any scale.
    """
    stats = lag.agg(
        F.count(F.lit(1)).alias("n_matched"),
        round_half_even(F.avg("lag_days"), 1).alias("mean_lag_days"),
        F.median("lag_days").alias("_median"),
        F.min("lag_days").cast("long").alias("min_lag_days"),
        F.max("lag_days").cast("long").alias("max_lag_days"),
    )
    return stats.where(F.col("n_matched") > 0).select(
        "n_matched",
        "mean_lag_days",
        F.col("_median").cast("long").alias("median_lag_days"),
        "min_lag_days",
        "max_lag_days",
    )


def value_counts(df: DataFrame, column: str, out: str = "count", order: str = "count") -> DataFrame:
    """Non-NULL frequencies of ``column``: most frequent first (ties by value)
    or in value order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    if order == "count":
        return counts.orderBy(F.desc(out), F.asc(column))
    if order == "value":
        return counts.orderBy(column)
    raise ValueError(f"unknown order {order!r}")


def sum_by(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per ``key`` (exact text; NULL keys dropped)."""
    sums: list[Column] = [F.sum(m).cast("long").alias(m) for m in measures]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)
