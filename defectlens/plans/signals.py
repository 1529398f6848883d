"""Early-warning views built on the complaint and recall tables.

* ``complaint_trend``: unique complaints per model, component and filing month,
  to see complaint surges ahead of recalls.
* ``unrecalled_risks``: ranked risk groups that no recall on the same model and
  main system covers yet.
* ``recall_lag_by_component``: recall lag per main system.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import WHITESPACE_CLASS, normalize_key, round_half_even
from defectlens.operators.sizing import broadcast_if_small
from defectlens.plans.lag import COMPLAINTS_BY_COMPONENT_SQL, RECALL_LAG_SQL
from defectlens.plans.recalls import CLEAN_RECALLS_SQL
from defectlens.plans.risk import RISK_BY_COMPONENT_SQL

RECALL_KEY_BROADCAST_ROWS = 1_000_000


def complaint_trend(components: DataFrame) -> DataFrame:
    """Distinct complaints per canonical model, component (as listed, case
    kept) and month of filing; rows without a model, component or filing date
    are left out. Counted with a partial aggregation on (group, id) first, so a
    hot component never gathers its raw rows in one task."""
    rows = components.where(
        F.col("model_clean").isNotNull() & F.col("component").isNotNull() & F.col("complaint_date").isNotNull()
    ).select("model_clean", "component", F.trunc("complaint_date", "month").alias("month"), "odiNumber")
    return (
        rows.groupBy("model_clean", "component", "month")
        .agg(F.count_distinct("odiNumber").cast("long").alias("n_complaints"))
        .orderBy("model_clean", "component", "month")
    )


def unrecalled_risks(risk: DataFrame, recalls_clean: DataFrame) -> DataFrame:
    """Rows of the ranked risk table whose model and upper-cased, stripped
    component match no recall's model and main system (dated or not)."""
    covered = (
        recalls_clean.select(
            F.col("model_clean").alias("_model"), normalize_key("component_main").alias("_system")
        )
        .where(F.col("_model").isNotNull() & F.col("_system").isNotNull())
        .distinct()
    )
    keyed = risk.withColumn("_model", F.col("model_clean")).withColumn("_system", normalize_key("component"))
    open_risks = keyed.join(broadcast_if_small(covered, RECALL_KEY_BROADCAST_ROWS), ["_model", "_system"], "left_anti")
    return open_risks.select(*risk.columns).orderBy(F.desc("risk_score"), F.asc("model_clean"), F.asc("component"))


def recall_lag_by_component(lag: DataFrame) -> DataFrame:
    """Per main system of the recall lag table: matched recalls, mean lag
    (halves to even, 1 decimal), exact median truncated toward zero, longest."""
    return (
        lag.groupBy("component")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_recalls"),
            round_half_even(F.avg("lag_days"), 1).alias("avg_lag_days"),
            F.median("lag_days").cast("long").alias("median_lag_days"),
            F.max("lag_days").cast("long").alias("max_lag_days"),
        )
        .orderBy(F.desc("avg_lag_days"), F.asc("component"))
    )


def early_warning(
    components: DataFrame,
    recalls_clean: DataFrame,
    recent_months: int = 3,
    baseline_months: int = 12,
    min_recent: int = 3,
    surge: float = 2.0,
    fetched: dt.datetime | None = None,
) -> DataFrame:
    """Model and component pairs whose complaints surge with no recall yet.

    Filing dates after ``fetched``, the time of the latest fetch, are mistakes
    and don't count. As of the latest filing month in the data, ``recent`` counts distinct
    complaints filed in the last ``recent_months`` months and ``baseline`` is
    the monthly average over the ``baseline_months`` before them. A pair is
    listed when it has at least ``min_recent`` recent complaints, its recent
    monthly rate is at least ``surge`` times the baseline (or the baseline is
    empty), and no recall on the same model and upper-cased main system is
    dated on or before the as-of month's end or undated. Components are
    compared upper-cased and stripped, as in the recall match.

    Each pair's counts are one conditional aggregation over its filing months
    (partial aggregation before the shuffle); the as-of month is a single
    scalar; the recall keys are broadcast after a size check.
    """
    if fetched is not None:
        components = components.where(F.col("complaint_date") <= F.lit(fetched.date()))
    rows = components.where(F.col("model_clean").isNotNull() & F.col("complaint_date").isNotNull()).select(
        F.col("model_clean").alias("model"),
        normalize_key("component").alias("component"),
        F.trunc("complaint_date", "month").alias("month"),
        "odiNumber",
    ).where(F.col("component").isNotNull())
    as_of = rows.agg(F.max("month")).first()[0]
    if as_of is None:
        return rows.sparkSession.createDataFrame([], EARLY_WARNING_SCHEMA)
    recent_start = F.add_months(F.lit(as_of), -(recent_months - 1))
    baseline_start = F.add_months(F.lit(as_of), -(recent_months + baseline_months - 1))
    window = rows.where(F.col("month") >= baseline_start).dropDuplicates(["model", "component", "month", "odiNumber"])
    counts = window.groupBy("model", "component").agg(
        F.sum(F.when(F.col("month") >= recent_start, 1).otherwise(0)).cast("long").alias("recent_complaints"),
        F.sum(F.when(F.col("month") < recent_start, 1).otherwise(0)).cast("long").alias("_baseline_total"),
    )
    recalled = (
        recalls_clean.where(F.col("recall_date").isNull() | (F.col("recall_date") <= F.last_day(F.lit(as_of))))
        .select(F.col("model_clean").alias("model"), normalize_key("component_main").alias("component"))
        .where(F.col("model").isNotNull() & F.col("component").isNotNull())
        .distinct()
    )
    open_pairs = counts.join(broadcast_if_small(recalled, RECALL_KEY_BROADCAST_ROWS), ["model", "component"], "left_anti")
    baseline = F.col("_baseline_total") / F.lit(float(baseline_months))
    ratio = F.when(baseline > 0, (F.col("recent_complaints") / F.lit(float(recent_months))) / baseline)
    flagged = open_pairs.where(
        (F.col("recent_complaints") >= min_recent) & (ratio.isNull() | (ratio >= F.lit(surge)))
    )
    return flagged.select(
        F.lit(as_of).alias("as_of_month"),
        "model",
        "component",
        "recent_complaints",
        F.round(baseline, 3).alias("baseline_monthly"),
        F.round(ratio, 3).alias("surge_ratio"),
    ).orderBy(F.desc_nulls_first("surge_ratio"), F.desc("recent_complaints"), "model", "component")


def component_lifecycle(components: DataFrame, recalls_clean: DataFrame) -> DataFrame:
    """Per canonical model and upper-cased main system with complaints: the
    first complaint filing date, the first recall date (NULL if never
    recalled), and how many distinct complaints were filed before it and on or
    after it (all count as before when the pair was never recalled). Components are compared upper-cased and stripped, as in
    the recall match; undated complaints and undated recalls are left out.

    The first recall per key is a small aggregate (models x systems) joined
    back after a size check, so the complaint rows are never shuffled for the
    join; the counts are one partial aggregation per key and complaint.
    """
    rows = components.where(F.col("model_clean").isNotNull() & F.col("complaint_date").isNotNull()).select(
        F.col("model_clean").alias("model"),
        normalize_key("component").alias("component"),
        "complaint_date",
        "odiNumber",
    ).where(F.col("component").isNotNull())
    first_recall = (
        recalls_clean.where(F.col("recall_date").isNotNull())
        .select(F.col("model_clean").alias("model"), normalize_key("component_main").alias("component"), "recall_date")
        .where(F.col("model").isNotNull() & F.col("component").isNotNull())
        .groupBy("model", "component")
        .agg(F.min("recall_date").alias("first_recall_date"))
    )
    keyed = rows.join(broadcast_if_small(first_recall, RECALL_KEY_BROADCAST_ROWS), ["model", "component"], "left")
    per_complaint = keyed.groupBy("model", "component", "odiNumber").agg(
        F.min("complaint_date").alias("filed"), F.max("first_recall_date").alias("first_recall_date")
    )
    after = F.coalesce(F.col("filed") >= F.col("first_recall_date"), F.lit(False))
    return per_complaint.groupBy("model", "component").agg(
        F.min("filed").alias("first_complaint_date"),
        F.max("first_recall_date").alias("first_recall_date"),
        F.sum(F.when(after, 0).otherwise(1)).cast("long").alias("complaints_before_recall"),
        F.sum(F.when(after, 1).otherwise(0)).cast("long").alias("complaints_after_recall"),
    ).orderBy("model", "component")


EARLY_WARNING_SCHEMA = (
    "as_of_month date, model string, component string, recent_complaints bigint, "
    "baseline_monthly double, surge_ratio double"
)


# DuckDB statements over the landed tables, used to check the plans.
COMPLAINT_TREND_SQL = f"""
SELECT model_clean, component, CAST(date_trunc('month', complaint_date) AS DATE) AS month,
  CAST(count(DISTINCT odiNumber) AS BIGINT) AS n_complaints
FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
WHERE model_clean IS NOT NULL AND component IS NOT NULL AND complaint_date IS NOT NULL
GROUP BY ALL
"""

UNRECALLED_RISKS_SQL = f"""
SELECT r.* FROM ({RISK_BY_COMPONENT_SQL}) AS r
WHERE NOT EXISTS (
  SELECT 1 FROM ({CLEAN_RECALLS_SQL}) AS rec
  WHERE rec.model_clean = r.model_clean
    AND nullif(regexp_replace(upper(rec.component_main), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '')
      = nullif(regexp_replace(upper(r.component), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), ''))
"""

RECALL_LAG_BY_COMPONENT_SQL = f"""
SELECT component, CAST(count(*) AS BIGINT) AS n_recalls,
  round_even(avg(lag_days) * 10, 0) / 10 AS avg_lag_days,
  CAST(trunc(median(lag_days)) AS BIGINT) AS median_lag_days,
  max(lag_days) AS max_lag_days
FROM ({RECALL_LAG_SQL}) AS lag
GROUP BY component
"""

EARLY_WARNING_SQL = f"""
WITH rows AS (
  SELECT model_clean AS model,
    nullif(regexp_replace(upper(component), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component,
    CAST(date_trunc('month', complaint_date) AS DATE) AS month, odiNumber
  FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
  WHERE model_clean IS NOT NULL AND complaint_date <= (SELECT max(CAST(fetched_at AS DATE)) FROM complaint_records)
), keyed AS (SELECT * FROM rows WHERE component IS NOT NULL),
latest AS (SELECT max(month) AS as_of FROM keyed),
win AS (
  SELECT DISTINCT model, component, month, odiNumber FROM keyed, latest
  WHERE month >= CAST(as_of - INTERVAL 14 MONTH AS DATE)
), counts AS (
  SELECT model, component,
    CAST(sum(CASE WHEN month >= CAST(as_of - INTERVAL 2 MONTH AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS recent_complaints,
    sum(CASE WHEN month < CAST(as_of - INTERVAL 2 MONTH AS DATE) THEN 1 ELSE 0 END) / 12.0 AS baseline
  FROM win, latest GROUP BY model, component
), recalled AS (
  SELECT DISTINCT model_clean AS model,
    nullif(regexp_replace(upper(component_main), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component
  FROM ({CLEAN_RECALLS_SQL}) AS rec, latest
  WHERE recall_date IS NULL OR recall_date <= last_day(as_of)
)
SELECT as_of AS as_of_month, c.model, c.component, c.recent_complaints,
  round(c.baseline, 3) AS baseline_monthly,
  round(CASE WHEN c.baseline > 0 THEN (c.recent_complaints / 3.0) / c.baseline END, 3) AS surge_ratio
FROM counts c, latest
WHERE NOT EXISTS (SELECT 1 FROM recalled r WHERE r.model = c.model AND r.component = c.component)
  AND c.recent_complaints >= 3
  AND (c.baseline = 0 OR (c.recent_complaints / 3.0) / c.baseline >= 2.0)
"""

COMPONENT_LIFECYCLE_SQL = f"""
WITH rows AS (
  SELECT model_clean AS model,
    nullif(regexp_replace(upper(component), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component,
    complaint_date, odiNumber
  FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
  WHERE model_clean IS NOT NULL AND complaint_date IS NOT NULL
), first_recall AS (
  SELECT model_clean AS model,
    nullif(regexp_replace(upper(component_main), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component,
    min(recall_date) AS first_recall_date
  FROM ({CLEAN_RECALLS_SQL}) AS rec
  WHERE recall_date IS NOT NULL
  GROUP BY 1, 2
), per_complaint AS (
  SELECT r.model, r.component, r.odiNumber, min(r.complaint_date) AS filed, min(f.first_recall_date) AS first_recall_date
  FROM rows r LEFT JOIN first_recall f ON f.model = r.model AND f.component = r.component
  WHERE r.component IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT model, component, min(filed) AS first_complaint_date, max(first_recall_date) AS first_recall_date,
  CAST(sum(CASE WHEN filed >= first_recall_date THEN 0 ELSE 1 END) AS BIGINT) AS complaints_before_recall,
  CAST(sum(CASE WHEN filed >= first_recall_date THEN 1 ELSE 0 END) AS BIGINT) AS complaints_after_recall
FROM per_complaint
GROUP BY 1, 2
"""

__all__ = [
    "COMPONENT_LIFECYCLE_SQL",
    "component_lifecycle",
    "EARLY_WARNING_SQL",
    "early_warning",
    "COMPLAINT_TREND_SQL",
    "RECALL_LAG_BY_COMPONENT_SQL",
    "UNRECALLED_RISKS_SQL",
    "complaint_trend",
    "recall_lag_by_component",
    "unrecalled_risks",
]
