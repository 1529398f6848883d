"""Recall lag: how long from the first complaint to the recall.

A recall matches a complaint component row when the canonical models are equal,
the recall's main system and the complaint component are equal after
upper-casing and stripping, and the complaint was filed strictly before the
recall date. NULL or empty keys and NULL dates never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import WHITESPACE_CLASS, days_between, normalize_key
from defectlens.operators.aggregate import FRAME, SQL, lag_stats, lag_summary
from defectlens.operators.lag import first_prior_signal, prior_matches
from defectlens.operators.reshape import drop_undated
from defectlens.operators.topk import top_k
from defectlens.plans.complaints import CLEAN_COMPLAINTS_SQL
from defectlens.plans.recalls import CLEAN_RECALLS_SQL

KEYS = ("model", "component")


def recall_targets(recalls_clean: DataFrame) -> DataFrame:
    """Dated recalls keyed for matching: campaign, model, normalised main
    system (NULL if empty) and recall date."""
    return drop_undated(recalls_clean, "recall_date").select(
        F.col("NHTSACampaignNumber").alias("campaign"),
        F.col("model_clean").alias("model"),
        normalize_key("component_main").alias("component"),
        "recall_date",
    )


def complaint_signals(components: DataFrame) -> DataFrame:
    """Complaint component rows keyed for matching."""
    return components.select(
        F.col("model_clean").alias("model"),
        normalize_key("component").alias("component"),
        "complaint_date",
        "odiNumber",
    )


def _first_prior(recalls_clean: DataFrame, components: DataFrame) -> DataFrame:
    signals = complaint_signals(components).select(*KEYS, "complaint_date")
    return first_prior_signal(
        recall_targets(recalls_clean),
        signals,
        KEYS,
        "recall_date",
        "complaint_date",
        first_out="first_complaint_date",
        count_out="n_prior_complaints",
    )


def recall_lag(recalls_clean: DataFrame, components: DataFrame) -> DataFrame:
    """One row per recall with at least one earlier matching complaint: the
    earliest such complaint date, the lag in days and the matching row count
    (a complaint listing a component twice counts twice)."""
    first = _first_prior(recalls_clean, components).where(F.col("n_prior_complaints") > 0)
    return first.select(
        "campaign",
        "model",
        "component",
        "first_complaint_date",
        "recall_date",
        days_between("first_complaint_date", "recall_date").alias("lag_days"),
        "n_prior_complaints",
    )


def unmatched_recalls(recalls_clean: DataFrame, components: DataFrame) -> DataFrame:
    """Dated recalls that no earlier complaint on the same model and main
    system explains, including those whose model or system is missing."""
    targets = recall_targets(recalls_clean)
    keyless = targets.where(F.col("model").isNull() | F.col("component").isNull())
    unexplained = _first_prior(recalls_clean, components).where(F.col("n_prior_complaints") == 0)
    columns = ["campaign", "model", "component", "recall_date"]
    return unexplained.select(*columns).unionByName(keyless.select(*columns))


def recall_prior_matches(recalls_clean: DataFrame, components: DataFrame) -> DataFrame:
    """Every complaint component row that counts toward a recall's lag."""
    pairs = prior_matches(
        recall_targets(recalls_clean),
        complaint_signals(components),
        KEYS,
        "recall_date",
        "complaint_date",
    )
    return pairs.select("campaign", "model", "component", "recall_date", "odiNumber", "complaint_date")


def lag_by_model_order() -> list:
    return [F.desc("avg_lag_days"), F.asc("model")]


def recall_lag_by_model(lag: DataFrame, ordered: bool = True) -> DataFrame:
    """Per model: matched recalls, mean lag (halves to even) and longest lag,
    highest mean first (unsorted when not ``ordered``)."""
    summary = lag_summary(lag, "model", FRAME)
    return summary.orderBy(*lag_by_model_order()) if ordered else summary


def mean_lag_by_model(lag: DataFrame) -> DataFrame:
    """Mean lag per model (halves to even, 1 decimal), highest first."""
    return recall_lag_by_model(lag).select("model", "avg_lag_days")


def recall_lag_by_model_sql(lag: DataFrame) -> DataFrame:
    """Per model, with the exact mean rounded half away from zero."""
    return lag_summary(lag, "model", SQL)


def overall_lag_stats(lag: DataFrame) -> DataFrame:
    return lag_stats(lag)


def longest_lags(lag: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(lag, [F.desc("lag_days"), F.asc("campaign")], k)
    return ranked.select("rank", "campaign", "model", "component", "lag_days", "n_prior_complaints")


def match_coverage(recalls_clean: DataFrame, lag: DataFrame) -> DataFrame:
    """Share of unique recalls (dated or not) with an earlier matching complaint.
    Both counts come from one pass over a union, without a join."""
    marks = recalls_clean.select(F.lit(1).alias("_recall"), F.lit(0).alias("_matched")).unionByName(
        lag.select(F.lit(0).alias("_recall"), F.lit(1).alias("_matched"))
    )
    counts = marks.agg(
        F.coalesce(F.sum("_recall"), F.lit(0)).cast("long").alias("n_recalls"),
        F.coalesce(F.sum("_matched"), F.lit(0)).cast("long").alias("n_matched"),
    )
    return counts.select(
        "n_recalls",
        "n_matched",
        F.when(F.col("n_recalls") > 0, F.col("n_matched") / F.col("n_recalls")).alias("coverage"),
    )


# DuckDB statements over the landed tables, used to check the Spark plans. The
# component-level rows and the keyed recalls are spelled out from the clean
# tables' statements.
COMPLAINTS_BY_COMPONENT_SQL = f"""
SELECT odiNumber, model_clean, query_year, complaint_date, is_crash, is_fire, injuries, deaths,
  nullif(regexp_replace(tok, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component
FROM (
  SELECT *, unnest(string_split(coalesce(components, 'UNKNOWN'), ',')) AS tok
  FROM ({CLEAN_COMPLAINTS_SQL}) AS clean
) AS exploded
"""

KEYED_SQL = f"""
WITH c AS (
  SELECT model_clean AS model,
    nullif(regexp_replace(upper(component), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component,
    complaint_date, odiNumber, is_crash, is_fire, injuries, deaths
  FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
), r AS (
  SELECT NHTSACampaignNumber AS campaign, model_clean AS model,
    nullif(regexp_replace(upper(component_main), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS component,
    recall_date
  FROM ({CLEAN_RECALLS_SQL}) AS rec
  WHERE recall_date IS NOT NULL
)"""

PRIOR_MATCHES_SQL = f"""{KEYED_SQL}
SELECT r.campaign, r.model, r.component, r.recall_date, c.odiNumber, c.complaint_date
FROM r JOIN c ON r.model = c.model AND r.component = c.component AND c.complaint_date < r.recall_date
"""

RECALL_LAG_SQL = f"""{KEYED_SQL}
SELECT r.campaign, r.model, r.component, min(c.complaint_date) AS first_complaint_date, r.recall_date,
  CAST(date_diff('day', min(c.complaint_date), r.recall_date) AS BIGINT) AS lag_days,
  CAST(count(*) AS BIGINT) AS n_prior_complaints
FROM r JOIN c ON r.model = c.model AND r.component = c.component AND c.complaint_date < r.recall_date
GROUP BY r.campaign, r.model, r.component, r.recall_date
"""

UNMATCHED_RECALLS_SQL = f"""{KEYED_SQL}
SELECT r.campaign, r.model, r.component, r.recall_date
FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM c
  WHERE c.model = r.model AND c.component = r.component AND c.complaint_date < r.recall_date)
"""

RECALL_LAG_BY_MODEL_SQL = f"""
SELECT model, CAST(count(*) AS BIGINT) AS n_recalls,
  round_even(avg(lag_days) * 10, 0) / 10 AS avg_lag_days,
  max(lag_days) AS max_lag_days
FROM ({RECALL_LAG_SQL}) AS lag
GROUP BY model
"""

RECALL_LAG_BY_MODEL_HALF_UP_SQL = f"""
SELECT model, CAST(count(*) AS BIGINT) AS n_recalls,
  sign(sum(lag_days)) * ((20 * abs(sum(lag_days)) + count(*)) // (2 * count(*))) / 10 AS avg_lag_days,
  max(lag_days) AS max_lag_days
FROM ({RECALL_LAG_SQL}) AS lag
GROUP BY model
"""

LAG_STATS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_matched,
  round_even(avg(lag_days) * 10, 0) / 10 AS mean_lag_days,
  CAST(trunc(median(lag_days)) AS BIGINT) AS median_lag_days,
  min(lag_days) AS min_lag_days,
  max(lag_days) AS max_lag_days
FROM ({RECALL_LAG_SQL}) AS lag
HAVING count(*) > 0
"""

LONGEST_LAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lag_days DESC, campaign) AS BIGINT) AS rank,
  campaign, model, component, lag_days, n_prior_complaints
FROM ({RECALL_LAG_SQL}) AS lag
ORDER BY lag_days DESC, campaign
LIMIT 5
"""

MATCH_COVERAGE_SQL = f"""
SELECT n_recalls, n_matched, CASE WHEN n_recalls > 0 THEN n_matched / n_recalls END AS coverage
FROM (
  SELECT (SELECT CAST(count(DISTINCT NHTSACampaignNumber) AS BIGINT) FROM recall_records) AS n_recalls,
         (SELECT CAST(count(*) AS BIGINT) FROM ({RECALL_LAG_SQL}) AS lag) AS n_matched
) AS counts
"""
