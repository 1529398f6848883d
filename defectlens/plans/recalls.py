"""Recall tables: unique recalls, the clean recall table and recall checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import DAY_FIRST, WHITESPACE_CLASS, canonical_label, fill_label, hierarchy_root, parse_date
from defectlens.operators.aggregate import value_counts
from defectlens.operators.dedup import dedup_audit, dedup_first

FETCH_ORDER = ("query_year", "query_model", "pos", "query_make", "fetched_at")


def unique_recalls(records: DataFrame, order_by: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """One row per campaign number (exact text): the first in fetch order, so a
    campaign listed under several models is credited to the first only."""
    return dedup_first(records, ["NHTSACampaignNumber"], order_by)


def clean_recalls(raw: DataFrame, order_by: Sequence[str] | None = FETCH_ORDER) -> DataFrame:
    """Typed recall table, one row per campaign: canonical model, day-first
    recall date, filled component path and its main system."""
    unique = raw if order_by is None else unique_recalls(raw, order_by)
    component = fill_label("Component")
    return unique.select(
        F.col("NHTSACampaignNumber").cast("string"),
        canonical_label("query_model").alias("model_clean"),
        F.col("query_year").cast("long"),
        parse_date("ReportReceivedDate", DAY_FIRST).alias("recall_date"),
        hierarchy_root(component, ":").alias("component_main"),
        component.alias("Component"),
        F.col("Summary").cast("string"),
        F.col("Consequence").cast("string"),
        F.col("Remedy").cast("string"),
    )


def recall_dedup_audit(records: DataFrame) -> DataFrame:
    return dedup_audit(records, "NHTSACampaignNumber")


def recall_date_parse_audit(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("n_recalls"),
        F.count("recall_date").cast("long").alias("n_dated"),
    )


def recalls_per_system(clean: DataFrame) -> DataFrame:
    """Unique recalls per main component system, most frequent first."""
    return value_counts(clean, "component_main", out="n_recalls", order="count").select(
        "component_main", F.col("n_recalls").cast("long")
    )


# DuckDB statement of the clean recall table over the landed recall_records.
CLEAN_RECALLS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY NHTSACampaignNumber
      ORDER BY query_year, query_model, pos, query_make, fetched_at) AS rn
  FROM recall_records
), first AS (SELECT * FROM ranked WHERE rn = 1)
SELECT
  NHTSACampaignNumber,
  CASE
    WHEN upper(query_model) LIKE '%CYBERTRUCK%' THEN 'Cybertruck'
    WHEN upper(query_model) LIKE '%SEMI%' THEN 'Semi'
    WHEN upper(query_model) LIKE '%MODEL 3%' THEN 'Model 3'
    WHEN upper(query_model) LIKE '%MODEL Y%' THEN 'Model Y'
    WHEN upper(query_model) LIKE '%MODEL S%' THEN 'Model S'
    WHEN upper(query_model) LIKE '%MODEL X%' THEN 'Model X'
    ELSE query_model END AS model_clean,
  query_year,
  CASE WHEN regexp_full_match(ReportReceivedDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(ReportReceivedDate, '%d/%m/%Y') AS DATE) END AS recall_date,
  nullif(regexp_replace(split_part(coalesce(Component, 'UNKNOWN'), ':', 1),
      '^{ws}+|{ws}+$', '', 'g'), '') AS component_main,
  coalesce(Component, 'UNKNOWN') AS Component,
  Summary,
  Consequence,
  Remedy
FROM first
""".replace("{ws}", WHITESPACE_CLASS)
