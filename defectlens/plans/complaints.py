"""Complaint tables: unique complaints, the clean complaint table, the
component-level fact table and the complaint health checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import MONTH_FIRST, canonical_label, parse_date, to_count, to_flag
from defectlens.operators.aggregate import value_counts
from defectlens.operators.dedup import dedup_audit, dedup_first
from defectlens.operators.reshape import explode_labels
from defectlens.operators.topk import preview
from defectlens.sources import schemas

# Fetch order of the landed records: year, raw model name by code point,
# position in the response, make, then arrival. Rows equal on all five are
# byte-identical copies, so "first" is deterministic.
FETCH_ORDER = ("query_year", "query_model", "pos", "query_make", "fetched_at")


def unique_complaints(records: DataFrame, order_by: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """One row per ``odiNumber``: the first listed in fetch order."""
    return dedup_first(records, ["odiNumber"], order_by)


def clean_complaints(
    raw: DataFrame, order_by: Sequence[str] | None = FETCH_ORDER, carry: Sequence[str] = ()
) -> DataFrame:
    """Typed complaint table, one row per complaint. ``raw`` is deduplicated
    first unless ``order_by`` is None (for input that is already unique);
    ``carry`` names extra columns passed through unchanged after the others."""
    unique = raw if order_by is None else unique_complaints(raw, order_by)
    return unique.select(
        F.col("odiNumber").cast("long"),
        canonical_label("query_model").alias("model_clean"),
        F.col("query_year").cast("long"),
        parse_date("dateOfIncident", MONTH_FIRST).alias("incident_date"),
        parse_date("dateComplaintFiled", MONTH_FIRST).alias("complaint_date"),
        to_flag("crash").alias("is_crash"),
        to_flag("fire").alias("is_fire"),
        to_count("numberOfInjuries").alias("injuries"),
        to_count("numberOfDeaths").alias("deaths"),
        F.col("components").cast("string"),
        F.col("summary").cast("string"),
        *carry,
    )


def complaints_by_component(clean: DataFrame) -> DataFrame:
    """One row per comma-separated component token of every complaint; each row
    carries the complaint's full severity fields."""
    keep = [c for c in schemas.names(schemas.COMPLAINTS_BY_COMPONENT) if c != "component"]
    return explode_labels(clean, "components", out="component", sep=",", keep=keep)


def complaint_dedup_audit(records: DataFrame) -> DataFrame:
    return dedup_audit(records, "odiNumber")


def complaint_date_parse_audit(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("incident_date").cast("long").alias("n_incident_dates"),
        F.count("complaint_date").cast("long").alias("n_complaint_dates"),
    )


def complaints_per_model(records: DataFrame) -> DataFrame:
    """Unique complaints per raw requested model name, most frequent first."""
    return value_counts(unique_complaints(records), "query_model", out="n_complaints", order="count").select(
        "query_model", F.col("n_complaints").cast("long")
    )


def complaints_per_year(records: DataFrame) -> DataFrame:
    """Unique complaints per requested model year, in year order."""
    return value_counts(unique_complaints(records), "query_year", out="n_complaints", order="value").select(
        "query_year", F.col("n_complaints").cast("long")
    )


PREVIEW_COLUMNS = (
    "odiNumber",
    "query_model",
    "query_year",
    "crash",
    "fire",
    "numberOfInjuries",
    "numberOfDeaths",
    "components",
    "dateOfIncident",
    "dateComplaintFiled",
)


def preview_complaints(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in fetch order, key columns only."""
    return preview(records, PREVIEW_COLUMNS, [F.col(c).asc_nulls_first() for c in FETCH_ORDER], n)


# DuckDB statement of the clean complaint table over the landed
# complaint_records, used to check the Spark plan.
CLEAN_COMPLAINTS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY odiNumber
      ORDER BY query_year, query_model, pos, query_make, fetched_at) AS rn
  FROM complaint_records
), first AS (SELECT * FROM ranked WHERE rn = 1)
SELECT
  odiNumber,
  CASE
    WHEN upper(query_model) LIKE '%CYBERTRUCK%' THEN 'Cybertruck'
    WHEN upper(query_model) LIKE '%SEMI%' THEN 'Semi'
    WHEN upper(query_model) LIKE '%MODEL 3%' THEN 'Model 3'
    WHEN upper(query_model) LIKE '%MODEL Y%' THEN 'Model Y'
    WHEN upper(query_model) LIKE '%MODEL S%' THEN 'Model S'
    WHEN upper(query_model) LIKE '%MODEL X%' THEN 'Model X'
    ELSE query_model END AS model_clean,
  query_year,
  CASE WHEN regexp_full_match(dateOfIncident, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(dateOfIncident, '%m/%d/%Y') AS DATE) END AS incident_date,
  CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END AS complaint_date,
  coalesce(upper(crash) = 'TRUE', false) AS is_crash,
  coalesce(upper(fire) = 'TRUE', false) AS is_fire,
  coalesce(CASE WHEN regexp_full_match(numberOfInjuries, '{num}')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(numberOfInjuries, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT)
       END, 0) AS injuries,
  coalesce(CASE WHEN regexp_full_match(numberOfDeaths, '{num}')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(numberOfDeaths, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT)
       END, 0) AS deaths,
  components,
  summary
FROM first
""".replace("{num}", r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
