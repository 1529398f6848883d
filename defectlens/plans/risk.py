"""Risk ranking of model x component pairs by frequency and weighted severity.

Each complaint component row scores ``1 + 5*fire + 3*crash + 2*injuries +
10*deaths``; a complaint listing several components scores under each. Group
keys are compared exactly (case-sensitive). The group count is small (models x
components) and every aggregate has a partial phase, so the hot component
groups never concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import SEVERITY_BASE, SEVERITY_WEIGHTS, WHITESPACE_CLASS
from defectlens.functions.metrics import round_half_even
from defectlens.functions.text import normalize_key
from defectlens.operators.aggregate import FRAME, SQL, risk_summary, sum_by, with_severity
from defectlens.operators.reshape import exclude_label, explode_labels
from defectlens.operators.topk import top_k
from defectlens.plans.complaints import CLEAN_COMPLAINTS_SQL
from defectlens.plans.lag import COMPLAINTS_BY_COMPONENT_SQL

KEYS = ("model_clean", "component")


def risk_order() -> list:
    """Ranking of the risk table: highest score first, ties by model, component."""
    return [F.desc("risk_score"), F.asc("model_clean"), F.asc("component")]


def risk_by_component(
    components: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    base: float = SEVERITY_BASE,
    ordered: bool = True,
) -> DataFrame:
    """The ranked risk table: NULL groups and components mentioning UNKNOWN (any
    case) left out, mean severity rounded halves to even, highest score first
    (unsorted when not ``ordered``, for writers that sort themselves)."""
    rows = exclude_label(with_severity(components, weights, base), "component", keep_null=True)
    summary = risk_summary(rows, KEYS, dialect=FRAME)
    return summary.orderBy(*risk_order()) if ordered else summary


def make_risk_by_component(clean: DataFrame) -> DataFrame:
    """The ranked risk table per make as well, from clean complaints that carry
    ``query_make``: models of different makes may share a name."""
    keys = ["make", *KEYS]
    rows = explode_labels(clean.withColumnRenamed("query_make", "make"), "components", out="component", sep=",", keep=["make", "model_clean", *SEVERITY_WEIGHTS])
    summary = risk_summary(exclude_label(with_severity(rows), "component", keep_null=True), keys, dialect=FRAME)
    return summary.orderBy(F.desc("risk_score"), *keys)


def risk_by_state(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Complaints and summed severity per state and model, for a map. A complaint
    counts once, however many components it lists; one without a known state
    counts under NULL."""
    states = places.select("odiNumber", normalize_key("state").alias("state"))
    rows = with_severity(clean.select("odiNumber", "model_clean", *SEVERITY_WEIGHTS).join(states, "odiNumber", "left"))
    summary = rows.groupBy("state", "model_clean").agg(F.count(F.lit(1)).alias("n_complaints"), F.sum("severity").cast("long").alias("risk_score"))
    return summary.withColumn("avg_severity", round_half_even(F.col("risk_score") / F.col("n_complaints"), 2))


def risk_summary_sql(
    components: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    base: float = SEVERITY_BASE,
) -> DataFrame:
    """Every group, NULL and UNKNOWN included, mean rounded half away from zero."""
    return risk_summary(with_severity(components, weights, base), KEYS, dialect=SQL)


def _ranking() -> list:
    return [F.desc("risk_score"), F.asc_nulls_first("model_clean"), F.asc_nulls_first("component")]


def top_risks(components: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` riskiest groups, unknown components included."""
    return top_k(risk_summary_sql(components), _ranking(), k)


def top_risks_known(components: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` riskiest groups after removing component rows that mention
    UNKNOWN or have no component (SQL ``NOT LIKE`` drops NULL)."""
    rows = exclude_label(components, "component", keep_null=False)
    return top_k(risk_summary_sql(rows), _ranking(), k)


def component_risk(risk: DataFrame) -> DataFrame:
    """Total frequency and risk per component across models, from the ranked
    risk table."""
    return sum_by(risk, "component", ["frequency", "risk_score"])


def top_components(risk: DataFrame, k: int = 15) -> DataFrame:
    return top_k(component_risk(risk), [F.desc("risk_score"), F.asc("component")], k)


# DuckDB statements over the landed complaint_records, used to check the plans.
SEVERITY_SQL = "1 + 5 * CAST(is_fire AS BIGINT) + 3 * CAST(is_crash AS BIGINT) + 2 * injuries + 10 * deaths"

RISK_BY_COMPONENT_SQL = f"""
SELECT model_clean, component, CAST(count(*) AS BIGINT) AS frequency,
  CAST(sum({SEVERITY_SQL}) AS BIGINT) AS risk_score,
  round_even(sum({SEVERITY_SQL}) / count(*) * 100, 0) / 100 AS avg_severity
FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
WHERE model_clean IS NOT NULL AND component IS NOT NULL AND NOT contains(upper(component), 'UNKNOWN')
GROUP BY model_clean, component
"""

_HALF_UP_SQL = (
    f"sign(sum({SEVERITY_SQL})) * ((200 * abs(sum({SEVERITY_SQL})) + count(*)) // (2 * count(*))) / 100"
)

RISK_SUMMARY_HALF_UP_SQL = f"""
SELECT model_clean, component, CAST(count(*) AS BIGINT) AS frequency,
  CAST(sum({SEVERITY_SQL}) AS BIGINT) AS risk_score,
  {_HALF_UP_SQL} AS avg_severity
FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
GROUP BY model_clean, component
"""

TOP_RISKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, model_clean NULLS FIRST, component NULLS FIRST) AS BIGINT)
    AS rank, *
FROM ({RISK_SUMMARY_HALF_UP_SQL}) AS s
ORDER BY risk_score DESC, model_clean NULLS FIRST, component NULLS FIRST
LIMIT 20
"""

TOP_RISKS_KNOWN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, model_clean NULLS FIRST, component NULLS FIRST) AS BIGINT)
    AS rank, *
FROM (
  SELECT model_clean, component, CAST(count(*) AS BIGINT) AS frequency,
    CAST(sum({SEVERITY_SQL}) AS BIGINT) AS risk_score,
    {_HALF_UP_SQL} AS avg_severity
  FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp
  WHERE NOT (upper(component) LIKE '%UNKNOWN%')
  GROUP BY model_clean, component
) AS s
ORDER BY risk_score DESC, model_clean NULLS FIRST, component NULLS FIRST
LIMIT 20
"""

COMPONENT_RISK_SQL = f"""
SELECT component, CAST(sum(frequency) AS BIGINT) AS frequency, CAST(sum(risk_score) AS BIGINT) AS risk_score
FROM ({RISK_BY_COMPONENT_SQL}) AS r
GROUP BY component
"""

TOP_COMPONENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, component) AS BIGINT) AS rank, *
FROM ({COMPONENT_RISK_SQL}) AS c
ORDER BY risk_score DESC, component
LIMIT 15
"""

RISK_BY_STATE_SQL = f"""
WITH places AS (
  SELECT odiNumber, nullif(regexp_replace(upper(state), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '') AS state
  FROM complaint_places
)
SELECT state, model_clean, CAST(count(*) AS BIGINT) AS n_complaints,
  CAST(sum({SEVERITY_SQL}) AS BIGINT) AS risk_score,
  round_even(sum({SEVERITY_SQL}) / count(*) * 100, 0) / 100 AS avg_severity
FROM ({CLEAN_COMPLAINTS_SQL}) AS c LEFT JOIN places USING (odiNumber)
GROUP BY state, model_clean
"""
