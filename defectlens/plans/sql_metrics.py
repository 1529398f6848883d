"""The three SQL risk metrics as Spark SQL over the published tables.

For teams that query the catalog rather than call the DataFrame plans: after
``publish_tables``, these statements read ``complaints_by_component`` and
``recall_lag`` and give the same rows as ``risk.top_risks``,
``risk.top_risks_known`` and ``lag.recall_lag_by_model_sql``. Means are rounded
half away from zero in integer arithmetic (``div``), so no binary fraction can
tip a half. Ranks are numbered over the limited rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SEVERITY = "1 + 5 * CAST(is_fire AS BIGINT) + 3 * CAST(is_crash AS BIGINT) + 2 * injuries + 10 * deaths"


def _half_up(total: str, count: str, digits: int) -> str:
    scale = 10**digits
    return (
        f"CAST(sign({total}) * ((2 * {scale} * abs({total}) + {count}) div (2 * {count})) / {float(scale)} AS DOUBLE)"
    )


def _ranked(where: str) -> str:
    order = "risk_score DESC, model_clean ASC NULLS FIRST, component ASC NULLS FIRST"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS rank,
       model_clean, component, frequency, risk_score, avg_severity
FROM (
  SELECT model_clean, component, frequency, risk_score,
         {_half_up("risk_score", "frequency", 2)} AS avg_severity
  FROM (
    SELECT model_clean, component, COUNT(*) AS frequency, CAST(SUM({_SEVERITY}) AS BIGINT) AS risk_score
    FROM {{db}}complaints_by_component
    {where}
    GROUP BY model_clean, component
  ) AS grouped
  ORDER BY {order}
  LIMIT 20
) AS top
"""


STATEMENTS = {
    # Metric one: the twenty riskiest model and component groups.
    "top_risks": _ranked(""),
    # Metric two: the same after removing component rows that mention UNKNOWN.
    "top_risks_known": _ranked("WHERE NOT (upper(component) LIKE '%UNKNOWN%')"),
    # Metric three: recall lag per model.
    "recall_lag_by_model_sql": f"""
SELECT model, COUNT(*) AS n_recalls,
       {_half_up("SUM(lag_days)", "COUNT(*)", 1)} AS avg_lag_days,
       MAX(lag_days) AS max_lag_days
FROM {{db}}recall_lag
GROUP BY model
""",
}


def run_metric(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Run one SQL metric against the published tables (in ``database``)."""
    prefix = f"`{database}`." if database else ""
    return spark.sql(STATEMENTS[name].replace("{db}", prefix))
