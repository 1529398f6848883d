"""Money beside the risk table: what complaints cost, per model and component.

Losses are summed per complaint before they meet the complaint rows, so a complaint with
many payments stays one row, and the join moves no narratives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import SEVERITY_WEIGHTS
from defectlens.operators.aggregate import with_severity
from defectlens.operators.reshape import exclude_label, explode_labels
from defectlens.plans.lag import COMPLAINTS_BY_COMPONENT_SQL
from defectlens.plans.risk import SEVERITY_SQL

KEYS = ("model_clean", "component")


def complaint_losses(loss_records: DataFrame) -> DataFrame:
    """(odiNumber, n_payments, loss): payments per complaint and their sum in cents.
    Open payments have no amount yet and add nothing; recoveries lower the sum."""
    named = loss_records.where(F.col("odiNumber").isNotNull())
    return named.groupBy("odiNumber").agg(
        F.count(F.lit(1)).alias("n_payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("loss")
    )


def loss_by_component(clean: DataFrame, loss_records: DataFrame) -> DataFrame:
    """Claim frequency, claim severity and expected loss per model and component.

    A complaint counts with its full loss under each component it lists. Missing and
    unknown components are left out; groups without claims stay."""
    costly = clean.select("odiNumber", "model_clean", "components", *SEVERITY_WEIGHTS).join(complaint_losses(loss_records), "odiNumber", "left")
    rows = explode_labels(costly, "components", out="component", keep=["model_clean", *SEVERITY_WEIGHTS, "n_payments", "loss"])
    summary = (
        with_severity(exclude_label(rows, "component", keep_null=False))
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("severity").cast("long").alias("risk_score"),
            F.count("n_payments").alias("n_claims"),
            F.coalesce(F.sum("loss"), F.lit(0)).cast("long").alias("total_loss"),
        )
    )
    return summary.select(
        "*",
        (F.col("n_claims") / F.col("frequency")).alias("claim_frequency"),
        F.when(F.col("n_claims") > 0, F.col("total_loss") / F.col("n_claims")).alias("claim_severity"),
        (F.col("total_loss") / F.col("frequency")).alias("expected_loss"),
    )


# DuckDB statement over the landed complaint_records and loss_records.
LOSS_BY_COMPONENT_SQL = f"""
WITH losses AS (
  SELECT odiNumber, sum(coalesce(amount, 0)) AS loss FROM loss_records GROUP BY odiNumber
)
SELECT model_clean, component, count(*) AS frequency,
  CAST(sum({SEVERITY_SQL}) AS BIGINT) AS risk_score,
  count(loss) AS n_claims,
  CAST(coalesce(sum(loss), 0) AS BIGINT) AS total_loss,
  count(loss) / count(*) AS claim_frequency,
  CASE WHEN count(loss) > 0 THEN coalesce(sum(loss), 0) / count(loss) END AS claim_severity,
  coalesce(sum(loss), 0) / count(*) AS expected_loss
FROM ({COMPLAINTS_BY_COMPONENT_SQL}) AS comp LEFT JOIN losses USING (odiNumber)
WHERE component IS NOT NULL AND NOT contains(upper(component), 'UNKNOWN')
GROUP BY model_clean, component
"""
