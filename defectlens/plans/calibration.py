"""Severity weights from losses instead of expert choice.

The expert score weighs fire 5, crash 3, injuries 2 and deaths 10. A linear regression of
the loss paid on a complaint on these four inputs tells what each is worth in money; the
coefficients, scaled to the expert weights' total, are the fitted weights. Complaints that
the fit has not seen tell how well both scores follow the losses.

Spark ML gathers the regression's sums in one distributed pass; only four coefficients
reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import SEVERITY_WEIGHTS
from defectlens.plans.losses import complaint_losses

LABEL = "loss"
#: One complaint in so many is held out.
HOLDOUT = 5


def loss_outcomes(clean: DataFrame, loss_records: DataFrame) -> DataFrame:
    """One row per complaint: its id, severity inputs and summed loss in cents (0 without payments)."""
    inputs = [F.col(c).cast("double").alias(c) for c in SEVERITY_WEIGHTS]
    paid = clean.select("odiNumber", *inputs).join(complaint_losses(loss_records), "odiNumber", "left")
    return paid.select("odiNumber", *SEVERITY_WEIGHTS, F.coalesce(LABEL, F.lit(0)).cast("double").alias(LABEL))


def fit_weights(rows: DataFrame, expert: Mapping[str, float] = SEVERITY_WEIGHTS) -> DataFrame:
    """One row per severity input: its expert weight, its coefficient (cents of loss per unit),
    its fitted weight, the regression's intercept, and the correlation of the fitted and of
    the expert score with the losses of held-out complaints.

    A hash of ``odiNumber`` picks the held-out complaints, so reruns agree."""
    held_out = F.pmod(F.xxhash64("odiNumber"), F.lit(HOLDOUT)) == 0
    assembled = VectorAssembler(inputCols=list(expert), outputCol="features").transform(rows.where(~held_out))
    model = LinearRegression(featuresCol="features", labelCol=LABEL).fit(assembled)
    fitted = dict(zip(expert, map(float, model.coefficients), strict=True))

    def score(weights: Mapping[str, float]):
        return sum((F.col(name) * F.lit(float(weight)) for name, weight in weights.items()), F.lit(0.0))

    fitted_corr, expert_corr = rows.where(held_out).agg(F.corr(score(fitted), LABEL), F.corr(score(expert), LABEL)).first()
    total = sum(map(abs, fitted.values()))
    scale = sum(map(abs, expert.values())) / total if total else 0.0
    return rows.sparkSession.createDataFrame(
        [(name, float(expert[name]), value, round(value * scale, 3), float(model.intercept), fitted_corr, expert_corr) for name, value in fitted.items()],
        "feature string, expert_weight double, coefficient double, fitted_weight double, intercept double, "
        "fitted_correlation double, expert_correlation double",
    )
