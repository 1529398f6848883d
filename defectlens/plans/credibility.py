"""Mean severities that small groups can't distort.

A handful of grave complaints gives a small group a high mean. Credibility theory
(Buehlmann and Straub) moves each mean toward that of all complaints, the more so the fewer
complaints the group has and the less groups differ from each other in general.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.operators.aggregate import with_severity
from defectlens.operators.reshape import exclude_label
from defectlens.plans.lag import COMPLAINTS_BY_COMPONENT_SQL
from defectlens.plans.risk import KEYS, SEVERITY_SQL


def credible_severity(components: DataFrame) -> DataFrame:
    """Per model and component: frequency, mean_severity, credibility (0 to 1) and
    credible_severity, which lies between the group's mean and that of all rows."""
    rows = with_severity(exclude_label(components, "component", keep_null=False)).where(F.col("model_clean").isNotNull())
    n, total, squares = F.col("frequency"), F.col("_total"), F.col("_squares")
    groups = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("severity").alias("_total"), F.sum(F.col("severity") * F.col("severity")).alias("_squares")
    )
    within = squares - total * total / n
    size, mass, of_squares, spread, inner, between = groups.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(n * n), F.sum(total), F.sum(within), F.sum(total * total / n)
    ).first()
    if not size:
        return groups.select(*KEYS, n, *(F.lit(0.0).alias(x) for x in ("mean_severity", "credibility", "credible_severity")))
    mean = spread / mass
    variance = inner / (mass - size) if mass > size else 0.0
    differing = max((between - mass * mean**2 - (size - 1) * variance) / (mass - of_squares / mass), 0.0) if size > 1 else 0.0
    trust = n / (n + F.lit(variance / differing)) if differing else F.lit(0.0)
    own = total / n
    return groups.select(*KEYS, n, own.alias("mean_severity"), trust.alias("credibility"), (trust * own + (1 - trust) * F.lit(mean)).alias("credible_severity"))


CREDIBLE_SEVERITY_SQL = f"""
WITH component_rows AS ({COMPLAINTS_BY_COMPONENT_SQL}),
scored AS (
  SELECT model_clean, component, {SEVERITY_SQL} AS severity FROM component_rows
  WHERE model_clean IS NOT NULL AND component IS NOT NULL AND upper(component) NOT LIKE '%UNKNOWN%'
), means AS (SELECT model_clean, component, count(*) AS n, avg(severity) AS m FROM scored GROUP BY ALL),
sizes AS (SELECT count(*) AS g, sum(n) AS total, sum(n * n) AS squares, sum(n * m) / sum(n) AS mean FROM means),
inside AS (SELECT sum((severity - m) ** 2) AS s FROM scored JOIN means USING (model_clean, component)),
variances AS (SELECT CASE WHEN total > g THEN s / (total - g) ELSE 0 END AS v FROM sizes, inside),
spread AS (
  SELECT greatest((sum(n * (m - mean) ** 2) - (any_value(g) - 1) * any_value(v)) / (any_value(total) - any_value(squares) / any_value(total)), 0) AS a
  FROM means, sizes, variances
)
SELECT model_clean, component, n AS frequency, m AS mean_severity,
  CASE WHEN a > 0 THEN n / (n + v / a) ELSE 0 END AS credibility,
  CASE WHEN a > 0 THEN n / (n + v / a) ELSE 0 END * m + (1 - CASE WHEN a > 0 THEN n / (n + v / a) ELSE 0 END) * mean AS credible_severity
FROM means, sizes, variances, spread
"""
