"""Looking ahead: does the risk ranking foresee recalls, how long do defects stay open,
and how many complaints are still to come.

Complaint rows are summed per model, component and year or day first. Windows only see
these sums: their partitions grow with the calendar and the number of distinct scores, not
with complaints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import days_between, normalize_key
from defectlens.operators.aggregate import with_severity
from defectlens.operators.reshape import exclude_label
from defectlens.plans.complaints import CLEAN_COMPLAINTS_SQL
from defectlens.plans.lag import KEYED_SQL, recall_targets
from defectlens.plans.risk import SEVERITY_SQL

TOP = 20


def recall_backtest(recalls_clean: DataFrame, components: DataFrame, top: int = TOP) -> DataFrame:
    """One row per year with recalls: how well complaints filed before that year rank the
    model and component pairs recalled in it.

    ``auc_score`` ranks pairs by summed severity, ``auc_count`` by the number of complaint
    rows; each is the share of (recalled, not recalled) pairs in the right order, ties
    counting half. The years with recalls are the only values that reach the driver."""
    recalled = recall_targets(recalls_clean).select(F.year("recall_date").cast("long").alias("year"), "model", "component").distinct()
    years = recalled.select("year").distinct()
    known = F.array(*[F.lit(row.year) for row in years.sort("year").collect()]).cast("array<long>")
    filed = with_severity(components.where(F.col("complaint_date").isNotNull())).select(
        F.col("model_clean").alias("model"), normalize_key("component").alias("component"), F.year("complaint_date").alias("filed"), "severity"
    )
    yearly = exclude_label(filed, "component", keep_null=False).groupBy("model", "component", "filed").agg(F.sum("severity").alias("score"), F.count(F.lit(1)).alias("count"))
    candidates = (
        yearly.withColumn("year", F.explode(F.filter(known, lambda year: year > F.col("filed"))))
        .groupBy("year", "model", "component")
        .agg(F.sum("score").cast("long").alias("score"), F.sum("count").alias("count"))
        .join(recalled.withColumn("hit", F.lit(1)), ["year", "model", "component"], "left")
        .withColumn("hit", F.coalesce("hit", F.lit(0)))
    )
    best = Window.partitionBy("year").orderBy(F.desc("score"), "model", "component")
    leaders = candidates.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).groupBy("year").agg(F.sum("hit").alias("top_hits"))
    # Pairs in the right order, counted twice so that ties stay whole numbers.
    measures = F.explode(F.create_map(F.lit("score"), "score", F.lit("count"), "count")).alias("measure", "value")
    levels = candidates.select("year", "hit", measures).groupBy("year", "measure", "value").agg(F.sum("hit").alias("hits"), F.sum(1 - F.col("hit")).alias("misses"))
    upto = Window.partitionBy("year", "measure").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = levels.withColumn("right", F.col("hits") * (2 * F.sum("misses").over(upto) - F.col("misses")))
    of = lambda measure, column: F.sum(F.when(F.col("measure") == measure, F.col(column)))
    totals = ordered.groupBy("year").agg(
        of("score", "hits").alias("hits"), of("score", "misses").alias("misses"), of("score", "right").alias("by_score"), of("count", "right").alias("by_count")
    )
    pairs = 2 * F.col("hits") * F.col("misses")
    return (
        years.join(totals, "year", "left")
        .join(leaders, "year", "left")
        .select(
            "year",
            F.coalesce(F.col("hits") + F.col("misses"), F.lit(0)).cast("long").alias("n_candidates"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("n_hits"),
            F.coalesce("top_hits", F.lit(0)).cast("long").alias("top20_hits"),
            F.when(pairs > 0, F.col("by_score") / pairs).alias("auc_score"),
            F.when(pairs > 0, F.col("by_count") / pairs).alias("auc_count"),
        )
    )


def time_to_recall(recalls_clean: DataFrame, components: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Kaplan-Meier estimate per model of the share of defects still open after so many days.

    A defect is a model and component with complaints. It opens with the first complaint and
    closes with the next recall on both; one not recalled by ``as_of`` has been open until
    then. Complaints and recalls dated after ``as_of`` are mistakes and don't count."""
    opened = (
        components.where(F.col("complaint_date") <= F.lit(as_of))
        .select(F.col("model_clean").alias("model"), normalize_key("component").alias("component"), "complaint_date")
        .where(F.col("component").isNotNull())
        .groupBy("model", "component")
        .agg(F.min("complaint_date").alias("opened"))
    )
    recalls = recall_targets(recalls_clean).where(F.col("recall_date") <= F.lit(as_of)).select("model", "component", "recall_date").distinct()
    closed = F.min(F.when(F.col("recall_date") > F.col("opened"), F.col("recall_date")))
    defects = opened.join(recalls, ["model", "component"], "left").groupBy("model", "component", "opened").agg(closed.alias("closed"))
    days = days_between("opened", F.coalesce("closed", F.lit(as_of))).cast("long")
    durations = defects.groupBy("model", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("closed").alias("n_recalled"))
    longer = Window.partitionBy("model").orderBy(F.desc("days"))
    upto = Window.partitionBy("model").orderBy("days")
    at_risk = durations.withColumn("n_at_risk", F.sum("n").over(longer))
    still = at_risk.withColumn("share_open", F.product(1 - F.col("n_recalled") / F.col("n_at_risk")).over(upto))
    return still.where("n_recalled > 0").select("model", "days", "n_at_risk", "n_recalled", "share_open")


def ultimate_complaints(clean: DataFrame, last_year: int | None) -> DataFrame:
    """Expected final number of complaints per model and incident year (chain ladder).

    Complaints filed up to ``last_year``, the last complete one, tell how a year's total
    grows with each further year of delay; younger incident years are projected with this
    growth. Rows without both dates, or filed before the incident, don't count.

    Growth from delay d to d + 1 compares incident years old enough to show both. A complaint
    of incident year y and delay e belongs to the base of the delays e to last_year - y - 1,
    so it enters the running base at e and leaves it at last_year - y."""
    dated = clean.where(F.col("incident_date") <= F.col("complaint_date")).select("model_clean", F.year("incident_date").alias("year"), F.year("complaint_date").alias("filed"))
    counts = dated.where(F.col("filed") <= F.lit(last_year)).groupBy("model_clean", "year", (F.col("filed") - F.col("year")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    step = lambda delay, base, later, filed: F.struct(delay.cast("long").alias("delay"), base.alias("base"), later.alias("later"), filed.alias("n_filed"))
    n = F.col("n")
    steps = F.inline(F.array(step(F.col("delay"), n, none, none), step(F.col("delay") - 1, none, n, none), step(F.lit(last_year) - F.col("year"), -n, none, n)))
    at = counts.select("model_clean", steps).where("delay >= 0").groupBy("model_clean", "delay").agg(*[F.sum(c).alias(c) for c in ("base", "later", "n_filed")])
    base = F.sum("base").over(Window.partitionBy("model_clean").orderBy("delay"))
    growth = at.withColumn("base", base).withColumn("growth", F.when(F.col("base") > 0, (F.col("base") + F.col("later")) / F.col("base")).otherwise(1.0))
    factors = growth.withColumn("factor", F.product("growth").over(Window.partitionBy("model_clean").orderBy(F.desc("delay"))))
    return factors.where("n_filed > 0").select(
        "model_clean", (F.lit(last_year) - F.col("delay")).cast("long").alias("incident_year"), "n_filed", "factor", (F.col("n_filed") * F.col("factor")).alias("n_expected")
    )


# DuckDB statements over the landed tables: they list all pairs, years and delays.
RECALL_BACKTEST_SQL = f"""{KEYED_SQL},
years AS (SELECT DISTINCT year(recall_date) AS year FROM r),
candidates AS (
  SELECT years.year, model, component, sum({SEVERITY_SQL}) AS score, count(*) AS n,
    EXISTS (SELECT 1 FROM r WHERE r.model = c.model AND r.component = c.component AND year(r.recall_date) = years.year) AS hit
  FROM c JOIN years ON year(c.complaint_date) < years.year
  WHERE component IS NOT NULL AND NOT contains(component, 'UNKNOWN')
  GROUP BY years.year, model, component
), ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY score DESC, model, component) AS place FROM candidates),
counts AS (
  SELECT year, count(*) AS n_candidates, count(*) FILTER (hit) AS n_hits, count(*) FILTER (hit AND place <= 20) AS top20_hits
  FROM ranked GROUP BY year
), pairs AS (
  SELECT h.year, avg(CASE WHEN h.score > m.score THEN 1 WHEN h.score = m.score THEN 0.5 ELSE 0 END) AS auc_score,
    avg(CASE WHEN h.n > m.n THEN 1 WHEN h.n = m.n THEN 0.5 ELSE 0 END) AS auc_count
  FROM candidates AS h JOIN candidates AS m ON h.year = m.year AND h.hit AND NOT m.hit GROUP BY h.year
)
SELECT year, coalesce(n_candidates, 0) AS n_candidates, coalesce(n_hits, 0) AS n_hits, coalesce(top20_hits, 0) AS top20_hits, auc_score, auc_count
FROM years LEFT JOIN counts USING (year) LEFT JOIN pairs USING (year)
"""

TIME_TO_RECALL_SQL = f"""{KEYED_SQL},
latest AS (SELECT CAST(greatest((SELECT max(fetched_at) FROM complaint_records), (SELECT max(fetched_at) FROM recall_records)) AS DATE) AS as_of),
opened AS (
  SELECT model, component, min(complaint_date) AS opened FROM c, latest
  WHERE complaint_date <= as_of AND component IS NOT NULL GROUP BY model, component
), closing AS (
  SELECT o.model, o.component, opened, as_of, min(recall_date) AS closed
  FROM latest, opened AS o LEFT JOIN r ON r.model = o.model AND r.component = o.component AND recall_date > opened
    AND recall_date <= (SELECT as_of FROM latest)
  GROUP BY o.model, o.component, opened, as_of
), defects AS (
  SELECT model, closed, date_diff('day', opened, coalesce(closed, as_of)) AS days FROM closing
), steps AS (
  SELECT d.model, d.days, count(*) AS n_recalled, (SELECT count(*) FROM defects AS e WHERE e.model = d.model AND e.days >= d.days) AS n_at_risk
  FROM defects AS d WHERE closed IS NOT NULL GROUP BY d.model, d.days
)
SELECT model, days, n_at_risk, n_recalled, product(1 - n_recalled / n_at_risk) OVER (PARTITION BY model ORDER BY days) AS share_open
FROM steps
"""

ULTIMATE_COMPLAINTS_SQL = f"""
WITH latest AS (SELECT year(max(fetched_at)) - 1 AS a FROM complaint_records),
filed AS (
  SELECT model_clean, year(incident_date) AS y, year(complaint_date) - year(incident_date) AS delay
  FROM ({CLEAN_COMPLAINTS_SQL}) AS clean, latest WHERE incident_date <= complaint_date AND year(complaint_date) <= a
), years AS (SELECT model_clean, y, count(*) AS n_filed FROM filed GROUP BY model_clean, y),
known AS (
  SELECT model_clean, y, d, (SELECT count(*) FROM filed AS f WHERE f.model_clean = years.model_clean AND f.y = years.y AND f.delay <= d) AS c
  FROM years, latest, unnest(generate_series(0, a - y)) AS t(d)
), growth AS (
  SELECT model_clean, k.d, sum(n.c) / sum(k.c) AS f
  FROM known AS k JOIN known AS n USING (model_clean, y) WHERE n.d = k.d + 1 GROUP BY model_clean, k.d HAVING sum(k.c) > 0
)
SELECT *, n_filed * factor AS n_expected
FROM (
  SELECT model_clean, y AS incident_year, n_filed,
    coalesce((SELECT product(f) FROM growth AS g WHERE g.model_clean = years.model_clean AND g.d >= a - y), 1) AS factor
  FROM years, latest
) AS factors
"""
