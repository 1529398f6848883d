"""Each query whose result SQL can state is compared with a DuckDB statement
over the same landed tables, at two scales and on the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from defectlens import jobs
from defectlens.plans import complaints, credibility, lag, losses, outlook, recalls, risk, signals
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "clean_complaints": (jobs.clean_complaints, complaints.CLEAN_COMPLAINTS_SQL),
    "complaints_by_component": (jobs.complaints_by_component, lag.COMPLAINTS_BY_COMPONENT_SQL),
    "clean_recalls": (jobs.clean_recalls, recalls.CLEAN_RECALLS_SQL),
    "recall_lag": (jobs.recall_lag, lag.RECALL_LAG_SQL),
    "prior_matches": (jobs.prior_matches, lag.PRIOR_MATCHES_SQL),
    "unmatched_recalls": (jobs.unmatched_recalls, lag.UNMATCHED_RECALLS_SQL),
    "recall_lag_by_model": (jobs.recall_lag_by_model, lag.RECALL_LAG_BY_MODEL_SQL),
    "recall_lag_by_model_sql": (jobs.recall_lag_by_model_sql, lag.RECALL_LAG_BY_MODEL_HALF_UP_SQL),
    "lag_stats": (jobs.lag_stats, lag.LAG_STATS_SQL),
    "longest_lags": (jobs.longest_lags, lag.LONGEST_LAGS_SQL),
    "match_coverage": (jobs.match_coverage, lag.MATCH_COVERAGE_SQL),
    "risk_by_component": (jobs.risk_by_component, risk.RISK_BY_COMPONENT_SQL),
    "risk_summary_sql": (jobs.risk_summary_sql, risk.RISK_SUMMARY_HALF_UP_SQL),
    "top_risks": (jobs.top_risks, risk.TOP_RISKS_SQL),
    "top_risks_known": (jobs.top_risks_known, risk.TOP_RISKS_KNOWN_SQL),
    "risk_by_state": (jobs.risk_by_state, risk.RISK_BY_STATE_SQL),
    "component_risk": (jobs.component_risk, risk.COMPONENT_RISK_SQL),
    "top_components": (jobs.top_components, risk.TOP_COMPONENTS_SQL),
    "complaint_trend": (jobs.complaint_trend, signals.COMPLAINT_TREND_SQL),
    "unrecalled_risks": (jobs.unrecalled_risks, signals.UNRECALLED_RISKS_SQL),
    "recall_lag_by_component": (jobs.recall_lag_by_component, signals.RECALL_LAG_BY_COMPONENT_SQL),
    "early_warning": (jobs.early_warning, signals.EARLY_WARNING_SQL),
    "component_lifecycle": (jobs.component_lifecycle, signals.COMPONENT_LIFECYCLE_SQL),
    "credible_severity": (jobs.credible_severity, credibility.CREDIBLE_SEVERITY_SQL),
    "loss_by_component": (jobs.loss_by_component, losses.LOSS_BY_COMPONENT_SQL),
    "recall_backtest": (jobs.recall_backtest, outlook.RECALL_BACKTEST_SQL),
    "time_to_recall": (jobs.time_to_recall, outlook.TIME_TO_RECALL_SQL),
    "ultimate_complaints": (jobs.ultimate_complaints, outlook.ULTIMATE_COMPLAINTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, scale, name):
    landing = f"{data_dir}/{scale}"
    job, sql = CASES[name]
    expected = sql_rows(duck(landing), sql)
    got = rows_of(job(spark, landing))
    assert len(got) == len(expected)
    assert got == expected
