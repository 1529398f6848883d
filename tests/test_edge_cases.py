"""Small hand-built cases with known answers: the whole complaint-to-risk and
recall-to-lag path, and single functions on their awkward inputs.

All rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from defectlens.functions import (
    DAY_FIRST,
    MONTH_FIRST,
    canonical_label,
    hierarchy_root,
    parse_date,
    ratio_half_up,
    round_half_even,
    strip,
    to_count,
    to_flag,
)
from defectlens.operators.lag import first_prior_signal
from defectlens.operators.reshape import explode_labels
from defectlens.plans import complaints as C
from defectlens.plans import lag as L
from defectlens.plans import recalls as R
from defectlens.plans import risk as K
from defectlens.sources import schemas

TS = dt.datetime(2024, 1, 1)


def complaint(odi, year, model, pos, incident, filed, crash, fire, injuries, deaths, components):
    return {
        "odiNumber": odi,
        "query_make": "MAKE",
        "query_model": model,
        "query_year": year,
        "pos": pos,
        "fetched_at": TS,
        "crash": crash,
        "fire": fire,
        "numberOfInjuries": injuries,
        "numberOfDeaths": deaths,
        "dateOfIncident": incident,
        "dateComplaintFiled": filed,
        "components": components,
    }


def recall(campaign, year, model, pos, date, component):
    return {
        "NHTSACampaignNumber": campaign,
        "query_make": "MAKE",
        "query_model": model,
        "query_year": year,
        "pos": pos,
        "fetched_at": TS,
        "ReportReceivedDate": date,
        "Component": component,
    }


@pytest.fixture(scope="module")
def tiny(spark):
    complaints = [
        complaint(1, 2021, "MODEL 3", 0, "12/30/2020", "01/02/2021", "True", "False", "1", "0", "STEERING, ENGINE"),
        complaint(1, 2020, "MODEL Y 5-SEAT", 0, "12/30/2020", "01/02/2021", "True", "False", "1", "0", "STEERING, ENGINE"),
        complaint(2, 2020, "MODEL Y", 0, None, "3/1/2021", "yes", "true", "1.9", "1", "STEERING"),
        complaint(3, 2020, "MODEL Y", 1, None, "02/30/2021", None, None, "x", None, "STEERING"),
        complaint(4, 2020, "MODEL Y", 2, None, "02/01/2021", "False", "False", "0", "0", "Steering"),
        complaint(5, 2020, "ROADSTER", 0, None, "01/05/2021", "False", "False", "0", "0", None),
        complaint(6, 2020, "MODEL 3", 0, None, "01/05/2021", "False", "False", "0", "0", "SERVICE BRAKES, HYDRAULIC"),
    ]
    recalls = [
        recall("R1", 2021, "MODEL 3", 0, "01/03/2021", "STEERING:COLUMN"),
        recall("R1", 2020, "MODEL Y", 0, "01/03/2021", "STEERING:COLUMN"),
        recall("21E001000", 2020, "MODEL Y", 1, "02/03/2021", "steering"),
        recall("R3", 2020, "MODEL 3", 0, "01/06/2021", "SERVICE BRAKES, HYDRAULIC:PEDAL"),
        recall("R4", 2020, "MODEL Y", 2, "12/31/2021", "ENGINE"),
        recall("R5", 2020, "ROADSTER", 0, "15/01/2021", None),
    ]
    c = spark.createDataFrame(complaints, schemas.COMPLAINT_RECORDS)
    r = spark.createDataFrame(recalls, schemas.RECALL_RECORDS)
    clean = C.clean_complaints(c)
    components = C.complaints_by_component(clean)
    recalls_clean = R.clean_recalls(r)
    return c, r, clean, components, recalls_clean


def test_counts_through_the_path(tiny):
    c, r, clean, components, recalls_clean = tiny
    assert c.count() == 7 and clean.count() == 6 and components.count() == 8
    assert r.count() == 6 and recalls_clean.count() == 5
    assert recalls_clean.where("recall_date IS NOT NULL").count() == 4


def test_first_copy_in_fetch_order_wins(tiny):
    _, _, clean, _, _ = tiny
    row = clean.where("odiNumber = 1").first()
    assert row.model_clean == "Model Y" and row.query_year == 2020


def test_risk_table(tiny):
    _, _, _, components, _ = tiny
    got = [tuple(r) for r in K.risk_by_component(components).collect()]
    assert got == [
        ("Model Y", "STEERING", 3, 25, 8.33),
        ("Model Y", "ENGINE", 1, 6, 6.0),
        ("Model 3", "HYDRAULIC", 1, 1, 1.0),
        ("Model 3", "SERVICE BRAKES", 1, 1, 1.0),
        ("Model Y", "Steering", 1, 1, 1.0),
    ]


def test_recall_lag(tiny):
    _, _, _, components, recalls_clean = tiny
    got = sorted(tuple(r) for r in L.recall_lag(recalls_clean, components).collect())
    d = dt.date
    assert got == [
        ("21E001000", "Model Y", "STEERING", d(2021, 1, 2), d(2021, 3, 2), 59, 3),
        ("R1", "Model Y", "STEERING", d(2021, 1, 2), d(2021, 3, 1), 58, 2),
        ("R5", "ROADSTER", "UNKNOWN", d(2021, 1, 5), d(2021, 1, 15), 10, 1),
    ]


def test_lag_equals_grouped_pairs(tiny):
    _, _, _, components, recalls_clean = tiny
    pairs = L.recall_prior_matches(recalls_clean, components)
    grouped = pairs.groupBy("campaign").agg(F.min("complaint_date").alias("first"), F.count("*").alias("n"))
    lag = L.recall_lag(recalls_clean, components)
    assert sorted(tuple(r) for r in grouped.collect()) == sorted(
        tuple(r) for r in lag.select("campaign", "first_complaint_date", "n_prior_complaints").collect()
    )


def test_unmatched_and_coverage(tiny):
    _, _, _, components, recalls_clean = tiny
    unmatched = sorted(r.campaign for r in L.unmatched_recalls(recalls_clean, components).collect())
    assert unmatched == ["R3"]
    lag = L.recall_lag(recalls_clean, components)
    cov = L.match_coverage(recalls_clean, lag).first()
    assert (cov.n_recalls, cov.n_matched) == (5, 3) and cov.coverage == pytest.approx(0.6)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_label(spark):
    got = _one(spark, canonical_label, ["Model Y (All Variants)", "model s semi", "Roadster", None])
    assert got == ["Model Y", "Semi", "Roadster", None]


def test_strip_any_white_space(spark):
    assert _one(spark, strip, ["\t\n A \r\u001f"]) == ["A"]


def test_hierarchy_root(spark):
    assert _one(spark, hierarchy_root, ["A :B:C", "A", ":B"]) == ["A", "A", None]


def test_explode_labels(spark):
    df = spark.createDataFrame([(1, "A,,A"), (2, None)], "id int, c string")
    got = sorted(((r.id, r.component) for r in explode_labels(df, "c").collect()), key=str)
    assert got == sorted([(1, "A"), (1, None), (1, "A"), (2, "UNKNOWN")], key=str)


def test_dates_in_both_orders(spark):
    assert _one(spark, lambda c: parse_date(c, MONTH_FIRST), ["08/05/2025", "8/5/2025", "02/30/2021", " 1/2/2021"]) == [
        dt.date(2025, 8, 5),
        dt.date(2025, 8, 5),
        None,
        None,
    ]
    assert _one(spark, lambda c: parse_date(c, DAY_FIRST), ["08/05/2025", "2025-05-08"]) == [dt.date(2025, 5, 8), None]


def test_flags_and_counts(spark):
    assert _one(spark, to_flag, ["true", "1", "yes", None, "TRUE"]) == [True, False, False, False, True]
    assert _one(spark, to_count, ["2.0", "-1.9", "1e2", "x", None, " 1", "N/A", "1d", ""]) == [2, -1, 100, 0, 0, 1, 0, 0, 0]


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(18, 16), (49, 40), (51, 40), (23, 8), (-18, 16)], "t long, n long")
    even = [r[0] for r in df.select(round_half_even(F.col("t") / F.col("n"), 2)).collect()]
    up = [r[0] for r in df.select(ratio_half_up("t", "n", 2)).collect()]
    assert even == [1.12, 1.23, 1.27, 2.88, -1.12]
    assert up == [1.13, 1.23, 1.28, 2.88, -1.13]


def test_no_match_gives_typed_empty_frame(spark):
    targets = spark.createDataFrame([("T1", None, "K", dt.date(2021, 1, 1))], "id string, m string, k string, d date")
    signals = spark.createDataFrame([(None, "K", dt.date(2020, 1, 1))], "m string, k string, d2 date")
    out = first_prior_signal(targets, signals, ["m", "k"], "d", "d2")
    assert out.count() == 0
    lag = L.recall_lag(
        R.clean_recalls(spark.createDataFrame([], schemas.RECALL_RECORDS)),
        C.complaints_by_component(C.clean_complaints(spark.createDataFrame([], schemas.COMPLAINT_RECORDS))),
    )
    assert lag.count() == 0 and lag.columns == schemas.names(schemas.RECALL_LAG)


def test_lags_are_at_least_one_day_at_scale(spark, data_dir):
    from defectlens import jobs

    lag = jobs.recall_lag(spark, f"{data_dir}/sf0.1")
    assert lag.where("lag_days < 1 OR first_complaint_date >= recall_date").count() == 0
    assert lag.where("n_prior_complaints < 1").count() == 0


def test_empty_inputs_give_no_stats_and_null_coverage(spark):
    recalls = R.clean_recalls(spark.createDataFrame([], schemas.RECALL_RECORDS))
    components = C.complaints_by_component(C.clean_complaints(spark.createDataFrame([], schemas.COMPLAINT_RECORDS)))
    lag = L.recall_lag(recalls, components)
    assert L.overall_lag_stats(lag).count() == 0
    assert L.longest_lags(lag).count() == 0
    assert tuple(L.match_coverage(recalls, lag).first()) == (0, 0, None)
    assert L.recall_lag_by_model(lag).count() == 0


def test_lag_summary_rounding_dialects(spark):
    # Made-up lag rows whose mean, 10.25, sits exactly on a half at one decimal.
    rows = [(f"C{i}", "Model Y", "STEERING", None, None, lag, 1) for i, lag in enumerate([10, 10, 10, 11])]
    lag = spark.createDataFrame(rows, schemas.RECALL_LAG)
    assert [tuple(r) for r in L.recall_lag_by_model(lag).collect()] == [("Model Y", 4, 10.2, 11)]
    assert [tuple(r) for r in L.recall_lag_by_model_sql(lag).collect()] == [("Model Y", 4, 10.3, 11)]
    assert tuple(L.overall_lag_stats(lag).first()) == (4, 10.2, 10, 10, 11)
