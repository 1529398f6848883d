"""Physical-plan checks of the headline queries: what Spark will run at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from defectlens.plans import complaints as C
from defectlens.plans import lag as L
from defectlens.plans import recalls as R
from defectlens.plans import risk as K
from defectlens.sources import landing


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.01"
    components = C.complaints_by_component(C.clean_complaints(landing.complaint_records(spark, landing_dir)))
    recalls = R.clean_recalls(landing.recall_records(spark, landing_dir))
    return components, recalls


def test_risk_plan_prunes_and_stays_in_the_jvm(inputs):
    components, _ = inputs
    plan = plan_of(K.risk_by_component(components))
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "summary" not in scan and "products" not in scan and "vin" not in scan
    assert "Partial" in plan and "WindowGroupLimit" in plan  # keep-first trimmed before the shuffle
    assert "partial_count" in plan  # map-side aggregation
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_lag_plan_joins_recalls_to_single_days_only(inputs):
    components, recalls = inputs
    plan = plan_of(L.recall_lag(recalls, components))
    joins = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert len(joins) == 1 and "Left keys [3]" in joins[0] and "_day" in joins[0]
    assert plan.count("Join condition: None") == 1  # no range of dates, so no pairs
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Window" in plan and "HashAggregate" in plan
    assert "Python" not in plan


def test_pair_listing_broadcasts_the_checked_recall_side(inputs):
    components, recalls = inputs
    plan = plan_of(L.recall_prior_matches(recalls, components))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_pair_listing_falls_back_to_a_shuffle_join(spark, inputs, monkeypatch):
    from defectlens.operators import lag as lag_operators

    components, recalls = inputs
    broadcast = sorted(tuple(r) for r in L.recall_prior_matches(recalls, components).collect())
    monkeypatch.setattr(lag_operators, "TARGET_BROADCAST_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = L.recall_prior_matches(recalls, components)
        assert "SortMergeJoin" in plan_of(shuffled)
        assert sorted(tuple(r) for r in shuffled.collect()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
