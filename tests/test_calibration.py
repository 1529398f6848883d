"""Severity weights fitted against losses."""

from __future__ import annotations

import random
from collections import Counter

from defectlens.plans import calibration
from defectlens.plans import complaints as C
from defectlens.sources import landing


def test_outcomes_sum_the_payments_of_each_complaint(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    paid = landing.read_landed(spark, folder, "loss_records")
    expected = Counter()
    for row in paid.collect():
        expected[row.odiNumber] += row.amount or 0
    clean = C.clean_complaints(landing.complaint_records(spark, folder))
    got = calibration.loss_outcomes(clean, paid).collect()
    assert len(got) == clean.count()
    assert all(row.loss == expected[row.odiNumber] for row in got)
    assert any(row.loss for row in got)


def test_fit_recovers_planted_amounts(spark):
    # Made-up complaints: a death costs most, a crash costs nothing.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        fire, crash = float(rng.random() < 0.2), float(rng.random() < 0.3)
        injuries, deaths = float(rng.choice([0, 0, 0, 1, 2])), float(rng.random() < 0.05)
        rows.append((i, fire, crash, injuries, deaths, 1000 + 5000 * fire + 2000 * injuries + 13000 * deaths + rng.gauss(0, 500)))
    frame = spark.createDataFrame(rows, "odiNumber long, is_fire double, is_crash double, injuries double, deaths double, loss double")
    found = {row.feature: row for row in calibration.fit_weights(frame).collect()}
    assert abs(found["deaths"].fitted_weight - 13) < 0.2
    assert abs(found["is_fire"].fitted_weight - 5) < 0.2
    assert abs(found["injuries"].fitted_weight - 2) < 0.2
    assert abs(found["is_crash"].fitted_weight) < 0.2
    assert found["deaths"].fitted_correlation > found["deaths"].expert_correlation > 0.8
