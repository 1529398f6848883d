"""Early-warning view on made-up complaints with a planted surge."""

from __future__ import annotations

import datetime as dt

from defectlens.plans import signals
from defectlens.sources import schemas


def _rows(model, component, months, per_month, start_id):
    rows, odi = [], start_id
    for month, n in zip(months, per_month):
        for _ in range(n):
            rows.append((odi, model, 2020, dt.date(2024, month, 10), False, False, 0, 0, component))
            odi += 1
    return rows


def test_surge_without_recall_is_flagged(spark):
    months = list(range(1, 13))
    # Made-up complaint rows: a pair that surges in the last three months, a
    # steady pair, and a surging pair that a recall already covers.
    surging = _rows("Model Y", " steering ", months, [1] * 9 + [4, 5, 6], 1)
    steady = _rows("Model 3", "AIR BAGS", months, [2] * 12, 1000)
    recalled = _rows("Model S", "WHEELS", months, [0] * 9 + [5, 5, 5], 2000)
    components = spark.createDataFrame(surging + steady + recalled, schemas.COMPLAINTS_BY_COMPONENT)
    recalls = spark.createDataFrame(
        [("R1", "Model S", 2020, dt.date(2024, 11, 1), "wheels", "WHEELS:RIM", None, None, None)],
        schemas.RECALLS_CLEAN,
    )
    got = [tuple(r) for r in signals.early_warning(components, recalls).collect()]
    assert got == [(dt.date(2024, 12, 1), "Model Y", "STEERING", 15, 0.75, 6.667)]
