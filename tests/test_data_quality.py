"""Unreadable values, several landings and emerging phrases against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from defectlens import jobs
from defectlens.plans import ingest
from defectlens.plans.phrases import emerging_phrases
from defectlens.sources import landing, schemas
from tests.conftest import rows_of


def first_copies(records, key, order):
    first = {}
    for row in sorted(records, key=order):
        first.setdefault(row[key], row)
    return first


FETCHED = lambda r: (r["query_year"], r["query_model"].encode(), r["pos"], r["query_make"].encode(), r["fetched_at"])


def is_date(text, form):
    try:
        return bool(re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text)) and bool(dt.datetime.strptime(text, form))
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unreadable_values(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    number = lambda x: re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", x)
    checks = {"crash": lambda x: x.upper() in ("TRUE", "FALSE"), "numberOfInjuries": number, "dateOfIncident": lambda x: is_date(x, "%m/%d/%Y")}
    checks |= {"fire": checks["crash"], "numberOfDeaths": number, "dateComplaintFiled": checks["dateOfIncident"]}
    expected = []
    for table, key, fields in (
        ("complaint_records", "odiNumber", checks),
        ("recall_records", "NHTSACampaignNumber", {"ReportReceivedDate": lambda x: is_date(x, "%d/%m/%Y")}),
    ):
        kept = first_copies([r.asDict() for r in landing.read_landed(spark, folder, table).drop("products").collect()], key, FETCHED)
        expected += [(table, str(i), f, r[f]) for i, r in kept.items() for f, ok in fields.items() if r[f] is not None and r[f].strip() and not ok(r[f])]
    assert rows_of(jobs.unreadable_values(spark, folder)) == sorted(expected)
    assert spark.table("unreadable_values").count() == len(expected) > 10


def test_several_landings_keep_whole_first_copies(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.ingest_several_landings(spark, folder)
    assert got.columns == schemas.names(schemas.COMPLAINT_RECORDS)
    records = [r.asDict() | {"of": (0, 0)} for r in landing.complaint_records(spark, folder).collect()]
    responses = ingest.complaints_of_responses(landing.api_responses(spark, folder)).collect()
    records += [{"products": None} | r.asDict() | {"of": (1, r.request_id)} for r in responses]
    kept = first_copies(records, "odiNumber", lambda r: (*FETCHED(r), r["of"]))
    found = {r.odiNumber: r.asDict() for r in got.collect()}
    assert found == {i: {c: r[c] for c in got.columns} for i, r in kept.items()}
    assert {r["of"][0] for r in kept.values()} == {0, 1}


def test_landings_with_fewer_columns(spark):
    one = spark.createDataFrame([(1, "b", "old")], "odiNumber long, query_model string, vin string")
    two = spark.createDataFrame([("a", 1, 9), ("a", None, 7)], "query_model string, odiNumber long, extra int")
    full = [frame.selectExpr("*", "'M' query_make", "2020L query_year", "0L pos", "timestamp'2024-01-01' fetched_at") for frame in (one, two)]
    got = {r.odiNumber: (r.query_model, r.vin) for r in ingest.ingest_landings(*full).collect()}
    assert got == {1: ("a", None), None: ("a", None)}


def test_emerging_phrases_equal_plain_counts(spark):
    # Narratives made up for the test.
    day = dt.date(2024, 6, 30)
    rows = [(i, "Model 3" if i % 4 else "Model Y", day - dt.timedelta(i % 400), "The car's DOOR, handle froze! It is" if i % 400 < 90 and i % 3 else "it is the car") for i in range(900)]
    rows += [(1000, "Model 3", None, "door handle"), (1001, "Model 3", day + dt.timedelta(1), "door handle"), (1002, "Model 3", day, None), (1003, "Model 3", day, "one"), (1004, "Model 3", day, "")]
    rows += [(1005, None, day, "door handle"), (1006, "Model 3", day, " ...door -- handle, door handle"), (1006, "Model 3", day, "door handle"), (1007, "Model 3", day, "?!")]
    counts, sizes = defaultdict(Counter), defaultdict(Counter)
    for _, model, filed, text in rows:
        if model and filed and filed <= day and text is not None:
            recent = (day - filed).days < 90
            sizes[model][recent] += 1
            words = re.findall(r"[^\W_]+", text.lower())
            for pair in set(zip(words, words[1:], strict=False)):
                counts[model, " ".join(pair)][recent] += 1
    expected = []
    for (model, phrase), n in counts.items():
        size, held = sizes[model], n[True] + n[False]
        every = size[True] + size[False]
        cells = [(n[x], held * size[x] / every) for x in (True, False)] + [(size[x] - n[x], (every - held) * size[x] / every) for x in (True, False)]
        score = 2 * sum(o * math.log(o / e) for o, e in cells if o)
        if score >= 10.83 and n[True] / size[True] > n[False] / size[False]:
            expected.append((model, phrase, n[True], n[False], round(score, 6)))
    frame = spark.createDataFrame(rows, "odiNumber long, model_clean string, complaint_date date, summary string")
    got = sorted((*tuple(r)[:4], round(r.score, 6)) for r in emerging_phrases(frame, day).collect())
    assert got == sorted(expected) and ("Model 3", "door handle") in {x[:2] for x in got}


def test_emerging_phrases_split_each_narrative_once(spark):
    frame = spark.createDataFrame([], "odiNumber long, model_clean string, complaint_date date, summary string")
    plan = emerging_phrases(frame, dt.date(2024, 6, 30))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("zip_with(") == 1
