"""API-response queries checked against a brute-force reading of the same
bodies with Python's json module, on the table copy with broken bodies."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from defectlens import jobs
from defectlens.plans import ingest
from defectlens.sources import landing, schemas
from defectlens.sources import responses as api
from tests.conftest import rows_of

SCALES = ["odd", "sf0.01"]


def _responses(data_dir, scale):
    return pq.read_table(f"{data_dir}/{scale}/api_responses.parquet").to_pylist()


def _parse(body):
    """The body as a dict when it is a JSON object, else None."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if isinstance(value, str) else json.dumps(value)


def _discovered(rows):
    out = set()
    for r in rows:
        doc = _parse(r["body"]) if r["kind"] == "models" else None
        for element in (doc or {}).get("results") or []:
            if isinstance(element, dict) and element.get("model") is not None:
                out.add((r["query_make"], r["issue_type"], r["query_year"], element["model"]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_discover_models(spark, data_dir, scale):
    expected = sorted(_discovered(_responses(data_dir, scale)))
    assert rows_of(jobs.discover_models(spark, f"{data_dir}/{scale}")) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_discovered_record_responses(spark, data_dir, scale):
    rows = _responses(data_dir, scale)
    found = _discovered(rows)
    expected = sorted(
        r["request_id"]
        for r in rows
        if r["kind"] == "records" and (r["query_make"], r["issue_type"], r["query_year"], r["query_model"]) in found
    )
    got = [r.request_id for r in jobs.discovered_record_responses(spark, f"{data_dir}/{scale}").collect()]
    assert sorted(got) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_audit(spark, data_dir, scale):
    expected = []
    for r in _responses(data_dir, scale):
        if r["kind"] != "records":
            continue
        doc = _parse(r["body"])
        n = None if doc is None else len(doc.get("results") or [])
        corrupt = r["body"] is not None and doc is None
        expected.append((r["request_id"], r["status"], n, corrupt))
    got = [(x.request_id, x.status, x.n_records, x.is_corrupt) for x in jobs.fetch_audit(spark, f"{data_dir}/{scale}").collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_model_name_audit(spark, data_dir, scale):
    expected = []
    for r in _responses(data_dir, scale):
        if r["kind"] != "models":
            continue
        doc = _parse(r["body"])
        models = None
        if r["status"] == 200 and doc is not None:
            names = {e.get("model") for e in (doc.get("results") or []) if isinstance(e, dict)}
            models = sorted(n for n in names if n is not None)
        error = r["body"][:300] if r["status"] != 200 and r["body"] is not None else None
        expected.append((r["request_id"], None if models is None else len(models), models, error))
    got = [
        (x.request_id, x.n_models, x.models, x.error_text)
        for x in jobs.model_name_audit(spark, f"{data_dir}/{scale}").collect()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _flat(rows, issue_type, fields):
    out = []
    for r in rows:
        if r["kind"] != "records" or r["issue_type"] != issue_type:
            continue
        doc = _parse(r["body"])
        for pos, element in enumerate((doc or {}).get("results") or []):
            record = [_text(element.get(f)) for f in fields]
            out.append((r["request_id"], r["query_make"], r["query_model"], r["query_year"], pos, *record))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_complaint_records(spark, data_dir, scale):
    fields = list(api.COMPLAINT_RECORD_COLUMNS)
    expected = _flat(_responses(data_dir, scale), "c", fields)
    got = jobs.flatten_complaint_records(spark, f"{data_dir}/{scale}")
    assert got.columns == ["request_id", "query_make", "query_model", "query_year", "pos", *fields]
    as_text = [tuple(r[:5]) + (str(r[5]) if r[5] is not None else None,) + tuple(r[6:]) for r in got.collect()]
    assert sorted(as_text, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_recall_records(spark, data_dir, scale):
    fields = list(api.RECALL_RECORD_COLUMNS)
    expected = _flat(_responses(data_dir, scale), "r", fields)
    got = [tuple(r) for r in jobs.flatten_recall_records(spark, f"{data_dir}/{scale}").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_keeps_first_fetched_copy(spark, data_dir, scale):
    rows = _responses(data_dir, scale)
    found = _discovered(rows)
    kept = [
        r
        for r in rows
        if r["kind"] == "records" and (r["query_make"], r["issue_type"], r["query_year"], r["query_model"]) in found
    ]
    flat = _flat(kept, "c", list(api.COMPLAINT_RECORD_COLUMNS))
    # fetch order: year, model name by code point, position, make, request
    flat.sort(key=lambda t: (t[3], t[2].encode("utf-8"), t[4], t[1], t[0]))
    first = {}
    for t in flat:
        first.setdefault(t[5], t)
    got = ingest.ingest_complaints(landing.api_responses(spark, f"{data_dir}/{scale}"))
    got_ids = {r.odiNumber: (r.query_model, r.query_year, r.pos) for r in got.collect()}
    assert got_ids == {int(k) if k is not None else None: (v[2], v[3], v[4]) for k, v in first.items()}


# Bodies made up for the test: what each gives as (readable, ids).
BODIES = {
    '{"results": [{"odiNumber": 1}, {"odiNumber": "abc"}, {"odiNumber": 3}]}': (True, [1, None, 3]),
    '{"results": [{"odiNumber": 1}, 7, null]}': (True, [1, None, None]),
    '{"results": {"odiNumber": 1}}': (True, []),
    "{}": (True, []),
    "{'results': [{'odiNumber': 1}]}": (False, []),
    '{"results": [{"odiNumber": 1}]} <html>': (False, []),
    '{"results": [{"odiNumber": 1}]}] <html>': (False, []),
    '{"results": []}, {"results": []}': (False, []),
    '{"results": [{"odiNumber": 1}': (False, []),
    "<html></html>": (False, []),
}


def test_odd_bodies_lose_only_what_is_unreadable(spark):
    rows = [(i, "M", "records", "c", 2020, "X", 200, body, None) for i, body in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, schemas.API_RESPONSES)
    audit = {r.request_id: r for r in api.fetch_audit(responses).collect()}
    flat = sorted((r.request_id, r.pos, r.odiNumber) for r in api.flatten_complaint_records(responses).collect())
    for i, (readable, ids) in enumerate(BODIES.values()):
        assert (not audit[i].is_corrupt, audit[i].n_records) == (readable, len(ids) if readable else None)
        assert [x[2] for x in flat if x[0] == i] == ids


def test_bodies_are_parsed_once(spark, data_dir):
    plan = api.flatten_complaint_records(landing.api_responses(spark, f"{data_dir}/sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("from_json") <= 3
