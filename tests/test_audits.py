"""Audits and counts against a plain Python reading of the same landed rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import duckdb
import pytest

from defectlens import jobs

FETCH_ORDER = ("query_year", "query_model", "pos", "query_make", "fetched_at")


def landed(folder: str, table: str) -> list[dict]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").to_arrow_table().to_pylist()


def first_of_each(rows: list[dict], key: str) -> list[dict]:
    """The first row of each id in fetch order, nulls first."""
    found = {}
    for row in sorted(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in FETCH_ORDER]):
        found.setdefault(row[key], row)
    return list(found.values())


def parses(text: str | None, pattern: str) -> bool:
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text or ""):
        return False
    try:
        return bool(dt.datetime.strptime(text, pattern))
    except ValueError:
        return False


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_complaint_audits(spark, folder):
    rows = landed(folder, "complaint_records")
    unique = first_of_each(rows, "odiNumber")
    assert tuple(jobs.complaint_dedup_audit(spark, folder).first()) == (len(rows), len(unique))
    dates = [sum(parses(r[c], "%m/%d/%Y") for r in unique) for c in ("dateOfIncident", "dateComplaintFiled")]
    assert tuple(jobs.complaint_date_parse_audit(spark, folder).first()) == (len(unique), *dates)
    per_model = [tuple(r) for r in jobs.complaints_per_model(spark, folder).collect()]
    assert dict(per_model) == {k: n for k, n in Counter(r["query_model"] for r in unique).items() if k is not None}
    assert [n for _, n in per_model] == sorted((n for _, n in per_model), reverse=True)
    per_year = [tuple(r) for r in jobs.complaints_per_year(spark, folder).collect()]
    assert per_year == sorted((k, n) for k, n in Counter(r["query_year"] for r in unique).items() if k is not None)


def test_recall_audits(spark, folder):
    rows = landed(folder, "recall_records")
    unique = first_of_each(rows, "NHTSACampaignNumber")
    assert tuple(jobs.recall_dedup_audit(spark, folder).first()) == (len(rows), len(unique))
    dated = sum(parses(r["ReportReceivedDate"], "%d/%m/%Y") for r in unique)
    assert tuple(jobs.recall_date_parse_audit(spark, folder).first()) == (len(unique), dated)
    systems = Counter(("UNKNOWN" if r["Component"] is None else r["Component"]).split(":")[0].strip() for r in unique)
    got = {r.component_main: r.n_recalls for r in jobs.recalls_per_system(spark, folder).collect()}
    assert got == {k: n for k, n in systems.items() if k}


def test_preview_and_shapes(spark, folder):
    rows = landed(folder, "complaint_records")
    recalls = landed(folder, "recall_records")
    unique = first_of_each(rows, "odiNumber")
    preview = jobs.preview_complaints(spark, folder).collect()
    order = sorted(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in FETCH_ORDER])
    assert [(r.query_year, r.query_model) for r in preview] == [(r["query_year"], r["query_model"]) for r in order[:5]]
    shapes = {r.table_name: r for r in jobs.table_shapes(spark, folder).collect()}
    assert shapes["complaint_records"].n_rows == len(rows) and shapes["recall_records"].n_rows == len(recalls)
    assert shapes["complaints_clean"].n_rows == len(unique)
    assert shapes["recalls_clean"].n_rows == len(first_of_each(recalls, "NHTSACampaignNumber"))
    assert shapes["complaints_by_component"].n_rows == jobs.complaints_by_component(spark, folder).count()
    assert all(r.n_columns == len(r.columns) for r in shapes.values())
