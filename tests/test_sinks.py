"""Sinks and whole-job runs: exact round trips, catalog publication, BI files
with a byte-order mark, reruns that replace outputs, and the keyed merge."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from defectlens import jobs
from defectlens.plans import complaints as C
from defectlens.plans import ingest, refresh
from defectlens.sources import landing, schemas
from defectlens.sources.files import read_csv, write_csv
from defectlens.sources.store import TableStore, output_root
from tests.conftest import rows_of


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, newlines, outer spaces, tabs,
    # non-ASCII text, empty text and NULLs.
    rows = [
        (1, 'a, "b"\n c ', "  x\t", dt.date(2021, 1, 2), True),
        (2, None, "", None, False),
        (3, "é ü ☃", "\\\"q", dt.date(1999, 12, 31), None),
    ]
    df = spark.createDataFrame(rows, "id long, s string, t string, d date, b boolean")
    path = f"{output_root(spark)}/test_csv/{TableStore(spark).run_id}"
    write_csv(df, path, bom=True)
    back = read_csv(spark, path, df.schema)
    assert rows_of(back) == rows_of(df)
    first_file = sorted(glob.glob(path.replace("file:", "") + "/part-*.csv"))[0]
    assert open(first_file, "rb").read(3) == b"\xef\xbb\xbf"


def test_complaints_csv_roundtrip_is_exact(spark, data_dir):
    landing_dir = f"{data_dir}/odd"
    expected = C.clean_complaints(landing.complaint_records(spark, landing_dir))
    assert rows_of(jobs.complaints_csv_roundtrip(spark, landing_dir)) == rows_of(expected)


def test_publish_tables_replaces_and_reads_back(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.01"
    first = {r.table_name: r.n_rows for r in jobs.publish_tables(spark, landing_dir).collect()}
    second = {r.table_name: r.n_rows for r in jobs.publish_tables(spark, landing_dir).collect()}
    assert first == second
    assert set(first) == {"complaints_clean", "complaints_by_component", "recalls_clean", "recall_lag"}
    for name, n in first.items():
        assert spark.table(name).count() == n
    lag = spark.table("recall_lag")
    assert dict(lag.dtypes)["campaign"] == "string" and dict(lag.dtypes)["recall_date"] == "date"


def test_full_refresh_reports_every_table(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.01"
    report = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.full_refresh(spark, landing_dir).collect()}
    assert [report[n][1] for n in (*refresh.PROCESSED, *refresh.MARTS)] == [11, 9, 9, 7, 5, 4, 7]
    assert report["recall_lag"][0] == report["recall_lag_detail"][0]
    again = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.full_refresh(spark, landing_dir).collect()}
    assert again == report
    bi = spark.table("bi_risk_by_component")
    assert bi.count() == report["risk_by_component"][0]


def test_export_marts_write_one_file_each_in_order(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.01"
    counts = {r.file_name: r.n_rows for r in jobs.export_marts(spark, landing_dir).collect()}
    risk = jobs.risk_by_component(spark, landing_dir).collect()
    assert counts["risk_by_component"] == len(risk)
    scores = [r.risk_score for r in risk]
    assert scores == sorted(scores, reverse=True)
    for name in refresh.MARTS:
        files = glob.glob(_location(spark, f"bi_{name}").replace("file:", "") + "/*")
        assert files == [f"{output_root(spark).replace('file:', '')}/bi/{name}/{name}.csv"]
        assert open(files[0], "rb").read(3) == b"\xef\xbb\xbf"


def test_a_bi_file_takes_the_place_of_the_one_before(spark, tmp_path):
    name = "place_probe"
    for rows in (2, 3):
        store = TableStore(spark, str(tmp_path))
        assert refresh.export_mart(store, name, spark.range(rows)).count() == rows
    text = lambda path: open(path, encoding="utf-8-sig").read().split()
    assert text(f"{tmp_path}/bi/{name}/{name}.csv") == ["id", "0", "1", "2"]
    assert text(f"{tmp_path}/bi_replaced/run={store.run_id}/{name}.csv") == ["id", "0", "1"]
    # A run that can't publish leaves the file as it was.
    run = refresh.Run(TableStore(spark, str(tmp_path)))
    run.bi_file(name, spark.range(9))
    spark.range(1).createOrReplaceTempView("some_view")
    run.table("some_view", spark.range(9))
    with pytest.raises(RuntimeError, match="is a view"):
        run.publish(verify=False)
    assert text(f"{tmp_path}/bi/{name}/{name}.csv") == ["id", "0", "1", "2"]


def test_refresh_from_responses_counts(spark, data_dir):
    landing_dir = f"{data_dir}/odd"
    report = {r.table_name: r.n_rows for r in jobs.refresh_from_responses(spark, landing_dir).collect()}
    raw = ingest.ingest_complaints(landing.api_responses(spark, landing_dir))
    assert report["complaints_raw"] == raw.count() == report["complaints_clean"]


def test_merge_is_an_idempotent_upsert(spark, data_dir):
    landing_dir = f"{data_dir}/odd"
    merged = rows_of(jobs.merge_complaint_refresh(spark, landing_dir))
    stored = C.clean_complaints(landing.complaint_records(spark, landing_dir))
    fresh = C.clean_complaints(ingest.ingest_complaints(landing.api_responses(spark, landing_dir)), order_by=None)
    fresh_rows = {r.odiNumber: tuple(r) for r in fresh.collect()}
    stored_rows = {r.odiNumber: tuple(r) for r in stored.collect()}
    by_id = {row[0]: row for row in merged}
    assert set(by_id) == set(fresh_rows) | set(stored_rows)
    for odi, row in by_id.items():
        assert row == (fresh_rows.get(odi) or stored_rows[odi])
    assert rows_of(jobs.merge_complaint_refresh(spark, landing_dir)) == merged


def test_store_never_reuses_a_location(spark):
    store = TableStore(spark)
    df = spark.createDataFrame([(1,)], "x int")
    first = store.replace("store_probe", df)
    second = TableStore(spark).replace("store_probe", df.union(df))
    assert first.count() == 1 and second.count() == 2
    assert spark.table("store_probe").count() == 2
    assert schemas.names(schemas.RECALL_LAG)[0] == "campaign"


def _location(spark, table):
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def test_failed_refresh_leaves_published_tables_alone(spark, data_dir, monkeypatch):
    landing_dir = f"{data_dir}/sf0.01"
    jobs.full_refresh(spark, landing_dir)
    before = {t: (_location(spark, t), spark.table(t).count()) for t in refresh.PROCESSED}

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure in the middle of a run")

    monkeypatch.setattr(refresh.L, "recall_lag", broken)
    with pytest.raises(RuntimeError, match="made-up failure"):
        jobs.full_refresh(spark, landing_dir)
    after = {t: (_location(spark, t), spark.table(t).count()) for t in refresh.PROCESSED}
    assert after == before


def test_a_table_of_any_kind_and_shape_is_replaced(spark):
    spark.range(3).write.saveAsTable("managed_probe")
    assert TableStore(spark).replace("managed_probe", spark.range(5)).count() == 5
    aside = [t.name for t in spark.catalog.listTables() if t.name.startswith("managed_probe_before_")]
    assert [spark.table(name).count() for name in aside] == [3]
    other = spark.createDataFrame([(1, "x")], "a int, c string")
    assert rows_of(TableStore(spark).replace("managed_probe", other)) == [(1, "x")]
    assert spark.table("managed_probe").columns == ["a", "c"]


def test_publishing_changes_all_tables_or_none(spark):
    TableStore(spark).replace("same_columns", spark.range(2))
    spark.range(3).write.saveAsTable("managed_table")
    store = TableStore(spark)
    names = ["same_columns", "managed_table", "new_table"]
    outputs = [{"name": name, "path": store.stage(name, spark.range(7))} for name in names]
    with pytest.raises(Exception, match="no_such_format"):
        store.publish_all([*outputs, {"name": "last", "path": outputs[0]["path"], "fmt": "no_such_format"}])
    assert spark.table("same_columns").count() == 2 and spark.table("managed_table").count() == 3
    assert not spark.catalog.tableExists("new_table") and not spark.catalog.tableExists("last")
    store.publish_all(outputs)
    assert [spark.table(name).count() for name in names] == [7, 7, 7]


AWKWARD = st.text(alphabet=st.sampled_from(list('ab ,;"\'\\\n\r\t﻿é☃#=+-')), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), AWKWARD), min_size=1, max_size=8))
def test_csv_round_trip_on_random_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, s string")
    path = f"{output_root(spark)}/test_csv_random/{TableStore(spark).run_id}"
    write_csv(df, path, bom=True)
    assert rows_of(read_csv(spark, path, df.schema)) == rows_of(df)


def test_sql_metrics_over_published_tables(spark, data_dir):
    from defectlens.plans import lag as L
    from defectlens.plans import risk as K
    from defectlens.plans.sql_metrics import run_metric

    landing_dir = f"{data_dir}/odd"
    jobs.publish_tables(spark, landing_dir)
    components = spark.table("complaints_by_component")
    assert rows_of(run_metric(spark, "top_risks")) == rows_of(K.top_risks(components))
    assert rows_of(run_metric(spark, "top_risks_known")) == rows_of(K.top_risks_known(components))
    lag = spark.table("recall_lag")
    assert rows_of(run_metric(spark, "recall_lag_by_model_sql")) == rows_of(L.recall_lag_by_model_sql(lag))
    assert run_metric(spark, "top_risks").columns == K.top_risks(components).columns


def test_mean_lags_are_those_of_the_lag_file(spark, data_dir):
    folder = f"{data_dir}/odd"
    whole = jobs.recall_lag_by_model(spark, folder).select("model", "avg_lag_days").collect()
    assert jobs.mean_lag_by_model(spark, folder).collect() == whole and whole
