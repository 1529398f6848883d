"""The scheduled refresh against plain dictionaries of the same rows, and its history."""

from __future__ import annotations

import os

import pytest

from defectlens.operators.merge import changes, upsert
from defectlens.operators.reshape import conformed
from defectlens.plans import complaints as C
from defectlens.plans import ingest, scheduled
from defectlens.plans import recalls as R
from defectlens.plans.refresh import Run
from defectlens.plans.scheduled import STORED, build_stored, scheduled_refresh
from defectlens.sources import landing
from defectlens.sources.files import read_csv
from defectlens.sources.history import history
from defectlens.sources.store import TableStore
from tests.conftest import rows_of


def test_changes_tell_nulls_apart(spark):
    schema = "k string, a string, b string"
    before = spark.createDataFrame([("same", None, "x"), ("moved", None, "x"), ("gone", "1", "1"), (None, "1", None)], schema)
    after = spark.createDataFrame([("same", None, "x"), ("moved", "x", None), ("new", "1", "1"), (None, "2", None)], schema)
    assert rows_of(changes(before, after, ["k"])) == [(4, 4, 1, 1, 2)]
    assert rows_of(changes(before.limit(0), after, ["k", "a"])) == [(0, 4, 4, 0, 0)]
    assert rows_of(upsert(before, after.where("k is null"), ["k"])) == rows_of(before.where("k is not null").union(after.where("k is null")))


def test_changes_of_a_merge_need_only_the_merged_rows(spark):
    schema = "k string, a string"
    before = spark.createDataFrame([("same", None), ("moved", None), ("kept", "1"), (None, "1")], schema)
    for rows in ([("same", None), ("moved", "x"), ("new", None), (None, None)], [("kept", "1")], []):
        fresh = spark.createDataFrame(rows, schema)
        for stored in (before, before.limit(0)):
            assert rows_of(changes(stored, fresh, ["k"], merged=True)) == rows_of(changes(stored, upsert(stored, fresh, ["k"]), ["k"]))


def test_a_refresh_compares_only_fresh_rows(spark, data_dir, tmp_path, monkeypatch):
    store, folder, compared = TableStore(spark, str(tmp_path), "fresh_rows"), f"{data_dir}/odd", []
    monkeypatch.setattr(scheduled, "changes", lambda before, after, *rest: (compared.append((before, after)), changes(before, after, *rest))[1])
    scheduled_refresh(store, landing.api_responses(spark, folder), publish=False)
    for (_, after), name in zip(compared, ("complaints_fresh", "recalls_fresh"), strict=False):
        assert after.inputFiles() and all(f"/tables/{name}/" in file for file in after.inputFiles())
    for before, after in compared:
        assert before.dtypes == after.dtypes  # equal numbers of different types have different digests


def test_columns_that_changed_are_conformed(spark):
    old = spark.createDataFrame([(1, "7", "x")], "a int, b string, gone string")
    assert rows_of(conformed(old, spark.createDataFrame([], "b long, new string, a long").schema)) == [(7, None, 1)]


@pytest.fixture(scope="module")
def runs(spark, data_dir, tmp_path_factory):
    """A first build, a refresh, the same refresh again, and one that doesn't publish."""
    folder, root = f"{data_dir}/odd", str(tmp_path_factory.mktemp("store"))
    responses = landing.api_responses(spark, folder)
    build_stored(TableStore(spark, root), landing.complaint_records(spark, folder), landing.recall_records(spark, folder))
    before = {name: spark.table(name).collect() for name in STORED}
    reports = [{r.table_name: tuple(r)[1:] for r in scheduled_refresh(TableStore(spark, root), responses).collect()} for _ in range(2)]
    after = {name: spark.table(name).collect() for name in STORED}
    scheduled_refresh(TableStore(spark, root), responses, publish=False)
    return folder, root, before, after, reports


def test_refresh_reports_what_changed(spark, runs):
    folder, root, before, after, (first, second) = runs
    responses = landing.api_responses(spark, folder)
    fresh = {
        "complaints_clean": C.clean_complaints(ingest.ingest_complaints(responses), order_by=None),
        "recalls_clean": R.clean_recalls(ingest.ingest_recalls(responses), order_by=None),
    }
    for name, (schema, keys) in STORED.items():
        key = lambda row: tuple(row[k] for k in keys)
        old, new = ({key(row): tuple(row) for row in rows} for rows in (before[name], after[name]))
        if name in fresh:
            assert new == old | {key(row): tuple(row) for row in fresh[name].collect()}
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert first[name] == (len(old), len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed)
        assert second[name] == (len(new), len(new), 0, 0, 0)
        assert spark.table(name).schema.names == schema.names
    assert first["complaints_clean"][2] > 0
    assert "risk_by_component.csv" in os.listdir(f"{root}/bi/risk_by_component")


def test_history_tells_live_tables(spark, runs):
    _, root, before, after, _ = runs
    found = history(TableStore(spark, root), list(STORED)).collect()
    state = {1: "superseded", 2: "superseded", 3: "live", 4: "unpublished"}
    assert {(r.run, r.table_name, r.state) for r in found} == {(run, name, state[run]) for run in state for name in STORED}
    assert all(r.n_rows == len((before if r.run == 1 else after)[r.table_name]) for r in found)
    assert len({r.location for r in found}) == len(found)
    for r in found:
        assert spark.read.parquet(r.location).count() == r.n_rows


def test_bi_files_are_written_from_the_stored_tables(spark, data_dir, tmp_path, monkeypatch):
    store, folder, sources = TableStore(spark, str(tmp_path), "bi_sources"), f"{data_dir}/odd", {}
    write = Run.bi_file
    monkeypatch.setattr(Run, "bi_file", lambda run, name, df, **options: (sources.update({name: df.inputFiles()}), write(run, name, df, **options)))
    build_stored(store, landing.complaint_records(spark, folder), landing.recall_records(spark, folder))
    for name, table in (("risk_by_component", "risk_by_component"), ("recall_lag_by_model", "recall_lag_by_model"), ("recall_lag_detail", "recall_lag")):
        assert sources[name] and all(f"/tables/{table}/" in file for file in sources[name])
        stored = spark.table(store.qualified(table))
        assert rows_of(read_csv(spark, store.file_folder(name), stored.schema)) == rows_of(stored)
