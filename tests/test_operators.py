"""Generic operators: small exact cases and randomised properties checked
against brute-force Python versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from defectlens.functions import to_count, to_flag
from defectlens.operators import merge
from defectlens.operators.aggregate import value_counts
from defectlens.operators.dedup import dedup_audit, dedup_first
from defectlens.operators.lag import first_prior_signal, prior_matches
from defectlens.operators.merge import upsert
from defectlens.operators.reshape import drop_undated, exclude_label, explode_labels, select_existing, union_batches
from defectlens.operators.topk import preview, top_k
from defectlens.sources.store import TableStore, read_table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2020, 1, 1)

keys = st.sampled_from(["A", "B", None])
days = st.one_of(st.none(), st.integers(0, 12))


@SETTINGS
@given(
    targets=st.lists(st.tuples(keys, days), max_size=8),
    signals=st.lists(st.tuples(keys, days), max_size=25),
)
def test_first_prior_signal_equals_pairwise_count(spark, targets, signals):
    def date(d):
        return None if d is None else BASE + dt.timedelta(days=d)

    t = spark.createDataFrame(
        [(f"T{i}", k, date(d)) for i, (k, d) in enumerate(targets)], "id string, k string, d date"
    )
    s = spark.createDataFrame([(k, date(d)) for k, d in signals], "k string, s date")
    got = {r.id: (r.first_signal_date, r.n_prior) for r in first_prior_signal(t, s, ["k"], "d", "s").collect()}
    expected = {}
    for i, (k, d) in enumerate(targets):
        if k is None or d is None:
            continue
        earlier = [sd for sk, sd in signals if sk == k and sd is not None and sd < d]
        expected[f"T{i}"] = (date(min(earlier)) if earlier else None, len(earlier))
    assert got == expected
    pairs = prior_matches(t, s, ["k"], "d", "s").groupBy("id").count()
    assert {r.id: r["count"] for r in pairs.collect()} == {k: v[1] for k, v in expected.items() if v[1]}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 3)), max_size=30))
def test_dedup_first_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, "id long, a long, b long")
    once = dedup_first(df, ["id"], ["a", "b"])
    expected = {}
    for r in sorted(rows, key=lambda x: (x[1], x[2])):
        expected.setdefault(r[0], r)
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected.values())
    assert sorted(tuple(r) for r in dedup_first(once, ["id"], ["a", "b"]).collect()) == sorted(expected.values())
    spread = dedup_first(df.repartition(7, "a"), ["id"], ["a", "b"])
    assert sorted(tuple(r) for r in spread.collect()) == sorted(expected.values())


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="ab ,\t", max_size=8)), max_size=10))
def test_explode_emits_one_row_per_token(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, c string")
    got = explode_labels(df, "c").groupBy("id").count()
    expected = {i: (1 if t is None else t.count(",") + 1) for i, t in enumerate(texts)}
    assert {r.id: r["count"] for r in got.collect()} == expected


def test_dedup_audit_counts_null_key_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    assert tuple(dedup_audit(df, "k").first()) == (5, 3)


def test_dedup_skips_frames_without_the_key(spark):
    df = spark.createDataFrame([(1,), (1,)], "x long")
    assert dedup_first(df, ["k"], ["x"], skip_if_missing=True).count() == 2


def test_exclude_label_null_handling(spark):
    df = spark.createDataFrame([("unknown part",), ("Other",), (None,)], "c string")
    assert exclude_label(df, "c", keep_null=True).count() == 2
    assert [r.c for r in exclude_label(df, "c", keep_null=False).collect()] == ["Other"]


def test_projection_union_and_undated(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(2, dt.date(2021, 1, 1))], "id long, d date")
    both = union_batches(a, b)
    assert sorted(both.columns) == ["d", "id", "s"] and both.count() == 2
    assert select_existing(both, ["d", "missing", "id"]).columns == ["d", "id"]
    assert drop_undated(both, "d").count() == 1


def test_value_counts_orders(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("b", 2), ("a", 1)]
    assert [r.v for r in value_counts(df, "v", order="value").collect()] == ["a", "b"]


def test_top_k_ranks_with_tie_breakers(spark):
    df = spark.createDataFrame([("x", 5), ("a", 5), ("m", 9), ("z", 1)], "k string, v long")
    got = [tuple(r) for r in top_k(df, [F.desc("v"), F.asc("k")], 3).collect()]
    assert got == [(1, "m", 9), (2, "a", 5), (3, "x", 5)]


def test_upsert_prefers_fresh_rows(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "keep")], "id long, v string")
    fresh = spark.createDataFrame([(1, "new"), (3, "add")], "id long, v string")
    once = upsert(stored, fresh, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "new"), (2, "keep"), (3, "add")]
    assert sorted(tuple(r) for r in upsert(once, fresh, ["id"]).collect()) == sorted(tuple(r) for r in once.collect())


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Plans as for keys that are too many to be broadcast by themselves."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_upsert_leaves_stored_texts_where_they_are(spark, tmp_path, capsys, no_automatic_broadcast):
    number = F.when(F.col("id") > 0, F.col("id"))
    spark.range(300_000).select(number.cast("int").alias("k"), F.lit("old").alias("text")).write.parquet(f"{tmp_path}/stored")
    spark.range(0, 480_000, 4).select(number.alias("k"), F.lit("new").alias("text")).write.parquet(f"{tmp_path}/fresh")
    merged = upsert(spark.read.parquet(f"{tmp_path}/stored"), spark.read.parquet(f"{tmp_path}/fresh"), ["k"])
    merged.explain("formatted")
    shuffled = re.findall(r"Exchange *\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "text" in columns]
    found = merged.groupBy("text").agg(F.count("*"), F.count_distinct("k"), F.sum("k"), F.count_if(F.col("k") % 4 == 0)).collect()
    ids = {"old": [k for k in range(300_000) if k % 4], "new": range(0, 480_000, 4)}
    assert {tuple(r) for r in found} == {("old", 225_000, 225_000, sum(ids["old"]), 0), ("new", 120_000, 119_999, sum(ids["new"]), 119_999)}


@pytest.mark.parametrize("parts", [1, 16_384])
def test_upsert_by_bitmap_tells_keys_apart(spark, monkeypatch, parts):
    monkeypatch.setattr(merge, "WHOLE_KEYS", 0)
    monkeypatch.setattr(merge, "MAX_PARTS", parts)
    rows = [(None, "a", 1), (None, None, 2), ("", "a", 3), *((str(k), "a", k) for k in range(3_000))]
    stored = spark.createDataFrame(rows + rows[-1:], "k string, l string, v long")
    fresh = spark.createDataFrame([(None, "a", -1), *((str(k), "a", -k) for k in range(1, 9_000, 2))], "k string, l string, v long")
    old = [row for row in rows + rows[-1:] if row[:2] not in {tuple(r)[:2] for r in fresh.collect()}]
    assert sorted(map(str, upsert(stored, fresh, ["k", "l"]).collect())) == sorted(map(str, spark.createDataFrame(old, stored.schema).union(fresh).collect()))


def test_read_table_after_publish(spark):
    TableStore(spark).replace("operators_probe", spark.createDataFrame([(1,)], "x int"))
    assert read_table(spark, "operators_probe").count() == 1


def test_preview_skips_absent_columns(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, v string")
    assert [tuple(r) for r in preview(df, ["v", "missing", "k"], [F.asc("k")], n=2).collect()] == [("a", 1), ("b", 2)]


NUMBER_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-.eE x\t")), max_size=8)


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=20))
def test_counts_and_flags_follow_the_text_rules(spark, texts):
    def count(text):
        shape = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
        if text is None or not re.fullmatch(shape, text):
            return 0
        value = float(text)
        return int(value) if math.isfinite(value) and abs(value) < 2**63 else 0

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [tuple(r) for r in df.select(to_count("v"), to_flag("v")).collect()]
    assert got == [(count(t), (t or "").upper() == "TRUE") for t in texts]
