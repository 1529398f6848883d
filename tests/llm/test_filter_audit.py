"""The filter audit against filters applied to rows one after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from defectlens.llm import filter_audit, queries
from defectlens.llm.storage import shared_folder


def failed(text: str, repeated: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals, marked = len(re.findall("[A-Z]", text)), re.search(r"[#$%&*|]", text)
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), marked, repeated)
    return "".join(x for x, fail in zip("ABCDE", fails, strict=True) if fail)


def test_every_order_equals_filters_applied_in_turn(documents, rows, nothing, spark):
    extra = [(500 + i, f"word{i} # MANY CAPITALS " * (9 * i), ["en", None, ""][i % 3], None) for i in range(20)]
    rows = [*rows, *extra, (None, "no id", "en", None), (None, extra[3][1], "en", None)]
    # Repeated labels of one document count once.
    labels = [(x[0], i % 2, i % 3 == 0) for i, x in enumerate(rows) if i % 4 and x[0] is not None] + [(500, 1, True), (500, 0, False)]
    folder = shared_folder(spark)
    documents.union(spark.createDataFrame([(*x, "big", 1, None, "x") for x in rows[-22:]], documents.schema)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(a, b, int(c)) for a, b, c in labels], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    least, good, toxic = {}, {x[0] for x in labels if x[1] == 1}, {x[0] for x in labels if x[2]}
    place = lambda row: float("inf") if row[0] is None else row[0]
    for row in rows:
        least[row[1] or ""] = min(place(row), least.get(row[1] or "", float("inf")))
    audited = [(x[2] or "", failed(x[1] or "", place(x) > least[x[1] or ""]), x[0] in good, x[0] in toxic) for x in rows]
    expected, shares = {}, Counter()
    for part in {x[0] for x in audited}:
        own = [x for x in audited if x[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                shares[part, name] += len(gone)
                fails = sum(name in x[1] for x in own)
                expected[part, "".join(order), step] = len(left), len(gone), fails - len(gone), sum(x[1] == name for x in own), sum(x[2] for x in gone), sum(x[3] for x in gone)
    expected = {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    got = queries.filter_interactions(spark, folder)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == expected
    assert filter_audit.subset_survivors(filter_audit.audit_flags(nothing), "ABCDE", {}).count() == 0


def test_positions_are_counted():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint64).astype(np.uint32)
    for size in (0, 1, 2, 3, 1001):
        assert filter_audit.position_counts(words[:size]).tolist() == [int((words[:size] >> k & 1).sum()) for k in range(32)]
    assert filter_audit.survival_words(np.array([0, 0b11111])).tolist() == [(1 << 32) - 1, 1]
