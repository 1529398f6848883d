"""The stages of the corpus pipeline over small documents."""

from __future__ import annotations

import corpus_pipeline
from defectlens.llm.storage import shared_folder
from tests.llm.conftest import sentence


def test_pipeline(documents, rows, spark):
    folder = shared_folder(spark)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, rows[5][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, ids = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder))
        assert docs.columns == documents.columns, name
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    known, single, clean, mixed = ids
    assert {x[0] for x in rows} - known == {200, 201, 202, 205}
    assert known - single == {*range(101, 106), *range(400, 405), 204}
    assert single - clean == {5} and mixed <= clean
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_one_row_stays_of_near_copies_and_repeated_rows(spark):
    """Four changed words of 200 leave 176 of 216 shingles in common: 81 %."""
    base = sentence(500, length=200).split()
    near = " ".join("changed" if i in (20, 60, 100, 140) else word for i, word in enumerate(base))
    other = sentence(501, length=200)
    docs = spark.createDataFrame([(1, " ".join(base)), (2, near), (3, other), (3, other), (None, "a"), (None, "b")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3]
