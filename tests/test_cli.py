"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from defectlens.__main__ import available_jobs, main
from defectlens.sources.store import TableStore, output_root


def test_every_job_is_offered():
    names = set(available_jobs())
    assert {"risk_by_component", "recall_lag", "full_refresh", "ingest_complaints"} <= names
    assert not any(name.startswith("_") for name in names)


def test_cli_writes_a_job_result(spark, data_dir):
    out = f"{output_root(spark)}/cli/{TableStore(spark).run_id}"
    main(["top_components", f"{data_dir}/sf0.01", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "component", "frequency", "risk_score"]
    assert written.count() == 15
