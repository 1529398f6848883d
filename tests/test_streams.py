"""Streaming jobs on made-up landing files that arrive one by one."""

from __future__ import annotations

import datetime as dt

from defectlens.plans import complaints as C
from defectlens.plans import risk as K
from defectlens.sources import schemas
from defectlens.streaming.risk import StreamingRisk
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 1)


def record(odi, year, model, pos, fetched_hours, components, fire="False"):
    # A made-up complaint record as landed from one request.
    return {
        "odiNumber": odi,
        "query_make": "MAKE",
        "query_model": model,
        "query_year": year,
        "pos": pos,
        "fetched_at": T0 + dt.timedelta(hours=fetched_hours),
        "crash": "False",
        "fire": fire,
        "numberOfInjuries": "0",
        "numberOfDeaths": "0",
        "dateComplaintFiled": "01/02/2021",
        "components": components,
    }


def land(spark, rows, path):
    spark.createDataFrame(rows, schemas.COMPLAINT_RECORDS).coalesce(1).write.mode("append").parquet(path)


def risk_rows(df):
    return [tuple(r) for r in df.collect()]


def test_later_better_copy_retracts_the_earlier_one(spark, tmp_path):
    source, state, checkpoint = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "checkpoint")
    first = [record(1, 2021, "MODEL 3", 0, 0, "STEERING", fire="true"), record(2, 2020, "MODEL Y", 1, 0, "AIR BAGS")]
    # The same complaint 1, listed earlier in fetch order (year 2020) under another model.
    second = [record(1, 2020, "MODEL Y", 0, 5, "STEERING", fire="true")]
    # A copy that is later in fetch order than the winner changes nothing.
    third = [record(1, 2022, "MODEL S", 3, 9, "STEERING", fire="true"), record(2, 2020, "MODEL Y", 1, 0, "AIR BAGS")]

    land(spark, first, source)
    risk = StreamingRisk(spark, state)
    risk.start(source, checkpoint).awaitTermination()
    assert risk_rows(risk.result()) == [("Model 3", "STEERING", 1, 6, 6.0), ("Model Y", "AIR BAGS", 1, 1, 1.0)]

    land(spark, second, source)
    land(spark, third, source)
    risk = StreamingRisk(spark, state)
    risk.start(source, checkpoint).awaitTermination()
    everything = spark.createDataFrame(first + second + third, schemas.COMPLAINT_RECORDS)
    expected = K.risk_by_component(C.complaints_by_component(C.clean_complaints(everything)))
    assert risk_rows(risk.result()) == risk_rows(expected)
    assert risk_rows(risk.result()) == [("Model Y", "STEERING", 1, 6, 6.0), ("Model Y", "AIR BAGS", 1, 1, 1.0)]


def response(request_id, kind, year, model, status, body):
    # A made-up landed API response.
    return {
        "request_id": request_id,
        "query_make": "MAKE",
        "kind": kind,
        "issue_type": "c",
        "query_year": year,
        "query_model": model,
        "status": status,
        "body": body,
        "fetched_at": T0 + dt.timedelta(minutes=request_id),
    }


def test_ingest_stream_waits_for_discovery(spark, tmp_path):
    from defectlens.plans.ingest import ingest_complaints
    from defectlens.streaming.ingest import COMPLAINTS, ResponseIngest

    source, state, checkpoint = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "checkpoint")
    rec = '{"odiNumber": %d, "crash": true, "numberOfInjuries": 2, "components": "STEERING"}'
    waves = [
        # Records first: model "MODEL Y" is not discovered yet, "ROADSTER" never is.
        [
            response(10, "records", 2020, "MODEL Y", 200, '{"results": [%s, %s]}' % (rec % 1, rec % 2)),
            response(11, "records", 2020, "ROADSTER", 200, '{"results": [%s]}' % (rec % 3)),
            response(12, "records", 2020, "MODEL Y", 500, "<html>error</html>"),
        ],
        # The discovery arrives later, plus another copy of complaint 1.
        [
            response(13, "models", 2020, None, 200, '{"results": [{"model": "MODEL Y"}, {"make": "MAKE"}]}'),
            response(14, "records", 2020, "MODEL Y", 200, '{"Count": 1, "results": [%s]}' % (rec % 1)),
            response(15, "records", 2020, "MODEL Y", 200, '{"Count": 3, "resul'),
        ],
    ]
    for wave in waves:
        spark.createDataFrame(wave, schemas.API_RESPONSES).coalesce(1).write.mode("append").parquet(source)
    stream = ResponseIngest(spark, COMPLAINTS, state)
    stream.start(source, checkpoint, files_per_batch=1).awaitTermination()
    got = sorted((r.odiNumber, r.pos, r.crash, r.numberOfInjuries) for r in stream.result().collect())
    assert got == [(1, 0, "true", "2"), (2, 1, "true", "2")]
    everything = spark.createDataFrame(waves[0] + waves[1], schemas.API_RESPONSES)
    assert sorted(tuple(r) for r in stream.result().collect()) == sorted(
        tuple(r) for r in ingest_complaints(everything).collect()
    )


def test_repeated_discovery_copies_no_records(spark, tmp_path):
    from defectlens.streaming.ingest import COMPLAINTS, ResponseIngest

    source, state, checkpoint = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "checkpoint")
    found = '{"results": [{"model": "MODEL Y"}]}'
    records = response(2, "records", 2020, "MODEL Y", 200, '{"results": [{"odiNumber": 1}, {"odiNumber": 2}]}')
    for wave in ([response(1, "models", 2020, None, 200, found), records], *([response(k, "models", 2020, None, 200, found)] for k in (3, 4))):
        spark.createDataFrame(wave, schemas.API_RESPONSES).coalesce(1).write.mode("append").parquet(source)
    stream = ResponseIngest(spark, COMPLAINTS, state)
    stream.start(source, checkpoint, files_per_batch=1).awaitTermination()
    assert spark.read.parquet(f"{state}/eligible").count() == 2 == stream.result().count()


def test_scheduled_ingest_publishes_what_a_single_file_holds(spark, data_dir):
    from defectlens import jobs
    from defectlens.plans.ingest import ingest_recalls
    from defectlens.sources import landing

    folder = f"{data_dir}/odd"
    expected = rows_of(ingest_recalls(landing.api_responses(spark, folder)))
    assert rows_of(jobs.stream_ingest_recalls(spark, folder)) == expected
    assert rows_of(jobs.stream_ingest_recalls(spark, folder)) == rows_of(spark.table("recalls_raw_live")) == expected


def test_scheduled_stream_job_picks_up_new_files(spark, tmp_path):
    from defectlens import jobs
    from defectlens.sources.landing import landed_path

    landing_dir = str(tmp_path / "landing")
    first = [record(1, 2021, "MODEL 3", 0, 0, "STEERING"), record(2, 2020, "MODEL Y", 1, 0, "AIR BAGS,ENGINE")]
    second = [record(3, 2020, "MODEL Y", 2, 4, "AIR BAGS", fire="TRUE"), record(1, 2020, "MODEL X", 0, 5, "STEERING")]
    land(spark, first, landed_path(landing_dir, "complaint_records"))
    jobs.stream_risk_by_component(spark, landing_dir)
    land(spark, second, landed_path(landing_dir, "complaint_records"))
    got = jobs.stream_risk_by_component(spark, landing_dir)
    everything = spark.createDataFrame(first + second, schemas.COMPLAINT_RECORDS)
    expected = K.risk_by_component(C.complaints_by_component(C.clean_complaints(everything)))
    assert risk_rows(got) == risk_rows(expected)


def test_many_batches_are_merged_and_a_replayed_one_changes_nothing(spark, tmp_path, monkeypatch):
    from defectlens.streaming import risk as stream

    monkeypatch.setattr(stream, "MERGE_AFTER", 2)
    table, rows = StreamingRisk(spark, str(tmp_path)), []
    for batch in range(6):
        # Complaint 1 comes again in every batch, each time earlier in fetch order, and thrice.
        new = [record(1, 2024 - batch, "MODEL Y", 0, batch, "STEERING")] * 3 + [record(10 + batch, 2020, "MODEL 3", 0, batch, "ENGINE,STEERING", "true")]
        rows += new
        for _ in range(1 + batch % 2):
            table.process(spark.createDataFrame(new, schemas.COMPLAINT_RECORDS), batch)
        expected = K.risk_by_component(C.complaints_by_component(C.clean_complaints(spark.createDataFrame(rows, schemas.COMPLAINT_RECORDS))))
        assert risk_rows(table.result()) == risk_rows(expected)
        assert len(table.copies.buckets()) <= 3
