"""Whole-job runs and their sinks: processed tables in the catalog, BI files,
CSV between stages, and the keyed merge of freshly fetched complaints.

Each run stages every output under its own run id first and publishes (points
catalog names at the new files) only after all of them are written, so a
failed run leaves the published outputs as they were and a rerun starts over.
Intermediate tables with several readers (the clean complaints and the
component rows) are read back from their written files, which also cuts the
lineage of the later stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from defectlens.operators.merge import upsert
from defectlens.operators.reshape import label_count
from defectlens.plans import complaints as C
from defectlens.plans import ingest as I
from defectlens.plans import lag as L
from defectlens.plans import recalls as R
from defectlens.plans import risk as K
from defectlens.sources import responses as api
from defectlens.sources.files import READ_OPTIONS, read_csv, write_csv
from defectlens.sources.store import TableStore

BI_PREFIX = "bi_"


class Run:
    """Stages outputs of one run and counts the rows each write produced."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self.tables: list[tuple[str, str, int, int]] = []  # name, path, rows, columns
        self.files: list[tuple[str, str, int, int, StructType]] = []

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return it read back from the files."""
        observation = Observation(f"rows_{name}")
        path = self.store.stage(name, df.observe(observation, F.count(F.lit(1)).alias("n")))
        rows = int(observation.get["n"])
        self.tables.append((name, path, rows, len(df.columns)))
        return self.spark.read.schema(df.schema).parquet(path)

    def bi_file(self, name: str, df: DataFrame, sort_by: list | None = None) -> None:
        """Write a BI mart as one file with a byte-order mark, its rows in
        ``sort_by`` order; :meth:`publish` puts it in its place."""
        path = self.store.location("bi_new", name)
        observation = Observation(f"rows_bi_{name}")
        write_csv(df, path, bom=True, single_file=True, sort_by=sort_by, rows=observation)
        self.files.append((name, path, int(observation.get["n"]), len(df.columns), df.schema))

    def publish(self, tables: bool = True, verify: bool = True) -> None:
        """Point catalog names at this run's outputs (the Parquet tables only
        when ``tables``; the BI files always): at all of them or at none. When
        ``verify``, each must first read back with the row count written."""
        outputs = [{"name": name, "path": path} for name, path, *_ in self.tables if tables]
        for name, _, _, _, schema in self.files:
            outputs.append({"name": BI_PREFIX + name, "path": self.store.file_folder(name), "fmt": "csv", "options": READ_OPTIONS, "schema": schema})
        if verify:
            written = [(name, rows, self.spark.read.parquet(path)) for name, path, rows, _ in self.tables if tables]
            written += [(name, rows, read_csv(self.spark, path, schema)) for name, path, rows, _, schema in self.files]
            for name, rows, back in written:
                if (found := back.count()) != rows:
                    raise RuntimeError(f"{name}: wrote {rows} rows but reads back {found}")
        self.store.publish_all(outputs, {name: path for name, path, *_ in self.files})

    def report(self, names: Sequence[str], with_columns: bool) -> DataFrame:
        counts = {name: (rows, cols) for name, _, rows, cols in self.tables}
        counts.update({name: (rows, cols) for name, _, rows, cols, _ in self.files})
        rows = [(name, counts[name][0], counts[name][1]) for name in names]
        report = self.spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns bigint")
        return report if with_columns else report.drop("n_columns")


def export_mart(store: TableStore, name: str, mart: DataFrame, sort_by: list | None = None) -> DataFrame:
    """Write one BI mart as a single header CSV file with a byte-order mark, in
    ``sort_by`` order, in the place of the one before it; publish it as ``bi_<name>``
    and return it read back.
    Marts are aggregates whose size is bounded by their group count."""
    run = Run(store)
    run.bi_file(name, mart, sort_by=sort_by)
    run.publish(verify=False)
    return read_csv(store.spark, store.file_folder(name), mart.schema)


def _build_processed(run: Run, complaint_records: DataFrame, recall_records: DataFrame) -> dict[str, DataFrame]:
    clean = run.table("complaints_clean", C.clean_complaints(complaint_records))
    components = run.table("complaints_by_component", C.complaints_by_component(clean))
    recalls = run.table("recalls_clean", R.clean_recalls(recall_records))
    lag = run.table("recall_lag", L.recall_lag(recalls, components))
    return {"complaints_clean": clean, "complaints_by_component": components, "recalls_clean": recalls, "recall_lag": lag}


PROCESSED = ("complaints_clean", "complaints_by_component", "recalls_clean", "recall_lag")
MARTS = ("risk_by_component", "recall_lag_by_model", "recall_lag_detail")


def publish_tables(store: TableStore, complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """Replace the four processed tables in the catalog; report rows written.
    Each published table is read back and its row count checked."""
    run = Run(store)
    _build_processed(run, complaint_records, recall_records)
    run.publish()
    return run.report(PROCESSED, with_columns=False)


def export_files(run: Run, risk: DataFrame, by_model: DataFrame, lag: DataFrame) -> None:
    """Write the three BI files from the risk table, the lags by model and the lag of each
    recall. A run that stores these as tables passes the written ones."""
    run.bi_file("risk_by_component", risk, sort_by=K.risk_order())
    run.bi_file("recall_lag_by_model", by_model, sort_by=L.lag_by_model_order())
    run.bi_file("recall_lag_detail", lag)


def _export_processed(run: Run, components: DataFrame, lag: DataFrame) -> None:
    export_files(run, K.risk_by_component(components, ordered=False), L.recall_lag_by_model(lag, ordered=False), lag)


def export_marts(store: TableStore, complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """Write the three BI files; report data rows written per file."""
    run = Run(store)
    built = _build_processed(run, complaint_records, recall_records)
    _export_processed(run, built["complaints_by_component"], built["recall_lag"])
    run.publish(tables=False)
    rows = [(name, rows) for name, _, rows, _, _ in run.files]
    return run.spark.createDataFrame(rows, "file_name string, n_rows bigint")


def full_refresh(store: TableStore, complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """Build every table from the landed records in dependency order, publish the
    four processed tables and the three BI files, and report rows and columns
    per produced table. Nothing is published unless every output was written."""
    run = Run(store)
    built = _build_processed(run, complaint_records, recall_records)
    _export_processed(run, built["complaints_by_component"], built["recall_lag"])
    # Row counts come from the writes themselves; the read-back check is
    # publish_tables' job.
    run.publish(verify=False)
    return run.report((*PROCESSED, *MARTS), with_columns=True)


def refresh_from_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """The whole job from landed API responses: ingest both feeds, clean,
    explode, match recalls to complaints, score risk, export the BI files and
    report rows per table."""
    run = Run(store)
    complaint_health, recall_health = Observation("complaint_responses"), Observation("recall_responses")
    discovered = run.table("discovered_models", api.discover_models(responses))
    complaints_raw = run.table("complaints_raw", I.ingest_complaints(responses, complaint_health, discovered))
    I.report_health("complaint", complaint_health)
    recalls_raw = run.table("recalls_raw", I.ingest_recalls(responses, recall_health, discovered))
    I.report_health("recall", recall_health)
    clean = run.table("complaints_clean", C.clean_complaints(complaints_raw, order_by=None))
    components = run.table("complaints_by_component", C.complaints_by_component(clean))
    recalls = run.table("recalls_clean", R.clean_recalls(recalls_raw, order_by=None))
    lag = run.table("recall_lag", L.recall_lag(recalls, components))
    _export_processed(run, components, lag)
    run.publish(verify=False)
    names = ("complaints_raw", "recalls_raw", *PROCESSED, "risk_by_component", "recall_lag_by_model")
    return run.report(names, with_columns=False)


def csv_roundtrip(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as header CSV with a byte-order mark (one part file per task)
    and read it back with the same declared schema."""
    path = store.location("csv", name)
    write_csv(df, path, bom=True, single_file=False)
    return read_csv(store.spark, path, df.schema)


def merge_complaint_refresh(store: TableStore, complaint_records: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the complaints freshly ingested from API responses into the clean
    complaint table, keyed by ``odiNumber``. Only the merged table is published,
    so readers never see one without the refreshed rows."""
    run = Run(store)
    stage = lambda name, rows: store.spark.read.schema(rows.schema).parquet(store.stage(name, rows))
    fresh = stage("complaints_fresh", C.clean_complaints(I.ingest_complaints(responses), order_by=None))
    stored = stage("complaints_stored", C.clean_complaints(complaint_records))
    merged = run.table("complaints_clean", upsert(stored, fresh, ["odiNumber"]))
    run.publish()
    return merged


def table_shapes(complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """Row and column counts of the raw, clean and component-level tables.

    Each landed table is read and deduplicated once: its own rows are counted on the way,
    and a clean complaint says how many component rows it will have."""
    raw_complaints, raw_recalls = Observation("raw_complaints"), Observation("raw_recalls")
    one = F.count(F.lit(1)).alias("n")
    clean = C.clean_complaints(complaint_records.observe(raw_complaints, one))
    recalls = R.clean_recalls(recall_records.observe(raw_recalls, one))
    n_clean, n_components = clean.agg(one, F.coalesce(F.sum(label_count("components")), F.lit(0))).first()
    n_recalls = recalls.agg(one).first()[0]
    tables = [
        ("complaint_records", int(raw_complaints.get["n"]), complaint_records),
        ("recall_records", int(raw_recalls.get["n"]), recall_records),
        ("complaints_clean", n_clean, clean),
        ("complaints_by_component", n_components, C.complaints_by_component(clean)),
        ("recalls_clean", n_recalls, recalls),
    ]
    rows = [(name, n_rows, len(df.columns), df.columns) for name, n_rows, df in tables]
    schema = "table_name string, n_rows bigint, n_columns bigint, columns array<string>"
    return complaint_records.sparkSession.createDataFrame(rows, schema)
