"""Runnable jobs: each reads the landed tables from a landing directory, builds
its result with the DataFrame plans of this package, writes what it publishes,
and returns its result as a DataFrame.

Jobs that publish tables or BI files return the written copy, read back, so the
returned frame's lineage starts at the written files. Output locations come
from ``defectlens.sources.store`` (``spark.defectlens.root``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from defectlens.plans import calibration, credibility
from defectlens.plans import complaints as C
from defectlens.plans import ingest as I
from defectlens.plans import lag as L
from defectlens.plans import losses, outlook, phrases, quality, scheduled, suggest
from defectlens.plans import recalls as R
from defectlens.plans import refresh as X
from defectlens.plans import risk as K
from defectlens.plans import signals as S
from defectlens.sources import landing
from defectlens.sources import responses as api
from defectlens.sources.store import TableStore, checkpoint_root, output_root
from defectlens.streaming.ingest import COMPLAINTS, RECALLS, ingest_stream
from defectlens.streaming.risk import risk_stream


def _clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    return C.clean_complaints(landing.complaint_records(spark, landing_dir))


def _components(spark: SparkSession, landing_dir: str) -> DataFrame:
    return C.complaints_by_component(_clean(spark, landing_dir))


def _recalls(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.clean_recalls(landing.recall_records(spark, landing_dir))


def _lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    return L.recall_lag(_recalls(spark, landing_dir), _components(spark, landing_dir))


# Complaint tables and checks.


def clean_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish ``complaints_clean``."""
    return TableStore(spark).replace("complaints_clean", _clean(spark, landing_dir))


def complaints_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish ``complaints_by_component``."""
    return TableStore(spark).replace("complaints_by_component", _components(spark, landing_dir))


def complaint_dedup_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaint rows before and after keeping one row per odiNumber."""
    return C.complaint_dedup_audit(landing.complaint_records(spark, landing_dir))


def complaint_date_parse_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique complaints and how many incident and filing dates parse."""
    return C.complaint_date_parse_audit(_clean(spark, landing_dir))


def complaints_per_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique complaints per raw requested model name, most frequent first."""
    return C.complaints_per_model(landing.complaint_records(spark, landing_dir))


def complaints_per_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique complaints per requested model year, in year order."""
    return C.complaints_per_year(landing.complaint_records(spark, landing_dir))


def preview_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first five raw complaint rows in fetch order, key columns only."""
    return C.preview_complaints(landing.complaint_records(spark, landing_dir))


# Recall tables and checks.


def clean_recalls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish ``recalls_clean``."""
    return TableStore(spark).replace("recalls_clean", _recalls(spark, landing_dir))


def unreadable_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the flags, counts and dates that cleaning replaces, as a quarantine table."""
    records = landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir)
    return TableStore(spark).replace("unreadable_values", quality.unreadable_values(*records))


def recall_dedup_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recall rows before and after keeping one row per campaign number."""
    return R.recall_dedup_audit(landing.recall_records(spark, landing_dir))


def recall_date_parse_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique recalls and how many recall dates parse (day first)."""
    return R.recall_date_parse_audit(_recalls(spark, landing_dir))


def recalls_per_system(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique recalls per main component system, most frequent first."""
    return R.recalls_per_system(_recalls(spark, landing_dir))


# Recall lag.


def recall_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish ``recall_lag``."""
    return TableStore(spark).replace("recall_lag", _lag(spark, landing_dir))


def prior_matches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every complaint component row that counts toward a recall's lag."""
    return L.recall_prior_matches(_recalls(spark, landing_dir), _components(spark, landing_dir))


def unmatched_recalls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dated recalls that no earlier complaint on the same model and system explains."""
    return L.unmatched_recalls(_recalls(spark, landing_dir), _components(spark, landing_dir))


def recall_lag_by_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the lag-by-model mart and write it as a BI file."""
    store = TableStore(spark)
    mart = L.recall_lag_by_model(_lag(spark, landing_dir), ordered=False)
    return X.export_mart(store, "recall_lag_by_model", mart, sort_by=L.lag_by_model_order())


def mean_lag_by_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean recall lag per model, longest first."""
    return L.mean_lag_by_model(_lag(spark, landing_dir))


def recall_lag_by_model_sql(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recall lag per model with the mean rounded half away from zero."""
    return L.recall_lag_by_model_sql(_lag(spark, landing_dir))


def lag_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Matched count, mean, truncated exact median, shortest and longest lag."""
    return L.overall_lag_stats(_lag(spark, landing_dir))


def longest_lags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five recalls with the longest lag, ranked."""
    return L.longest_lags(_lag(spark, landing_dir))


def match_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of unique recalls with an earlier matching complaint."""
    return L.match_coverage(_recalls(spark, landing_dir), _lag(spark, landing_dir))


# Risk.


def risk_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the ranked risk table and write it as a BI file."""
    store = TableStore(spark)
    mart = K.risk_by_component(_components(spark, landing_dir), ordered=False)
    return X.export_mart(store, "risk_by_component", mart, sort_by=K.risk_order())


def risk_summary_sql(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk per model and component, NULL and unknown groups kept, half-up mean."""
    return K.risk_summary_sql(_components(spark, landing_dir))


def top_risks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty riskiest groups of the SQL-dialect summary, ranked."""
    return K.top_risks(_components(spark, landing_dir))


def top_risks_known(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty riskiest groups after removing UNKNOWN and NULL component rows."""
    return K.top_risks_known(_components(spark, landing_dir))


def make_risk_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ranked risk table per make, model and component."""
    return K.make_risk_by_component(C.clean_complaints(landing.complaint_records(spark, landing_dir), carry=["query_make"]))


def risk_by_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaints and summed severity per state and model."""
    return K.risk_by_state(_clean(spark, landing_dir), landing.read_landed(spark, landing_dir, "complaint_places"))


def component_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total frequency and risk per component across models."""
    return K.component_risk(K.risk_by_component(_components(spark, landing_dir)))


def top_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fifteen components with the highest total risk, ranked."""
    return K.top_components(K.risk_by_component(_components(spark, landing_dir)))


def credible_severity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean severity per model and component, trusted less the fewer complaints there are."""
    return credibility.credible_severity(_components(spark, landing_dir))


def loss_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Claim frequency, claim severity and expected loss per model and component."""
    return losses.loss_by_component(_clean(spark, landing_dir), landing.read_landed(spark, landing_dir, "loss_records"))


def risk_weight_calibration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit the severity weights against the losses paid on complaints."""
    paid = landing.read_landed(spark, landing_dir, "loss_records")
    return calibration.fit_weights(calibration.loss_outcomes(_clean(spark, landing_dir), paid))


def suggest_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Components for complaints filed under none, from their narratives; logs the accuracy."""
    clean = _clean(spark, landing_dir)
    suggest.report_accuracy(suggest.suggestion_accuracy(clean))
    return suggest.suggest_components(clean)


def suggestion_accuracy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often suggested components are right, beside always naming the most frequent one."""
    return suggest.suggestion_accuracy(_clean(spark, landing_dir))


# Outlook.


def _last_fetch(*records: DataFrame) -> dt.date | None:
    """The day of the latest fetch; no real filing or recall is dated later."""
    days = [records.agg(F.to_date(F.max("fetched_at"))).first()[0] for records in records]
    return max((day for day in days if day), default=None)


def recall_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per year with recalls: how well earlier complaints foresee them, by severity and by count."""
    return outlook.recall_backtest(_recalls(spark, landing_dir), _components(spark, landing_dir))


def time_to_recall(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per model: the share of defects still open after so many days."""
    as_of = _last_fetch(landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir))
    return outlook.time_to_recall(_recalls(spark, landing_dir), _components(spark, landing_dir), as_of)


def ultimate_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per model and incident year: complaints filed so far and expected in the end."""
    fetched = _last_fetch(landing.complaint_records(spark, landing_dir))
    return outlook.ultimate_complaints(_clean(spark, landing_dir), fetched.year - 1 if fetched else None)


# Early-warning views.


def complaint_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct complaints per model, component and filing month."""
    return S.complaint_trend(_components(spark, landing_dir))


def unrecalled_risks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk groups that no recall on the same model and system covers."""
    return S.unrecalled_risks(K.risk_by_component(_components(spark, landing_dir)), _recalls(spark, landing_dir))


def early_warning(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Model and component pairs whose recent complaints surge with no recall yet."""
    fetched = landing.complaint_records(spark, landing_dir).agg(F.max("fetched_at")).first()[0]
    return S.early_warning(_components(spark, landing_dir), _recalls(spark, landing_dir), fetched=fetched)


def emerging_phrases(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Phrases that suddenly turn up in the narratives of a model."""
    clean, as_of = _clean(spark, landing_dir), _last_fetch(landing.complaint_records(spark, landing_dir))
    return phrases.emerging_phrases(clean, as_of or dt.date.min)


def component_lifecycle(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per model and system: first complaint, first recall, complaints before and after it."""
    return S.component_lifecycle(_components(spark, landing_dir), _recalls(spark, landing_dir))


def recall_lag_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recall lag per upper-cased main system."""
    return S.recall_lag_by_component(_lag(spark, landing_dir))


# Landed API responses.


def discover_models(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct model names each discovery response lists."""
    return api.discover_models(landing.api_responses(spark, landing_dir))


def discovered_record_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Record requests whose model name was discovered for their make, type and year."""
    return api.discovered_record_responses(landing.api_responses(spark, landing_dir))


def flatten_complaint_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per complaint record of every readable complaint response."""
    return api.flatten_complaint_records(landing.api_responses(spark, landing_dir))


def flatten_recall_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per recall record of every readable recall response."""
    return api.flatten_recall_records(landing.api_responses(spark, landing_dir))


def fetch_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per record request: status, records returned and whether the body was unreadable."""
    return api.fetch_audit(landing.api_responses(spark, landing_dir))


def model_name_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per discovery response: status, sorted distinct model names, or the start of the error body."""
    return api.model_name_audit(landing.api_responses(spark, landing_dir))


def ingest_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish the unique raw complaint table ``complaints_raw``;
    failed and unreadable responses are counted and logged, never fatal."""
    health = Observation("complaint_responses")
    raw = I.ingest_complaints(landing.api_responses(spark, landing_dir), health)
    published = TableStore(spark).replace("complaints_raw", raw)
    I.report_health("complaint", health)
    return published


def ingest_recalls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish the unique raw recall table ``recalls_raw``;
    failed and unreadable responses are counted and logged, never fatal."""
    health = Observation("recall_responses")
    raw = I.ingest_recalls(landing.api_responses(spark, landing_dir), health)
    published = TableStore(spark).replace("recalls_raw", raw)
    I.report_health("recall", health)
    return published


def ingest_several_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and publish one unique raw complaint table from landed records and API responses."""
    responses = I.complaints_of_responses(landing.api_responses(spark, landing_dir))
    unique = I.ingest_landings(landing.complaint_records(spark, landing_dir), responses)
    return TableStore(spark).replace("complaints_raw", unique)


# Whole-job runs and sinks.


def table_shapes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row and column counts and column names of the raw, clean and component tables."""
    return X.table_shapes(landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir))


def publish_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the four processed catalog tables; rows written per table, read back and checked."""
    return X.publish_tables(
        TableStore(spark), landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir)
    )


def export_marts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the three BI files (header CSV with a byte-order mark); rows per file."""
    return X.export_marts(
        TableStore(spark), landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir)
    )


def complaints_csv_roundtrip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the clean complaint table as CSV and read it back with its schema."""
    return X.csv_roundtrip(TableStore(spark), "complaints_clean", _clean(spark, landing_dir))


def full_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole batch job from landed records; rows and columns per produced table."""
    return X.full_refresh(
        TableStore(spark), landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir)
    )


def refresh_from_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole job from landed API responses; rows per produced table."""
    return X.refresh_from_responses(TableStore(spark), landing.api_responses(spark, landing_dir))


def scheduled_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge newly fetched complaints and recalls into the published tables; what changed per
    table. The first run builds the tables from the landed records."""
    if not spark.catalog.tableExists("complaints_clean"):
        records = landing.complaint_records(spark, landing_dir), landing.recall_records(spark, landing_dir)
        scheduled.build_stored(TableStore(spark), *records)
    return scheduled.scheduled_refresh(TableStore(spark), landing.api_responses(spark, landing_dir))


def merge_complaint_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert freshly ingested complaints into the published clean complaint table."""
    return X.merge_complaint_refresh(
        TableStore(spark), landing.complaint_records(spark, landing_dir), landing.api_responses(spark, landing_dir)
    )


# Streams, run on a schedule: each run processes the files landed since the
# previous run (the checkpoint remembers) and returns the current table. State
# lives in a stable folder of the output root, progress in the session's
# checkpoint folder.


def _stream_dirs(spark: SparkSession, name: str, landing_dir: str) -> tuple[str, str]:
    """Folders for the state and the progress of a stream over one landing directory."""
    own = f"{name}/{hashlib.sha256(landing_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{output_root(spark)}/streams/{own}", f"{checkpoint_root(spark)}/{own}"


def _stream_source(landing_dir: str, table: str) -> str:
    """A pattern that matches only the landed table: file streams take a single
    file by pattern, not by name, and a folder either way."""
    path = landing.landed_path(landing_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest newly landed complaint responses; the unique raw complaint table,
    published as ``complaints_raw_live``."""
    state, checkpoint = _stream_dirs(spark, "ingest_complaints", landing_dir)
    source = _stream_source(landing_dir, "api_responses")
    return ingest_stream(spark, COMPLAINTS, source, state, checkpoint, publish_as="complaints_raw_live")


def stream_ingest_recalls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest newly landed recall responses; the unique raw recall table,
    published as ``recalls_raw_live``."""
    state, checkpoint = _stream_dirs(spark, "ingest_recalls", landing_dir)
    source = _stream_source(landing_dir, "api_responses")
    return ingest_stream(spark, RECALLS, source, state, checkpoint, publish_as="recalls_raw_live")


def stream_risk_by_component(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fold newly landed complaint records into the live risk table."""
    state, checkpoint = _stream_dirs(spark, "risk_by_component", landing_dir)
    return risk_stream(spark, _stream_source(landing_dir, "complaint_records"), state, checkpoint)

