"""The scheduled refresh: merge what was fetched since into the published tables.

The tables stay keyed by complaint, campaign, model and component. A run merges the fresh
complaints and recalls, rebuilds what depends on them, compares every table with the
version before it, and publishes all of them together. Readers see the old tables or the
new ones, never a mixture, and a run that finds nothing new reports no change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.operators.merge import changes, upsert
from defectlens.operators.reshape import conformed
from defectlens.plans import complaints as C
from defectlens.plans import ingest as I
from defectlens.plans import lag as L
from defectlens.plans import recalls as R
from defectlens.plans import risk as K
from defectlens.plans.refresh import Run, export_files
from defectlens.sources import responses as api
from defectlens.sources import schemas
from defectlens.sources.history import record_live, record_written
from defectlens.sources.store import TableStore, read_table

#: The keyed tables with their columns and keys. The component rows that the risk table
#: sums are published beside them.
STORED = {
    "complaints_clean": (schemas.COMPLAINTS_CLEAN, ["odiNumber"]),
    "recalls_clean": (schemas.RECALLS_CLEAN, ["NHTSACampaignNumber"]),
    "recall_lag": (schemas.RECALL_LAG, ["campaign"]),
    "risk_by_component": (schemas.RISK_BY_COMPONENT, ["model_clean", "component"]),
    "recall_lag_by_model": (schemas.RECALL_LAG_BY_MODEL, ["model"]),
}


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    """The published tables in today's columns; one that isn't published yet is empty."""
    found = {}
    for name, (schema, _) in STORED.items():
        known = store.spark.catalog.tableExists(store.qualified(name))
        found[name] = conformed(read_table(store.spark, name, store.database), schema) if known else store.spark.createDataFrame([], schema)
    return found


def _refreshed(store: TableStore, clean: DataFrame, recalls: DataFrame, publish: bool, fresh: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write all tables from the two that the others depend on, and report what changed.
    ``fresh`` has the rows of each table that were merged into the published one."""
    run, before = Run(store), stored_tables(store)
    clean, recalls = run.table("complaints_clean", clean), run.table("recalls_clean", recalls)
    components = run.table("complaints_by_component", C.complaints_by_component(clean))
    lag = run.table("recall_lag", L.recall_lag(recalls, components))
    risk = run.table("risk_by_component", K.risk_by_component(components, ordered=False))
    by_model = run.table("recall_lag_by_model", L.recall_lag_by_model(lag, ordered=False))
    after = dict(zip(STORED, (clean, recalls, lag, risk, by_model), strict=True))
    record_written(store, [(name, path, rows) for name, path, rows, _ in run.tables])
    merged = fresh or {}
    compared = [changes(before[name], merged.get(name, after[name]), keys, name in merged).select(F.lit(name).alias("table_name"), "*") for name, (_, keys) in STORED.items()]
    report = reduce(DataFrame.unionByName, compared)
    report = store.spark.createDataFrame(report.collect(), report.schema)  # five rows
    if publish:
        export_files(run, risk, by_model, lag)
        names = [name for name, *_ in run.tables]
        record_live(store, names)
        run.publish(verify=False)
        record_live(store, names)
    return report


def build_stored(store: TableStore, complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """Build and publish the tables from landed records, in place of any there are."""
    return _refreshed(store, C.clean_complaints(complaint_records), R.clean_recalls(recall_records), publish=True)


def scheduled_refresh(store: TableStore, responses: DataFrame, publish: bool = True) -> DataFrame:
    """Merge the complaints and recalls of landed API responses into the published tables.

    One row per table: table_name, n_before, n_after, n_added, n_removed, n_changed. A
    fresh complaint or recall replaces the stored one whole. Without ``publish``, the new
    tables are written and compared, but readers keep the old ones.
    """
    stage = lambda name, rows: store.spark.read.schema(rows.schema).parquet(store.stage(name, rows))
    stored, discovered = stored_tables(store), stage("discovered_models", api.discover_models(responses))
    fresh_complaints = stage("complaints_fresh", C.clean_complaints(I.ingest_complaints(responses, discovered=discovered), order_by=None))
    fresh_recalls = stage("recalls_fresh", R.clean_recalls(I.ingest_recalls(responses, discovered=discovered), order_by=None))
    clean = upsert(stored["complaints_clean"], fresh_complaints, ["odiNumber"])
    recalls = upsert(stored["recalls_clean"], fresh_recalls, ["NHTSACampaignNumber"])
    return _refreshed(store, clean, recalls, publish, {"complaints_clean": fresh_complaints, "recalls_clean": fresh_recalls})
