"""Continuous ingest of landed API responses into the unique raw tables.

Responses land as Parquet files; a file-source stream with a declared schema
reads them in arrival order. Each micro-batch (``foreachBatch``):

1. appends the model names its discovery responses list, and the flattened
   records of its record responses, to two append-only logs;
2. finds the records that just became eligible: this batch's records whose
   request was discovered by now, plus -- only when the batch brought new
   discoveries -- earlier records those discoveries unlock (a discovery may
   land before or after the records it governs);
3. appends them to the eligible-record log.

The unique table is merge-on-read: keep-first per id, in fetch order, over
the latest compacted snapshot and the eligible rows logged after it. A
micro-batch therefore writes only its own rows, whatever the table's size;
``compact()`` folds the log into a new snapshot when reads get slow.

Every log tolerates a replayed batch (semi-joins and keep-first ignore repeated
rows), progress lives in the stream checkpoint, and nothing is overwritten or
deleted. After a stop the stream resumes without losing or double counting
rows, and the table equals the batch ``ingest_complaints`` /
``ingest_recalls`` over all responses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from defectlens.operators.dedup import dedup_first
from defectlens.plans.ingest import INGEST_ORDER
from defectlens.sources import responses as api
from defectlens.sources import schemas
from defectlens.sources.store import TableStore, checkpoint_root
from defectlens.streaming.state import VersionedTable

_KEYS = ["query_make", "issue_type", "query_year", "query_model"]
# Logs written one folder per micro-batch.
_BY_BATCH = ("records", "eligible")


@dataclass(frozen=True)
class Feed:
    issue_type: str
    key: str
    fields: T.StructType
    columns: tuple[str, ...]


COMPLAINTS = Feed("c", "odiNumber", schemas.COMPLAINT_FIELDS, api.COMPLAINT_RECORD_COLUMNS)
RECALLS = Feed("r", "NHTSACampaignNumber", schemas.RECALL_FIELDS, api.RECALL_RECORD_COLUMNS)


class ResponseIngest:
    """State of one feed's ingest under ``state_dir``."""

    def __init__(self, spark: SparkSession, feed: Feed, state_dir: str):
        self.spark = spark
        self.feed = feed
        self.state_dir = state_dir.rstrip("/")
        self.snapshots = VersionedTable(spark, f"{self.state_dir}/snapshots")
        # Create the logs up front (appending no rows), so that reads never
        # meet a missing folder.
        for log, schema in self._log_schemas().items():
            writer = spark.createDataFrame([], schema).write.mode("append")
            writer = writer.partitionBy("batch") if log in _BY_BATCH else writer
            writer.parquet(self._path(log))

    def _path(self, log: str) -> str:
        return f"{self.state_dir}/{log}"

    def _flatten(self, responses: DataFrame) -> DataFrame:
        flat = api.flatten_records(responses, self.feed.issue_type, self.feed.fields)
        return flat.select(
            "request_id", "query_make", "query_model", "query_year", "pos", *self.feed.columns
        ).withColumn("issue_type", F.lit(self.feed.issue_type))

    def _log_schemas(self) -> dict[str, T.StructType]:
        empty = self.spark.createDataFrame([], schemas.API_RESPONSES)
        batch = F.lit(0).cast("long").alias("batch")
        records = self._flatten(empty).select("*", batch)
        discovered = api.discover_models(empty).withColumnRenamed("model", "query_model").select("*", batch)
        return {
            "discovered": discovered.schema,
            "records": records.schema,
            "eligible": records.drop("issue_type").schema,
        }

    def _read_log(self, log: str) -> DataFrame:
        return self.spark.read.schema(self._log_schemas()[log]).parquet(self._path(log))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tag = F.lit(batch_id).cast("long")
            discovered = api.discover_models(batch).withColumnRenamed("model", "query_model")
            discovered = discovered.where(F.col("issue_type") == self.feed.issue_type).withColumn("batch", tag)
            # Names that earlier batches discovered have unlocked their records already.
            earlier = self._read_log("discovered").where(F.col("batch") < batch_id).select(*_KEYS)
            discovered = discovered.join(earlier, _KEYS, "left_anti")
            discovered.write.mode("append").parquet(self._path("discovered"))
            records = self._flatten(batch).withColumn("batch", tag)
            records.write.mode("append").partitionBy("batch").parquet(self._path("records"))

            all_discovered = self._read_log("discovered").select(*_KEYS)
            logged = self._read_log("records")
            eligible = logged.where(F.col("batch") == batch_id).join(all_discovered, _KEYS, "left_semi")
            new_keys = discovered.select(*_KEYS)
            if not new_keys.isEmpty():
                unlocked = logged.where(F.col("batch") < batch_id).join(new_keys, _KEYS, "left_semi")
                eligible = eligible.unionByName(unlocked.withColumn("batch", tag))
            eligible.drop("issue_type").write.mode("append").partitionBy("batch").parquet(self._path("eligible"))
        finally:
            batch.unpersist()

    def _columns(self) -> list[str]:
        rest = [c for c in self.feed.columns if c != self.feed.key]
        return [self.feed.key, "query_make", "query_model", "query_year", "pos", *rest]

    def _merged(self) -> tuple[DataFrame, DataFrame]:
        """Keep-first over the latest snapshot and the eligible rows logged
        after it; also returns those rows, read from one listing of the log."""
        covered = self.snapshots.latest_batch()
        rows = self._read_log("eligible").select("request_id", *self._columns(), "batch")
        snapshot = self.snapshots.current() if covered is not None else None
        if snapshot is not None:
            rows = rows.where(F.col("batch") > covered)
            rows = snapshot.select("request_id", *self._columns(), F.lit(covered).alias("batch")).unionByName(rows)
        return dedup_first(rows, [self.feed.key], INGEST_ORDER), rows

    def result(self) -> DataFrame:
        """The unique raw table as of the last committed batch."""
        return self._merged()[0].select(*self._columns())

    def publish(self, store: TableStore, name: str) -> DataFrame:
        """Materialise the current unique table and publish it as ``name``."""
        return store.replace(name, self.result())

    def compact(self) -> None:
        """Fold the eligible-record log into a new snapshot of the table,
        covering every batch the fold has read."""
        unique, rows = self._merged()
        last = rows.agg(F.max("batch")).first()[0]
        if last is not None and last != self.snapshots.latest_batch():
            self.snapshots.replace_bucket(int(last), 0, unique.drop("batch"))

    def start(
        self,
        source_dir: str,
        checkpoint: str | None = None,
        files_per_batch: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over the response files landing in ``source_dir``,
        by default with Spark's own limit of files per micro-batch."""
        checkpoint = checkpoint or f"{checkpoint_root(self.spark)}/ingest_{self.feed.issue_type}"
        reader = self.spark.readStream.schema(schemas.API_RESPONSES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(source_dir).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def ingest_stream(spark: SparkSession, feed: Feed, source_dir: str, state_dir: str, checkpoint: str | None = None,
                  files_per_batch: int | None = None, publish_as: str | None = None) -> DataFrame:
    """Process every response file available in ``source_dir`` (resuming from
    the checkpoint), fold the log into a new snapshot and return the unique raw
    table, published as ``publish_as`` if given."""
    ingest = ResponseIngest(spark, feed, state_dir)
    query = ingest.start(source_dir, checkpoint, files_per_batch)
    query.awaitTermination()
    ingest.compact()
    return ingest.publish(TableStore(spark), publish_as) if publish_as else ingest.result()


__all__ = ["COMPLAINTS", "RECALLS", "Feed", "ResponseIngest", "ingest_stream"]
