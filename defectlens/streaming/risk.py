"""Keeps the ranked risk table current while complaint records keep landing.

Records may arrive late and repeated, and a complaint counts once, from its first copy in
fetch order, even when another copy arrived earlier. Each micro-batch is cleaned like any
landing and leaves its first copy of every complaint, without narratives. The first copies
over all batches are the complaints of the table. Taking the first copy again and again
changes nothing, so a batch that is replayed after a stop doesn't count twice.

After some batches their copies are merged into one snapshot, so reading the table costs
about as much as the distinct complaints do. Everything is a DataFrame operation: a
complaint that is repeated in a large part of a batch sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from defectlens.functions import SEVERITY_WEIGHTS
from defectlens.operators.reshape import explode_labels
from defectlens.plans import risk
from defectlens.plans.complaints import FETCH_ORDER, clean_complaints, unique_complaints
from defectlens.sources import schemas
from defectlens.sources.store import TableStore, checkpoint_root
from defectlens.streaming.state import VersionedTable

_KEPT = ["odiNumber", "model_clean", "components", *SEVERITY_WEIGHTS, *FETCH_ORDER]
#: The bucket of merged copies; each batch has a bucket of its own.
SNAPSHOT = -1
#: Batches after which their copies are merged.
MERGE_AFTER = 16


class StreamingRisk:
    """The streaming risk table; first copies of complaints live under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, publish_as: str | None = None):
        self.spark = spark
        self.copies = VersionedTable(spark, f"{state_dir.rstrip('/')}/copies")
        self.publish_as = publish_as

    def process(self, records: DataFrame, batch_id: int) -> None:
        fresh = clean_complaints(records, carry=[name for name in FETCH_ORDER if name != "query_year"]).select(*_KEPT)
        self.copies.replace_bucket(batch_id, batch_id, fresh)
        if len(self.copies.buckets()) > MERGE_AFTER:
            self.merge(batch_id)
        if self.publish_as:
            TableStore(self.spark).replace(self.publish_as, self.result())

    def merge(self, batch_id: int) -> None:
        """Merge the copies of all batches up to this one into one snapshot."""
        merged = [bucket for bucket in self.copies.buckets() if bucket != SNAPSHOT]
        self.copies.replace_bucket(batch_id, SNAPSHOT, unique_complaints(self.copies.current().select(*_KEPT)), merged)

    def result(self) -> DataFrame:
        copies = self.copies.current()
        if copies is None:
            return self.spark.createDataFrame([], schemas.RISK_BY_COMPONENT)
        first = unique_complaints(copies.select(*_KEPT))
        return risk.risk_by_component(explode_labels(first, "components", keep=["odiNumber", "model_clean", *SEVERITY_WEIGHTS]))

    def start(self, source_dir: str, checkpoint: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
        """Start the stream over the complaint record files landing in ``source_dir``, by
        default with Spark's own limit of files per micro-batch."""
        checkpoint = checkpoint or f"{checkpoint_root(self.spark)}/stream_risk"
        reader = self.spark.readStream.schema(schemas.COMPLAINT_RECORDS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(source_dir).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()


def risk_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    publish_as: str | None = "risk_by_component_live",
) -> DataFrame:
    """Process every complaint file available in ``source_dir`` (resuming from
    the checkpoint) and return the current risk table."""
    stream = StreamingRisk(spark, state_dir, publish_as=publish_as)
    stream.start(source_dir, checkpoint, files_per_batch).awaitTermination()
    return stream.result()
