"""A keyed table kept current by micro-batches, append-only.

Rows carry a bucket id chosen by the writer (one bucket for whole snapshots, or
one per micro-batch). Writing buckets writes a new
version folder and then appends one commit row per bucket.
Readers take, per bucket, the rows of its latest committed version, found by
joining the small commit log back to the data (dynamic partition pruning skips
the files of older versions).

Nothing is overwritten or deleted. A micro-batch that dies before its commit
rows are written leaves only invisible files; when Structured Streaming
replays it, it writes a new version under a new attempt id. Merges must be
idempotent (keep-first per key is), so a batch applied twice changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

# Partition folder names must not start with "_" or ".", which Spark treats
# as hidden.
BUCKET = "state_bucket"
VERSION = "state_version"


COMMITS = f"{BUCKET} int, batch long, {VERSION} string, rows long"


class VersionedTable:
    """Latest-version-per-bucket view over an append-only folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Create the commit log up front (appending no rows), so that reads
        # never meet a missing folder.
        spark.createDataFrame([], COMMITS).write.mode("append").parquet(self.commits_path)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(self.commits_path)

    def _latest(self, before_batch: int | None = None) -> DataFrame:
        commits = self._commits()
        if before_batch is not None:
            commits = commits.where(F.col("batch") < before_batch)
        w = Window.partitionBy(BUCKET).orderBy(F.desc("batch"), F.desc(VERSION))
        return commits.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")

    def latest_batch(self) -> int | None:
        """The highest batch id with a committed version, or None."""
        return self._commits().agg(F.max("batch")).first()[0]

    def buckets(self) -> list[int]:
        """The buckets that hold rows."""
        return [row[0] for row in self._latest().where(F.col("rows") > 0).select(BUCKET).collect()]

    def current(self, buckets: list[int] | None = None, before_batch: int | None = None) -> DataFrame | None:
        """Rows of the latest committed version of each bucket (of ``buckets``
        only, if given; committed by a batch before ``before_batch``, if
        given); None while no committed version holds rows."""
        latest = self._latest(before_batch)
        if buckets is not None:
            latest = latest.where(F.col(BUCKET).isin(buckets))
        latest = latest.where(F.col("rows") > 0).select(BUCKET, VERSION)
        if latest.isEmpty():
            return None
        data = self.spark.read.parquet(self.data_path)
        return data.join(F.broadcast(latest), [VERSION, BUCKET], "left_semi")

    def replace_bucket(self, batch_id: int, bucket: int, rows: DataFrame, emptied: Sequence[int] = ()) -> None:
        """Commit ``rows`` as the new content of ``bucket``, and of the buckets ``emptied``
        that they have none: a new version folder first, then the commit rows, which
        record how many rows the version holds."""
        version = f"{batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        written = Observation(f"rows_{version}")
        versioned = rows.withColumns({VERSION: F.lit(version), BUCKET: F.lit(bucket)}).observe(written, F.count(F.lit(1)).alias("n"))
        versioned.write.mode("append").partitionBy(VERSION, BUCKET).parquet(self.data_path)
        n = int(written.get["n"])
        counts = {bucket: n} | dict.fromkeys(emptied, 0)
        commits = self.spark.createDataFrame([(b, int(batch_id), version, n) for b, n in counts.items()], COMMITS)
        commits.coalesce(1).write.mode("append").parquet(self.commits_path)
