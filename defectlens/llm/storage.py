"""Shared folders for intermediate tables, and bounded samples of documents."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """A path for a new folder below ``spark.checkpoint.dir``.

    Only a session with a local master may leave that setting out; it then gets
    a temporary folder.
    """
    base = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="defectlens-")
    return f"{base.rstrip('/')}/{uuid.uuid4()}"


def written(frame: DataFrame, path: str | None = None) -> DataFrame:
    """The same rows, written as Parquet to a shared folder and read from there.

    This cuts the lineage: an executor lost later costs no recomputation.
    """
    path = path or shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sampled(rows_by_id: DataFrame, rows: int, by: str | None = None) -> DataFrame:
    """At most ``rows`` of the rows, or as many for each value of the column ``by``.

    A hash of ``doc_id`` chooses them, so reruns choose the same. The rows are counted first,
    and only those whose hash lies below a bound, about twice the sample, are ranked: one
    task gets no more of them however large the input is.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    near = lambda n: place * n < (2 * rows + 100) * (1 << 32)
    if by is None:
        return rows_by_id.where(near(F.lit(float(rows_by_id.count())))).orderBy(place, "doc_id").limit(rows)
    sizes = rows_by_id.groupBy(by).agg(F.count("*").cast("double").alias("_size"))
    # One row for each value; there are fewer values than rows in the sample. Shuffled, all rows
    # of a value would come together before the bound applies.
    few = rows_by_id.join(F.broadcast(sizes), by).where(near(F.col("_size"))).drop("_size")
    ranked = few.withColumn("_place", F.row_number().over(Window.partitionBy(by).orderBy(place, "doc_id")))
    return ranked.where(F.col("_place") <= rows).drop("_place")


def bounded_sample(documents: DataFrame, rows: int, by: str | None = None) -> DataFrame:
    """The documents that :func:`sampled` chooses. Only ids are ranked; the chosen ids
    (bounded by ``rows``) then select the texts."""
    chosen = sampled(documents.select("doc_id", *([by] if by else [])), rows, by)
    return documents.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
