"""Scans of the raw landing area: one Parquet dataset per landed table.

A landing directory holds ``complaint_records.parquet``, ``recall_records.parquet``
and ``api_responses.parquet`` (files or directories of part files). Every scan
uses a declared schema, so a column of another type fails instead of being
re-inferred (a missing one reads as NULL), and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from defectlens.sources import schemas


def landed_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    schema = schemas.LANDED[table]
    return spark.read.schema(schema).parquet(landed_path(landing_dir, table))


def complaint_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, "complaint_records")


def recall_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, "recall_records")


def api_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, "api_responses")
