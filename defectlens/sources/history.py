"""A lasting record of refresh runs and where each wrote its tables.

Runs never delete what others wrote, so old versions pile up. The record tells which of
them readers still use. It is a folder of Parquet files that every run only adds to, so it
outlives sessions, and a row stays when its files are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.sources.store import TableStore

RECORD = "run_id string, table_name string, location string, n_rows bigint, was_live boolean, recorded_at timestamp"


def record_path(store: TableStore) -> str:
    return f"{store.root}/runs"


def _add(store: TableStore, rows: Sequence[tuple]) -> None:
    found = store.spark.createDataFrame(rows, RECORD).withColumn("recorded_at", F.current_timestamp())
    found.coalesce(1).write.mode("append").parquet(record_path(store))


def record_written(store: TableStore, tables: Sequence[tuple[str, str, int]]) -> None:
    """Note the tables (name, location, rows) that a run wrote, before it publishes them."""
    _add(store, [(store.run_id, *table, False, None) for table in tables])


def record_live(store: TableStore, names: Sequence[str]) -> None:
    """Note what readers get now. Call it before publishing too: a run that was stopped right
    after it published could not note that itself."""
    found = [(None, name, location, None, True, None) for name in names if (location := store.published_location(name))]
    if found:
        _add(store, found)


def history(store: TableStore, names: Sequence[str]) -> DataFrame:
    """One row per run and table: run (1 for the first), table_name, state, n_rows, location.

    ``state`` is ``live`` if readers of the table get this version now, ``superseded`` if
    they once did and ``unpublished`` if they never did. Everything but live versions can
    be removed.
    """
    rows = store.spark.read.schema(RECORD).parquet(record_path(store))
    rows = rows.where(F.col("table_name").isin(list(names)))
    # The catalog may write a location in another way, but the run's own folder is always last.
    folder = F.substring_index("location", "/", -1)
    versions = rows.groupBy("table_name", folder.alias("folder")).agg(
        F.max("run_id").alias("run_id"),
        F.max("n_rows").alias("n_rows"),
        F.max("was_live").alias("was_live"),
        F.min("recorded_at").alias("at"),
        F.max(F.when(F.col("run_id").isNotNull(), F.col("location"))).alias("location"),
    )
    live = [f"{name}/{location.rpartition('/')[2]}" for name in names if (location := store.published_location(name))]
    is_live = F.concat_ws("/", "table_name", "folder").isin(live)
    state = F.when(is_live, "live").when(F.col("was_live"), "superseded").otherwise("unpublished")
    known = versions.where("run_id is not null").withColumn("begun", F.min("at").over(Window.partitionBy("run_id")))
    # One row per run and table, however large the tables are.
    number = F.dense_rank().over(Window.orderBy("begun", "run_id")).cast("long")
    return known.select(number.alias("run"), "table_name", state.alias("state"), "n_rows", "location")
