"""Where outputs go: catalog tables, BI files and checkpoints.

Every output is written to a fresh location of its own run
(``<root>/<kind>/<name>/run=<run id>``) and only then made visible, by pointing
the catalog name at it. A job that dies midway therefore leaves the published
tables untouched, and a rerun starts over in a new location; nothing is
overwritten in place and nothing outside the run's own folder is deleted.

BI files are the exception that other tools ask for: each is always found at
``<root>/bi/<name>/<name>.csv``. A new one is moved there once it is complete, and the one
before it goes to ``<root>/bi_replaced/run=<run id>/<name>.csv``.

The root comes from the ``spark.defectlens.root`` setting, else from the
session's warehouse directory, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROOT_SETTING = "spark.defectlens.root"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/defectlens"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; required for lineage
    cuts and streaming progress."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running this job")
    return root.rstrip("/")


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Stages outputs under one run id and publishes them to the catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.database = database
        self.run_id = new_run_id()

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def location(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}/run={self.run_id}"

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as Parquet to this run's location for ``name``. Every run keeps whole
        tables, most of which is text, so they are packed tighter than by default."""
        path = self.location("tables", name)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return path

    def publish(
        self,
        name: str,
        path: str,
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
        schema: StructType | None = None,
    ) -> Callable[[], object]:
        """Point catalog table ``name`` at ``path`` (with ``schema``'s column types when
        given, for text formats) and return a function that takes this back.

        An external table with the same columns is moved to the new location in one
        catalog change. Any other table of that name stays, as
        ``<name>_before_<run id>``: a managed table's data is not this library's to
        delete. A view is refused."""
        table = self.qualified(name)
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}")
        if not self.spark.catalog.tableExists(table):
            self._create(table, path, fmt, options, schema)
            return lambda: self.spark.sql(f"DROP TABLE {_quote(table)}")
        kind = self.spark.catalog.getTable(table).tableType
        if kind not in ("EXTERNAL", "MANAGED"):
            raise RuntimeError(f"{table} is a view; publish under another name")
        written = schema or self.spark.read.format(fmt).load(path).schema
        columns = [(f.name, f.dataType) for f in written.fields]
        if kind == "EXTERNAL" and columns == [(f.name, f.dataType) for f in self.spark.table(table).schema.fields]:
            old = self.published_location(name)
            self._move(table, path)
            return lambda: self._move(table, old)
        aside = f"{table}_before_{self.run_id.replace('-', '_')}"
        self.spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(aside)}")

        def back() -> None:
            # Dropping an external table leaves its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
            self.spark.sql(f"ALTER TABLE {_quote(aside)} RENAME TO {_quote(table)}")

        try:
            self._create(table, path, fmt, options, schema)
        except Exception:
            back()
            raise
        return back

    def published_location(self, name: str) -> str | None:
        """The folder that readers of table ``name`` get; None if there is no such table."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
        return details[-1]["data_type"] if details else None

    def file_folder(self, name: str) -> str:
        """Where the BI file ``name`` is always found, as the only file."""
        return f"{self.root}/bi/{name}"

    def place_file(self, name: str, staged: str) -> Callable[[], object]:
        """Move the only part file of the folder ``staged`` to the fixed place of BI file
        ``name``, after moving the file there aside, and return a function that takes this back.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        path = lambda *parts: hadoop.Path("/".join(parts))
        files = path(staged).getFileSystem(self.spark._jsc.hadoopConfiguration())
        (part,) = (x.getPath() for x in files.globStatus(path(staged, "part-*")))
        target = path(self.file_folder(name), f"{name}.csv")
        aside = path(self.root, "bi_replaced", f"run={self.run_id}", f"{name}.csv")

        def move(old, new) -> None:
            files.mkdirs(new.getParent())
            if not files.rename(old, new):
                raise RuntimeError(f"can't move {old} to {new}")

        replaced = files.exists(target)
        if replaced:
            move(target, aside)

        def back() -> None:
            if files.exists(target):
                move(target, part)
            if replaced:
                move(aside, target)

        try:
            move(part, target)
        except Exception:
            back()
            raise
        return back

    def publish_all(self, outputs: Iterable[Mapping[str, object]], files: Mapping[str, str] | None = None) -> None:
        """Put all BI ``files`` (name and staged folder) in place and publish every output,
        each given as the arguments of :meth:`publish`; if one fails, all files and tables are
        again as they were."""
        done = []
        try:
            for name, staged in (files or {}).items():
                done.append(self.place_file(name, staged))
            for output in outputs:
                done.append(self.publish(**output))
        except Exception:
            for back in reversed(done):
                back()
            raise

    def _move(self, table: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION {_sql_text(path)}")
        self.spark.sql(f"REFRESH TABLE {_quote(table)}")

    def _create(
        self, table: str, path: str, fmt: str, options: Mapping[str, str] | None, schema: StructType | None
    ) -> None:
        opts = ""
        if options:
            opts = " OPTIONS (" + ", ".join(f"{_sql_text(k)} {_sql_text(v)}" for k, v in options.items()) + ")"
        columns = ""
        if schema is not None:
            columns = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        self.spark.sql(f"CREATE TABLE {_quote(table)}{columns} USING {fmt}{opts} LOCATION {_sql_text(path)}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and publish it as ``name``; returns the published table,
        whose lineage starts at the written files."""
        path = self.stage(name, df)
        self.publish(name, path)
        return self.spark.table(self.qualified(name))


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> int:
    """Replace ``table`` in an external database over JDBC (the driver jar must
    be on the classpath) and return the row count read back from it."""
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, table, properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=props).count()


def read_table(
    spark: SparkSession,
    name: str,
    database: str | None = None,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A published table, from the catalog or, given ``jdbc_url``, from an
    external database."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, properties=dict(properties or {}))
    return spark.table(f"{database}.{name}" if database else name)
