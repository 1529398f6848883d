"""Header CSV between stages and for BI tools.

The writer keeps outer white space (Spark trims it by default), doubles quotes
inside quoted fields (RFC 4180) and can start every file with a UTF-8
byte-order mark, which spreadsheet tools use to detect the encoding. The reader
takes a declared schema, reads quoted newlines (``multiLine``) and tells NULL
(an unquoted empty field) from empty text (``""``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

# Unquoted empty fields are reported as this marker by the parser and then read
# as NULL, while a quoted empty field stays empty text. It is a lone NUL
# character, which never appears as a whole field in this data.
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(
    df: DataFrame,
    path: str,
    bom: bool = True,
    single_file: bool = False,
    sort_by: Sequence[Column] | None = None,
    rows: Observation | None = None,
) -> None:
    """Write ``df`` as header CSV to the new folder ``path``.

    ``single_file`` moves the finished rows into one task so that the folder
    holds one file; what computes them stays parallel. Use it for reports, never
    for fact tables. ``sort_by`` orders the rows inside each file (for a single
    file, the whole report) without a range-partitioned global sort. ``rows``
    counts them as ``n``.
    """
    out = df.repartition(1) if single_file else df
    if rows is not None:
        out = out.observe(rows, F.count(F.lit(1)).alias("n"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    if bom and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode("errorifexists").options(**_COMMON).option("emptyValue", '""').csv(path)


# Options for reading files written by ``write_csv``, also used when a CSV
# folder is registered as a catalog table.
READ_OPTIONS = {
    **_COMMON,
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV written by ``write_csv`` with a declared schema. Without
    one, column types are inferred, which costs an extra pass over the files
    and can drift between runs; pipelines should always declare the schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", "true")
    return reader.options(**READ_OPTIONS).csv(path)
