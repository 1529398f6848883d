"""Projections, filters and the label explode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from defectlens.functions.text import UNKNOWN, contains_token, empty_to_null, fill_label, strip


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the listed columns in order, skipping those the frame lacks."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def exclude_label(df: DataFrame, column: str, token: str = UNKNOWN, keep_null: bool = True) -> DataFrame:
    """Drop rows whose ``column`` contains ``token`` in any case. NULL values
    pass when ``keep_null`` (frame semantics) and are dropped otherwise (SQL
    ``NOT LIKE`` semantics)."""
    hit = contains_token(column, token)
    keep = ~F.coalesce(hit, F.lit(False)) if keep_null else F.coalesce(~hit, F.lit(False))
    return df.where(keep)


def drop_undated(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def union_batches(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name over batches whose columns may differ; a
    column a batch lacks is NULL in its rows. (Batches with one schema are
    better read as one multi-path scan.)"""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def conformed(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` with its types: those that ``df`` lacks are NULL, and
    others that it has are left out."""
    empty = df.sparkSession.createDataFrame([], schema)
    return union_batches(empty, select_existing(df, schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in df.columns]))


def _tokens(column: str, sep: str, default: str) -> Column:
    return F.split(fill_label(column, default), re.escape(sep), -1)


def label_count(column: str, sep: str = ",", default: str = UNKNOWN) -> Column:
    """How many rows :func:`explode_labels` makes of a row."""
    return F.size(_tokens(column, sep, default)).cast("long")


def explode_labels(
    df: DataFrame,
    column: str,
    out: str = "component",
    sep: str = ",",
    default: str = UNKNOWN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``sep``-separated token of ``column``: a missing value becomes
    ``default``, each token is stripped, repeats keep their rows and an empty
    token gives NULL. Row count per input row is the separator count plus one.
    The explode runs inside the scan stage; no shuffle."""
    keep = [c for c in df.columns if c != column] if keep is None else list(keep)
    exploded = df.select(*keep, F.explode(_tokens(column, sep, default)).alias("_token"))
    return exploded.select(*keep, empty_to_null(strip("_token")).alias(out))
