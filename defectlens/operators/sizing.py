"""Size-checked broadcast: ship a side to every task only when it is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Most text bytes in a side that is shipped to every task.
MAX_BYTES = 64 << 20


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``MAX_BYTES`` of text. The check is
    one aggregate with a partial phase: each task sends two numbers."""
    text = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = F.sum(sum(text, F.lit(0)).cast("long"))
    rows, size = df.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (size or 0) <= MAX_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` marked for broadcast when :func:`is_small`, else ``df`` unchanged so
    that the planner shuffles both sides (AQE can still switch strategy at run time)."""
    return F.broadcast(df) if is_small(df, max_rows) else df
