"""Matching targets (recalls) to earlier signals (complaints) on equal keys.

Two forms of the same match rule -- equal non-NULL keys and a signal date
strictly before the target date:

* ``prior_matches`` lists every (target, signal) pair. Its output *is* the pair
  list, so it is a keyed join with a range condition; the target side is
  broadcast only after a bounded size check, otherwise both sides shuffle on the
  keys and AQE splits skewed key partitions.
* ``first_prior_signal`` gives, per target, the earliest prior signal date and
  the number of prior signals without building any pair. Signals and targets are
  first reduced to one row per key and day (partial aggregation before the
  shuffle), which bounds every key's history by the calendar however hot the key
  is; a range window over each key's days takes the running minimum and sum, and
  the targets fetch theirs by key and day. A ``-1`` range bound gives the strict
  "earlier".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.sizing import broadcast_if_small

# Largest target side shipped to every task for the pair join. Target rows are
# narrow (an id, two short keys and a date, about 60 bytes), so this bounds the
# broadcast near 60 MB.
TARGET_BROADCAST_ROWS = 1_000_000


def _non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def prior_matches(
    targets: DataFrame,
    signals: DataFrame,
    keys: Sequence[str],
    target_date: str,
    signal_date: str,
) -> DataFrame:
    """Every (target, signal) pair with equal non-NULL keys and
    ``signal_date < target_date``. Target and signal columns must not clash
    except on ``keys``."""
    keys = list(keys)
    t = _non_null(targets, [*keys, target_date])
    s = _non_null(signals, [*keys, signal_date])
    t = broadcast_if_small(t, TARGET_BROADCAST_ROWS)
    cond = [t[k] == s[k] for k in keys] + [s[signal_date] < t[target_date]]
    joined = t.join(s, cond, "inner")
    other_t = [c for c in targets.columns if c not in keys]
    other_s = [c for c in signals.columns if c not in keys]
    return joined.select(*[t[k] for k in keys], *[t[c] for c in other_t], *[s[c] for c in other_s])


def first_prior_signal(
    targets: DataFrame,
    signals: DataFrame,
    keys: Sequence[str],
    target_date: str,
    signal_date: str,
    first_out: str = "first_signal_date",
    count_out: str = "n_prior",
) -> DataFrame:
    """Per target row with non-NULL keys and date: the earliest signal date
    strictly before its date on equal keys (NULL if none) and how many signal
    rows are that early (0 if none). Targets with NULL keys or date are dropped;
    signals with NULL keys or date never count."""
    keys = list(keys)
    t = _non_null(targets, [*keys, target_date])
    s = _non_null(signals, [*keys, signal_date])
    dated = s.select(*keys, F.col(signal_date).alias("_day"), F.lit(1).alias("_n")).unionByName(
        t.select(*keys, F.col(target_date).alias("_day"), F.lit(0).alias("_n"))
    )
    daily = dated.groupBy(*keys, "_day").agg(F.sum("_n").alias("_n"), (F.min("_n") == 0).alias("_wanted"))
    days_before = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running = daily.select(
        *keys,
        "_day",
        "_wanted",
        F.min(F.when(F.col("_n") > 0, F.col("_day"))).over(days_before).alias(first_out),
        F.coalesce(F.sum("_n").over(days_before), F.lit(0)).cast("long").alias(count_out),
    )
    target_cols = [c for c in targets.columns if c not in keys]
    return (
        t.withColumn("_day", F.col(target_date))
        .join(running.where("_wanted"), [*keys, "_day"])
        .select(*keys, *target_cols, first_out, count_out)
    )
