"""Severity scoring and the two rounding rules used by the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the complaint severity score: 1 + 5*fire + 3*crash + 2*injuries + 10*deaths.
SEVERITY_BASE = 1
SEVERITY_WEIGHTS: Mapping[str, int] = {
    "is_fire": 5,
    "is_crash": 3,
    "injuries": 2,
    "deaths": 10,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity(weights: Mapping[str, float] = SEVERITY_WEIGHTS, base: float = SEVERITY_BASE) -> Column:
    """Weighted severity of one complaint row. Boolean columns count as 0/1."""
    expr = F.lit(base)
    for column, weight in weights.items():
        expr = expr + F.col(column).cast("long") * F.lit(weight)
    return expr


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, by scaling,
    rounding to the nearest integer and scaling back (18/16 gives 1.12)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ratio_half_up(total: Column | str, count: Column | str, digits: int) -> Column:
    """Exact ``total / count`` rounded to ``digits`` decimals, halves away from
    zero (18/16 gives 1.13, 23/8 gives 2.88). Computed in integers so that no
    binary fraction tips a half; ``count`` must be positive."""
    total, count = _col(total).cast("long"), _col(count).cast("long")
    scale = 10**digits
    numerator = F.abs(total) * F.lit(2 * scale) + count
    denominator = count * F.lit(2)
    # numerator minus its remainder is an exact multiple of the denominator,
    # so the quotient is a whole number: floor(numerator / denominator).
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return (F.signum(total) * magnitude / F.lit(float(scale))).cast("double")
