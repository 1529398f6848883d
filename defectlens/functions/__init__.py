"""Column-level functions: every one returns a native Spark ``Column``."""

from defectlens.functions.coerce import DAY_FIRST, MONTH_FIRST, days_between, is_count, is_flag, parse_date, to_count, to_flag
from defectlens.functions.metrics import (
    SEVERITY_BASE,
    SEVERITY_WEIGHTS,
    ratio_half_up,
    round_half_even,
    severity,
)
from defectlens.functions.text import (
    MODEL_LABELS,
    UNKNOWN,
    WHITESPACE_CLASS,
    canonical_label,
    contains_token,
    empty_to_null,
    fill_label,
    hierarchy_root,
    normalize_key,
    strip,
)

__all__ = [
    "DAY_FIRST",
    "MODEL_LABELS",
    "MONTH_FIRST",
    "SEVERITY_BASE",
    "SEVERITY_WEIGHTS",
    "UNKNOWN",
    "WHITESPACE_CLASS",
    "canonical_label",
    "contains_token",
    "days_between",
    "empty_to_null",
    "fill_label",
    "hierarchy_root",
    "is_count",
    "is_flag",
    "normalize_key",
    "parse_date",
    "ratio_half_up",
    "round_half_even",
    "severity",
    "strip",
    "to_count",
    "to_flag",
]
