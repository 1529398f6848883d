"""Column expressions for labels, component names and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when stripping labels: the Unicode
# White_Space set plus the four ASCII separators U+001C to U+001F. Written with
# \x{...} escapes so that the same class works in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Canonical vehicle labels: a raw model name whose upper-cased text contains the
# pattern gets the label; the first pattern that matches wins, in this order.
MODEL_LABELS: tuple[tuple[str, str], ...] = (
    ("CYBERTRUCK", "Cybertruck"),
    ("SEMI", "Semi"),
    ("MODEL 3", "Model 3"),
    ("MODEL Y", "Model Y"),
    ("MODEL S", "Model S"),
    ("MODEL X", "Model X"),
)

UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines,
    no-break spaces). Spark's ``trim`` only removes the ASCII space."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def canonical_label(c: Column | str, rules: Sequence[tuple[str, str]] = MODEL_LABELS) -> Column:
    """First rule whose pattern occurs in the upper-cased value gives the label;
    otherwise the value is returned untouched (NULL stays NULL)."""
    c = _col(c)
    upper = F.upper(c)
    expr = None
    for pattern, label in rules:
        cond = upper.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)


def fill_label(c: Column | str, default: str = UNKNOWN) -> Column:
    """Replace a missing label with ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def hierarchy_root(c: Column | str, sep: str = ":") -> Column:
    """First segment of a separated component path, stripped; empty gives NULL."""
    return empty_to_null(strip(F.substring_index(_col(c), sep, 1)))


def normalize_key(c: Column | str) -> Column:
    """Join key form of a label: upper-cased and stripped; empty gives NULL."""
    return empty_to_null(strip(F.upper(_col(c))))


def contains_token(c: Column | str, token: str = UNKNOWN) -> Column:
    """True when the value contains ``token`` in any case; NULL for NULL."""
    return F.upper(_col(c)).contains(token.upper())
