"""Scalar column helpers whose NULL and edge rules are easy to get wrong.

Each is a thin composition of built-in functions, kept here because the rule
matters more than the call: division by zero gives NULL, bins are closed on
the right, a missing condition stays missing, codes are zero-padded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(num, den, per: float = 1.0) -> Column:
    """``num / den * per``; NULL when either is NULL or ``den`` is 0."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d * F.lit(per))


def flag(condition: Column, yes, no) -> Column:
    """If/else that stays NULL when the condition is NULL."""
    return F.when(condition, F.lit(yes)).when(~condition, F.lit(no))


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered case-when: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        d = default if isinstance(default, Column) else F.lit(default)
        expr = expr.otherwise(d)
    return expr


def classify(col, breaks: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins: label[i] when breaks[i-1] < v <= breaks[i]; the last
    label takes everything above the last break; NULL stays NULL."""
    if len(labels) != len(breaks) + 1:
        raise ValueError("need one more label than breaks")
    v = _c(col)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for b, lab in zip(breaks, labels):
        expr = expr.when(v <= F.lit(b), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def recode(col, mapping: Mapping[object, str]) -> Column:
    """Look ``col`` up in a literal map; unknown or NULL codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def geoid(state, county) -> Column:
    """Five-digit county code: state padded to 2 digits, county to 3."""
    s, c = _c(state), _c(county)
    return F.when(
        s.isNotNull() & c.isNotNull(),
        F.format_string("%02d%03d", s.cast("int"), c.cast("int")),
    )


def parse_mdy(col) -> Column:
    """Unpadded month/day/year text to a date; unreadable text gives NULL."""
    return F.try_to_date(F.trim(_c(col)), "M/d/yyyy")


def split_field(col, sep: str, index: int) -> Column:
    """Element ``index`` (0-based) of ``col`` split on the literal ``sep``; NULL
    when out of range.  The piece is not trimmed."""
    import re

    return F.get(F.split(_c(col), re.escape(sep)), index)


def char_at(col, index: int) -> Column:
    """Character at a zero-based position."""
    return F.substring(_c(col), index + 1, 1)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)
