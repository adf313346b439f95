"""Null-aware comparisons and small scalar helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer ids are 'C' followed by exactly ten ASCII digits.
CUSTOMER_ID_PATTERN = r"^C[0-9]{10}$"


def same(pairs: list[tuple[Column, Column]]) -> Column:
    """All pairs equal, NULL equal to NULL (never NULL itself)."""
    return reduce(lambda acc, p: acc & p[0].eqNullSafe(p[1]), pairs[1:], pairs[0][0].eqNullSafe(pairs[0][1]))


def differs(pairs: list[tuple[Column, Column]]) -> Column:
    """Some pair differs, NULL equal to NULL and unequal to any value."""
    return ~same(pairs)


def plain_same(pairs: list[tuple[Column, Column]]) -> Column:
    """All pairs non-NULL on both sides and equal (SQL ``=`` taken as true)."""
    return reduce(lambda acc, p: acc & F.coalesce(p[0] == p[1], F.lit(False)), pairs, F.lit(True))


def plain_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """Some pair is non-NULL on both sides and unequal (SQL ``<>`` taken as true)."""
    return reduce(lambda acc, p: acc | F.coalesce(p[0] != p[1], F.lit(False)), pairs, F.lit(False))


def utc_day(ts: Column) -> Column:
    """Days from 1970-01-01 to an instant's day in UTC, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(utc_day(ts)))


def valid_customer_id(col: Column) -> Column:
    """True for a well-formed customer id; NULL-safe (NULL gives False)."""
    # Java's '$' also matches before a final line break, so pin the length.
    return F.coalesce(col.rlike(CUSTOMER_ID_PATTERN) & (F.length(col) == 11), F.lit(False))
