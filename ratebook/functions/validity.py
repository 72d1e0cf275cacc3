"""Effective-dating predicates.  ``as_of`` is a literal, so Catalyst folds it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: datetime | str) -> Column:
    """A zone-free timestamp literal; the same in every process and session time zone."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat()
    return F.lit(value).cast("timestamp_ntz")


def not_expired(end: Column | str, as_of) -> Column:
    """End is open (NULL) or strictly later than ``as_of``."""
    end = F.col(end) if isinstance(end, str) else end
    return end.isNull() | (end > ts(as_of))


def open_ended(end: Column | str) -> Column:
    """End is NULL; a future end fails as well."""
    end = F.col(end) if isinstance(end, str) else end
    return end.isNull()


def has_start(start: Column | str) -> Column:
    """Start is filled in; its value is not compared."""
    start = F.col(start) if isinstance(start, str) else start
    return start.isNotNull()


def still_running(end: Column | str, as_of) -> Column:
    """End is open or on/after ``as_of`` (holds compare inclusively)."""
    end = F.col(end) if isinstance(end, str) else end
    return end.isNull() | (end >= ts(as_of))


def in_progress(start: Column | str, end: Column | str, as_of) -> Column:
    """Started strictly before ``as_of`` and not yet ended."""
    start = F.col(start) if isinstance(start, str) else start
    return (start < ts(as_of)) & still_running(end, as_of)
