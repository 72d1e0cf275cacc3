"""Claim-side expressions: ages, age bands and the closed-month window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.config import ADULT_AGE, ADULT_BAND, BILLING_MONTHS, PEDIATRIC_BAND
from ratebook.functions.validity import ts


def age_band(age: Column | str) -> Column:
    """PED below the adult age; anything else, NULL included, is ADULTO."""
    age = F.col(age) if isinstance(age, str) else age
    return F.when(age < ADULT_AGE, PEDIATRIC_BAND).otherwise(ADULT_BAND)


def calendar_age(birth: Column | str, at: Column | str) -> Column:
    """Year boundaries crossed between birth and service (year difference)."""
    birth = F.col(birth) if isinstance(birth, str) else birth
    at = F.col(at) if isinstance(at, str) else at
    return F.year(at) - F.year(birth)


def _month_start(d: date, months_back: int) -> date:
    index = d.year * 12 + (d.month - 1) - months_back
    return date(index // 12, index % 12 + 1, 1)


def window_bounds(as_of: datetime, months: int = BILLING_MONTHS) -> tuple[datetime, datetime]:
    """First instant of the month ``months`` back and midnight of the last
    day of the previous month: the closed-month window, both ends inclusive.
    """
    first = _month_start(as_of.date(), months)
    this_month = _month_start(as_of.date(), 0)
    last_day = date.fromordinal(this_month.toordinal() - 1)
    return datetime.combine(first, datetime.min.time()), datetime.combine(last_day, datetime.min.time())


def window_months(as_of: datetime, months: int = BILLING_MONTHS) -> list[tuple[int, int]]:
    """(year, month) of each closed month of the window, ascending."""
    out = []
    for back in range(months, 0, -1):
        d = _month_start(as_of.date(), back)
        out.append((d.year, d.month))
    return out


def in_window(col: Column | str, as_of: datetime, months: int = BILLING_MONTHS) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    start, end = window_bounds(as_of, months)
    return col.between(ts(start), ts(end))


def in_months(col: Column | str, months: Sequence[int]) -> Column:
    """Whether an instant lies in one of the months (yyyymm), as ranges that a scan can be filtered by."""
    col = F.col(col) if isinstance(col, str) else col
    found = F.lit(False)
    for m in sorted(months):
        first = date(m // 100, m % 100, 1)
        found = found | ((col >= ts(first.isoformat())) & (col < ts(_month_start(first, -1).isoformat())))
    return found


def after_month_close(col: Column | str) -> Column:
    """Later than midnight of the month's last day, where a window that ends in this month closes."""
    col = F.col(col) if isinstance(col, str) else col
    return col > F.last_day(col).cast("timestamp_ntz")
