"""Text comparisons of the business rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(col: Column | str) -> Column:
    """Upper case without trailing blanks; inner blanks and accents stay."""
    col = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(col))


def in_list_folded(col: Column | str, values: Iterable[str]) -> Column:
    """Membership ignoring case and trailing blanks; NULL yields NULL."""
    return folded(col).isin([v.upper().rstrip(" ") for v in values])


def excluding(col: Column | str, values: Iterable[str]) -> Column:
    """True only for a non-NULL value outside the deny-list."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & ~in_list_folded(col, values)


def is_blank(col: Column | str) -> Column:
    """NULL, or empty once trailing blanks are removed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.rtrim(col), F.lit("")) == ""
