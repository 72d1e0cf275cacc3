"""Decimal price arithmetic of the contract tiers.

Products of ``decimal(12,4)`` quantities and values with ``decimal(5,2)``
percentages stay exact in Spark's decimal arithmetic when the percentage is
scaled by the literal ``0.01`` (a division would lose scale); the sum is cast
once to ``decimal(18,6)``, which rounds half-up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.config import REGIME_LABELS

RATE_TYPE = "decimal(18,6)"


def ONE() -> Column:
    return F.lit(Decimal("1")).cast("decimal(1,0)")


def ZERO() -> Column:
    return F.lit(Decimal("0")).cast("decimal(1,0)")


def HUNDRED() -> Column:
    return F.lit(Decimal("100")).cast("decimal(3,0)")


def PERCENT() -> Column:
    return F.lit(Decimal("0.01")).cast("decimal(2,2)")


def with_default(col: Column | str, value) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(Decimal(str(value))))


def component(qty: Column, value: Column, pct: Column) -> Column:
    """quantity x unit value x percentage / 100, exactly."""
    return qty * value * (pct * PERCENT())


def unit_price(value: Column, pct: Column) -> Column:
    """unit value x percentage / 100, exactly: what one unit of quantity costs."""
    return value * (pct * PERCENT())


def component_sum(*terms: Column) -> Column:
    out = terms[0]
    for term in terms[1:]:
        out = out + term
    return out


def as_rate(col: Column) -> Column:
    """Round half-up to six places in the rate type."""
    return col.cast(RATE_TYPE)


def cents(col: Column) -> Column:
    """Round half-up to cents, then carry in the rate type."""
    return F.round(col, 2).cast(RATE_TYPE)


def regime_label(code: Column | str) -> Column:
    """Care-regime label by code; unknown codes give NULL."""
    code = F.col(code) if isinstance(code, str) else code
    out = None
    for key, label in REGIME_LABELS.items():
        out = F.when(code == key, label) if out is None else out.when(code == key, label)
    return out.otherwise(F.lit(None).cast("string"))
